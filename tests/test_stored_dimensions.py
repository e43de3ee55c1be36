"""Stored dimensions and imports: read back, and unchanged by a second run. All rows are made up."""

import datetime as dt

from edupulse.operators.dimensions import valid_at
from edupulse.plans import dimension_store
from edupulse.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def tables(spark, **frames):
    found = Tables(spark, "none")
    found._cache.update(frames)
    return found


def dimension_tables(spark, last=99):
    requests = [(1, 0, "ann", "school", "create", "N", "New", None, "R1"), (2, 1, "ann", "school", "update", "N", None, "Private", None),
                (3, 1, "bob", "school", "update", "A", None, None, None), (4, 2, "bob", "school", "create", "N", "Again", None, "R1"),
                (5, 2, "bob", "school", "create", "M", "No region", None, None), (6, 3, "bob", "provider", "create", "P", "", None, None),
                (7, 4, "bob", "region", "update", "R1", "x", None, None), (8, 4, "bob", "school", "create", "A", None, None, "R1"),
                (9, 5, "bob", "planet", "create", "Mars", "Mars", None, None)]
    rows = [(i, T0 + dt.timedelta(minutes=m), *rest) for i, m, *rest in requests if i <= last]
    return tables(
        spark, dimension_requests=spark.createDataFrame(rows, "request_id long, requested_at timestamp, user_name string, dimension string, "
                                                        "action string, entity_id string, entity_name string, entity_type string, region_id string"),
        schools=spark.createDataFrame([("A", "Alpha", "Government", "R2", True)], "school_id string, school_name string, school_type string, region_id string, is_active boolean"),
        regions=spark.createDataFrame([("R1", "One", True)], "region_id string, region_name string, is_active boolean"),
        providers=spark.createDataFrame([("Q", "Q", None, True)], "provider_id string, provider_name string, provider_type string, is_active boolean"))


def test_versions_outcomes_and_audit_rows_are_stored_once(spark, tmp_path):
    folder = str(tmp_path)
    dimension_store.apply_requests(dimension_tables(spark, last=1), folder)
    found = dimension_store.apply_requests(dimension_tables(spark), folder)
    states = dimension_store.Snapshots(spark, folder + "/dimension_history")
    assert len(states.names()) == 2
    again = dimension_store.apply_requests(dimension_tables(spark), folder)
    assert len(states.names()) == 2 and {n: t.count() for n, t in again.items()} == {n: t.count() for n, t in found.items()}
    outcomes = {r.request_id: r.outcome for r in again["request_outcomes"].collect()}
    assert [outcomes[i] for i in range(1, 10)] == ["created", "updated", "updated", "exists", "refused", "created", "refused", "refused", "refused"]
    assert [(r.request_id, r.user_name, r.school_id) for r in again["audit_log"].collect()] == [(1, "ann", "N")]
    history = {(r.id, r.version): r for r in again["dimension_history"].collect()}
    assert set(history) == {("A", 1), ("A", 2), ("N", 1), ("N", 2), ("P", 1), ("Q", 1), ("R1", 1)}
    assert (history["N", 1].entity_type, history["N", 2].entity_type, history["N", 2].name, history["N", 2].region_id) == ("Government", "Private", "New", "R1")
    assert history["N", 1].valid_to == history["N", 2].valid_from and history["A", 2].region_id == "R2" and history["P", 1].entity_type == "NGO"
    then = valid_at(again["dimension_history"], "2025-01-01 00:00:30")
    assert {(r.id, r.version) for r in then.collect()} == {("A", 1), ("N", 1), ("Q", 1), ("R1", 1)}


def test_a_broken_run_leaves_the_last_state_readable(spark, tmp_path):
    states = dimension_store.Snapshots(spark, str(tmp_path))
    assert states.read() is None
    states.write(spark.range(3))
    spark.range(5).write.parquet(str(tmp_path / "rows-000000002-broken"))  # no marker: the run broke off
    assert states.read().count() == 3
    states.write(spark.range(7))
    assert states.read().count() == 7 and states.read(states.names()[0]).count() == 3


def test_seeds_leave_stored_rows_alone(spark, tmp_path):
    stored = {"region": spark.createDataFrame([("ET-AA", "Renamed", False)], "region_id string, region_name string, is_active boolean")}
    for _ in range(2):
        found = dimension_store.load_seeds(spark, stored, str(tmp_path))
        assert found.where("dimension = 'region'").groupBy("origin").count().collect() and found.count() == 85
        assert [r.id for r in found.where("origin = 'stored'").collect()] == ["ET-AA"]
    states = dimension_store.Snapshots(spark, str(tmp_path / "region"))
    row = states.read().where("region_id = 'ET-AA'").first()
    assert len(states.names()) == 1 and (row.region_name, row.is_active) == ("Renamed", False)
