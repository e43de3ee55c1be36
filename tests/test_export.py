"""The CSV export gives back what went in."""

import datetime as dt

from edupulse.operators.export import EXPORT_SCHEMA, export_landing_csv


def test_bodies_come_back_as_stored(spark, tmp_path):
    # Made-up bodies with everything that a CSV file could change.
    bodies = ['{"a": "x, y"}', "  outer spaces \t", "\t", "", " ", None, 'a "quoted" \\"word\\"', "line\nbreak\n", "carriage\r\nreturn\r",
              "\\", '"', ",", "É½ ሀ", '""', "back\\slash\\"]
    at = dt.datetime(2025, 3, 31, 23, 59, 59, 123456, tzinfo=dt.timezone.utc)
    rows = [(i, "B", "S", at - dt.timedelta(days=i % 3), body) for i, body in enumerate(bodies)]
    rows += [(90, "B", "S", at + dt.timedelta(seconds=1), "too late"), (91, "B", "S", dt.datetime(2025, 2, 28, tzinfo=dt.timezone.utc), "too early")]
    landing = spark.createDataFrame(rows, "landing_id long, batch_id string, server_id string, received_at timestamp, body string")
    found = export_landing_csv(landing, "2025-03-01", "2025-03-31", str(tmp_path / "export")).collect()
    assert [r.landing_id for r in found] == sorted(range(len(bodies)), key=lambda i: (-(i % 3), i))
    assert {r.landing_id: r.body for r in found} == dict(enumerate(bodies))
    assert len(list((tmp_path / "export").glob("*.csv"))) == 1
    empty = export_landing_csv(landing, "2020-01-01", "2020-01-02", str(tmp_path / "empty"))
    assert empty.count() == 0 and next((tmp_path / "empty").glob("*.csv")).read_text().startswith('"landing_id"')


def test_exported_file_is_read_by_many_tasks(spark, tmp_path):
    # made up: line breaks and quotes where they could be taken for the start or end of a row
    texts = ['{"a": 1}', 'x\n"7","b"\n7,"\n', '"\n"', "\n\n", "\r\n", "", " \\N", 'a""\n"\n-1"', "1\n" * 300, "\\", None]
    rows = [(i, f"b{i % 3}\n" if i % 7 == 0 else "b", "s", dt.datetime(2025, 3, 1 + i // 40, tzinfo=dt.UTC), texts[i % len(texts)])
            for i in range(400)]
    landing = spark.createDataFrame(rows, EXPORT_SCHEMA)
    small = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        found = export_landing_csv(landing, "2025-03-01", "2025-03-31", str(tmp_path / "export"))
        assert [tuple(r) for r in found.collect()] == [tuple(r) for r in landing.orderBy("landing_id").collect()]
        assert found.rdd.getNumPartitions() > 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
