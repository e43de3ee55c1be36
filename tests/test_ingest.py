"""The Spark ingest against a one-item-at-a-time Python version of the same
rules, on the shipped tables and on small made-up inputs."""

import datetime as dt
import json
import os
import random

import pytest

import brute
from edupulse.operators.ingest import central_ingest
from edupulse.sources.statements import statement_items, with_statement_fields
from edupulse.sources.tables import load_tables


def _compare(spark, landing, max_batch=500):
    res = central_ingest(landing, max_batch=max_batch)
    got = {(r.landing_id, r.position): (r.outcome, r.reason)
           for r in res.items.select("landing_id", "position", "outcome", "reason").collect()}
    rows = [r.asDict() for r in landing.select("landing_id", "batch_id", "received_at", "body").collect()]
    exp, counters = brute.ingest(rows, max_batch)
    assert got == exp
    got_c = {r.batch_id: (r.server_id, r.school_id, r.statements_received, r.statements_inserted,
                          r.statements_duplicate, r.statements_rejected) for r in res.counters.collect()}
    exp_c = {b: (c["server_id"], c["school_id"], c["received"], c["inserted"], c["duplicate"],
                 c["rejected"]) for b, c in counters.items()}
    assert got_c == exp_c
    for r in res.counters.collect():
        assert r.statements_received == (r.statements_inserted + r.statements_duplicate
                                         + r.statements_rejected)
        assert r.status == ("ok" if r.statements_rejected == 0 else "partial")
    return res


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_sequential_rules(spark, folder):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    res = _compare(spark, t.statement_landing)
    acc = res.accepted
    assert acc.count() == acc.select("statement_id").distinct().count()
    assert acc.count() == acc.select("event_fingerprint").distinct().count()


def _stmt(sid, actor, verb, obj, ts, school="SC1", **ctx_extra):
    # Made-up statement for the test.
    ctx = {"school_id": school, "device_id": "D1", "platform_id": "P1", "is_offline": False,
           "server_id": "SRV-" + school, **ctx_extra}
    return {"id": sid, "timestamp": ts, "actor": {"account": {"name": actor, "homePage": "h"}},
            "verb": {"id": verb}, "object": {"id": obj},
            "context": {"extensions": {"https://lrs.example.net/xapi/context": ctx}}}


def _landing(spark, bodies):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, b, "SRV", at, body if isinstance(body, str) or body is None else json.dumps(body))
            for i, (b, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "landing_id bigint, batch_id string, server_id string, "
                                       "received_at timestamp, body string")


def test_conflict_chains_and_odd_bodies(spark):
    v = "https://lrs.example.net/xapi/verbs/session-started"
    a = _stmt("id1", "S-STU-1", v, "o1", "2025-01-01T10:00:00Z")
    b = _stmt("id2", "S-STU-1", v, "o1", "2025-01-01T10:00:00Z")   # same event, new id
    c = _stmt("id2", "S-STU-2", v, "o2", "2025-01-01T10:00:00Z")   # id of a duplicate: accepted
    d = _stmt("id1", "S-STU-3", v, "o3", "2025-01-01T10:00:00Z")   # id reused: id_clash
    e = _stmt("id5", "S-STU-3", v, "o3", "2025-01-01T10:00:00Z")   # fp of a clash: accepted
    f = dict(_stmt("id6", "S-STU-4", v, "o4", "2025-01-01T10:00:0Z"))   # bad timestamp
    g = {"id": "id7"}                                                 # validation_failed
    bodies = [("B1", [a, b, 3]), ("B1", c), ("B2", d), ("B2", e), ("B3", f), ("B3", g),
              ("B3", "{truncated"), ("B4", ""), ("B4", None), ("B5", "[]"), ("B5", a)]
    res = _compare(spark, _landing(spark, bodies))
    reasons = {(r.landing_id, r.position): r.reason for r in res.quarantine.collect()}
    assert reasons[(1, 2)] == "malformed"
    assert reasons[(3, 0)] == "id_clash"
    assert reasons[(5, 0)] == "bad_timestamp"
    assert reasons[(6, 0)] == "validation_failed"


def test_batch_too_large(spark):
    v = "https://lrs.example.net/xapi/verbs/session-started"
    bodies = [("BIG", _stmt(f"b{i}", f"S-STU-{i}", v, "o", "2025-01-01T10:00:00Z")) for i in range(4)]
    bodies.append(("OK", _stmt("k1", "S-STU-9", v, "o", "2025-01-01T10:00:00Z")))
    res = _compare(spark, _landing(spark, bodies), max_batch=3)
    assert {r.reason for r in res.quarantine.collect()} == {"batch_too_large"}
    assert [r.batch_id for r in res.counters.collect()] == ["OK"]


def test_strict_bodies_missing_ids_and_missing_batches(spark):
    v = "https://lrs.example.net/xapi/verbs/session-started"
    good = [_stmt(f"i{n}", f"S-STU-{n}", v, "o", "2025-01-01T10:00:00Z") for n in range(4)]
    newline = dict(_stmt("i8", "S-STU-8", v, "o", "2025-01-01T10:00:00Z\n"))
    no_id = {k: x for k, x in _stmt("", "S-STU-9", v, "o", "2025-01-01T10:00:00Z").items() if k != "id"}
    repeated = json.dumps(good[3])[:-1] + ', "id": "again"}'
    land = _landing(spark, [("B", json.dumps(good[0]) + " more"), ("B", json.dumps(good[1]) + "] []"),
                            (None, good[2]), ("B", newline), ("B", no_id), ("B", repeated)])
    res = central_ingest(land)
    got = {r.landing_id: (r.outcome, r.reason) for r in res.items.collect()}
    assert got == {1: ("rejected", "malformed"), 2: ("rejected", "malformed"), 3: ("accepted", None),
                   4: ("rejected", "bad_timestamp"), 5: ("accepted", None), 6: ("accepted", None)}
    ids = {r.landing_id: r.statement_id for r in res.accepted.collect()}
    assert ids[6] == "again" and len(ids[5]) == 36
    assert {r.batch_id: r.statements_received for r in res.counters.collect()} == {None: 1, "B": 5}


@pytest.mark.parametrize("order", ["forward", "mixed"])
def test_long_chains_take_few_rounds(spark, monkeypatch, order):
    """A made-up chain of items that share now an id, now a fingerprint, against judging one by one."""
    from edupulse.operators import ingest
    rounds, cut = [], ingest.materialize
    monkeypatch.setattr(ingest, "materialize", lambda df: rounds.append(1) or cut(df))
    places = list(range(2000))
    if order == "mixed":
        random.Random(4).shuffle(places)
    rows = [(place, 0, f"f{i // 2}", f"k{(i + 1) // 2}") for i, place in enumerate(places)]
    rows += [(5000 + i, 0, f"f{i}", f"new{i}") for i in range(0, 900, 7)]
    found = ingest.resolve_acceptance(spark.createDataFrame(rows, "landing_id long, position int, fp string, clash_key string"))
    got = {r.landing_id: r.outcome for r in found.collect()}
    fps, keys, wanted = set(), set(), {}
    for place, _, fp, key in sorted(rows):
        wanted[place] = "duplicate" if fp in fps else "rejected" if key in keys else "accepted"
        if wanted[place] == "accepted":
            fps.add(fp)
            keys.add(key)
    assert got == wanted
    assert len(rounds) < 40


def test_counters_come_from_outcomes_alone(spark, sf001):
    """Batch counters need neither the bodies nor the fields of statements."""
    counters = central_ingest(load_tables(spark, sf001).statement_landing).counters
    assert "Join" not in counters._jdf.queryExecution().optimizedPlan().toString() and not counters.isEmpty()


def test_statement_fields_come_from_one_pass(spark):
    # made-up statements with values of unexpected kinds
    ctx = "https://lrs.example.net/xapi/context"
    bodies = [{"id": 5, "actor": {"account": None}, "verb": {"id": None}, "result": {"score": {"raw": "12", "min": "x"}},
               "context": {"extensions": {ctx: {"school_id": None, "level": {"a": 1}}}}},
              {"id": None, "actor": "x", "verb": [], "result": 1, "context": {"extensions": {ctx: []}}}]
    landing = spark.createDataFrame([(i, "b", "s", None, json.dumps(b)) for i, b in enumerate(bodies)],
                                    "landing_id long, batch_id string, server_id string, received_at timestamp, body string")
    items = with_statement_fields(statement_items(landing))
    fields = ["statement_id", "has_actor", "has_account", "has_verb_id", "score_raw", "score_min", "ctx_level",
              "has_ctx_school_id", "has_ctx_device_id"]
    assert [tuple(r) for r in items.orderBy("landing_id").select(*fields).collect()] == [
        ("5", True, True, False, 12, None, '{"a":1}', True, False), (None, True, False, False, None, None, None, False, False)]
    texts = items.select("statement_id", "actor_name", "verb_id", "object_id", "ctx_school_id", "ctx_level")
    lookups = [df._jdf.queryExecution().optimizedPlan().toString().count("variant_get(")
               for df in (statement_items(landing).select("v"), texts)]
    assert lookups[1] == lookups[0] + 1


def test_fingerprints_are_shuffled_as_bytes(spark):
    landing = spark.createDataFrame([(1, "B", "S", dt.datetime(2025, 3, 1), "{}")],
                                    "landing_id long, batch_id string, server_id string, received_at timestamp, body string")
    items = central_ingest(landing).items.select("event_fingerprint")
    assert "unhex(event_fingerprint" in items._jdf.queryExecution().optimizedPlan().toString()
    assert len(items.first()["event_fingerprint"]) == 64


def test_keys_of_the_log_are_filtered_before_their_shuffle(spark, monkeypatch):
    """A small batch must not have all statements accepted before it shuffled."""
    from edupulse.operators import ingest
    plans, cut = [], ingest.materialize
    monkeypatch.setattr(ingest, "materialize",
                        lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    cands = spark.createDataFrame([(5, 0, "a", "x"), (6, 0, "b", "y"), (7, 0, "c", "z"), (8, 0, "c", "w")],
                                  "landing_id long, position int, fp string, clash_key string")
    prior = spark.createDataFrame([("a", "k"), ("a", "l"), ("d", "y"), ("e", "m")], "fp string, clash_key string")
    decided = ingest.resolve_acceptance(cands, prior)
    assert {r.landing_id: r.outcome for r in decided.collect()} == {
        5: "duplicate", 6: "rejected", 7: "accepted", 8: "duplicate"}
    assert plans[0].count("Join LeftSemi") == 2
