"""Games, servers, dimensions, pseudonyms and activity windows on small made-up inputs."""

import datetime as dt
import hashlib
import hmac
import random

from pyspark.sql import functions as F

from edupulse.operators.analytics import activity_session_windows
from edupulse.operators.assembly import statement_assembly
from edupulse.operators.dimensions import current_rows, dimension_maintenance, judged_requests, school_audit
from edupulse.operators.games import game_statement_queue, server_status_summary
from edupulse.operators.ingest import central_ingest
from edupulse.operators.programme import kpi_sheet, pseudonym, reported_activity_check, under_pseudonyms

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
GAME_SCHEMA = ("record_id long, occurred_at string, student_id string, school_id string, device_id string, "
               "platform_id string, server_id string, is_offline boolean, tracking_depth string, game_id string, "
               "game_name string, event_type string, level int, score double, hint_used boolean, synced boolean, "
               "created_at timestamp")


def _games(spark):
    # Made-up game events: a repeat, an unknown type, and four that must be refused.
    base = ("2025-06-01T10:00:00Z", "S1", "SCH1", "D1", None, "SRV1", True, None, "G1", "Game", "launched",
            None, None, None, False, T0)
    changes = [{}, {}, {10: "Launched"}, {1: ""}, {2: None}, {0: "2025-06-01"}, {7: "deep"}, {0: "2025-06-02T10:00:00Z", 14: True}]
    rows = [(n + 1, *[change.get(k, x) for k, x in enumerate(base)]) for n, change in enumerate(changes)]
    return spark.createDataFrame(rows, GAME_SCHEMA)


def test_server_status(spark):
    log = spark.createDataFrame([(1, "SRV1", "ok", T0), (2, "SRV1", "failed", T0), (3, "SRV2", "ok", T0 + dt.timedelta(days=27))],
                                "sync_id long, server_id string, status string, synced_at timestamp")
    got = {r.server_id: (r.status, r.alert_level, r.queue_depth, r.last_sync_status)
           for r in server_status_summary(log, _games(spark)).collect()}
    assert got == {"SRV1": ("alert", "high", 2, "failed"), "SRV2": ("ok", "ok", 0, "ok")}


def test_dimension_requests_apply_in_order(spark):
    schools = spark.createDataFrame([("A", "a", "R1", "Private", False)], "school_id string, school_name string, region_id string, school_type string, is_active boolean")
    regions = spark.createDataFrame([("R1", "r", True)], "region_id string, region_name string, is_active boolean")
    providers = spark.createDataFrame([], "provider_id string, provider_name string, provider_type string, is_active boolean")
    asked = [("school", "update", "B", "early", None, None), ("school", "create", "B", "b", None, "R1"),
             ("school", "create", "B", "again", None, "R1"), ("school", "update", "B", None, "Community", None),
             ("school", "create", "C", "c", None, None), ("provider", "create", "P", "", None, None),
             ("school", "update", "A", None, None, None), ("region", "update", "R1", "x", None, None)]
    requests = spark.createDataFrame([(n, T0 + dt.timedelta(hours=n // 2), "u", *a) for n, a in enumerate(asked)],
                                     "request_id long, requested_at timestamp, user_name string, dimension string, action string, "
                                     "entity_id string, entity_name string, entity_type string, region_id string")
    got = {(r.dimension, r.id): (r.name, r.entity_type, r.region_id, r.is_active, r.changed_at is not None)
           for r in dimension_maintenance(requests, schools, regions, providers).collect()}
    assert got == {("school", "A"): ("a", "Private", "R1", False, True), ("school", "B"): ("b", "Community", "R1", True, True),
                   ("region", "R1"): ("r", None, None, True, False), ("provider", "P"): ("", "NGO", None, True, True)}
    judged = judged_requests(requests, current_rows(schools, regions, providers))
    assert [r.outcome for r in judged.orderBy("request_id").collect()] == [
        "refused", "created", "exists", "updated", "refused", "created", "updated", "refused"]
    assert [r.school_id for r in school_audit(judged).collect()] == ["B"]


def test_pseudonyms_are_keyed_hashes(spark):
    table = spark.createDataFrame([("S1", "SCH1", "Name", 3), (None, "SCH1", None, 4)], "student_id string, school_id string, school_name string, n int")
    got = under_pseudonyms(table, "secret").collect()
    assert got[0].student_key == hmac.new(b"secret", b"S1", hashlib.sha256).hexdigest()
    assert got[0].school_key == got[1].school_key and got[1].student_key is None and got[1].n == 4
    long = spark.range(1).select(pseudonym(F.lit("x"), "k" * 100).alias("k")).first().k
    assert long == hmac.new(b"k" * 100, b"x", hashlib.sha256).hexdigest()


def test_activity_windows_open_at_exactly_thirty_minutes(spark):
    rng, at, times = random.Random(2), dt.datetime(2025, 1, 1, 23, tzinfo=dt.timezone.utc), []
    for _ in range(300):  # one busy actor over several days
        times.append(at)
        at += dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801]))
    want = []
    for t in times:
        if not want or t - want[-1][1] >= dt.timedelta(minutes=30):
            want.append([t, t, 0])
        want[-1][1], want[-1][2] = t, want[-1][2] + 1
    accepted = spark.createDataFrame([("SCH", "A", t) for t in times] + [(None, "A", times[0]), ("SCH", None, times[0])],
                                     "school_id string, actor_name string, event_timestamp timestamp")
    got = activity_session_windows(accepted).where("school_id = 'SCH'").orderBy("window_start").collect()
    naive = [(s.replace(tzinfo=None), (e + dt.timedelta(minutes=30)).replace(tzinfo=None), n) for s, e, n in want]
    found = [(r.window_start.astimezone(dt.timezone.utc).replace(tzinfo=None),
              r.window_end.astimezone(dt.timezone.utc).replace(tzinfo=None), r.events) for r in got]
    assert found == naive


def test_headline_figures_and_reported_activity(spark):
    engagement = spark.createDataFrame([("S1", "A", dt.date(2025, 1, 2), 2, 90.0), ("S1", "A", dt.date(2025, 1, 3), 1, None), ("S2", None, dt.date(2025, 1, 2), 1, 30.0)],
                                       "student_id string, school_id string, session_date date, session_count long, total_session_minutes double")
    students = spark.createDataFrame([("S1", True), ("S2", False)], "student_id string, is_active boolean")
    words = spark.createDataFrame([("kpi_total_students", "en", "Students"), ("kpi_total_students", "fr", "Eleves"), ("kpi_active_students", "en", "Active")],
                                  "translation_key string, language_code string, translation_value string")
    log = spark.createDataFrame([("ok",), ("OK",), (None,), ("ok",)], "status string")
    rates = spark.createDataFrame([], "attempts long, passed_attempts long, mastered_attempts long")
    activation = spark.createDataFrame([(True,), (False,)], "activated_in_first_week boolean")
    got = {r.kpi_key: (r.label, r.value) for r in kpi_sheet(words, students, log, engagement, students, rates, activation, "fr").collect()}
    assert len(got) == 10 and got["kpi_total_students"] == ("Eleves", 1.0) and got["kpi_active_students"] == ("Active", 2.0)
    assert (got["kpi_learning_hours"][1], got["kpi_sync_health"][1], got["kpi_pass_rate"][1]) == (2.0, 50.0, 0.0)
    summaries = spark.createDataFrame([("A", 20250102, 1, 5, 60), ("B", 20250231, 1, 1, 1)],
                                      "school_id string, date_key int, active_students long, total_sessions long, total_learning_minutes long")
    found = {(r.school_id, r.date_key): (r.found_in, r.reported_sessions, r.observed_sessions, r.observed_minutes)
             for r in reported_activity_check(summaries, engagement).collect()}
    assert found == {("A", 20250102): ("both", 5, 2, 90.0), ("A", 20250103): ("statements", None, 1, 0.0),
                     (None, 20250102): ("statements", None, 1, 30.0), ("B", 20250231): ("report", 1, None, None)}
