"""Staging views, data tests, alerts, calendar and analytics against results worked out by hand, on small made-up rows."""

import datetime as dt

from edupulse.functions import columns as C
from edupulse.operators import analytics, ops, quality, settings, staging

UTC = dt.timezone.utc
DAY = dt.date(2025, 3, 3)
ACCEPTED = ["statement_id", "school_id", "server_id", "event_fingerprint", "actor_type", "actor_name", "verb_id", "object_id", "object_name", "duration_iso",
            "completion_str", "completion_status", "success_str", "ctx_school_id", "ctx_device_id", "ctx_platform_id", "ctx_is_offline",
            "ctx_tracking_depth", "ctx_subject_id", "ctx_attempt_number", "ctx_query_type"]
NUMBERS = ["score_raw", "score_min", "score_max", "score_scaled"]


def at(hour: int, minute: int = 0, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def accepted(spark, *rows):
    """Accepted statements; each field not given holds its own name, so that a mixed-up column shows."""
    schema = (", ".join(f"{c} string" for c in ACCEPTED) + ", " + ", ".join(f"{c} decimal(18,6)" for c in NUMBERS)
              + ", event_timestamp timestamp, received_at timestamp")
    whole = [{c: c for c in ACCEPTED} | {c: None for c in NUMBERS} | {"event_timestamp": at(8), "received_at": at(9)} | row for row in rows]
    return spark.createDataFrame([tuple(r.values()) for r in whole], schema)


def test_staging_views_pick_their_verbs_and_fields(spark):
    verbs = [C.SESSION_STARTED, C.SESSION_ENDED, C.SESSION_HEARTBEAT, C.EXPERIENCED, C.COMPLETED, C.ATTEMPTED, C.PASSED, C.FAILED, C.AI_QUERIED,
             C.ADL_BASE + "launched", None]
    log = accepted(spark, *[{"statement_id": str(i), "verb_id": v} for i, v in enumerate(verbs)],
                   {"statement_id": "t", "verb_id": C.SESSION_ENDED, "actor_name": "A-TCH-1"})
    views = {"session": (staging.session_events, "0 1 t"), "teacher": (staging.teacher_session_events, "t"), "content": (staging.content_usage_events, "3 4"),
             "assessment": (staging.assessment_events, "5 6 7"), "ai": (staging.ai_usage_events, "8"), "heartbeat": (staging.heartbeat_events, "2")}
    renamed = {"student_id": "actor_name", "session_activity_id": "object_id", "content_id": "object_id", "content_name": "object_name",
               "assessment_id": "object_id", "assessment_name": "object_name", "ai_service_id": "object_id", "passed_str": "success_str",
               "is_offline_str": "ctx_is_offline", "attempt_number_str": "ctx_attempt_number", "hb_school_id": "ctx_school_id",
               "hb_actor": "actor_name", "hb_session_id": "object_id"}
    context = ("device_id", "platform_id", "tracking_depth", "subject_id", "query_type")
    for view, ids in views.values():
        rows = view(log).collect()
        assert sorted(r.statement_id for r in rows) == ids.split()
        for name, value in rows[0].asDict().items():
            if name not in ("statement_id", "verb_id", "event_timestamp", "teacher_id", *NUMBERS):
                assert value == (f"ctx_{name}" if name in context else renamed.get(name, name))


def test_data_tests_report_violations(spark):
    log = accepted(spark, {"statement_id": "1", "event_fingerprint": "x"}, {"statement_id": "2", "event_fingerprint": "x", "event_timestamp": at(0, 1)},
                   {"statement_id": "2", "event_fingerprint": None, "event_timestamp": at(0)}, {"statement_id": None, "event_fingerprint": None, "event_timestamp": None})
    found = quality.not_null_violations({"log": log}, [("log", "statement_id"), ("log", "school_id"), ("log", "event_fingerprint")])
    assert {(r.column_name, r.violations, r.status) for r in found.collect()} == {
        ("statement_id", 1, "FAIL"), ("school_id", 0, "PASS"), ("event_fingerprint", 2, "FAIL")}
    found = quality.unique_violations({"log": log}, [("log", "statement_id"), ("log", "event_timestamp")])
    assert [tuple(r) for r in found.collect()] == [("log", "statement_id", "2", 2)]
    assert [tuple(r) for r in quality.fingerprint_duplicates(log).collect()] == [("x", 2)]
    assert [r.statement_id for r in quality.future_events(log, "2025-03-03 00:01:00").collect()] == ["1"]
    found = quality.table_row_count_checks({"log": log, "none": log.limit(0)}, {"log": 4, "none": 1})
    assert {tuple(r) for r in found.collect()} == {("log", 4, 4, "PASS"), ("none", 0, 1, "FAIL")}
    scores = spark.createDataFrame([("1", "S", "Q", -0.5), ("2", "S", "Q", 0.0), ("3", "S", "Q", None)],
                                   "statement_id string, student_id string, assessment_id string, score_raw double")
    assert [tuple(r) for r in quality.negative_scores(scores).collect()] == [("1", "S", "Q", -0.5)]


def test_orphans_and_domains(spark):
    child = spark.createDataFrame([("A",), ("X",), ("X",), (None,)], "school string")
    parent = spark.createDataFrame([("A",), ("A",), (None,)], "school_id string")
    assert [tuple(r) for r in quality.referential_orphans([("schools", child, "school", parent, "school_id")]).collect()] == [("schools", "X", 2)]
    status = spark.createDataFrame([("1", "Completed"), ("2", "completed"), ("3", None)], "statement_id string, completion_status string")
    kinds = spark.createDataFrame([("4", "Practice"), ("5", "other")], "statement_id string, query_type string")
    found = {(r.statement_id, r.field, r.ok) for r in quality.statement_domain_checks(status, status.limit(0), kinds).collect()}
    assert found == {("1", "completion_status", True), ("2", "completion_status", False), ("4", "query_type", True), ("5", "query_type", False)}


def test_alerts_and_their_feed(spark):
    log = spark.createDataFrame([("A", at(1), "ok")] * 19 + [("A", at(1), "failed")] + [("B", at(1), "ok")] * 18 + [("B", at(2), "OK")]
                                + [("C", at(0, day=dt.date(2025, 2, 25)), "failed"), ("D", at(0, 1, dt.date(2025, 2, 25)), None), (None, at(1), "failed")],
                                "school_id string, synced_at timestamp, status string")
    health = ops.low_sync_health(log, 95.0, "2025-03-04 00:00:00")
    assert {r.school_id: round(r.health_pct, 3) for r in health.collect()} == {"B": 94.737, "D": 0.0}
    imports = [(i, "A", f"f{i}", 1, at(1)) for i in range(12)] + [(50, "A", None, 2, at(2)), (51, "A", "none", 0, at(3)), (52, "A", "old", 5, at(0))]
    imports = spark.createDataFrame(imports, "import_id long, school_id string, file_name string, rows_invalid int, imported_at timestamp")
    failures = ops.recent_import_failures(imports, "2025-03-04 00:00:00")
    assert [r.import_id for r in failures.collect()] == [50, *range(11, 2, -1)]
    assert failures.first().message == "Import unknown had 2 invalid rows"
    schools = spark.createDataFrame([("A", "a", True, dt.date(2025, 2, 27)), ("B", "b", True, dt.date(2025, 2, 28)), ("C", "c", False, dt.date(2025, 1, 1)), ("D", "d", True, None)],
                                    "school_id string, school_name string, is_active boolean, last_sync_date date")
    feed = [tuple(r) for r in ops.notification_feed(ops.stale_schools(schools, DAY), health, failures).collect()]
    assert len(feed) == 1 + 2 + 10 and ("stale_school", "warning", "a has not synced in over 3 days", "A") in feed
    assert ("low_sync_health", "warning", "School D sync health is below target", "D") in feed


def test_listing_lookup_and_scope(spark):
    regions = spark.createDataFrame([("R1", "b", True), ("R2", "B", True), ("R3", "a", False)], "region_id string, region_name string, is_active boolean")
    providers = spark.createDataFrame([("V1", " z", True), ("V2", None, True)], "provider_id string, provider_name string, is_active boolean")
    schools = spark.createDataFrame([("A2", "x", True, "R1"), ("A1", "x", True, "R2")], "school_id string, school_name string, is_active boolean, region_id string")
    found = [tuple(r) for r in ops.active_dimension_listing(regions, providers, schools).collect()]
    assert found == [("provider", "V1", " z"), ("provider", "V2", None), ("region", "R2", "B"), ("region", "R1", "b"), ("school", "A1", "x"), ("school", "A2", "x")]
    rows = [("pass_threshold", "60", "global", at(1)), ("pass_threshold", "", "global", at(2)), ("mastery_threshold", "90", "A1", at(1)), ("unknown", "1", "global", at(1))]
    table = spark.createDataFrame([(*r[:3], None, r[3]) for r in rows], "setting_key string, setting_value string, setting_scope string, description string, updated_at timestamp")
    found = {r.setting_key: (r.setting_value, r.source) for r in settings.setting_lookup(table).collect()}
    assert len(found) == 15 and found["pass_threshold"] == ("", "table") and found["mastery_threshold"] == ("80", "default")
    assert settings.thresholds(table).pass_threshold == 50
    summary = spark.createDataFrame([("A1",), ("A1",), ("A2",), ("gone",)], "school_id string")
    seen = {role: ops.row_scope(summary, schools, role, "R2", "A2").count() for role in ("donor", "regional_manager", "school_admin", "visitor")}
    assert seen == {"donor": 4, "regional_manager": 2, "school_admin": 1, "visitor": 0}


def test_calendar_and_gap_filled_days(spark):
    log = accepted(spark, {"event_timestamp": at(23, 59, dt.date(2024, 12, 29))}, {"event_timestamp": at(0, 0, dt.date(2025, 1, 1))}, {"event_timestamp": None})
    days = {r.full_date: tuple(r)[1:] for r in analytics.date_dimension(log).collect()}
    assert sorted(days) == [dt.date(2024, 12, d) for d in (29, 30, 31)] + [dt.date(2025, 1, 1)]
    assert days[dt.date(2024, 12, 29)] == (20241229, 29, 12, "December", 4, 2024, 52, 7, "Sunday", True)
    assert days[dt.date(2024, 12, 30)] == (20241230, 30, 12, "December", 4, 2024, 1, 1, "Monday", False)
    schools = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "school_id string, is_active boolean")
    summary = spark.createDataFrame([("A", dt.date(2024, 12, 31), 2, 3, None, 1), ("C", dt.date(2024, 12, 31), 2, 3, 9.0, 1)],
                                    "school_id string, summary_date date, active_students long, total_sessions long, total_learning_minutes double, offline_sessions long")
    grid = analytics.daily_gap_fill(analytics.event_date_span(log), schools, summary).collect()
    assert len(grid) == 8 and [tuple(r)[2:] for r in grid if r.has_activity] == [(2, 3, 0.0, 1, True)]
    assert {tuple(r)[2:] for r in grid if not r.has_activity} == {(0, 0, 0.0, 0, False)}


def test_scores_lapses_and_lateness(spark):
    rows = [("1", "S", "M", 5.0, 0.0, 10.0), ("2", "S", "M", 8.0, 4.0, 10.0), ("3", "T", "M", 4.99, 0.0, 10.0), ("4", "T", "M", 3.0, 3.0, 3.0),
            ("5", "T", "M", 3.0, None, 0.0), ("6", "T", "M", None, 0.0, 9.0)]
    scores = spark.createDataFrame([(*r[:2], "Q", "A", *r[2:]) for r in rows], "statement_id string, student_id string, assessment_id string, school_id string, "
                                                                             "subject_id string, score_raw double, score_min double, score_max double")
    found = {r.statement_id: round(r.score_normalised, 4) for r in analytics.normalised_assessment_scores(scores).collect()}
    assert found == {"1": 0.5, "2": 0.6667, "3": 0.499, "4": 0.0}
    assert [tuple(r) for r in analytics.pass_mastery_rates(scores).collect()] == [("A", "M", 4, 2, 3, 2, 75.0, 50.0)]
    active = {"S": [1, 16, 30], "T": [1, 15], "U": [17]}  # a gap from 1 to 16 has 14 days without activity
    days = spark.createDataFrame([(s, "A", dt.date(2025, 1, d)) for s, ds in active.items() for d in ds] + [("V", "A", None)],
                                 "student_id string, school_id string, session_date date")
    found = {r.student_id: tuple(r)[2:] for r in analytics.lapsed_students(days, "2025-01-31").collect()}
    assert found == {"S": (1, 14, dt.date(2025, 1, 30), False), "T": (0, 13, dt.date(2025, 1, 15), True), "U": (0, 0, dt.date(2025, 1, 17), False)}
    log = accepted(spark, {"received_at": at(8, day=dt.date(2025, 3, 4))}, {"received_at": at(8, 1, dt.date(2025, 3, 10))}, {"received_at": at(7)})
    assert [tuple(r) for r in analytics.late_arrival_profile(log).collect()] == [("school_id", DAY, 3, 1, 1, 7 * 86400 + 60, -3600)]


def test_device_use_and_registry(spark):
    log = accepted(spark, {"statement_id": "1", "verb_id": C.SESSION_STARTED, "duration_iso": "PT9M", "ctx_school_id": "late", "received_at": at(10)},
                   {"statement_id": "2", "verb_id": C.SESSION_ENDED, "duration_iso": "PT90S", "ctx_school_id": "first"},
                   {"statement_id": "3", "verb_id": C.SESSION_ENDED, "duration_iso": None, "actor_name": None, "ctx_device_id": ""},
                   {"statement_id": "4", "verb_id": C.SESSION_ENDED, "ctx_device_id": None})
    found = {r.device_id: tuple(r)[2:] for r in analytics.device_daily_usage(staging.session_events(log)).collect()}
    assert found == {"ctx_device_id": (DAY, 1, 1, 1.5), "": (DAY, 0, 0, 0.0)}
    whole = ops.device_registry(log)
    row, = whole.collect()
    assert (row.school_id, row.statements) == ("first", 2) and (row.first_seen_at.astimezone(UTC), row.last_seen_at.astimezone(UTC)) == (at(9), at(10))
    parts = [ops.device_registry(log.where(f"statement_id = '{i}'")) for i in (1, 2)]
    assert ops.merge_device_registry(*parts).exceptAll(whole.select(*ops.merge_device_registry(*parts).columns)).count() == 0
