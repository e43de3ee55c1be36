"""Core models against literal brute-force versions (explicit fan-out joins,
Python streak counting) and the reference SQL kept beside the queries."""

import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from edupulse.operators import core, ops, quality, settings
from edupulse.plans.models import Models
from edupulse.sources.tables import load_tables


@pytest.fixture(scope="module")
def models(spark, sf01):
    return Models(load_tables(spark, sf01))


def test_school_summary_equals_literal_fan_out(models):
    e = models.student_daily_engagement
    ai = models.ai_usage_events.select(
        "school_id", "student_id", F.to_date("event_timestamp").alias("session_date"),
        F.col("student_id").alias("ai_student"))
    ct = models.content_usage_events.select(
        "school_id", "student_id", F.to_date("event_timestamp").alias("session_date"),
        F.col("student_id").alias("content_student"))
    keys = ["school_id", "student_id", "session_date"]
    joined = e.join(ai, keys, "left").join(ct, keys, "left")
    expected = joined.groupBy("school_id", F.col("session_date").alias("summary_date")).agg(
        F.count_distinct("student_id").alias("active_students"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.round(F.sum(F.col("total_session_minutes").cast("decimal(20,2)")), 2).cast("double")
        .alias("total_learning_minutes"),
        F.count_if("is_offline").alias("offline_sessions"),
        F.count_distinct("ai_student").alias("students_used_ai"),
        F.count_distinct("content_student").alias("students_accessed_content"))
    got = models.school_daily_summary
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_learning_consistency_streaks(models):
    days = defaultdict(set)
    for r in models.student_daily_engagement.where("session_date is not null").collect():
        days[(r.student_id, r.school_id)].add(r.session_date)
    got = {(r.student_id, r.school_id): r for r in models.learning_consistency.collect()}
    assert len(got) == len(days)
    import datetime as dt
    for key, ds in days.items():
        ordered = sorted(ds)
        best = run = 1
        for a, b in zip(ordered, ordered[1:]):
            run = run + 1 if b - a == dt.timedelta(days=1) else 1
            best = max(best, run)
        r = got[key]
        assert r.longest_streak_days == best
        assert r.active_days == len(ds)
        assert r.total_days_span == (ordered[-1] - ordered[0]).days + 1
        assert 1 <= r.longest_streak_days <= r.active_days <= r.total_days_span


def test_ai_impact_first_and_last(models):
    att = models.assessment_events.where("score_raw is not null and score_max > 0").collect()
    ai = {(r.student_id, r.school_id) for r in models.ai_usage_events.collect()}
    groups = defaultdict(list)
    for r in att:
        n = int(r.attempt_number_str) if (r.attempt_number_str or "").lstrip("+-").isdigit() else None
        pct = float(round(r.score_raw / r.score_max * 100, 2))
        groups[(r.student_id, r.school_id, r.subject_id, (r.student_id, r.school_id) in ai)].append(
            ((n is None, n or 0, r.event_timestamp is None, r.event_timestamp, r.statement_id), pct))
    got = {(r.student_id, r.school_id, r.subject_id, r.used_ai): r
           for r in models.ai_impact_by_student.collect()}
    assert set(got) == set(groups)
    for k, items in groups.items():
        items.sort(key=lambda x: x[0])
        assert got[k].first_score_pct == items[0][1]
        assert got[k].last_score_pct == items[-1][1]
        assert got[k].attempt_count == len(items)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("sync_log", "schools", "settings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["platform_availability", "invalid_sync_status", "stale_schools",
                                  "latest_sync_per_school", "sync_backlog_tier", "settings_current"])
def test_against_reference_sql(spark, folder, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = load_tables(spark, path)
    frames = {
        "platform_availability": (core.platform_availability(t.sync_log), core.PLATFORM_AVAILABILITY_SQL),
        "invalid_sync_status": (quality.invalid_sync_status(t.sync_log), quality.INVALID_SYNC_STATUS_SQL),
        "stale_schools": (ops.stale_schools(t.schools), ops.STALE_SCHOOLS_SQL),
        "latest_sync_per_school": (ops.latest_sync_per_school(t.schools, t.sync_log),
                                   ops.LATEST_SYNC_PER_SCHOOL_SQL),
        "sync_backlog_tier": (ops.sync_backlog_tier(t.schools, t.sync_log), ops.SYNC_BACKLOG_TIER_SQL),
        "settings_current": (settings.settings_current(t.settings), settings.SETTINGS_CURRENT_SQL),
    }
    df, sql = frames[name]
    got = _norm([tuple(r) for r in df.collect()])
    exp = _norm(_duck(path, sql))
    assert got == exp
