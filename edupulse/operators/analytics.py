"""Further analytics over the accepted log and the core tables: calendar,
gap-filled grids, arrival lags, approximate counts, pass and mastery rates,
lapses, device use, quarantine summaries, normalised scores, activity
sessions and learning-session durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions import columns as C


def event_date_span(accepted: DataFrame) -> DataFrame:
    """One row: earliest and latest UTC event date of accepted statements."""
    return accepted.agg(F.min(F.to_date("event_timestamp")).alias("d0"),
                        F.max(F.to_date("event_timestamp")).alias("d1"))


def date_dimension(accepted: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest event date, with
    calendar attributes (ISO week, Monday = 1)."""
    days = event_date_span(accepted).select(
        F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    dow = F.pmod(F.dayofweek(d) + 5, 7) + 1
    return days.select(
        "full_date", C.date_key(d).alias("date_key"), F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"), F.weekofyear(d).alias("iso_week"),
        dow.cast("int").alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"))


def daily_gap_fill(span: DataFrame, schools: DataFrame, summary: DataFrame) -> DataFrame:
    """Active school × day grid over the event-date span, zero-filled.

    `span` is the one-row (d0, d1) frame; each school row generates its own
    days with `sequence`, so the grid is built without a join."""
    d0, d1 = span.first()
    grid = schools.where("is_active").select(
        "school_id", F.explode(F.sequence(F.lit(d0), F.lit(d1), F.expr("INTERVAL 1 DAY")))
        .alias("activity_date"))
    s = summary.select("school_id", F.col("summary_date").alias("activity_date"), "active_students",
                       "total_sessions", "total_learning_minutes", "offline_sessions",
                       F.lit(True).alias("has_activity"))
    j = grid.join(s, ["school_id", "activity_date"], "left")
    return j.select(
        "school_id", "activity_date",
        F.coalesce("active_students", F.lit(0)).cast("bigint").alias("active_students"),
        F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
        F.coalesce("total_learning_minutes", F.lit(0.0)).alias("total_learning_minutes"),
        F.coalesce("offline_sessions", F.lit(0)).cast("bigint").alias("offline_sessions"),
        F.coalesce("has_activity", F.lit(False)).alias("has_activity"))


def late_arrival_profile(accepted: DataFrame) -> DataFrame:
    """Per school and event day: statements, late counts and lag extremes."""
    lag = ((F.unix_micros("received_at") - F.unix_micros("event_timestamp")) / 1_000_000).cast("bigint")
    a = accepted.select("school_id", F.to_date("event_timestamp").alias("event_date"), lag.alias("lag"))
    return a.groupBy("school_id", "event_date").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("lag") > 86400).alias("late_1d"),
        F.count_if(F.col("lag") > 604800).alias("late_7d"),
        F.max("lag").alias("max_lag_seconds"), F.min("lag").alias("min_lag_seconds"))


def approx_daily_active_students(engagement: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per school and day."""
    return engagement.groupBy("school_id", F.col("session_date").alias("summary_date")).agg(
        F.approx_count_distinct("student_id", rsd).alias("approx_active_students"))


def pass_mastery_rates(assessments: DataFrame, pass_pct: float = 50.0,
                       mastery_pct: float = 80.0) -> DataFrame:
    """Per school and subject: scored attempts, students, pass and mastery rates."""
    a = assessments.where(F.col("score_raw").isNotNull() & (F.col("score_max") > 0)).withColumn(
        "score_pct", F.col("score_raw") / F.col("score_max") * 100)
    agg = a.groupBy("school_id", "subject_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("student_id").alias("students"),
        F.count_if(F.col("score_pct") >= pass_pct).alias("passed_attempts"),
        F.count_if(F.col("score_pct") >= mastery_pct).alias("mastered_attempts"))
    return agg.select("school_id", "subject_id", "attempts", "students", "passed_attempts",
                      "mastered_attempts", C.pct("passed_attempts", "attempts").alias("pass_rate_pct"),
                      C.pct("mastered_attempts", "attempts").alias("mastery_rate_pct"))


def lapsed_students(engagement: DataFrame, as_of: dt.date | str = "2025-06-30",
                    lapse_days: int = 14) -> DataFrame:
    """Per student and school: lapses of `lapse_days`+ inactive days followed
    by a return, the longest inactive gap and whether the student is lapsed now."""
    days = (engagement.where(F.col("session_date").isNotNull())
            .select("student_id", "school_id", "session_date").distinct())
    w = Window.partitionBy("student_id", "school_id").orderBy("session_date")
    gaps = days.withColumn("gap", F.datediff("session_date", F.lag("session_date").over(w)) - 1)
    agg = gaps.groupBy("student_id", "school_id").agg(
        F.count_if(F.col("gap") >= lapse_days).alias("reengagements"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.max("session_date").alias("last_active_date"))
    lapsed = F.datediff(F.lit(str(as_of)).cast("date"), F.col("last_active_date")) - 1 >= lapse_days
    return agg.withColumn("is_lapsed_now", lapsed)


def device_daily_usage(sessions: DataFrame) -> DataFrame:
    """Per school, device and day: session starts, distinct users and the
    minutes reported by session-end statements."""
    secs = C.iso_duration_seconds("duration_iso")
    ended = F.col("verb_id") == C.SESSION_ENDED
    s = sessions.where(F.col("device_id").isNotNull())
    agg = s.groupBy("school_id", "device_id", F.to_date("event_timestamp").alias("usage_date")).agg(
        F.count_if(F.col("verb_id") == C.SESSION_STARTED).alias("session_starts"),
        F.count_distinct("student_id").alias("users"),
        F.sum(F.when(ended, secs)).alias("secs"))
    return agg.select("school_id", "device_id", "usage_date", "session_starts", "users",
                      F.coalesce(C.round_half_up(F.col("secs") / 60.0, 2), F.lit(0.0)).alias("ended_minutes"))


def quarantine_daily_summary(statement_quarantine: DataFrame, fact_outcomes: DataFrame) -> DataFrame:
    """Quarantined statement items and fact posts per source, reason and day."""
    s = statement_quarantine.select(F.lit("statement").alias("source"), "reason", "received_at")
    f = fact_outcomes.where(F.col("outcome") == "quarantined").select(
        F.lit("fact").alias("source"), "reason", "received_at")
    return s.unionByName(f).groupBy("source", "reason", F.to_date("received_at").alias("received_date")) \
        .agg(F.count(F.lit(1)).alias("items"))


def normalised_assessment_scores(assessments: DataFrame) -> DataFrame:
    """Score scaled to 0-1 by its own minimum and maximum (0 when they are equal)."""
    a = assessments.where(F.col("score_raw").isNotNull() & F.col("score_min").isNotNull()
                          & F.col("score_max").isNotNull())
    raw, lo, hi = (F.col(c).cast("double") for c in ("score_raw", "score_min", "score_max"))
    return a.select("statement_id", "student_id", "assessment_id",
                    F.when(hi == lo, F.lit(0.0)).otherwise((raw - lo) / (hi - lo)).alias("score_normalised"))


def activity_session_windows(accepted: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity windows per school and actor; `gap_minutes` without an event open a new one.

    Events are sorted per actor and day, so a very active actor is spread over
    many tasks. What the first events of a day need from the days before, the
    last event and the start of the open window, comes from one row per day."""
    actor = ["school_id", "actor_name"]
    gap = F.expr(f"interval {gap_minutes} minutes")
    events = (accepted.where(F.col("actor_name").isNotNull() & F.col("event_timestamp").isNotNull())
              .groupBy(*actor, F.col("event_timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("day", F.to_date("at")))
    in_day = Window.partitionBy(*actor, "day").orderBy("at")
    over_days = Window.partitionBy(*actor).orderBy("day")
    before = over_days.rowsBetween(Window.unboundedPreceding, -1)

    ends = events.groupBy(*actor, "day").agg(F.max("at").alias("_last"))
    ends = ends.select(*actor, "day", F.lag("_last").over(over_days).alias("_last_before"))
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"d.{c}")) for c in (*actor, "day")]
    events = events.alias("e").join(ends.alias("d"), same).select("e.*", "_last_before")
    previous = F.coalesce(F.lag("at").over(in_day), F.col("_last_before"))
    events = events.withColumn("_start", F.when(previous.isNull() | (F.col("at") >= previous + gap), F.col("at")))

    opened = events.groupBy(*actor, "day").agg(F.max("_start").alias("_opened"))
    opened = opened.select(*actor, "day", F.last("_opened", ignorenulls=True).over(before).alias("_open_before"))
    events = events.alias("e").join(opened.alias("d"), same).select("e.*", "_open_before")
    start = F.coalesce(F.last("_start", ignorenulls=True).over(in_day), F.col("_open_before"))
    return (events.withColumn("window_start", start).groupBy(*actor, "window_start")
            .agg((F.max("at") + gap).alias("window_end"), F.sum("n").alias("events")))


def session_parts(accepted: DataFrame) -> DataFrame:
    """Session statements of non-teacher actors keyed by (context school,
    actor, session id), with the fields the duration rule needs."""
    verbs = (C.SESSION_STARTED, C.SESSION_ENDED, C.SESSION_HEARTBEAT)
    a = accepted.where(F.col("verb_id").isin(*verbs) & F.col("actor_name").isNotNull()
                       & ~F.col("actor_name").contains("-TCH-"))
    return a.select(F.col("ctx_school_id").alias("school_id"), F.col("actor_name").alias("student_id"),
                    F.col("object_id").alias("session_activity_id"), "verb_id", "event_timestamp",
                    "statement_id", "duration_iso")


def session_state(parts: DataFrame) -> DataFrame:
    """Mergeable per-session state: earliest start, latest end (with its
    duration) and latest heartbeat. Two states of one session combine with
    min / max / max_by, so the same function serves batch and stream."""
    started = F.col("verb_id") == C.SESSION_STARTED
    ended = F.col("verb_id") == C.SESSION_ENDED
    end_key = F.when(ended, F.struct(F.col("event_timestamp").isNotNull(), "event_timestamp", "statement_id"))
    return parts.groupBy("school_id", "student_id", "session_activity_id").agg(
        F.min(F.when(started, F.col("event_timestamp"))).alias("started_at"),
        F.max(end_key).alias("end_key"),
        F.max_by(C.iso_duration_seconds("duration_iso"), end_key).alias("end_secs"),
        F.max(F.when(F.col("verb_id") == C.SESSION_HEARTBEAT, F.col("event_timestamp"))).alias("last_heartbeat_at"))


def merge_session_state(a: DataFrame, b: DataFrame) -> DataFrame:
    u = a.unionByName(b)
    return u.groupBy("school_id", "student_id", "session_activity_id").agg(
        F.min("started_at").alias("started_at"), F.max("end_key").alias("end_key"),
        F.max_by("end_secs", "end_key").alias("end_secs"),
        F.max("last_heartbeat_at").alias("last_heartbeat_at"))


def session_durations(state: DataFrame) -> DataFrame:
    """Session durations: the latest end statement's duration, else start to
    last heartbeat."""
    end_minutes = F.col("end_secs") / 60.0
    fallback = C.minutes_between("started_at", "last_heartbeat_at")
    return state.select(
        "school_id", "student_id", "session_activity_id", "started_at",
        F.col("end_key").isNotNull().alias("ended"), end_minutes.alias("end_minutes"),
        "last_heartbeat_at", F.coalesce(end_minutes, fallback).alias("duration_minutes"))
