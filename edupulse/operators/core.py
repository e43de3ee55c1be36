"""Core models: per-student, per-school and per-content aggregates.

Durations are aggregated in seconds and turned into minutes at the end, so a
sum does not depend on row order; every rounding is half away from zero on
the decimal value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions import columns as C


def _minutes(total_seconds):
    return total_seconds / 60.0


def student_daily_engagement(sessions: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Per student, school, platform and UTC day: distinct sessions started,
    average and total session minutes and an any-offline flag.

    A row's minutes are its own reported duration; a session-start row without
    one falls back to the time from the start to the session's last heartbeat
    (heartbeats matched on context school, actor and session id). A session
    with both ends therefore counts twice, as in the dashboards it feeds.
    """
    students = sessions.where(F.col("student_id").isNotNull()
                              & ~F.col("student_id").contains("-TCH-"))
    last_hb = (heartbeats
               .where(F.col("hb_actor").isNotNull() & ~F.col("hb_actor").contains("-TCH-"))
               .groupBy("hb_school_id", "hb_actor", "hb_session_id")
               .agg(F.max("event_timestamp").alias("last_heartbeat")))
    is_start = F.col("verb_id") == C.SESSION_STARTED
    joined = students.join(
        last_hb,
        (F.col("school_id") == F.col("hb_school_id"))
        & (F.col("student_id") == F.col("hb_actor"))
        & (F.col("session_activity_id") == F.col("hb_session_id"))
        & is_start,
        "left",
    )
    own = C.iso_duration_seconds("duration_iso")
    fallback = F.when(is_start & F.col("last_heartbeat").isNotNull(),
                      (F.unix_micros("last_heartbeat") - F.unix_micros("event_timestamp")) / 1e6)
    rows = joined.select(
        "student_id", "school_id", "platform_id",
        F.to_date("event_timestamp").alias("session_date"),
        F.when(is_start, F.col("statement_id")).alias("start_id"),
        F.coalesce(own, fallback).alias("secs"),
        C.text_bool("is_offline_str").alias("offline"),
    )
    agg = rows.groupBy("student_id", "school_id", "platform_id", "session_date").agg(
        F.count_distinct("start_id").alias("session_count"),
        F.avg("secs").alias("avg_secs"),
        F.sum("secs").alias("sum_secs"),
        F.bool_or("offline").alias("is_offline"),
    )
    return agg.select(
        "student_id", "school_id", "platform_id", "session_date", "session_count",
        C.round_half_up(_minutes(F.col("avg_secs")), 2).alias("avg_session_duration_minutes"),
        C.round_half_up(_minutes(F.col("sum_secs")), 2).alias("total_session_minutes"),
        "is_offline",
    )


def school_daily_summary(engagement: DataFrame, ai_events: DataFrame,
                         content_events: DataFrame) -> DataFrame:
    """Per school and day: active students, sessions, minutes, offline sessions,
    students using AI and students accessing content.

    Each engagement row pairs with every AI and every content statement of the
    same school, student and day (a side without a match gives one empty
    partner), and the session, minute and offline figures count the pairs.
    The pairs are never built: each side is first counted per
    (school, student, day) and the engagement row is weighted by the product
    of the counts, which gives the same figures without the fan-out.
    """
    def per_day(events: DataFrame, name: str) -> DataFrame:
        return (events.where(F.col("student_id").isNotNull() & F.col("school_id").isNotNull())
                .groupBy("school_id", "student_id", F.to_date("event_timestamp").alias("session_date"))
                .agg(F.count(F.lit(1)).alias(name)))

    e = (engagement
         .join(per_day(ai_events, "ai_n"), ["school_id", "student_id", "session_date"], "left")
         .join(per_day(content_events, "content_n"), ["school_id", "student_id", "session_date"], "left"))
    weight = F.coalesce(F.col("ai_n"), F.lit(1)) * F.coalesce(F.col("content_n"), F.lit(1))
    per_student = e.groupBy("school_id", "session_date", "student_id").agg(
        F.sum(weight).alias("pairs"),
        F.sum(F.col("total_session_minutes").cast("decimal(20,2)") * weight).alias("minutes"),
        F.sum(F.when(F.col("is_offline"), weight).otherwise(0)).alias("offline_pairs"),
        F.max(F.col("ai_n").isNotNull()).alias("used_ai"),
        F.max(F.col("content_n").isNotNull()).alias("used_content"),
    )
    out = per_student.groupBy("school_id", "session_date").agg(
        F.count(F.lit(1)).alias("active_students"),
        F.sum("pairs").alias("total_sessions"),
        F.sum("minutes").alias("minutes"),
        F.sum("offline_pairs").alias("offline_sessions"),
        F.count_if("used_ai").alias("students_used_ai"),
        F.count_if("used_content").alias("students_accessed_content"),
    )
    return out.select(
        "school_id", F.col("session_date").alias("summary_date"),
        F.col("active_students").cast("bigint"), F.col("total_sessions").cast("bigint"),
        F.round("minutes", 2).cast("double").alias("total_learning_minutes"),
        F.col("offline_sessions").cast("bigint"),
        F.col("students_used_ai").cast("bigint"),
        F.col("students_accessed_content").cast("bigint"),
    )


def content_performance(content_events: DataFrame) -> DataFrame:
    """Per content item, name, school and platform: accesses, students,
    completions, completion rate, time spent and first/last access."""
    secs = C.iso_duration_seconds("duration_iso")
    agg = content_events.groupBy("content_id", "content_name", "school_id", "platform_id").agg(
        F.count(F.lit(1)).alias("total_accesses"),
        F.count_distinct("student_id").alias("unique_students"),
        F.count_if(F.col("completion_status") == "Completed").alias("completed_count"),
        F.avg(secs).alias("avg_secs"),
        F.sum(secs).alias("sum_secs"),
        F.min("event_timestamp").alias("first_accessed_at"),
        F.max("event_timestamp").alias("last_accessed_at"),
    )
    return agg.select(
        "content_id", "content_name", "school_id", "platform_id", "total_accesses",
        "unique_students", "completed_count",
        C.pct("completed_count", "total_accesses").alias("completion_rate_pct"),
        C.round_half_up(_minutes(F.col("avg_secs")), 2).alias("avg_time_spent_minutes"),
        C.round_half_up(_minutes(F.col("sum_secs")), 2).alias("total_time_spent_minutes"),
        "first_accessed_at", "last_accessed_at",
    )


def active_days(engagement: DataFrame) -> DataFrame:
    """Distinct (student_id, school_id, session_date) with a known date."""
    return (engagement.where(F.col("session_date").isNotNull())
            .select("student_id", "school_id", "session_date").distinct())


def learning_consistency(engagement: DataFrame, long_days: int = 14, medium_days: int = 7,
                         short_days: int = 3) -> DataFrame:
    """Per student and school: first/last active day, active days, span,
    consistency score, longest run of consecutive active days and its tier.

    Runs are found with the gaps-and-islands rule: within a student, date minus
    its rank is constant along a run of consecutive dates."""
    days = active_days(engagement)
    w = Window.partitionBy("student_id", "school_id").orderBy("session_date")
    islands = days.withColumn("island", F.date_sub("session_date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("student_id", "school_id", "island").agg(
        F.count(F.lit(1)).alias("run"), F.min("session_date").alias("d0"),
        F.max("session_date").alias("d1"))
    per = runs.groupBy("student_id", "school_id").agg(
        F.min("d0").alias("first_active_date"), F.max("d1").alias("last_active_date"),
        F.sum("run").alias("active_days"), F.max("run").alias("longest_streak_days"))
    span = F.datediff("last_active_date", "first_active_date") + 1
    streak = F.col("longest_streak_days")
    tier = (F.when(streak >= long_days, F.lit("long")).when(streak >= medium_days, F.lit("medium"))
            .when(streak >= short_days, F.lit("short")).otherwise(F.lit("none")))
    return per.select(
        "student_id", "school_id", "first_active_date", "last_active_date",
        F.col("active_days").cast("bigint"), span.cast("int").alias("total_days_span"),
        F.round(F.col("active_days").cast("decimal(20,0)") / span.cast("decimal(20,0)"), 4)
        .cast("double").alias("consistency_score"),
        F.col("longest_streak_days").cast("bigint"), tier.alias("streak_tier"),
    )


def first_week_activation(students: DataFrame, engagement: DataFrame,
                          first_week_days: int = 7) -> DataFrame:
    """Per active student with a registration date: first session date, days
    from registration and whether it fell within the first week (earlier
    sessions count as activated)."""
    reg = students.where(F.col("is_active") & F.col("registration_date").isNotNull()).select(
        "student_id", "school_id", "registration_date")
    first = engagement.groupBy("student_id", "school_id").agg(
        F.min("session_date").alias("first_session_date"))
    j = reg.join(first, ["student_id", "school_id"], "left")
    days = F.datediff("first_session_date", "registration_date")
    return j.select(
        "student_id", "school_id", "registration_date", "first_session_date",
        F.coalesce(days <= first_week_days, F.lit(False)).alias("activated_in_first_week"),
        days.cast("int").alias("days_to_first_session"),
    )


def participating(engagement: DataFrame) -> DataFrame:
    return (engagement.select("student_id", "school_id").distinct()
            .withColumn("participating", F.lit(True)))


def equity_participation(students: DataFrame, engagement: DataFrame) -> DataFrame:
    """Participation of active students by school, gender and special needs,
    groups as stored (no case folding or trimming)."""
    st = students.where(F.col("is_active")).select(
        "student_id", "school_id", "gender", "has_special_needs", "special_need_type")
    j = st.join(participating(engagement), ["student_id", "school_id"], "left")
    agg = j.groupBy("school_id", "gender", "has_special_needs", "special_need_type").agg(
        F.count(F.lit(1)).alias("total_students"),
        F.count_if(F.col("participating")).alias("active_students"))
    return agg.select(
        "school_id", "gender", "has_special_needs", "special_need_type", "total_students",
        "active_students", C.pct("active_students", "total_students").alias("participation_rate_pct"))


def teacher_daily_activity(teacher_events: DataFrame) -> DataFrame:
    """Per teacher, school and day: statements, distinct platforms and
    devices, average and total session minutes."""
    secs = C.iso_duration_seconds("duration_iso")
    agg = teacher_events.groupBy(
        "teacher_id", "school_id", F.to_date("event_timestamp").alias("session_date")).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.count_distinct("platform_id").alias("platforms_used"),
        F.count_distinct("device_id").alias("devices_used"),
        F.avg(secs).alias("avg_secs"), F.sum(secs).alias("sum_secs"))
    return agg.select(
        "teacher_id", "school_id", "session_date", "session_count", "platforms_used", "devices_used",
        C.round_half_up(_minutes(F.col("avg_secs")), 2).alias("avg_session_minutes"),
        C.round_half_up(_minutes(F.col("sum_secs")), 2).alias("total_session_minutes"),
    )


def ai_users(ai_events: DataFrame) -> DataFrame:
    return (ai_events.select("student_id", "school_id").distinct()
            .withColumn("used_ai", F.lit(True)))


def scored_attempts(assessments: DataFrame) -> DataFrame:
    """Assessment statements with a raw score and a positive maximum, with the
    score as a percentage (2 decimals) and the attempt number as an integer."""
    pct = F.round(F.col("score_raw") / F.col("score_max") * 100, 2).cast("double")
    return assessments.where(F.col("score_raw").isNotNull() & (F.col("score_max") > 0)).select(
        "statement_id", "student_id", "school_id", "subject_id", "event_timestamp",
        pct.alias("score_pct"), C.whole_number("attempt_number_str").alias("attempt_number"))


def ai_impact_by_student(assessments: DataFrame, ai_events: DataFrame) -> DataFrame:
    """Per student, school, subject and AI-use flag: average, first and last
    score percentage, improvement and attempts. First and last follow
    (attempt number, time, statement id) with nulls last; they are computed
    with min_by/max_by so the work is partially aggregated before the shuffle."""
    att = scored_attempts(assessments).join(ai_users(ai_events), ["student_id", "school_id"], "left")
    key = F.struct(
        F.col("attempt_number").isNull(), F.col("attempt_number"),
        F.col("event_timestamp").isNull(), F.col("event_timestamp"),
        F.col("statement_id").isNull(), F.col("statement_id"))
    agg = att.groupBy("student_id", "school_id", "subject_id",
                      F.coalesce("used_ai", F.lit(False)).alias("used_ai")).agg(
        F.avg("score_pct").alias("avg_score_pct"),
        F.min_by("score_pct", key).alias("first_score_pct"),
        F.max_by("score_pct", key).alias("last_score_pct"),
        F.count(F.lit(1)).alias("attempt_count"))
    return agg.select(
        "student_id", "school_id", "subject_id", "used_ai", "avg_score_pct", "first_score_pct",
        "last_score_pct",
        (F.col("last_score_pct").cast("decimal(20,2)") - F.col("first_score_pct").cast("decimal(20,2)"))
        .cast("double").alias("score_improvement_pct"),
        "attempt_count")


def ai_impact_by_group(by_student: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Per school, subject and AI-use group: students, attempts, averaged
    scores and whether the group is large enough to compare."""
    agg = by_student.groupBy("school_id", "subject_id", "used_ai").agg(
        F.count_distinct("student_id").alias("student_count"),
        F.sum("attempt_count").alias("total_attempts"),
        F.avg("avg_score_pct").alias("a"), F.avg("score_improvement_pct").alias("i"),
        F.avg("first_score_pct").alias("f"), F.avg("last_score_pct").alias("l"))
    return agg.select(
        "school_id", "subject_id", "used_ai", "student_count",
        F.col("total_attempts").cast("bigint"),
        C.round_half_up("a", 2).alias("avg_score_pct"),
        C.round_half_up("i", 2).alias("avg_score_improvement_pct"),
        C.round_half_up("f", 2).alias("avg_first_score_pct"),
        C.round_half_up("l", 2).alias("avg_last_score_pct"),
        (F.col("student_count") >= min_group_size).alias("is_valid_comparison"))


def platform_availability(sync_log: DataFrame, target_pct: float = 95.0) -> DataFrame:
    """Per school and UTC day of the sync log: syncs, successful syncs (status
    exactly 'ok'), health percentage and status against the target."""
    agg = sync_log.groupBy("school_id", F.to_date("synced_at").alias("sync_date")).agg(
        F.count(F.lit(1)).alias("total_syncs"),
        F.count_if(F.col("status") == "ok").alias("successful_syncs"))
    exact = F.col("successful_syncs") * 100.0 / F.col("total_syncs")
    return agg.select(
        "school_id", "sync_date", "total_syncs", "successful_syncs",
        C.pct("successful_syncs", "total_syncs").alias("sync_health_pct"),
        F.when(exact >= target_pct, F.lit("ok")).otherwise(F.lit("below_target")).alias("sync_status"))


# Reference SQL (DuckDB, tables as views) stating the sync-health rollup.
PLATFORM_AVAILABILITY_SQL = """
SELECT school_id,
       CAST(synced_at AT TIME ZONE 'UTC' AS DATE) AS sync_date,
       COUNT(*) AS total_syncs,
       COUNT(*) FILTER (WHERE status = 'ok') AS successful_syncs,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE status = 'ok') AS DECIMAL(38,10)) * 100 / COUNT(*), 2) AS DOUBLE)
           AS sync_health_pct,
       CASE WHEN COUNT(*) FILTER (WHERE status = 'ok') * 100.0 / COUNT(*) >= 95 THEN 'ok'
            ELSE 'below_target' END AS sync_status
FROM sync_log
GROUP BY 1, 2
"""
