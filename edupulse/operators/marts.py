"""Dashboard models built from the core tables.

Fixed dimensions (regions, platforms, providers) are broadcast explicitly;
their size is fixed by design. Joins against growing tables are left to the
planner, which with adaptive execution broadcasts a side only when its
measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.functions import columns as C

STAGED_VERBS = (C.SESSION_STARTED, C.SESSION_ENDED, C.SESSION_HEARTBEAT, C.EXPERIENCED,
                C.COMPLETED, C.ATTEMPTED, C.PASSED, C.FAILED, C.AI_QUERIED)


def _d(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp")


def _dec(c: Column | str) -> Column:
    return C.col(c).cast("decimal(20,2)")


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on `keys` where null equals null (internal self-joins of models
    whose keys group nulls together)."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def ai_comparison(by_group: DataFrame) -> DataFrame:
    """AI users versus non-users side by side per school and subject."""
    ai, no = F.col("used_ai"), ~F.col("used_ai")
    agg = by_group.groupBy("school_id", "subject_id").agg(
        F.max(F.when(ai, F.col("avg_score_pct"))).alias("ai_avg_score_pct"),
        F.max(F.when(no, F.col("avg_score_pct"))).alias("no_ai_avg_score_pct"),
        F.max(F.when(ai, F.col("avg_score_improvement_pct"))).alias("ai_score_improvement_pct"),
        F.coalesce(F.max(F.when(ai, F.col("student_count"))), F.lit(0)).alias("ai_student_count"),
        F.coalesce(F.max(F.when(no, F.col("student_count"))), F.lit(0)).alias("no_ai_student_count"),
        F.coalesce(F.max(F.when(ai, F.col("total_attempts"))), F.lit(0)).alias("ai_total_attempts"),
        F.coalesce(F.max(F.when(no, F.col("total_attempts"))), F.lit(0)).alias("no_ai_total_attempts"),
        F.bool_or("is_valid_comparison").alias("is_valid_comparison"))
    return agg.select(
        "school_id", "subject_id", "ai_avg_score_pct", "no_ai_avg_score_pct",
        (_dec("ai_avg_score_pct") - _dec("no_ai_avg_score_pct")).cast("double").alias("score_difference_pct"),
        "ai_score_improvement_pct",
        F.col("ai_student_count").cast("bigint"), F.col("no_ai_student_count").cast("bigint"),
        F.col("ai_total_attempts").cast("bigint"), F.col("no_ai_total_attempts").cast("bigint"),
        "is_valid_comparison")


def ai_usage_by_student(ai_events: DataFrame) -> DataFrame:
    """Per school and student: AI interactions, active days, minutes and hours,
    subjects and query types covered."""
    secs = F.coalesce(C.iso_duration_seconds("duration_iso"), F.lit(0.0))
    agg = ai_events.groupBy("school_id", "student_id").agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_distinct(F.to_date("event_timestamp")).alias("active_days_with_ai"),
        F.sum(secs).alias("secs"),
        F.count_distinct("subject_id").alias("subjects_covered"),
        F.count_distinct("query_type").alias("query_types_used"))
    return agg.select(
        "school_id", "student_id", "total_interactions", "active_days_with_ai",
        C.round_half_up(F.col("secs") / 60.0, 2).alias("total_ai_minutes"),
        C.round_half_up(F.col("secs") / 3600.0, 4).alias("total_ai_hours"),
        "subjects_covered", "query_types_used")


def cohort_retention(engagement: DataFrame) -> DataFrame:
    """Monthly cohorts per school (month of first session) and the share of
    each cohort active in every later month."""
    e = engagement.where(F.col("session_date").isNotNull())
    cohorts = e.groupBy("student_id", "school_id").agg(
        F.trunc(F.min("session_date"), "month").alias("cohort_month"))
    months = e.select("student_id", "school_id",
                      F.trunc("session_date", "month").alias("activity_month")).distinct()
    active = (join_keys(months, cohorts, ["student_id", "school_id"], "inner")
              .groupBy("school_id", "cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("active_students")))
    sizes = cohorts.groupBy("school_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = join_keys(active, sizes, ["school_id", "cohort_month"], "inner")
    months_since = ((F.year("activity_month") - F.year("cohort_month")) * 12
                    + F.month("activity_month") - F.month("cohort_month"))
    return out.select(
        "school_id", "cohort_month", "cohort_size", "activity_month",
        months_since.cast("int").alias("months_since_cohort_start"), "active_students",
        C.pct("active_students", "cohort_size").alias("retention_rate_pct"),
    ).orderBy(F.asc_nulls_last("school_id"), F.asc_nulls_last("cohort_month"),
              F.asc_nulls_last("activity_month"))


def data_completeness(schools: DataFrame, summary: DataFrame, sync_log: DataFrame,
                      as_of: dt.date | str = "2025-06-20") -> DataFrame:
    """One-row completeness status of a reporting day. The three inputs are
    tagged and unioned so a single global aggregation yields the row."""
    day, yesterday = _d(as_of), F.date_sub(_d(as_of), 1)
    src = F.col("src")
    u = (schools.where(F.col("is_active")).select(
            F.lit("school").alias("src"), F.col("school_id").alias("sid"),
            F.col("last_sync_date").alias("d"), F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("timestamp").alias("ts"))
         .unionByName(summary.where(F.col("summary_date") == day).select(
            F.lit("report").alias("src"), F.col("school_id").alias("sid"),
            F.lit(None).cast("date").alias("d"), F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("timestamp").alias("ts")))
         .unionByName(sync_log.where(F.col("synced_at") >= yesterday.cast("timestamp")).select(
            F.lit("sync").alias("src"), F.lit(None).cast("string").alias("sid"),
            F.lit(None).cast("date").alias("d"), "status", F.col("synced_at").alias("ts"))))
    agg = u.agg(
        F.count_if(src == "school").alias("total_active_schools"),
        F.count_if((src == "school") & (F.col("d") >= yesterday)).alias("schools_synced_recently"),
        F.count_distinct(F.when(src == "report", F.col("sid"))).alias("schools_reporting_today"),
        F.max(F.when(src == "school", F.col("d"))).alias("latest_sync_date"),
        F.count_if(src == "sync").alias("_syncs"),
        F.count_if((src == "sync") & (F.col("status") == "ok")).alias("_ok"),
        F.max("ts").alias("last_sync_received"))
    active, reporting = F.col("total_active_schools"), F.col("schools_reporting_today")
    status = (F.when(reporting == active, F.lit("Complete"))
              .when(reporting >= active * 0.8, F.lit("Mostly Complete"))
              .when(reporting > 0, F.lit("Partial")).otherwise(F.lit("No Data Today")))
    return agg.select(
        "total_active_schools", "schools_synced_recently", "schools_reporting_today",
        "latest_sync_date",
        F.when(F.col("_syncs") > 0, F.col("_ok") * 100.0 / F.col("_syncs")).otherwise(0.0)
        .alias("sync_health_pct"),
        "last_sync_received",
        C.pct("schools_reporting_today", "total_active_schools", 1).alias("reporting_coverage_pct"),
        status.alias("completeness_status"))


def ingest_quality_today(accepted: DataFrame, sync_log: DataFrame, import_log: DataFrame,
                         report_date: dt.date | str = "2025-03-17") -> DataFrame:
    """One-row ingest health of a day: statements landed, processed and
    pending, syncs, duplicates, imports and invalid import rows."""
    day = _d(report_date)
    src = F.col("src")
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    u = (accepted.where(F.to_date("received_at") == day).select(
            F.lit("stmt").alias("src"), F.col("verb_id").isin(*STAGED_VERBS).alias("processed"),
            null_s.alias("status"), null_i.alias("n"))
         .unionByName(sync_log.where(F.to_date("synced_at") == day).select(
            F.lit("sync").alias("src"), F.lit(None).cast("boolean").alias("processed"),
            "status", F.col("statements_duplicate").cast("bigint").alias("n")))
         .unionByName(import_log.where(F.to_date("imported_at") == day).select(
            F.lit("import").alias("src"), F.lit(None).cast("boolean").alias("processed"),
            null_s.alias("status"), F.col("rows_invalid").cast("bigint").alias("n"))))
    agg = u.agg(
        F.count_if(src == "stmt").alias("records_today"),
        F.count_if((src == "stmt") & F.col("processed")).alias("records_processed_today"),
        F.count_if(src == "sync").alias("syncs_today"),
        F.count_if((src == "sync") & (F.col("status") == "ok")).alias("successful_syncs_today"),
        F.sum(F.when(src == "sync", F.col("n"))).alias("duplicates_rejected_today"),
        F.count_if(src == "import").alias("imports_today"),
        F.sum(F.when(src == "import", F.col("n"))).alias("invalid_rows_today"))
    return agg.select(
        day.alias("report_date"), "records_today", "records_processed_today",
        (F.col("records_today") - F.col("records_processed_today")).alias("records_pending_today"),
        "syncs_today", "successful_syncs_today",
        F.col("duplicates_rejected_today").cast("bigint"), "imports_today",
        F.col("invalid_rows_today").cast("bigint"))


def gender_parity(equity: DataFrame, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Per school: female and male active and total counts (exact spellings
    'Female' and 'Male'), parity index and review status."""
    fem, male = F.col("gender") == "Female", F.col("gender") == "Male"
    agg = equity.groupBy("school_id").agg(
        F.sum(F.when(fem, F.col("active_students"))).alias("active_female"),
        F.sum(F.when(male, F.col("active_students"))).alias("active_male"),
        F.sum(F.when(fem, F.col("total_students"))).alias("total_female"),
        F.sum(F.when(male, F.col("total_students"))).alias("total_male"))
    gpi = F.when(F.col("active_male") > 0, F.round(
        F.col("active_female").cast("decimal(20,0)") / F.col("active_male").cast("decimal(20,0)"), 4
    ).cast("double"))
    return agg.select(
        "school_id", F.col("active_female").cast("bigint"), F.col("active_male").cast("bigint"),
        F.col("total_female").cast("bigint"), F.col("total_male").cast("bigint"),
        gpi.alias("gender_parity_index"),
    ).withColumn("gpi_status", F.when(F.col("gender_parity_index").between(low, high), F.lit("OK"))
                 .otherwise(F.lit("REVIEW")))


def student_engagement_summary(engagement: DataFrame, consistency: DataFrame,
                               activation: DataFrame) -> DataFrame:
    """Per student and school: sessions, active days, minutes, offline use,
    consistency and first-week activation."""
    agg = engagement.groupBy("student_id", "school_id").agg(
        F.sum("session_count").alias("total_sessions"),
        F.count_distinct("session_date").alias("active_days"),
        F.avg(_dec("avg_session_duration_minutes")).alias("_avg"),
        F.sum(_dec("total_session_minutes")).alias("_sum"),
        F.bool_or("is_offline").alias("any_offline"))
    base = agg.select(
        "student_id", "school_id", F.col("total_sessions").cast("bigint"), "active_days",
        F.round("_avg", 2).cast("double").alias("avg_session_duration_minutes"),
        F.round("_sum", 2).cast("double").alias("total_learning_minutes"), "any_offline")
    lc = consistency.select("student_id", "school_id", "consistency_score", "first_active_date",
                            "last_active_date")
    fw = activation.select("student_id", "school_id", "activated_in_first_week",
                           "days_to_first_session")
    return join_keys(join_keys(base, lc, ["student_id", "school_id"]), fw,
                     ["student_id", "school_id"])


def content_performance_flags(perf: DataFrame, as_of: dt.date | str = "2025-06-30",
                              flag_below_pct: float = 40.0, stale_after_days: int = 365) -> DataFrame:
    """Content performance with a low-completion flag and staleness as of a day."""
    days = F.datediff(_d(as_of), F.to_date("last_accessed_at"))
    return perf.select(
        *perf.columns,
        F.when(F.col("completion_rate_pct") < flag_below_pct, F.lit("FLAGGED"))
        .otherwise(F.lit("OK")).alias("completion_flag"),
        F.coalesce(days > stale_after_days, F.lit(False)).alias("is_stale"),
        days.cast("int").alias("days_since_last_access"))


def content_source_risk(perf: DataFrame, contents: DataFrame, providers: DataFrame,
                        risk_below_pct: float = 40.0, min_accesses: int = 100) -> DataFrame:
    """Content use per provider, school and language with a risk flag."""
    j = perf.join(contents.select("content_id", "provider_id", "language_id"), "content_id", "left")
    agg = j.groupBy("provider_id", "school_id", "language_id").agg(
        F.sum("total_accesses").alias("total_accesses"),
        F.sum("unique_students").alias("unique_students"),
        F.sum("completed_count").alias("total_completed"),
        F.avg(_dec("completion_rate_pct")).alias("_rate"),
        F.avg(_dec("avg_time_spent_minutes")).alias("_time"))
    prov = providers.select("provider_id", "provider_name", "provider_type")
    out = agg.join(prov, "provider_id", "left").select(
        "provider_id", "provider_name", "provider_type", "school_id", "language_id",
        F.col("total_accesses").cast("bigint"), F.col("unique_students").cast("bigint"),
        F.col("total_completed").cast("bigint"),
        F.round("_rate", 2).cast("double").alias("avg_completion_rate_pct"),
        F.round("_time", 2).cast("double").alias("avg_time_spent_minutes"))
    risk = F.when(F.col("total_accesses") < min_accesses, F.lit("RISK")) \
        .when(F.col("avg_completion_rate_pct") < risk_below_pct, F.lit("RISK")).otherwise(F.lit("OK"))
    return out.withColumn("risk_flag", risk)


def device_infrastructure(availability: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Dashboard copy of per school and day sync health, stamped with the refresh time."""
    stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
    return availability.withColumn("refreshed_at", stamp)


def registered_students(students: DataFrame) -> DataFrame:
    return students.where(F.col("is_active")).groupBy("school_id").agg(
        F.count(F.lit(1)).alias("total_registered_students"))


def executive_overview(summary: DataFrame, schools: DataFrame, regions: DataFrame,
                       students: DataFrame) -> DataFrame:
    """Per day and known school and region: activity, learning hours, offline
    share, AI adoption and active rate against registered students."""
    s = schools.select("school_id", "school_name", "school_type", "region_id")
    r = F.broadcast(regions.select("region_id", "region_name"))
    j = (summary.join(s, "school_id").join(r, "region_id")
         .join(registered_students(students), "school_id", "left"))
    reg = F.coalesce(F.col("total_registered_students"), F.lit(0)).cast("bigint")
    return j.select(
        "summary_date", "school_id", "school_name", "school_type", "region_id", "region_name",
        "active_students", "total_sessions",
        F.round(_dec("total_learning_minutes") / 60, 2).cast("double").alias("total_learning_hours"),
        "offline_sessions", "students_used_ai",
        C.pct("offline_sessions", "total_sessions").alias("offline_usage_pct"),
        C.pct("students_used_ai", "active_students").alias("ai_adoption_rate_pct"),
        reg.alias("total_registered_students"),
        C.pct("active_students", reg).alias("active_rate_pct"))


def platform_analytics(engagement: DataFrame, perf: DataFrame, ai_events: DataFrame,
                       platforms: DataFrame, risk_below_pct: float = 40.0) -> DataFrame:
    """Per school and known platform: students, sessions, minutes, offline
    share, content completion, AI use, availability and a risk flag. The
    three sources are aggregated separately before they are joined."""
    usage = engagement.groupBy("school_id", "platform_id").agg(
        F.count_distinct("student_id").alias("unique_students"),
        F.sum("session_count").alias("total_sessions"),
        F.avg(_dec("avg_session_duration_minutes")).alias("_avg"),
        F.sum(_dec("total_session_minutes")).alias("_sum"),
        F.count_if("is_offline").alias("offline_sessions"))
    content = perf.groupBy("school_id", "platform_id").agg(
        F.sum("completed_count").alias("_completed"), F.count(F.lit(1)).alias("_rows"))
    ai = ai_events.groupBy("school_id", "platform_id").agg(
        F.count(F.lit(1)).alias("total_ai_queries"),
        F.count_distinct("student_id").alias("students_used_ai"))
    plats = F.broadcast(platforms.select("platform_id", "platform_name", "platform_type",
                                         "tracking_depth"))
    j = usage.join(plats, "platform_id")
    j = join_keys(join_keys(j, content, ["school_id", "platform_id"]), ai, ["school_id", "platform_id"])
    total = F.col("total_sessions")
    completion = F.when(F.col("_rows") > 0, F.round(
        F.col("_completed").cast("decimal(20,0)") * 100 / F.col("_rows").cast("decimal(20,0)"), 2
    ).cast("double")).otherwise(0.0)
    out = j.select(
        "school_id", "platform_id", "platform_name", "platform_type", "tracking_depth",
        "unique_students", total.cast("bigint").alias("total_sessions"),
        F.round("_avg", 2).cast("double").alias("avg_session_minutes"),
        F.round("_sum", 2).cast("double").alias("total_minutes"),
        "offline_sessions", C.pct("offline_sessions", total).alias("offline_pct"),
        completion.alias("completion_rate_pct"),
        F.coalesce("total_ai_queries", F.lit(0)).cast("bigint").alias("total_ai_queries"),
        F.coalesce("students_used_ai", F.lit(0)).cast("bigint").alias("students_used_ai"),
        F.lit(100).alias("availability_rate_pct"))
    return out.withColumn("risk_flag", F.when(F.col("completion_rate_pct") < risk_below_pct,
                                              F.lit("RISK")).otherwise(F.lit("OK")))


def _summary_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("school_id").agg(
        F.sum("active_students").alias("A"), F.sum("total_sessions").alias("S"),
        F.sum(_dec("total_learning_minutes")).alias("M"),
        F.sum("offline_sessions").alias("O"), F.sum("students_used_ai").alias("AI"),
        F.max("summary_date").alias("last_active_date"), F.count(F.lit(1)).alias("days"))


def school_map(schools: DataFrame, regions: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per active school, with or without activity: location,
    registered totals, activity, rates, performance index and tier."""
    act = schools.where(F.col("is_active"))
    r = F.broadcast(regions.select("region_id", "region_name"))
    j = act.join(_summary_totals(summary), "school_id", "left").join(r, "region_id", "left")
    A = F.coalesce("A", F.lit(0)).cast("bigint")
    S = F.coalesce("S", F.lit(0)).cast("bigint")
    T = F.col("total_students")
    idx = F.when((T > 0) & (S > 0), F.round(
        F.lit(0.6).cast("decimal(3,2)") * A.cast("decimal(20,0)") / T.cast("decimal(20,0)")
        + F.lit(0.4).cast("decimal(3,2)") * F.least(S.cast("decimal(20,0)") / 100, F.lit(1).cast("decimal(20,0)")),
        4).cast("double")).otherwise(0.0)
    out = j.select(
        "school_id", "school_name", "school_type", "city", "zone", "region_name", "latitude",
        "longitude", T.alias("registered_students"), "total_male", "total_female", "total_sne",
        "total_teachers", "last_sync_date", "is_active", A.alias("active_students"),
        S.alias("total_sessions"),
        F.coalesce(F.round(F.col("M") / 60, 2).cast("double"), F.lit(0.0)).alias("total_learning_hours"),
        C.pct(F.coalesce("AI", F.lit(0)), A).alias("ai_adoption_rate_pct"),
        C.pct(F.coalesce("O", F.lit(0)), S).alias("offline_usage_pct"),
        C.pct(A, T).alias("active_rate_pct"),
        idx.alias("performance_index"), "last_active_date", F.col("days").alias("_days"))
    p = F.col("performance_index")
    tier = (F.when(p >= 0.7, F.lit("High")).when(p >= 0.4, F.lit("Medium"))
            .when(F.col("_days").isNotNull(), F.lit("Low")).otherwise(F.lit("No Data")))
    return out.withColumn("performance_tier", tier).drop("_days")


def school_performance(summary: DataFrame, schools: DataFrame, coverage_flag_pct: float = 50.0,
                       index_flag: float = 0.4) -> DataFrame:
    """Per school with activity: registered students, summed activity,
    learning hours, registration coverage, performance index and risk flag."""
    s = schools.select("school_id", "school_name", "region_id", "school_type", "total_students")
    j = _summary_totals(summary).join(s, "school_id")
    A, S, T = F.col("A"), F.col("S"), F.col("total_students")
    dA, dS, dT = A.cast("decimal(20,0)"), S.cast("decimal(20,0)"), T.cast("decimal(20,0)")
    coverage = F.when(T > 0, F.round(dA * 100 / dT, 2).cast("double")).otherwise(0.0)
    idx = F.when(T > 0, F.round(
        F.lit(0.6).cast("decimal(3,2)") * dA / dT
        + F.lit(0.4).cast("decimal(3,2)") * F.least(dS / F.greatest(dA, F.lit(1).cast("decimal(20,0)")) / 10,
                                                    F.lit(1).cast("decimal(20,0)")),
        4).cast("double")).otherwise(0.0)
    out = j.select(
        "school_id", "school_name", "region_id", "school_type", "total_students",
        A.cast("bigint").alias("active_students"), S.cast("bigint").alias("total_sessions"),
        F.round(F.col("M") / 60, 2).cast("double").alias("total_learning_hours"),
        coverage.alias("registration_coverage_pct"), idx.alias("performance_index"),
        "last_active_date")
    risk = F.when((F.col("registration_coverage_pct") < coverage_flag_pct)
                  | (F.col("performance_index") < index_flag), F.lit("RISK")).otherwise(F.lit("OK"))
    return out.withColumn("risk_flag", risk)
