"""Runnable jobs: one function per published query, each taking
(spark, data_dir) and returning a DataFrame over the tables of that folder.

Parameters with a reporting day take the documented default; the underlying
operators accept any value.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.operators import (
    access, analytics, dimensions, facts, games, imports, ops, programme, quality, reports, reprocessing,
    validation,
)
from edupulse.operators import settings as settings_ops
from edupulse.operators.ingest import ACCEPTED_COLUMNS
from edupulse.plans import delivery
from edupulse.plans.affected import refresh_after_syncs
from edupulse.plans.demo import publish
from edupulse.plans.dimension_store import apply_requests, load_seeds
from edupulse.plans.game_upload import upload_games
from edupulse.plans.models import Models
from edupulse.session import checkpoint_dir
from edupulse.sources.tables import load_tables


def models(spark: SparkSession, data_dir: str) -> Models:
    return Models(load_tables(spark, data_dir))


# --- ingest and validation -----------------------------------------------------

def statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted statements of the central batch ingest."""
    return models(spark, data_dir).accepted.select(*ACCEPTED_COLUMNS)


def statement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected statement items with their reason."""
    return models(spark, data_dir).ingest.quarantine


def batch_sync_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload batch counters of the central ingest."""
    return models(spark, data_dir).ingest.counters


def statement_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.statement_strict_validation(load_tables(spark, data_dir).statement_landing)


def receiver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.receiver_validation(load_tables(spark, data_dir).statement_landing)


def event_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.event_fingerprints(load_tables(spark, data_dir).statement_landing)


def fact_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_record_ingest(load_tables(spark, data_dir).fact_posts)


def session_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.session_csv_import(load_tables(spark, data_dir).import_files).select(
        "file_id", "line_number", "outcome", "student_id", "school_id", "platform_id", "is_offline")


def assessment_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.assessment_csv_import(load_tables(spark, data_dir).import_files).select(
        "file_id", "line_number", "outcome", "student_id", "content_id", "score", "attempt_number")


def import_file_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.import_file_counters(load_tables(spark, data_dir).import_files)


# --- staging ---------------------------------------------------------------------

def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).session_events


def teacher_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).teacher_session_events


def content_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).content_usage_events


def assessment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).assessment_events


def ai_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).ai_usage_events


def statement_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    from edupulse.operators.staging import statement_durations as durations
    return durations(models(spark, data_dir).accepted)


# --- core ------------------------------------------------------------------------

def student_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).student_daily_engagement


def school_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).school_daily_summary


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).content_performance


def learning_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).learning_consistency


def first_week_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).first_week_activation


def equity_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).equity_participation


def teacher_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).teacher_daily_activity


def ai_impact_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).ai_impact_by_student


def ai_impact_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).ai_impact_by_group


def platform_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).platform_availability


# --- dashboards ----------------------------------------------------------------

def ai_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).ai_comparison


def ai_usage_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).ai_usage_by_student


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).cohort_retention


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).data_completeness("2025-06-20")


def ingest_quality_today(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).ingest_quality_today("2025-03-17")


def gender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).gender_parity


def student_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).student_engagement_summary


def content_performance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).content_performance_flags("2025-06-30")


def content_source_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).content_source_risk


def device_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).device_infrastructure()


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).executive_overview


def platform_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).platform_analytics


def school_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).school_map


def school_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).school_performance


# --- settings and operations -----------------------------------------------------

def settings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings_ops.settings_current(load_tables(spark, data_dir).settings)


def setting_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings_ops.setting_lookup(load_tables(spark, data_dir).settings)


def stale_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stale_schools(load_tables(spark, data_dir).schools, "2025-06-30", 3)


def _sync_target(settings_df: DataFrame) -> float:
    return settings_ops.thresholds(settings_df).sync_health_target


def low_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.low_sync_health(t.sync_log, _sync_target(t.settings), "2025-06-30 00:00:00")


def recent_import_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recent_import_failures(load_tables(spark, data_dir).import_log, "2025-03-18 00:00:00")


def notification_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    as_of = "2025-06-30 00:00:00"
    return ops.notification_feed(
        ops.stale_schools(t.schools, as_of[:10], 3),
        ops.low_sync_health(t.sync_log, _sync_target(t.settings), as_of),
        ops.recent_import_failures(t.import_log, as_of))


def latest_sync_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.latest_sync_per_school(t.schools, t.sync_log)


def sync_backlog_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.sync_backlog_tier(t.schools, t.sync_log, "2025-06-30 00:00:00")


def school_last_sync_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.school_last_sync_update(t.schools, t.sync_log).select(
        "school_id", "last_sync_date", "changed", "updated_at")


def device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_registry(models(spark, data_dir).accepted).drop("first_key")


def row_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return ops.row_scope(m.school_daily_summary, m.tables.schools, "regional_manager", "RG03", None)


def active_dimension_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.active_dimension_listing(t.regions, t.providers, t.schools)


# --- data tests ------------------------------------------------------------------

NOT_NULL_CHECKS = [
    ("session_events", "statement_id"), ("session_events", "student_id"),
    ("session_events", "school_id"), ("assessment_events", "statement_id"),
    ("assessment_events", "score_raw"), ("student_daily_engagement", "student_id"),
    ("student_daily_engagement", "school_id"), ("student_daily_engagement", "session_date"),
    ("school_performance", "school_id"), ("school_performance", "performance_index"),
    ("executive_overview", "school_id"), ("executive_overview", "summary_date"),
]
UNIQUE_CHECKS = [("session_events", "statement_id"), ("assessment_events", "statement_id"),
                 ("school_performance", "school_id")]
ROW_MINIMUMS = {"regions": 14, "platforms": 12, "settings": 10, "providers": 1, "schools": 1,
                "students": 1, "contents": 1, "sync_log": 0, "import_log": 0, "fact_posts": 0,
                "import_files": 0, "statement_landing": 0, "accepted_statements": 0}


def _model_frames(m: Models, names) -> dict[str, DataFrame]:
    return {n: getattr(m, n) for n in {name for name, _ in names}}


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return quality.not_null_violations(_model_frames(m, NOT_NULL_CHECKS), NOT_NULL_CHECKS)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return quality.unique_violations(_model_frames(m, UNIQUE_CHECKS), UNIQUE_CHECKS)


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fingerprint_duplicates(models(spark, data_dir).accepted)


def future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.future_events(models(spark, data_dir).accepted, "2025-07-01 00:00:00")


def negative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_scores(models(spark, data_dir).assessment_events)


def invalid_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_sync_status(load_tables(spark, data_dir).sync_log)


def table_row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    frames = {name: m.tables.table(name) for name in ROW_MINIMUMS if name != "accepted_statements"}
    frames["accepted_statements"] = m.accepted
    return quality.table_row_count_checks(frames, ROW_MINIMUMS)


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    t = m.tables
    return quality.referential_orphans([
        ("students.school_id", t.students, "school_id", t.schools, "school_id"),
        ("schools.region_id", t.schools, "region_id", t.regions, "region_id"),
        ("contents.provider_id", t.contents, "provider_id", t.providers, "provider_id"),
        ("student_daily_engagement.student_id", m.student_daily_engagement, "student_id",
         t.students, "student_id"),
        ("student_daily_engagement.platform_id", m.student_daily_engagement, "platform_id",
         t.platforms, "platform_id"),
        ("content_usage_events.content_id", m.content_usage_events, "content_id",
         t.contents, "content_id"),
    ])


def statement_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return quality.statement_domain_checks(m.content_usage_events, m.assessment_events,
                                           m.ai_usage_events)


# --- further analytics -----------------------------------------------------------

def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.date_dimension(models(spark, data_dir).accepted)


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return analytics.daily_gap_fill(analytics.event_date_span(m.accepted), m.tables.schools,
                                    m.school_daily_summary)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrival_profile(models(spark, data_dir).accepted)


def approx_daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_active_students(models(spark, data_dir).student_daily_engagement)


def pass_mastery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pass_mastery_rates(models(spark, data_dir).assessment_events, 50.0, 80.0)


def lapsed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lapsed_students(models(spark, data_dir).student_daily_engagement, "2025-06-30", 14)


def device_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.device_daily_usage(models(spark, data_dir).session_events)


def quarantine_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    posts = facts.judge_posts(m.tables.fact_posts).select("outcome", "reason", "received_at")
    return analytics.quarantine_daily_summary(m.ingest.quarantine, posts)


def normalised_assessment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.normalised_assessment_scores(models(spark, data_dir).assessment_events)


def activity_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.activity_session_windows(models(spark, data_dir).accepted)


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = analytics.session_parts(models(spark, data_dir).accepted)
    return analytics.session_durations(analytics.session_state(parts))


def fact_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Accepted typed fact records per endpoint."""
    judged = facts.judge_posts(load_tables(spark, data_dir).fact_posts)
    return {e: facts.fact_rows(judged, e) for e in facts.SPECS}


def combined_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted fact records with typed values and defaults."""
    return facts.combined_fact_table(facts.judge_posts(load_tables(spark, data_dir).fact_posts))


def fact_quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    tables = {name: t.table(name) for name in reprocessing.DIMENSIONS.values()}
    return reprocessing.fact_quarantine_reprocess(facts.judge_posts(t.fact_posts), tables)


# --- imports, games, dimensions and programme views --------------------------------

def usage_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.usage_csv_import(load_tables(spark, data_dir).usage_files).select(
        "file_id", "line_number", "outcome", "student_id", "item_id", "time_spent_minutes")


def import_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.import_error_report(load_tables(spark, data_dir).import_files)


def game_statement_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game record as a statement, with its place in the upload queue."""
    return games.game_statement_queue(load_tables(spark, data_dir).game_records).select(
        "record_id", "outcome", "verb_id", "object_id", "fingerprint", "statement")


def game_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """All waiting game events, uploaded in ordered batches, and what the central ingest made of them."""
    m = models(spark, data_dir)
    return upload_games(m.tables, m.accepted, output_folder(spark, "edupulse-games"))


def server_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return games.server_status_summary(t.sync_log, t.game_records)


def dimension_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dimension rows after the requests; snapshots, outcomes and the audit log are stored on the way."""
    t = load_tables(spark, data_dir)
    apply_requests(t, output_folder(spark, "edupulse-dimensions"))
    return dimensions.dimension_maintenance(t.dimension_requests, t.schools, t.regions, t.providers)


def kpi_sheet(spark: SparkSession, data_dir: str, language: str = "am") -> DataFrame:
    m = models(spark, data_dir)
    return programme.kpi_sheet(
        m.tables.translations, m.tables.students, m.tables.sync_log, m.student_daily_engagement,
        ops.device_registry(m.accepted), analytics.pass_mastery_rates(m.assessment_events, 50.0, 80.0),
        m.first_week_activation, language)


def reported_activity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = combined_fact_table(spark, data_dir).where("endpoint = 'school_daily_summary'")
    return programme.reported_activity_check(summaries, models(spark, data_dir).student_daily_engagement)


def demo_dashboards(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Student engagement under pseudonyms, written with all other dashboards. Without a secret, each run has keys of its own."""
    secret = secret or spark.conf.get("edupulse.pseudonym.secret", None) or secrets.token_hex(32)
    return publish(models(spark, data_dir), secret, output_folder(spark, "edupulse-demo"))["student_engagement_summary"]


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each dimension request, and which ones left an audit row."""
    found = apply_requests(load_tables(spark, data_dir), output_folder(spark, "edupulse-dimensions"))
    audit = found["audit_log"].select("request_id", F.col("action").alias("audit_action"))
    return found["request_outcomes"].join(audit, "request_id", "left").select("request_id", "user_name", "outcome", "audit_action")


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of the dimension rows, as stored."""
    return apply_requests(load_tables(spark, data_dir), output_folder(spark, "edupulse-dimensions"))["dimension_history"]


def reference_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference dimensions after loading their starting rows."""
    t = load_tables(spark, data_dir)
    return load_seeds(spark, {"region": t.regions, "platform": t.platforms}, output_folder(spark, "edupulse-seeds"))


def import_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused line of all uploaded files with its errors."""
    return delivery.import_samples(load_tables(spark, data_dir), output_folder(spark, "edupulse-imports"))


def role_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each protected table every role would see."""
    t = load_tables(spark, data_dir)
    judged = facts.judge_posts(t.fact_posts)
    protected = {f"fact_{e}": facts.fact_rows(judged, e) for e in facts.SPECS} | {"dim_student": t.students, "dim_school": t.schools}
    return access.role_access(protected, t.schools, t.regions)


# --- reports ---------------------------------------------------------------------

def dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of students still learning after so many days, per school."""
    m = models(spark, data_dir)
    return reports.dropoff_curve(m.learning_consistency, analytics.lapsed_students(m.student_daily_engagement, "2025-06-30", 14))


def monthly_programme_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return reports.monthly_programme_report(m.student_daily_engagement, m.tables.schools)


def peak_parallel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_parallel_sessions(session_durations(spark, data_dir))


def activity_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the three ways of recording shows a student's activity on a day."""
    m = models(spark, data_dir)
    t = m.tables
    sessions = imports.session_csv_import(t.import_files).withColumn("activity_date", F.col("session_start"))
    attempts = imports.assessment_csv_import(t.import_files).withColumn("activity_date", F.col("attempt_date"))
    lines = [table.where("outcome = 'inserted'").select("student_id", "school_id", "activity_date")
             for table in (sessions, attempts, imports.usage_csv_import(t.usage_files))]
    return reports.activity_sources(m.student_daily_engagement, facts.fact_rows(facts.judge_posts(t.fact_posts), "session"),
                                    lines[0].union(lines[1]).union(lines[2]))


# --- streaming -------------------------------------------------------------------

def output_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder for a job's written output: under the cluster's shared
    checkpoint folder, else under the shared warehouse folder."""
    base = checkpoint_dir(spark) or os.path.join(
        spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), "edupulse-output")
    return os.path.join(base, prefix + "-" + uuid.uuid4().hex)


def _stream_run(spark: SparkSession, data_dir: str, **options):
    from edupulse.streaming.ingest import run_available

    run = output_folder(spark, "edupulse-stream")
    # the table is one file of the folder, or a folder of part files
    table = f"{data_dir.rstrip('/')}/statement_landing.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    parts = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return run_available(spark, table if parts else data_dir, os.path.join(run, "out"), os.path.join(run, "checkpoint"),
                         file_glob=None if parts else "statement_landing.parquet", **options)


def statement_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table ingested as a stream; the final accepted log."""
    job = _stream_run(spark, data_dir)
    return job.table("accepted").select(*ACCEPTED_COLUMNS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stream stores besides accepted statements: refused items and batch counters."""
    job = _stream_run(spark, data_dir)
    refused = job.table("quarantine").withColumn("record", F.lit("rejected"))
    counters = job.table("counters").withColumn("record", F.lit("batch"))
    return refused.unionByName(counters, allowMissingColumns=True).select(
        "record", "batch_id", "landing_id", "position", "reason", "payload", "server_id", "school_id",
        "statements_received", "statements_inserted", "statements_duplicate", "statements_rejected", "status",
        "received_at")


def incremental_school_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """School daily summary maintained from the statement stream."""
    job = _stream_run(spark, data_dir, maintain_summary=True)
    return job.table("school_daily_summary").select(
        "school_id", "summary_date", "active_students", "total_sessions", "total_learning_minutes",
        "offline_sessions", "students_used_ai", "students_accessed_content")


def session_durations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning-session durations maintained from the statement stream."""
    job = _stream_run(spark, data_dir, maintain_sessions=True)
    return job.table("session_durations").drop("bucket")


# --- export, assembly, indices, refresh ------------------------------------------

def raw_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows received 2025-03-01..2025-03-31 written as one CSV file
    with a header; returns the rows the file holds."""
    from edupulse.operators.export import export_landing_csv
    out = output_folder(spark, "edupulse-export")
    return export_landing_csv(load_tables(spark, data_dir).statement_landing, "2025-03-01",
                              "2025-03-31", out)


def statement_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested statements built from the accepted flat fact records and the queued game events."""
    from edupulse.operators.assembly import statement_assembly as assemble
    return assemble(fact_tables(spark, data_dir),
                    games.game_statement_queue(load_tables(spark, data_dir).game_records))


def weighted_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five composite indices per school from the settings weights."""
    from edupulse.operators import indices
    m = models(spark, data_dir)
    comps = indices.school_components(
        m.school_map, m.content_performance, m.student_daily_engagement, m.ai_impact_by_group,
        m.ai_comparison, m.learning_consistency,
        analytics.lapsed_students(m.student_daily_engagement), m.cohort_retention)
    return indices.weighted_indices(comps, indices.weights_table(m.tables.settings))


def repeated_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploads loaded into stored tables twice; the second time must add nothing."""
    return delivery.repeated_delivery(load_tables(spark, data_dir), output_folder(spark, "edupulse-delivery"))


def affected_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboards brought up to date after late sync-log rows, by rebuilding only what depends on them."""
    return refresh_after_syncs(load_tables(spark, data_dir), output_folder(spark, "edupulse-affected"), "2025-06-01 00:00:00")


def full_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write every table; returns table names with row counts."""
    from edupulse.plans.refresh import full_model_refresh as refresh
    return refresh(spark, data_dir, output_folder(spark, "edupulse-refresh"))
