"""Full refresh: rebuild every staging, core and dashboard table from the raw
landing rows, dimensions and logs, in dependency order, and write them as
parquet tables under one output folder (replaced on each refresh).

The accepted log and the two most shared core tables are written first and
read back, so later models start from stored tables instead of recomputing
the ingest (this also cuts lineage)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from edupulse.operators import facts, imports, staging
from edupulse.operators.ingest import INTERNAL_COLUMNS
from edupulse.plans.models import Models
from edupulse.sources.tables import load_tables

STAGING = ["session_events", "teacher_session_events", "content_usage_events",
           "assessment_events", "ai_usage_events"]
CORE = ["student_daily_engagement", "school_daily_summary", "content_performance",
        "learning_consistency", "first_week_activation", "equity_participation",
        "teacher_daily_activity", "ai_impact_by_student", "ai_impact_by_group",
        "platform_availability"]
MARTS = ["ai_comparison", "ai_usage_by_student", "cohort_retention", "gender_parity",
         "student_engagement_summary", "content_source_risk", "executive_overview",
         "platform_analytics", "school_map", "school_performance"]


class _Stored(Models):
    """Models whose shared inputs are replaced by tables already written."""

    def __init__(self, base: Models, stored: dict[str, DataFrame]):
        super().__init__(base.tables, base.limits)
        self._stored = stored

    def __getattribute__(self, name):
        stored = object.__getattribute__(self, "__dict__").get("_stored", {})
        if name in stored:
            return stored[name]
        return object.__getattribute__(self, name)


def full_model_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all tables under `out_dir`; return (table_name, row_count)."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    m = Models(load_tables(spark, data_dir))
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
        return written[name]

    result = m.ingest
    accepted = write("raw_statements", result.accepted.drop(*INTERNAL_COLUMNS))
    write("quarantine", result.quarantine)
    write("sync_log_batches", result.counters)
    judged = facts.judge_posts(m.tables.fact_posts)
    for endpoint in facts.SPECS:
        write("fact_" + endpoint, facts.fact_rows(judged, endpoint))
    write("fact_quarantine", facts.fact_quarantine(judged))
    files = m.tables.import_files
    lines = imports.stored_lines(files, ("sessions", "assessments"))
    write("import_sessions", imports.session_csv_import(files, lines))
    write("import_assessments", imports.assessment_csv_import(files, lines))
    write("import_log", imports.import_file_counters(files, lines))

    stored: dict[str, DataFrame] = {"accepted": accepted}
    for name in STAGING:
        stored[name] = write(name, getattr(staging, name)(accepted))
    stored["heartbeats"] = staging.heartbeat_events(accepted)
    layered = _Stored(m, stored)
    for name in CORE + MARTS:
        stored[name] = write(name, getattr(layered, name))
    write("content_performance_flags", layered.content_performance_flags())
    write("device_infrastructure", layered.device_infrastructure())
    write("data_completeness", layered.data_completeness())
    write("ingest_quality_today", layered.ingest_quality_today())

    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
