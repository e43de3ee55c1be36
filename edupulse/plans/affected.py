"""Refresh of only those stored tables that depend on changed inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.plans.dimension_store import Snapshots
from edupulse.plans.models import Models
from edupulse.plans.refresh import _Stored
from edupulse.sources.tables import Tables

# What each stored table is made from: inputs and tables further up. The accepted log is stored too.
MADE_FROM = {
    "accepted": ("statement_landing",),
    "student_daily_engagement": ("accepted",),
    "school_daily_summary": ("student_daily_engagement", "accepted"),
    "content_performance": ("accepted",),
    "learning_consistency": ("student_daily_engagement", "settings"),
    "first_week_activation": ("student_daily_engagement", "students"),
    "equity_participation": ("student_daily_engagement", "students"),
    "teacher_daily_activity": ("accepted",),
    "ai_impact_by_group": ("accepted", "settings"),
    "platform_availability": ("sync_log",),
    "ai_comparison": ("ai_impact_by_group",),
    "ai_usage_by_student": ("accepted",),
    "cohort_retention": ("student_daily_engagement",),
    "data_completeness": ("school_daily_summary", "schools", "sync_log"),
    "ingest_quality_today": ("accepted", "sync_log", "import_log"),
    "content_performance_flags": ("content_performance",),
    "content_source_risk": ("content_performance", "contents", "providers", "settings"),
    "device_infrastructure": ("platform_availability",),
    "gender_parity": ("equity_participation",),
    "executive_overview": ("school_daily_summary", "schools", "regions", "students"),
    "platform_analytics": ("student_daily_engagement", "content_performance", "accepted", "platforms", "settings"),
    "school_map": ("school_daily_summary", "schools", "regions"),
    "school_performance": ("school_daily_summary", "schools"),
    "student_engagement_summary": ("student_daily_engagement", "learning_consistency", "first_week_activation"),
}


def affected(changed: set[str]) -> list[str]:
    """Tables that depend on the changed inputs, in the order in which they must be rebuilt."""
    found = []
    for name, parents in MADE_FROM.items():
        if changed.intersection(parents) or set(found).intersection(parents):
            found.append(name)
    return found


def refresh(tables: Tables, out_dir: str, changed: set[str]) -> list[str]:
    """Rebuild what depends on the changed inputs; other tables are read as they are. Returns the rebuilt ones."""
    names, stored = affected(changed), {}
    models = _Stored(Models(tables), stored)
    for name in MADE_FROM:
        state = Snapshots(tables.spark, os.path.join(out_dir, name))
        if name in names:
            made = getattr(models, "accepted_log" if name == "accepted" else name)
            state.write(made() if callable(made) else made)
        stored[name] = state.read()
    return names


def refresh_after_syncs(tables: Tables, out_dir: str, cut: str) -> DataFrame:
    """Refresh with the sync-log rows before `cut`, then once more when the others have arrived.

    Returns (table_name, rebuilt, rows_before, rows_after); rebuilt tells whether the second refresh wrote the table.
    """
    spark, late = tables.spark, F.col("synced_at") >= F.lit(cut).cast("timestamp")
    before = Tables(spark, tables.root, {"sync_log": tables.sync_log.where(~late)})

    def sizes() -> dict[str, int]:
        return {name: Snapshots(spark, os.path.join(out_dir, name)).read().count() for name in MADE_FROM if name != "accepted"}

    refresh(before, out_dir, {parent for parents in MADE_FROM.values() for parent in parents} - set(MADE_FROM))
    first = sizes()
    rebuilt = refresh(tables, out_dir, set() if tables.sync_log.where(late).isEmpty() else {"sync_log"})
    return spark.createDataFrame([(name, name in rebuilt, first[name], n) for name, n in sizes().items()],
                                 "table_name string, rebuilt boolean, rows_before bigint, rows_after bigint")
