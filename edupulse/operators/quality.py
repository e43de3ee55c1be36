"""Data tests. Each returns the violating rows (empty means pass) or a PASS /
FAIL report. They run as ordinary distributed aggregations and anti joins."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Completion statuses and AI query types accepted on statements.
COMPLETION_STATUSES = ("Completed", "Incomplete", "Passed", "Failed", "Unknown")
QUERY_TYPES = ("Clarification", "Problem-solving", "Guidance", "Translation", "Practice")
# Accepted sync-log statuses.
SYNC_STATUSES = ("ok", "failed", "partial")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(models: dict[str, DataFrame], checks: list[tuple[str, str]]) -> DataFrame:
    """Null count per declared (model, column), with PASS/FAIL. All checks of
    one model are counted in a single aggregation."""
    frames = []
    by_model: dict[str, list[str]] = {}
    for model, column in checks:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        agg = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns
        ])).alias("r")).select(F.lit(model).alias("model"), "r.column_name", "r.violations")
        frames.append(stacked)
    out = _union(frames)
    return out.withColumn("status", F.when(F.col("violations") == 0, F.lit("PASS"))
                          .otherwise(F.lit("FAIL")))


def unique_violations(models: dict[str, DataFrame], checks: list[tuple[str, str]]) -> DataFrame:
    """Non-null values of declared unique columns held by more than one row."""
    frames = []
    for model, column in checks:
        dup = (models[model].where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
        frames.append(dup.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                 F.col(column).cast("string").alias("value"), "occurrences"))
    return _union(frames)


def fingerprint_duplicates(accepted: DataFrame) -> DataFrame:
    """Fingerprints held by more than one accepted statement."""
    return (accepted.where(F.col("event_fingerprint").isNotNull()).groupBy("event_fingerprint")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def future_events(accepted: DataFrame, as_of: dt.datetime | str = "2025-07-01 00:00:00") -> DataFrame:
    """Accepted statements whose event time lies after `as_of`."""
    return accepted.where(F.col("event_timestamp") > F.lit(str(as_of)).cast("timestamp")).select(
        "statement_id", "school_id", "event_timestamp", "received_at")


def negative_scores(assessments: DataFrame) -> DataFrame:
    """Assessment statements with a negative raw score."""
    return assessments.where(F.col("score_raw") < 0).select(
        "statement_id", "student_id", "assessment_id", "score_raw")


def invalid_sync_status(sync_log: DataFrame) -> DataFrame:
    """Sync-log rows whose status is set but not an accepted value."""
    return sync_log.where(F.col("status").isNotNull() & ~F.col("status").isin(*SYNC_STATUSES)).select(
        "sync_id", "school_id", "status", "synced_at")


def table_row_count_checks(frames: dict[str, DataFrame], minimums: dict[str, int]) -> DataFrame:
    """Row count of each table against its minimum, as PASS/FAIL."""
    rows = _union([
        frames[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("check_name"), "row_count", F.lit(minimum).cast("bigint").alias("min_rows"))
        for name, minimum in minimums.items()
    ])
    return rows.withColumn("status", F.when(F.col("row_count") >= F.col("min_rows"), F.lit("PASS"))
                           .otherwise(F.lit("FAIL")))


def referential_orphans(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child values without a parent row. checks: (name, child, child_column,
    parent, parent_column). Null child values pass."""
    frames = []
    for name, child, ccol, parent, pcol in checks:
        parents = parent.select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull()).distinct()
        orphans = (child.where(F.col(ccol).isNotNull()).join(parents, ccol, "left_anti")
                   .groupBy(ccol).agg(F.count(F.lit(1)).alias("rows")))
        frames.append(orphans.select(F.lit(name).alias("check_name"),
                                     F.col(ccol).cast("string").alias("orphan_value"), "rows"))
    return _union(frames)


def statement_domain_checks(content: DataFrame, assessments: DataFrame, ai: DataFrame) -> DataFrame:
    """Completion status and AI query type checked against the approved values."""
    def check(df: DataFrame, field: str, allowed: tuple[str, ...]) -> DataFrame:
        return df.where(F.col(field).isNotNull()).select(
            "statement_id", F.lit(field).alias("field"), F.col(field).alias("value"),
            F.col(field).isin(*allowed).alias("ok"))
    return _union([check(content, "completion_status", COMPLETION_STATUSES),
                   check(assessments, "completion_status", COMPLETION_STATUSES),
                   check(ai, "query_type", QUERY_TYPES)])


# Reference SQL (DuckDB) of the sync-status data test.
INVALID_SYNC_STATUS_SQL = """
SELECT sync_id, school_id, status, synced_at
FROM sync_log
WHERE status IS NOT NULL AND status NOT IN ('ok', 'failed', 'partial')
"""
