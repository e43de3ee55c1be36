"""Operational queries: alerts, sync status, dimension maintenance, device
registry and role-based row scoping."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_ROWS_ROLES = ("programme_team", "donor")
REGION_ROLES = ("regional_manager",)
SCHOOL_ROLES = ("school_admin",)


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp")


def stale_schools(schools: DataFrame, as_of: dt.date | str = "2025-06-30", days: int = 3) -> DataFrame:
    """Active schools whose recorded last sync date is more than `days` days
    before `as_of` (schools with no recorded date are not reported)."""
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    s = schools.where(F.col("is_active") & F.col("last_sync_date").isNotNull()
                      & (F.col("last_sync_date") < cutoff))
    return s.select(
        "school_id", "school_name", "last_sync_date", F.lit("stale_school").alias("type"),
        F.lit("warning").alias("level"),
        F.concat(F.col("school_name"), F.lit(f" has not synced in over {int(days)} days")).alias("message"))


def low_sync_health(sync_log: DataFrame, target_pct: float = 95.0,
                    as_of: dt.datetime | str = "2025-06-30 00:00:00") -> DataFrame:
    """Schools whose share of 'ok' syncs over the seven days before `as_of`
    (no upper bound) is below the target."""
    recent = sync_log.where(F.col("school_id").isNotNull()
                            & (F.col("synced_at") > _ts(as_of) - F.expr("INTERVAL 7 DAYS")))
    agg = recent.groupBy("school_id").agg(
        (F.count_if(F.col("status") == "ok") * 100.0 / F.count(F.lit(1))).alias("health_pct"))
    return agg.where(F.col("health_pct") < target_pct).select(
        "school_id", "health_pct", F.lit("low_sync_health").alias("type"), F.lit("warning").alias("level"),
        F.concat(F.lit("School "), F.col("school_id"), F.lit(" sync health is below target")).alias("message"))


def recent_import_failures(import_log: DataFrame, as_of: dt.datetime | str = "2025-03-18 00:00:00",
                           top_n: int = 10) -> DataFrame:
    """The `top_n` newest imports of the 24 hours before `as_of` with invalid rows."""
    recent = import_log.where((F.col("rows_invalid") > 0)
                              & (F.col("imported_at") > _ts(as_of) - F.expr("INTERVAL 24 HOURS")))
    top = recent.orderBy(F.desc_nulls_last("imported_at"), F.desc_nulls_last("import_id")).limit(top_n)
    return top.select(
        "import_id", "school_id", "file_name", "rows_invalid", "imported_at",
        F.lit("import_failure").alias("type"), F.lit("info").alias("level"),
        F.concat(F.lit("Import "), F.coalesce("file_name", F.lit("unknown")), F.lit(" had "),
                 F.col("rows_invalid").cast("string"), F.lit(" invalid rows")).alias("message"))


def notification_feed(stale: DataFrame, low_health: DataFrame, failures: DataFrame) -> DataFrame:
    """The three alert lists as one feed of (type, level, message, school_id)."""
    cols = ["type", "level", "message", "school_id"]
    return reduce(lambda a, b: a.unionByName(b), [d.select(*cols) for d in (stale, low_health, failures)])


def latest_sync_per_school(schools: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Every school's latest sync-log row (greatest synced_at, then sync_id),
    or status 'no_sync_found'."""
    latest = sync_log.groupBy("school_id").agg(F.max_by(
        F.struct("status", "synced_at", "statements_received", "statements_inserted"),
        F.struct("synced_at", "sync_id")).alias("r"), F.count(F.lit(1)).alias("n"))
    j = schools.select("school_id").join(latest, "school_id", "left")
    return j.select(
        "school_id",
        F.when(F.col("n").isNull(), F.lit("no_sync_found")).otherwise(F.col("r.status")).alias("status"),
        F.col("r.synced_at").alias("last_synced_at"),
        F.col("r.statements_received").alias("statements_received"),
        F.col("r.statements_inserted").alias("statements_inserted"))


def last_ok_sync(sync_log: DataFrame) -> DataFrame:
    return (sync_log.where(F.col("status") == "ok").groupBy("school_id")
            .agg(F.max("synced_at").alias("last_ok_sync")))


def sync_backlog_tier(schools: DataFrame, sync_log: DataFrame,
                      as_of: dt.datetime | str = "2025-06-30 00:00:00") -> DataFrame:
    """Backlog tier per school from whole days since its last 'ok' sync."""
    j = schools.select("school_id").join(last_ok_sync(sync_log), "school_id", "left")
    days = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("last_ok_sync")) / 86_400_000_000)
    tier = (F.when(F.col("last_ok_sync").isNull(), F.lit("unknown"))
            .when(days >= 15, F.lit("high")).when(days >= 7, F.lit("medium"))
            .when(days >= 3, F.lit("low")).otherwise(F.lit("none")))
    return j.select("school_id", "last_ok_sync", days.cast("bigint").alias("days_since_sync"),
                    tier.alias("backlog_tier"))


def school_last_sync_update(schools: DataFrame, sync_log: DataFrame,
                            run_time: Column | None = None) -> DataFrame:
    """The school dimension with last_sync_date advanced to the latest 'ok'
    sync date, plus `changed`; updated_at moves to the run time for changed
    rows only. All other columns are kept."""
    run = run_time if run_time is not None else F.current_timestamp()
    ok = last_ok_sync(sync_log).select("school_id", F.to_date("last_ok_sync").alias("_ok_date"))
    j = schools.join(ok, "school_id", "left")
    merged = F.greatest(F.col("last_sync_date"), F.col("_ok_date"))
    changed = ~merged.eqNullSafe(F.col("last_sync_date"))
    out = j.withColumn("changed", changed).withColumn("last_sync_date", merged)
    out = out.withColumn("updated_at", F.when(F.col("changed"), run).otherwise(F.col("updated_at")))
    return out.drop("_ok_date")


def audit_rows(merged: DataFrame, action: str = "update_last_sync_date",
               actor: str = "sync_merge") -> DataFrame:
    """One audit-log row per changed school of `school_last_sync_update`."""
    return merged.where("changed").select(
        F.lit("schools").alias("table_name"), F.col("school_id").alias("record_id"),
        F.lit(action).alias("action"), F.lit(actor).alias("changed_by"),
        F.to_json(F.struct("last_sync_date")).alias("new_values"),
        F.col("updated_at").alias("changed_at"))


def device_registry(accepted: DataFrame) -> DataFrame:
    """First and last receipt time and statement count per device id (non-empty
    context device_id); school of the earliest-received statement."""
    d = accepted.where(F.col("ctx_device_id").isNotNull() & (F.col("ctx_device_id") != ""))
    agg = d.groupBy(F.col("ctx_device_id").alias("device_id")).agg(
        F.min_by("ctx_school_id", F.struct("received_at", "statement_id")).alias("school_id"),
        F.min("received_at").alias("first_seen_at"), F.max("received_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("statements"),
        F.min(F.struct("received_at", "statement_id")).alias("first_key"))
    return agg.select("device_id", "school_id", "first_seen_at", "last_seen_at", "statements", "first_key")


def merge_device_registry(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert a registry with a newer partial registry: first_seen_at never
    moves later, last_seen_at never earlier, counts add up."""
    u = current.unionByName(update)
    return u.groupBy("device_id").agg(
        F.min_by("school_id", "first_key").alias("school_id"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
        F.sum("statements").alias("statements"), F.min("first_key").alias("first_key"))


def row_scope(summary: DataFrame, schools: DataFrame, role: str = "regional_manager",
              region_id: str | None = "RG03", school_id: str | None = None) -> DataFrame:
    """Rows of the school daily summary visible to a role."""
    if role in ALL_ROWS_ROLES:
        return summary
    if role in REGION_ROLES and region_id is not None:
        region_schools = schools.where(F.col("region_id") == region_id).select("school_id")
        return summary.join(region_schools, "school_id", "left_semi")
    if role in SCHOOL_ROLES and school_id is not None:
        return summary.where(F.col("school_id") == school_id)
    return summary.where(F.lit(False))


def active_dimension_listing(regions: DataFrame, providers: DataFrame, schools: DataFrame) -> DataFrame:
    """Active regions, providers and schools ordered by dimension, name, id."""
    parts = [
        regions.where("is_active").select(F.lit("region").alias("dimension"),
                                          F.col("region_id").alias("id"), F.col("region_name").alias("name")),
        providers.where("is_active").select(F.lit("provider").alias("dimension"),
                                            F.col("provider_id").alias("id"), F.col("provider_name").alias("name")),
        schools.where("is_active").select(F.lit("school").alias("dimension"),
                                          F.col("school_id").alias("id"), F.col("school_name").alias("name")),
    ]
    u = reduce(lambda a, b: a.unionByName(b), parts)
    return u.orderBy("dimension", F.asc_nulls_last("name"), "id")


# Reference SQL (DuckDB) of the stale-school alert for 2025-06-30 and 3 days.
STALE_SCHOOLS_SQL = """
SELECT school_id, school_name, last_sync_date, 'stale_school' AS type, 'warning' AS level,
       school_name || ' has not synced in over 3 days' AS message
FROM schools
WHERE is_active AND last_sync_date IS NOT NULL AND last_sync_date < DATE '2025-06-30' - INTERVAL 3 DAY
"""

# Reference SQL (DuckDB) of the latest sync per school.
LATEST_SYNC_PER_SCHOOL_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id ORDER BY synced_at DESC, sync_id DESC) AS rn
  FROM sync_log
)
SELECT s.school_id,
       CASE WHEN r.sync_id IS NULL THEN 'no_sync_found' ELSE r.status END AS status,
       r.synced_at AS last_synced_at, r.statements_received, r.statements_inserted
FROM schools s LEFT JOIN ranked r ON r.school_id = s.school_id AND r.rn = 1
"""

# Reference SQL (DuckDB) of the backlog tier as of 2025-06-30 00:00 UTC.
SYNC_BACKLOG_TIER_SQL = """
WITH ok AS (SELECT school_id, MAX(synced_at) AS last_ok_sync FROM sync_log WHERE status = 'ok' GROUP BY 1),
d AS (
  SELECT s.school_id, ok.last_ok_sync,
         CAST(FLOOR((EPOCH_US(TIMESTAMPTZ '2025-06-30 00:00:00+00') - EPOCH_US(ok.last_ok_sync)) / 86400000000.0)
              AS BIGINT) AS days_since_sync
  FROM schools s LEFT JOIN ok ON ok.school_id = s.school_id
)
SELECT school_id, last_ok_sync, days_since_sync,
       CASE WHEN last_ok_sync IS NULL THEN 'unknown' WHEN days_since_sync >= 15 THEN 'high'
            WHEN days_since_sync >= 7 THEN 'medium' WHEN days_since_sync >= 3 THEN 'low' ELSE 'none' END
           AS backlog_tier
FROM d
"""
