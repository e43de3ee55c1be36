"""Settings: change history → current values, lookups with built-in defaults,
and the typed thresholds the models use.

The settings table is a fixed, small dimension; `thresholds` reads the global
value of a bounded list of known keys to the Spark driver once and passes
them into jobs as literals (constant-folded by Catalyst).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known setting keys and their built-in defaults (text as stored).
KNOWN_DEFAULTS = {
    "pass_threshold": "50",
    "mastery_threshold": "80",
    "completion_flag": "40",
    "content_stale_days": "365",
    "school_coverage_flag": "50",
    "school_performance_flag": "0.4",
    "gender_parity_min": "0.9",
    "gender_parity_max": "1.1",
    "ai_adoption_target": "30",
    "sync_health_target": "95",
    "inactivity_cutoff_min": "30",
    "first_week_days": "7",
    "reengagement_days": "14",
    "top_n_default": "10",
    "date_range_default": "30",
}

# Model thresholds that have no stored default; these values are this
# library's own choice.
MODEL_DEFAULTS = {
    "streak_long_days": "14",
    "streak_medium_days": "7",
    "streak_short_days": "3",
    "ai_control_group_min": "5",
    "provider_risk_flag": "40",
    "platform_risk_flag": "40",
}


def settings_current(settings: DataFrame) -> DataFrame:
    """Latest value per (setting_key, setting_scope): greatest updated_at,
    ties broken by the greatest value, then the greatest description."""
    order = F.struct("updated_at", "setting_value", "description")
    latest = settings.groupBy("setting_key", "setting_scope").agg(
        F.max_by(F.struct("setting_value", "description", "updated_at"), order).alias("r"))
    return latest.select("setting_key", "setting_scope", "r.setting_value", "r.description",
                         "r.updated_at")


def setting_lookup(settings: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Global value of each known key: stored value ('table') or the default
    ('default')."""
    spark = settings.sparkSession
    defaults = defaults or KNOWN_DEFAULTS
    known = spark.createDataFrame(list(defaults.items()), "setting_key string, default_value string")
    glob = (settings_current(settings).where(F.col("setting_scope") == "global")
            .select("setting_key", F.col("setting_value").alias("stored")))
    j = known.join(F.broadcast(glob), "setting_key", "left")
    return j.select(
        "setting_key",
        F.when(F.col("stored").isNotNull(), F.col("stored")).otherwise(F.col("default_value"))
        .alias("setting_value"),
        F.when(F.col("stored").isNotNull(), F.lit("table")).otherwise(F.lit("default")).alias("source"))


def numeric_setting(value: str | None, default: float) -> float:
    """Trimmed text as a number; the default when empty or not numeric."""
    try:
        return float(str(value).strip())
    except (TypeError, ValueError):
        return default


@dataclass(frozen=True)
class Thresholds:
    pass_threshold: float = 50
    mastery_threshold: float = 80
    completion_flag: float = 40
    content_stale_days: float = 365
    school_coverage_flag: float = 50
    school_performance_flag: float = 0.4
    gender_parity_min: float = 0.9
    gender_parity_max: float = 1.1
    sync_health_target: float = 95
    first_week_days: float = 7
    reengagement_days: float = 14
    streak_long_days: float = 14
    streak_medium_days: float = 7
    streak_short_days: float = 3
    ai_control_group_min: float = 5
    provider_risk_flag: float = 40
    platform_risk_flag: float = 40


def thresholds(settings: DataFrame | None) -> Thresholds:
    """Typed thresholds from the global settings (defaults where absent)."""
    if settings is None:
        return Thresholds()
    defaults = {**KNOWN_DEFAULTS, **MODEL_DEFAULTS}
    wanted = [f.name for f in fields(Thresholds)]
    rows = (setting_lookup(settings, {k: defaults[k] for k in wanted})
            .select("setting_key", "setting_value").collect())
    values = {r.setting_key: r.setting_value for r in rows}
    base = Thresholds()
    return Thresholds(**{k: numeric_setting(values.get(k), getattr(base, k)) for k in wanted})


# Reference SQL (DuckDB) of the current settings (latest change wins).
SETTINGS_CURRENT_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY setting_key, setting_scope
                               ORDER BY updated_at DESC, setting_value DESC,
                                        description DESC NULLS LAST) AS rn
  FROM settings
)
SELECT setting_key, setting_scope, setting_value, description, updated_at FROM ranked WHERE rn = 1
"""
