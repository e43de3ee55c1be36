"""Composite indices per school: weighted sums of components normalised to
0-1. Weights come from the settings (`<index>_weights`, a JSON object of
component → weight, expected to sum to 1); missing weights fall back to the
defaults below, which are this library's own choice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.operators.settings import settings_current

DEFAULT_WEIGHTS = {
    "learning_engagement": {"activity_participation": 0.35, "session_duration": 0.25,
                            "content_completion": 0.2, "ai_usage": 0.2},
    "school_performance": {"performance_index": 1.0},
    "student_achievement": {"average_score": 1.0},
    "ai_impact": {"score_difference": 1.0},
    "retention": {"returning_users": 0.5, "active_days": 0.3, "reengagement": 0.2},
}


def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c.cast("double"), F.lit(0.0)), F.lit(1.0))


def stored_weights(settings: DataFrame) -> DataFrame:
    """index_name, component, weight from the global `<index>_weights` settings."""
    cur = settings_current(settings).where(
        (F.col("setting_scope") == "global") & F.col("setting_key").endswith("_weights"))
    parsed = cur.select(F.regexp_replace("setting_key", "_weights$", "").alias("index_name"),
                        F.from_json("setting_value", "map<string,double>").alias("w"))
    return parsed.select("index_name", F.explode("w").alias("component", "weight"))


def weights_table(settings: DataFrame) -> DataFrame:
    spark = settings.sparkSession
    rows = [(i, c, float(w)) for i, comps in DEFAULT_WEIGHTS.items() for c, w in comps.items()]
    defaults = spark.createDataFrame(rows, "index_name string, component string, weight double")
    stored = stored_weights(settings)
    has_stored = stored.select("index_name").distinct()
    kept = defaults.join(has_stored, "index_name", "left_anti")
    return kept.unionByName(stored.where(F.col("index_name").isin(*DEFAULT_WEIGHTS)))


def school_components(school_map: DataFrame, content_perf: DataFrame, engagement: DataFrame,
                      by_group: DataFrame, comparison: DataFrame, consistency: DataFrame,
                      lapsed: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per (school_id, component, value), every value in 0-1."""
    base = school_map.select(
        "school_id",
        _clamp(F.col("active_rate_pct") / 100).alias("activity_participation"),
        _clamp(F.col("ai_adoption_rate_pct") / 100).alias("ai_usage"),
        _clamp(F.col("performance_index")).alias("performance_index"))
    content = content_perf.groupBy("school_id").agg(
        _clamp(F.sum("completed_count") / F.sum("total_accesses")).alias("content_completion"))
    minutes = engagement.groupBy("school_id").agg(
        _clamp(F.avg("avg_session_duration_minutes") / 60).alias("session_duration"))
    scores = by_group.groupBy("school_id").agg(_clamp(F.avg("avg_score_pct") / 100).alias("average_score"))
    diff = comparison.groupBy("school_id").agg(
        _clamp(F.avg("score_difference_pct") / 100 + 0.5).alias("score_difference"))
    days = consistency.groupBy("school_id").agg(_clamp(F.avg("consistency_score")).alias("active_days"))
    back = lapsed.groupBy("school_id").agg(
        _clamp(F.avg((F.col("reengagements") > 0).cast("double"))).alias("reengagement"))
    returning = (cohorts.where(F.col("months_since_cohort_start") == 1).groupBy("school_id")
                 .agg(_clamp(F.avg("retention_rate_pct") / 100).alias("returning_users")))
    parts = [content, minutes, scores, diff, days, back, returning]
    wide = reduce(lambda a, b: a.join(b, "school_id", "left"), parts, base)
    comps = [c for c in wide.columns if c != "school_id"]
    return wide.select("school_id", F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in comps]), F.array(*[F.col(c) for c in comps]))).alias("component", "value"))


def weighted_indices(components: DataFrame, weights: DataFrame) -> DataFrame:
    """Per school and index: weighted sum of its components (missing
    components count 0), the weight sum and whether it is 1."""
    j = F.broadcast(weights).join(components, "component")
    agg = j.groupBy("school_id", "index_name").agg(
        F.round(F.sum(F.coalesce("value", F.lit(0.0)) * F.col("weight")), 4).alias("index_value"),
        F.round(F.sum("weight"), 4).alias("weight_sum"),
        F.count_if(F.col("value").isNotNull()).alias("components_present"))
    return agg.withColumn("weights_ok", F.abs(F.col("weight_sum") - 1.0) < 1e-6)
