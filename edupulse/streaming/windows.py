"""Activity windows on a stream of accepted statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_windows(statements: DataFrame, gap_minutes: int = 30, lateness: str = "1 day") -> DataFrame:
    """Windows per school and actor, each given out once when the watermark has passed its end.

    For statements at most `lateness` behind the newest one, they equal those of
    `analytics.activity_session_windows`; later ones are left to the batch job. A
    statement exactly `gap_minutes` after the last opens a new window. Spark would
    still merge it, so its windows are a microsecond shorter.
    """
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"
    events = statements.where("actor_name is not null and event_timestamp is not null").withWatermark("event_timestamp", lateness)
    windows = events.groupBy("school_id", "actor_name", F.session_window("event_timestamp", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("events"))
    return windows.select("school_id", "actor_name", F.col("w.start").alias("window_start"),
                          (F.col("w.end") + F.expr("interval 1 microsecond")).alias("window_end"), "events")
