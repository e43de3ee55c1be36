"""Fact records that refer to unknown rows: held back on arrival, judged again once
everything has arrived.

A record loads at the first post of its key whose references exist by then. Only
session references change over time, so load times follow from minima per key:
first those of sessions, then those of the records that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.operators.facts import SPECS, post_order

# Reference fields with the dimension table that must hold them.
DIMENSIONS = {"content_id": "contents", "platform_id": "platforms", "school_id": "schools", "student_id": "students"}
# Records that belong to a session record.
WITH_SESSION = ("ai_usage", "content_usage")


def left_join(posts: DataFrame, key: Column, others: DataFrame, other: str) -> DataFrame:
    """Left join on `key`. Posts without one match nothing; they are dealt out by their id, not to a single task."""
    # one key of two fields: as a column of its own, the constant would be taken out of the join's keys
    apart = F.when(key.isNull(), F.col("post_id")).otherwise(F.lit(0)).cast("long")
    own = F.struct(key.alias("id"), apart.alias("apart"))
    others = others.where(F.col(other).isNotNull())
    return posts.join(others, own == F.struct(F.col(other).alias("id"), F.lit(0).cast("long").alias("apart")), "left")


def fact_quarantine_reprocess(judged: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per valid post its outcome on arrival and in the end, and the references still missing.

    `judged` comes from `judge_posts`; `dimensions` maps table names to tables."""
    posts = judged.where(F.col("outcome") != "quarantined").select(
        "post_id", "endpoint", "record_key", post_order().alias("at"),
        *[F.col(f"f.{name}").alias(name) for name in (*DIMENSIONS, "session_id")])
    for name, table in DIMENSIONS.items():
        known = dimensions[table].select(F.col(name).alias(f"_{name}")).distinct()
        needed = F.col("endpoint").isin(*[e for e, spec in SPECS.items() if name in spec.text])
        posts = (left_join(posts, F.when(needed, F.col(name)), known, f"_{name}").drop(name)
                 .withColumn(f"_{name}", F.when(needed & F.col(f"_{name}").isNull(), F.lit(name))))
    missing = F.array_compact(F.array(*[F.col(f"_{name}") for name in DIMENSIONS]))
    posts = posts.select("post_id", "endpoint", "record_key", "at", "session_id",
                         missing.alias("missing"))

    sessions = (posts.where((F.col("endpoint") == "session") & (F.size("missing") == 0))
                .groupBy(F.col("session_id").alias("_session")).agg(F.min("at").alias("_session_at")))
    belongs = F.col("endpoint").isin(*WITH_SESSION)
    posts = left_join(posts, F.when(belongs, F.col("session_id")), sessions, "_session")
    complete = (F.size("missing") == 0) & (~belongs | F.col("_session_at").isNotNull())
    in_time = complete & (~belongs | (F.col("_session_at") < F.col("at")))
    posts = posts.withColumns({
        "complete": complete, "in_time": F.coalesce(in_time, F.lit(False)),
        "missing": F.when(belongs & F.col("_session_at").isNull(), F.concat("missing", F.array(F.lit("session_id"))))
        .otherwise(F.col("missing"))})

    loads = posts.groupBy("endpoint", "record_key").agg(
        F.min(F.when(F.col("in_time"), F.col("at"))).alias("_loaded"))
    posts = posts.join(loads, ["endpoint", "record_key"])
    first = (F.when(F.col("at") > F.col("_loaded"), "duplicate").when(F.col("at") == F.col("_loaded"), "accepted")
             .otherwise("quarantined"))
    posts = posts.withColumn("first_outcome", first)

    again = (posts.where("first_outcome = 'quarantined' and complete and _loaded is null")
             .groupBy("endpoint", "record_key").agg(F.min("at").alias("_reloaded")))
    final = (F.when(F.col("first_outcome") != "quarantined", F.col("first_outcome"))
             .when(F.col("_loaded").isNotNull() | (F.col("at") > F.col("_reloaded")), "duplicate")
             .when(F.col("at") == F.col("_reloaded"), "accepted").otherwise("quarantined"))
    return (posts.join(again, ["endpoint", "record_key"], "left").withColumn("final_outcome", final)
            .select("post_id", "endpoint", "first_outcome", "final_outcome",
                    F.when(F.col("final_outcome") == "quarantined", F.array_sort("missing"))
                    .otherwise(F.array().cast("array<string>")).alias("missing")))
