"""Administrators' changes to the dimensions: rows are added if their id is new,
and schools can be updated. Requests apply in the order in which they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("school", "region", "provider", "project")
# Type of a new row whose request names none.
DEFAULT_TYPES = {"school": "Government", "provider": "NGO"}


def _order():
    return F.struct("requested_at", "request_id")


def current_rows(schools: DataFrame, regions: DataFrame, providers: DataFrame) -> DataFrame:
    """The dimensions as one table: dimension, id, name, entity_type, region_id, is_active."""
    def rows(table: DataFrame, dimension: str, kind: str | None, region: str | None) -> DataFrame:
        null = F.lit(None).cast("string")
        return table.select(
            F.lit(dimension).alias("dimension"), F.col(f"{dimension}_id").alias("id"),
            F.col(f"{dimension}_name").alias("name"), (F.col(kind) if kind else null).alias("entity_type"),
            (F.col(region) if region else null).alias("region_id"), "is_active")

    return (rows(schools, "school", "school_type", "region_id").unionByName(rows(regions, "region", None, None))
            .unionByName(rows(providers, "provider", "provider_type", None)))


def judged_requests(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Every request with its outcome: created, exists, updated or refused."""
    known = current.select("dimension", F.col("id").alias("entity_id"), F.lit(True).alias("_known"))
    r = requests.join(known, ["dimension", "entity_id"], "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    complete = (F.col("entity_id").isNotNull() & F.col("entity_name").isNotNull()
                & ((F.col("dimension") != "school") | F.col("region_id").isNotNull()))
    create = (F.col("action") == "create") & complete & F.col("dimension").isin(*DIMENSIONS)
    able = create & ~F.col("_known")
    firsts = (r.where(able).groupBy("dimension", "entity_id").agg(F.min(_order()).alias("_created")))
    r = r.join(firsts, ["dimension", "entity_id"], "left")
    exists = F.col("_known") | F.coalesce(F.col("_created") < _order(), F.lit(False))
    outcome = (F.when(able & (F.col("_created") == _order()), "created")
               .when(create & exists, "exists")
               .when((F.col("action") == "update") & (F.col("dimension") == "school") & exists, "updated")
               .otherwise("refused"))
    return r.withColumn("outcome", outcome).drop("_known", "_created")


def dimension_maintenance(requests: DataFrame, schools: DataFrame, regions: DataFrame,
                          providers: DataFrame) -> DataFrame:
    """All dimension rows after the requests, with the time of their last change."""
    current = current_rows(schools, regions, providers)
    done = judged_requests(requests, current).where(F.col("outcome").isin("created", "updated"))
    kind = F.when(F.col("outcome") == "created", F.coalesce("entity_type", *[
        F.when(F.col("dimension") == d, t) for d, t in DEFAULT_TYPES.items()])).otherwise(F.col("entity_type"))
    made = F.col("outcome") == "created"

    def latest(value):
        return F.max_by(value, F.when(value.isNotNull(), _order()))

    changes = done.groupBy("dimension", F.col("entity_id").alias("id")).agg(
        latest(F.col("entity_name")).alias("_name"), latest(kind).alias("_type"),
        F.max(F.when(made, F.col("region_id"))).alias("_region"), F.max("requested_at").alias("changed_at"))
    typed = F.col("dimension").isin(*DEFAULT_TYPES)
    return current.join(changes, ["dimension", "id"], "full").select(
        "dimension", "id", F.coalesce("_name", "name").alias("name"),
        F.when(typed, F.coalesce("_type", "entity_type")).alias("entity_type"),
        F.when(F.col("dimension") == "school", F.coalesce("region_id", "_region")).alias("region_id"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"), "changed_at")


def dimension_history(requests: DataFrame, schools: DataFrame, regions: DataFrame, providers: DataFrame) -> DataFrame:
    """Every state that a dimension row has had, with the time from which and up to which it was valid."""
    current = current_rows(schools, regions, providers)
    done = judged_requests(requests, current).where(F.col("outcome").isin("created", "updated"))
    default = F.coalesce(*[F.when(F.col("dimension") == d, t) for d, t in DEFAULT_TYPES.items()])
    kind = F.when(F.col("outcome") == "created", F.coalesce("entity_type", default)).otherwise(F.col("entity_type"))
    changes = done.select("dimension", F.col("entity_id").alias("id"), F.col("entity_name").alias("name"), kind.alias("entity_type"),
                          "region_id", F.col("requested_at").alias("valid_from"), "request_id")
    row = Window.partitionBy("dimension", "id").orderBy(F.asc_nulls_first("valid_from"), "request_id")
    states = current.drop("is_active").unionByName(changes, allowMissingColumns=True)
    return states.select(
        "dimension", "id", F.row_number().over(row).cast("int").alias("version"),
        F.last("name", ignorenulls=True).over(row).alias("name"),
        F.when(F.col("dimension").isin(*DEFAULT_TYPES), F.last("entity_type", ignorenulls=True).over(row)).alias("entity_type"),
        F.when(F.col("dimension") == "school", F.first("region_id").over(row)).alias("region_id"),
        "valid_from", F.lead("valid_from").over(row).alias("valid_to"), "request_id")


def valid_at(history: DataFrame, time: str) -> DataFrame:
    """The dimension rows as they were at a given time."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.coalesce(F.col("valid_from") <= at, F.lit(True))) & (F.coalesce(at < F.col("valid_to"), F.lit(True))))


def school_audit(judged: DataFrame) -> DataFrame:
    """One audit-log row per created school."""
    return judged.where("dimension = 'school' and outcome = 'created'").select(
        "request_id", "user_name", F.lit("REGISTER_SCHOOL").alias("action"), F.col("entity_id").alias("school_id"),
        F.lit("schools").alias("table_name"), F.lit(1).alias("record_count"), F.col("requested_at").alias("changed_at"))
