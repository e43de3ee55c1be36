"""Who may see which rows: access rules as data, applied to any protected table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STUDENTS_AND_SCHOOLS = ("fact_session", "fact_school_daily_summary", "dim_student", "dim_school")
PROTECTED = ("fact_session", "fact_teacher_session", "fact_content_usage", "fact_ai_usage", "fact_assessment_attempt",
             "fact_school_daily_summary", "dim_student", "dim_school")
# Role: how far it sees ('all', or rows of the own region or school), and the tables.
RULES = {
    "programme_team": ("all", STUDENTS_AND_SCHOOLS),
    "donor": ("all", ("fact_session", "fact_school_daily_summary", "dim_school")),
    "technical_support": ("all", ("fact_session", "dim_school")),
    "ai_specialist": ("all", ("fact_session",)),
    "regional_manager": ("region_id", STUDENTS_AND_SCHOOLS),
    "school_admin": ("school_id", STUDENTS_AND_SCHOOLS),
    "teacher": ("school_id", ("fact_session", "dim_student")),
}


def visible_rows(table: DataFrame, name: str, schools: DataFrame, role: str, scope_id: str | None = None) -> DataFrame:
    """The rows of the protected table `name` that a caller sees; none without a rule or a needed scope."""
    reach, tables = RULES.get(role, ("all", ()))
    if name not in tables:
        return table.where(F.lit(False))
    if reach == "all":
        return table
    if reach == "school_id":
        return table.where(F.coalesce(F.col("school_id") == F.lit(scope_id), F.lit(False)))
    own = schools.where(F.col("region_id") == F.lit(scope_id)).select("school_id")
    return table.join(own, "school_id", "left_semi")


def role_access(tables: dict[str, DataFrame], schools: DataFrame, regions: DataFrame) -> DataFrame:
    """Number of rows that each role sees of each protected table, for every region and school that it can have."""
    spark = schools.sparkSession
    rules = spark.createDataFrame([(role, reach, name, name in seen) for role, (reach, seen) in RULES.items() for name in PROTECTED],
                                  "role string, reach string, table_name string, allowed boolean")
    scopes = (regions.select(F.lit("region_id").alias("reach"), F.col("region_id").alias("scope_id"))
              .union(schools.select(F.lit("school_id"), "school_id"))
              .union(spark.createDataFrame([("all", "all")], "reach string, scope_id string")))
    counts = None
    for name in sorted({name for _, seen in RULES.values() for name in seen}):
        own = tables[name].groupBy("school_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    reaches = F.array(*[F.struct(F.lit(reach).alias("reach"), F.col(scope).alias("scope_id")) for reach, scope in (
        ("all", "_all"), ("region_id", "region_id"), ("school_id", "school_id"))])
    seen = (counts.withColumn("_all", F.lit("all")).join(schools.select("school_id", "region_id"), "school_id", "left")
            .select("table_name", "n", F.explode(reaches).alias("r")).groupBy("table_name", "r.reach", "r.scope_id")
            .agg(F.sum("n").alias("n")))
    return (scopes.join(rules, "reach").join(seen, ["table_name", "reach", "scope_id"], "left")
            .select("role", "scope_id", "table_name",
                    F.when(F.col("allowed"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("visible_rows")))
