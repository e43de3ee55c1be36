"""Helpers that several corpus operators use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes lower-cased from A to Z only, as a table for `bytes.translate`.
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a data folder, read by Spark alone (any file system)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see, as `spark.checkpoint.dir` names it.

    Where the session names none, a single-process session gets a temporary
    folder and a cluster a folder in the warehouse.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if spark.sparkContext.master.startswith("local-cluster") \
                or not spark.sparkContext.master.startswith("local"):
            folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staged"
        else:
            folder = tempfile.mkdtemp(prefix="edupulse-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and go on from the written rows.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before. The folder is new and goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: list[str], into: str,
                rows_per_task: int = 1_000_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column `into`.

    A group may hold most of the rows: every group is spread over buckets of
    about `rows_per_task` rows, the buckets are numbered in parallel, and each
    starts where the buckets before it end. `df` must give the same rows each
    time it is read, as a staged table does. Rows that are equal in all columns
    may get each other's numbers.
    """
    columns = df.columns
    rows = df.select(*group).groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    most = rows.agg(F.max("_rows")).first()[0] or 0
    buckets = max(1, -(-most // rows_per_task))
    if buckets == 1:
        window = Window.partitionBy(*group).orderBy(*[c for c in columns if c not in group])
        return df.withColumn(into, (F.row_number().over(window) - 1).cast("long"))
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .drop("_rows"))
    window = Window.partitionBy(*group, "_bucket").orderBy(*[c for c in columns if c not in group])
    numbered = spread.withColumn("_row", F.row_number().over(window) - 1)
    on = [numbered[c].eqNullSafe(starts[c]) for c in [*group, "_bucket"]]
    return numbered.join(starts, on).select(
        *[numbered[c] for c in columns], (F.col("_row") + F.col("_start")).cast("long").alias(into))
