"""CSV export of landing rows received in an inclusive date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Texts come back as they were: outer spaces stay and quotes are doubled. Null is written as \\N.
CSV_FORM = {"header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": "\\N", "emptyValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
EXPORT_SCHEMA = "landing_id bigint, batch_id string, server_id string, received_at timestamp, body string"


def read_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of an exported file, in its order, read by many tasks.

    A text may hold line breaks, so Spark's CSV reader would take the file in one
    piece. All values are quoted and quotes in texts doubled: only the first line of a
    row starts with a quoted number or null, and a row ends where its quotes are even."""
    lines = spark.read.text(folder, lineSep="\n").select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        F.col("value").rlike(r'^"(-?[0-9]+|\\N)",').alias("first"))
    whole = F.col("first") & ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 0)
    # the lines of a row may go on in the next blocks of the file
    parts = lines.where(~whole).withColumn("row", F.last(F.when(F.col("first"), F.col("line")), ignorenulls=True).over(
        Window.partitionBy("block").orderBy("line")))
    last = parts.groupBy("block").agg(F.max("row").alias("row")).select("block", F.last("row", ignorenulls=True).over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    joined = (parts.join(last, "block").withColumn("row", F.coalesce("row", "before")).where("row is not null")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
              .select(F.array_join("lines.value", "\n").alias("value")))
    form = {key: str(value) for key, value in CSV_FORM.items()}
    return (lines.where(whole).select("value").unionByName(joined)
            .select(F.from_csv("value", EXPORT_SCHEMA, form).alias("row")).select("row.*")
            .orderBy("received_at", "landing_id"))


def export_landing_csv(landing: DataFrame, from_date: dt.date | str, to_date: dt.date | str,
                       out_dir: str) -> DataFrame:
    """Write the rows received from `from_date` to `to_date` (UTC dates, both
    included) as one CSV file with a header, ordered by received_at then
    landing_id, and return what the file holds.

    The range filter reaches the parquet scan; the sort is distributed and
    only the final write is a single task, because the result is one file."""
    day = F.to_date("received_at")
    rows = landing.where(day.between(F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")))
    ordered = rows.select("landing_id", "batch_id", "server_id", "received_at", "body") \
        .orderBy("received_at", "landing_id")
    ordered.coalesce(1).write.mode("overwrite").options(**CSV_FORM, quoteAll=True).csv(out_dir)
    return read_landing_csv(landing.sparkSession, out_dir)
