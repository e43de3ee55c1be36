"""Spark session helpers.

`build_session` creates a session with the settings every job here assumes
(UTC session time zone, adaptive query execution, no web UI). `checkpoint_dir`
returns the shared checkpoint folder the cluster names in
`spark.checkpoint.dir`; jobs that cut lineage use it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    `checkpoint_dir` is only applied when the session has none configured.
    """
    builder = SparkSession.builder.master(master).appName("edupulse")
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    return _configured_checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` so later steps reuse its rows.

    With a shared checkpoint folder the rows are written there (they survive
    executor loss without recomputation). Without one the rows are persisted
    in memory and on disk; lost blocks are then recomputed from lineage.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    persisted = df.persist()
    persisted.count()
    return persisted


def shared_folder(spark: SparkSession) -> str:
    """The folder for written intermediate tables, which all executors must see.

    It is the checkpoint folder; where none is configured, a single-process
    session gets a temporary one and a cluster one in its warehouse."""
    folder = checkpoint_dir(spark)
    if not folder:
        master = spark.sparkContext.master
        if master.startswith("local") and not master.startswith("local-cluster"):
            folder = tempfile.mkdtemp(prefix="edupulse-")
        else:
            folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_stored")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a table that later steps read column by column. The
    folder is new and goes when the application ends."""
    spark = df.sparkSession
    path = os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)
