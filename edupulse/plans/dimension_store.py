"""Stored dimensions: their history in numbered snapshots, the outcome of each request, and the audit log."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.operators import dimensions, seeds
from edupulse.plans.delivery import append_new
from edupulse.sources.tables import Tables


class Snapshots:
    """Numbered states of a table in one folder.

    A state counts once its marker exists, which is made last and at once. A run that breaks off
    leaves the state before it readable, and states are never changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def names(self) -> list[str]:
        """Finished states, the newest last."""
        fs, pattern = self._path("done-*")
        return sorted(found.getPath().getName().removeprefix("done-") for found in fs.globStatus(pattern) or [])

    def read(self, name: str | None = None) -> DataFrame | None:
        """A state, the newest by default; None if there is none."""
        names = self.names()
        return self.spark.read.parquet(os.path.join(self.folder, "rows-" + (name or names[-1]))) if names else None

    def write(self, rows: DataFrame) -> None:
        names = self.names()
        name = f"{int(names[-1].split('-')[0]) + 1 if names else 1:09}-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.folder, "rows-" + name))
        fs, marker = self._path("done-" + name)
        fs.createNewFile(marker)


def apply_requests(tables: Tables, out_dir: str) -> dict[str, DataFrame]:
    """Apply all requests; store what is new and return the history, the outcomes and the audit log."""
    spark = tables.spark
    inputs = (tables.dimension_requests, tables.schools, tables.regions, tables.providers)
    snapshots = Snapshots(spark, os.path.join(out_dir, "dimension_history"))
    history, stored = dimensions.dimension_history(*inputs), snapshots.read()
    if stored is None or not history.join(stored, ["dimension", "id", "version"], "left_anti").isEmpty():
        snapshots.write(history)
    judged = dimensions.judged_requests(inputs[0], dimensions.current_rows(*inputs[1:]))
    found = {"dimension_history": snapshots.read()}
    for name, rows in (("request_outcomes", judged), ("audit_log", dimensions.school_audit(judged))):
        append_new(rows, os.path.join(out_dir, name), "request_id")
        found[name] = spark.read.parquet(os.path.join(out_dir, name)).drop("stored_key")
    return found


def load_seeds(spark: SparkSession, stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write all reference dimensions with their starting rows; returns (dimension, id, origin).

    `stored` holds the rows of dimensions that exist; what an earlier load wrote counts too.
    """
    found = None
    for dimension in seeds.SEEDS:
        snapshots = Snapshots(spark, os.path.join(out_dir, dimension))
        before = snapshots.read()
        rows = seeds.seeded(spark, dimension, stored.get(dimension) if before is None else before)
        if before is None or rows.count() > before.count():
            snapshots.write(rows)
        own = snapshots.read().select(F.lit(dimension).alias("dimension"), F.col(f"{dimension}_id").alias("id"), "origin")
        found = own if found is None else found.unionByName(own)
    return found
