"""Input tables: one parquet file or folder per table under a data folder.

Growing tables: statement_landing, fact_posts, import_files, sync_log,
import_log, schools, students, contents, game_records, dimension_requests,
usage_files. Fixed: regions, platforms, providers, settings, translations. Reading is lazy; Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "statement_landing", "fact_posts", "import_files", "sync_log", "import_log",
    "schools", "students", "contents", "regions", "platforms", "providers", "settings",
    "translations", "game_records", "dimension_requests", "usage_files",
)


@dataclass
class Tables:
    """Lazily read input tables of one data folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        candidate = os.path.join(self.root, f"{name}.parquet")
        if os.path.exists(candidate) or "://" in self.root:
            return candidate
        return os.path.join(self.root, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
