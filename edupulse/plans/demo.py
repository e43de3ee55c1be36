"""Dashboards for outsiders: every dashboard table under the same pseudonyms."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from edupulse.operators.programme import under_pseudonyms
from edupulse.plans.models import Models
from edupulse.plans.refresh import MARTS


def publish(models: Models, secret: str, out_dir: str) -> dict[str, DataFrame]:
    """Write all dashboard tables with keys instead of ids and school names; returns the written tables."""
    found = {}
    for name in MARTS:
        path = os.path.join(out_dir, name)
        under_pseudonyms(getattr(models, name), secret).write.parquet(path)
        found[name] = models.tables.spark.read.parquet(path)
    return found
