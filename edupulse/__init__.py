"""Spark-native learning-activity analytics.

The package turns raw learning-event statements (nested JSON bodies uploaded by
school servers), typed fact posts, CSV imports and operational logs into
accepted event logs, staging views, per-student and per-school core tables and
dashboard tables. Every job is a DataFrame function; Spark plans and runs it.

Layout:
    sources     readers for the landing, fact-post, import and dimension tables
    functions   column expressions (JSON paths, ISO-8601 durations, rounding,
                fingerprints, date keys)
    operators   ingest, staging, core models, dashboard models, data tests and
                operational queries
    plans       the model graph and the full refresh that writes every table
    streaming   Structured Streaming ingest and incrementally maintained tables
"""

__all__ = ["session", "settings"]
