"""Programme-wide views: headline figures, reported against observed activity,
and dashboards under pseudonyms."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.functions.columns import date_key


def _share(part: Column, whole: Column) -> Column:
    """Percentage, 0 when there is nothing to count."""
    return F.when(whole > 0, part * 100.0 / whole).otherwise(0.0)


def kpi_sheet(translations: DataFrame, students: DataFrame, sync_log: DataFrame, engagement: DataFrame,
              devices: DataFrame, rates: DataFrame, activation: DataFrame, language: str = "am") -> DataFrame:
    """One row per headline figure with its label in `language`, else in English, else its key."""
    one = F.count(F.lit(1))
    figures = [
        (students, {"kpi_total_students": F.count_if(F.col("is_active"))}),
        (engagement, {"kpi_active_students": F.count_distinct("student_id"),
                      "kpi_active_schools": F.count_distinct("school_id"),
                      "kpi_total_sessions": F.sum("session_count"),
                      "kpi_learning_hours": F.sum("total_session_minutes") / 60}),
        (devices, {"kpi_active_devices": one}),
        (sync_log, {"kpi_sync_health": _share(F.count_if(F.col("status") == "ok"), one)}),
        (rates, {"kpi_pass_rate": _share(F.sum("passed_attempts"), F.sum("attempts")),
                 "kpi_mastery_rate": _share(F.sum("mastered_attempts"), F.sum("attempts"))}),
        (activation, {"kpi_first_week_activation": _share(F.count_if(F.col("activated_in_first_week")), one)}),
    ]
    sheet = None
    for table, own in figures:
        row = table.agg(*[F.coalesce(value.cast("double"), F.lit(0.0)).alias(key) for key, value in own.items()])
        rows = row.unpivot([], list(own), "kpi_key", "value")
        sheet = rows if sheet is None else sheet.unionByName(rows)
    labels = translations.groupBy(F.col("translation_key").alias("kpi_key")).agg(F.coalesce(
        F.max(F.when(F.col("language_code") == language, F.col("translation_value"))),
        F.max(F.when(F.col("language_code") == "en", F.col("translation_value")))).alias("label"))
    return sheet.join(labels, "kpi_key", "left").select("kpi_key", F.coalesce("label", "kpi_key").alias("label"), "value")


def reported_activity_check(summaries: DataFrame, engagement: DataFrame) -> DataFrame:
    """Reported daily summaries next to what statements show, per school and day.

    `summaries` are accepted summary records with school_id, date_key and their counts."""
    reported = summaries.select("school_id", "date_key", F.col("active_students").alias("reported_students"),
                                F.col("total_sessions").alias("reported_sessions"),
                                F.col("total_learning_minutes").alias("reported_minutes"), F.lit(True).alias("_r"))
    observed = (engagement.groupBy(F.col("school_id").alias("_school"), date_key("session_date").alias("_day"))
                .agg(F.count_distinct("student_id").alias("observed_students"),
                     F.sum("session_count").alias("observed_sessions"),
                     F.coalesce(F.sum("total_session_minutes"), F.lit(0.0)).cast("double").alias("observed_minutes"),
                     F.lit(True).alias("_o")))
    both = reported.join(observed, (F.col("school_id") == F.col("_school")) & (F.col("date_key") == F.col("_day")), "full")
    return both.select(
        F.when(F.col("_r"), F.col("school_id")).otherwise(F.col("_school")).alias("school_id"),
        F.coalesce("date_key", "_day").alias("date_key"),
        F.when(F.col("_r") & F.col("_o"), "both").when(F.col("_r"), "report").otherwise("statements").alias("found_in"),
        "reported_students", "observed_students", "reported_sessions", "observed_sessions",
        "reported_minutes", "observed_minutes")


def pseudonym(value: Column, secret: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of an id: the same in every table and run with the same secret."""
    key = secret.encode()
    key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner, outer = bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def under_pseudonyms(table: DataFrame, secret: str) -> DataFrame:
    """A dashboard table for outsiders: student_id and school_id become student_key and
    school_key in their places, and school names are keyed too."""
    keyed = {"student_id": "student_key", "school_id": "school_key", "school_name": "school_name"}
    return table.select(*[pseudonym(F.col(c), secret).alias(keyed[c]) if c in keyed else F.col(c)
                          for c in table.columns])
