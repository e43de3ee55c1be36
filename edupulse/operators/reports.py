"""Reports across schools: drop-off of students, monthly figures, parallel sessions and where activity was recorded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dropoff_curve(consistency: DataFrame, lapses: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per school: the share of students still learning after so many days.

    Students who have not lapsed are known only up to their last active day; they count as
    at risk until then and never as dropped.
    """
    gone = lapses.where("is_lapsed_now").select(F.col("student_id").alias("_student"), F.col("school_id").alias("_school"),
                                                F.lit(True).alias("_gone"))
    days = (consistency.join(gone, F.col("student_id").eqNullSafe(F.col("_student")) & F.col("school_id").eqNullSafe(F.col("_school")), "left")
            .groupBy("school_id", F.col("total_days_span").alias("day_number"))
            .agg(F.count(F.lit(1)).alias("_students"), F.count("_gone").alias("dropped")))
    from_day_on = Window.partitionBy("school_id").orderBy(F.desc("day_number"))
    up_to_day = Window.partitionBy("school_id").orderBy("day_number")
    curve = days.withColumn("at_risk", F.sum("_students").over(from_day_on)).where("dropped > 0")
    share = F.product(1 - F.col("dropped") / F.col("at_risk")).over(up_to_day)
    return curve.select("school_id", "day_number", "at_risk", "dropped", share.alias("share_remaining"))


def monthly_programme_report(engagement: DataFrame, schools: DataFrame) -> DataFrame:
    """Per month: students, those who were also active the month before, sessions and hours of each
    school, each region and the whole programme. A student counts once in each of them."""
    def unit(level: str, value: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), F.coalesce(value, F.lit("unknown")).alias("unit_id"))

    monthly = (engagement.where("session_date is not null")
               .groupBy("school_id", "student_id", F.trunc("session_date", "month").alias("month"))
               .agg(F.sum("session_count").alias("sessions"), F.sum("total_session_minutes").alias("minutes")))
    units = F.array(unit("school", F.col("school_id")), unit("region", F.col("region_id")), unit("programme", F.lit("all")))
    students = (monthly.join(schools.select("school_id", "region_id"), "school_id", "left")
                .select("student_id", "month", "sessions", "minutes", F.explode(units).alias("unit"))
                .groupBy("unit", "student_id", "month").agg(F.sum("sessions").alias("sessions"), F.sum("minutes").alias("minutes")))
    before = F.lag("month").over(Window.partitionBy("unit", "student_id").orderBy("month"))
    returning = F.col("student_id").isNotNull() & (before == F.add_months("month", -1))
    return (students.withColumn("returning", returning).groupBy("month", "unit")
            .agg(F.count("student_id").alias("active_students"), F.count_if("returning").alias("returning_students"),
                 F.sum("sessions").alias("total_sessions"), (F.coalesce(F.sum("minutes"), F.lit(0.0)) / 60).alias("learning_hours"))
            .select("month", "unit.*", "active_students", "returning_students", "total_sessions", "learning_hours"))


def peak_parallel_sessions(durations: DataFrame) -> DataFrame:
    """Per school and day the greatest number of sessions that run at the same time.

    Starts and ends are counted by moment. A day's moments are summed on their own and begin with
    what the days before left running, so a busy school is spread over its days.
    """
    start = F.unix_micros("started_at")
    end = start + F.round(F.col("duration_minutes") * 60_000_000).cast("long")
    moments = (durations.where("started_at is not null and duration_minutes > 0")
               .select("school_id", F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("n")),
                                                      F.struct(end.alias("at"), F.lit(-1).alias("n")))).alias("m"))
               .groupBy("school_id", F.timestamp_micros("m.at").alias("at"))
               .agg(F.sum("m.n").alias("change"), F.count_if(F.col("m.n") > 0).alias("starts"))
               .withColumn("usage_date", F.to_date("at")))
    days = Window.partitionBy("school_id").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, -1)
    left_over = (moments.groupBy("school_id", "usage_date").agg(F.sum("change").alias("_change"))
                 .select(F.col("school_id").alias("_school"), F.col("usage_date").alias("_date"),
                         F.coalesce(F.sum("_change").over(days), F.lit(0)).alias("_running")))
    in_day = Window.partitionBy("school_id", "usage_date").orderBy("at")
    running = (moments.withColumn("running", F.sum("change").over(in_day))
               .join(left_over, F.col("school_id").eqNullSafe(F.col("_school")) & (F.col("usage_date") == F.col("_date")))
               .withColumn("running", F.col("running") + F.col("_running")).where("starts > 0"))
    return running.groupBy("school_id", "usage_date").agg(
        F.sum("starts").alias("sessions_started"), F.max("running").alias("peak_sessions"),
        F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("peak_at"))


def activity_sources(engagement: DataFrame, session_records: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per student, school and day: whether statements, posted records or uploaded files show activity.

    `session_records` has a date_key (yyyymmdd) and `file_lines` an activity_date as text; rows
    without a calendar date are left out.
    """
    def rows(table: DataFrame, day: Column, source: str) -> DataFrame:
        return table.select("student_id", "school_id", day.alias("activity_date"), F.lit(source).alias("source")).where("activity_date is not null")

    def calendar_date(text: Column) -> Column:
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))

    key = F.regexp_replace(F.col("date_key").cast("string"), r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    sources = {"in_statements": rows(engagement, F.col("session_date"), "in_statements"),
               "in_records": rows(session_records, calendar_date(key), "in_records"),
               "in_files": rows(file_lines, calendar_date(F.substring("activity_date", 1, 10)), "in_files")}
    return reduce(DataFrame.unionByName, sources.values()).groupBy("student_id", "school_id", "activity_date").agg(
        *[F.max(F.col("source") == name).alias(name) for name in sources])
