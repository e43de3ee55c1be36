"""Statement assembly: flat activity records → nested event statements (JSON
text) ready for upload.

Content and AI records name only their session, so student, school, device and
platform come from the session record. Context keys are always written, with a
null where a record has no value, because receivers check that they are there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.functions.columns import (
    AI_QUERIED, ATTEMPTED, COMPLETED, COMPLETION_STATUS_KEY, CONTEXT_KEY, EXPERIENCED,
    SESSION_ENDED, uuid_of,
)

HOME_PAGE = "https://learn.example.net"
ACTIVITY_BASE = "https://lrs.example.net/xapi/activities/"
# What a session record tells about the records that belong to it.
SESSION_FIELDS = ("student_id", "school_id", "device_id", "platform_id", "is_offline")


def _null(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


def _duration(minutes: Column) -> Column:
    return F.concat(F.lit("PT"), (minutes * 60).cast("bigint").cast("string"), F.lit("S"))


def _assembled(rows: DataFrame, record_type: str, record_id: str, verb: Column, object_id: Column,
               result: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """(record_type, record_id, statement) of rows with date_key and SESSION_FIELDS."""
    context = F.struct(
        "school_id", "device_id", "platform_id", "is_offline",
        F.concat(F.lit("SRV-"), F.col("school_id")).alias("server_id"), F.lit("full").alias("tracking_depth"),
        *[value.alias(name) for name, value in (extra or {}).items()])
    statement = F.struct(
        uuid_of(F.sha2(F.concat_ws("|", F.lit(record_type), F.col(record_id)), 256)).alias("id"),
        F.date_format(F.try_to_timestamp(F.col("date_key").cast("string"), F.lit("yyyyMMdd")),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        F.struct(F.lit("Agent").alias("objectType"), F.struct(
            F.col("student_id").alias("name"), F.lit(HOME_PAGE).alias("homePage")).alias("account")).alias("actor"),
        F.struct(verb.alias("id"), F.create_map(
            F.lit("en-US"), F.substring_index(verb, "/", -1)).alias("display")).alias("verb"),
        F.struct(object_id.alias("id"), F.lit("Activity").alias("objectType")).alias("object"),
        F.struct(F.create_map(F.lit(CONTEXT_KEY), context).alias("extensions")).alias("context"),
        result.alias("result"))
    return rows.select(F.lit(record_type).alias("record_type"), F.col(record_id).alias("record_id"),
                       F.to_json(statement, {"ignoreNullFields": "false"}).alias("statement"))


def statement_assembly(fact_tables: dict[str, DataFrame], game_queue: DataFrame) -> DataFrame:
    """Statements of the accepted session, content, assessment and AI records and of the queued
    game events. A record whose session is unknown has no student; validation then refuses its
    statement, so it is reported and not lost."""
    sessions = fact_tables["session"]
    known = sessions.select("session_id", *[F.col(c).alias(f"_{c}") for c in SESSION_FIELDS])

    def with_session(rows: DataFrame) -> DataFrame:
        own = [c for c in rows.columns if c not in SESSION_FIELDS]
        return rows.join(known, "session_id", "left").select(*own, *[
            (F.coalesce(c, f"_{c}") if c in rows.columns else F.col(f"_{c}")).alias(c) for c in SESSION_FIELDS])

    status = F.create_map(F.lit(COMPLETION_STATUS_KEY), F.col("completion_status"))
    done = F.col("completion_status") == "Completed"
    spent = _duration(F.col("time_spent_minutes"))
    attempts = fact_tables["assessment_attempt"].withColumns(
        {"school_id": _null(), "device_id": _null(), "platform_id": _null(), "is_offline": _null("boolean")})
    score = F.struct(F.col("score").alias("raw"), F.lit(0).alias("min"), F.lit(100).alias("max"),
                     F.round(F.col("score") / 100, 4).alias("scaled"))
    parts = [
        _assembled(sessions, "session", "session_id", F.lit(SESSION_ENDED),
                   F.concat(F.lit(ACTIVITY_BASE + "session/"), F.col("session_id")),
                   F.struct(_duration(F.col("session_duration_minutes")).alias("duration"))),
        _assembled(with_session(fact_tables["content_usage"]), "content_usage", "content_usage_id",
                   F.when(done, COMPLETED).otherwise(EXPERIENCED), F.col("content_id"),
                   F.struct(done.alias("completion"), spent.alias("duration"), status.alias("extensions"))),
        _assembled(attempts, "assessment_attempt", "attempt_id", F.lit(ATTEMPTED), F.col("content_id"),
                   F.struct(score.alias("score"), done.alias("completion"), status.alias("extensions"))),
        _assembled(with_session(fact_tables["ai_usage"]), "ai_usage", "ai_usage_id", F.lit(AI_QUERIED),
                   F.concat(F.lit(ACTIVITY_BASE + "ai/"), F.col("ai_service_id")),
                   F.struct(spent.alias("duration")),
                   {"subject_id": F.col("subject_id"), "query_type": F.col("query_type")}),
        game_queue.where("outcome = 'queued'").select(
            F.lit("game").alias("record_type"), F.col("record_id").cast("string").alias("record_id"), "statement"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
