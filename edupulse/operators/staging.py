"""Staging views over accepted statements.

Each view is a verb filter plus a projection of already-extracted fields, so
all five views share one parse of the statement bodies. Values are the JSON
values as text, verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions import columns as C

COMMON = ["statement_id", "school_id", "event_timestamp", "event_fingerprint"]


def session_events(accepted: DataFrame) -> DataFrame:
    """Session start and end statements of students and teachers."""
    return accepted.where(F.col("verb_id").isin(C.SESSION_STARTED, C.SESSION_ENDED)).select(
        "statement_id", "school_id", "server_id", "event_timestamp", "event_fingerprint",
        "actor_type", F.col("actor_name").alias("student_id"), "verb_id",
        F.col("object_id").alias("session_activity_id"), "duration_iso",
        F.col("ctx_device_id").alias("device_id"), F.col("ctx_platform_id").alias("platform_id"),
        F.col("ctx_is_offline").alias("is_offline_str"),
        F.col("ctx_tracking_depth").alias("tracking_depth"),
    )


def teacher_session_events(accepted: DataFrame) -> DataFrame:
    """Session start and end statements of teachers (actor name contains '-TCH-')."""
    s = session_events(accepted)
    return s.where(F.col("student_id").contains("-TCH-")).select(
        "statement_id", "school_id", "server_id", "event_timestamp", "event_fingerprint",
        F.col("student_id").alias("teacher_id"), "verb_id", "session_activity_id",
        "duration_iso", "device_id", "platform_id", "is_offline_str",
    )


def content_usage_events(accepted: DataFrame) -> DataFrame:
    """Content experienced and completed statements."""
    return accepted.where(F.col("verb_id").isin(C.EXPERIENCED, C.COMPLETED)).select(
        *COMMON, F.col("actor_name").alias("student_id"), "verb_id",
        F.col("object_id").alias("content_id"), F.col("object_name").alias("content_name"),
        "duration_iso", "completion_str", "completion_status",
        F.col("ctx_platform_id").alias("platform_id"), F.col("ctx_device_id").alias("device_id"),
        F.col("ctx_is_offline").alias("is_offline_str"),
    )


def assessment_events(accepted: DataFrame) -> DataFrame:
    """Assessment attempted, passed and failed statements with numeric scores."""
    return accepted.where(F.col("verb_id").isin(C.ATTEMPTED, C.PASSED, C.FAILED)).select(
        *COMMON, F.col("actor_name").alias("student_id"), "verb_id",
        F.col("object_id").alias("assessment_id"), F.col("object_name").alias("assessment_name"),
        "score_raw", "score_min", "score_max", "score_scaled",
        F.col("success_str").alias("passed_str"), "duration_iso", "completion_status",
        F.col("ctx_subject_id").alias("subject_id"),
        F.col("ctx_attempt_number").alias("attempt_number_str"),
        F.col("ctx_platform_id").alias("platform_id"),
        F.col("ctx_is_offline").alias("is_offline_str"),
    )


def ai_usage_events(accepted: DataFrame) -> DataFrame:
    """AI-assistant query statements (full service identifier kept)."""
    return accepted.where(F.col("verb_id") == C.AI_QUERIED).select(
        *COMMON, F.col("actor_name").alias("student_id"),
        F.col("object_id").alias("ai_service_id"), "duration_iso",
        F.col("ctx_subject_id").alias("subject_id"), F.col("ctx_query_type").alias("query_type"),
        F.col("ctx_platform_id").alias("platform_id"),
        F.col("ctx_is_offline").alias("is_offline_str"),
    )


def heartbeat_events(accepted: DataFrame) -> DataFrame:
    """Session heartbeats keyed by the statement's own context school."""
    return accepted.where(F.col("verb_id") == C.SESSION_HEARTBEAT).select(
        "statement_id", F.col("ctx_school_id").alias("hb_school_id"),
        F.col("actor_name").alias("hb_actor"), F.col("object_id").alias("hb_session_id"),
        "event_timestamp",
    )


def statement_durations(accepted: DataFrame) -> DataFrame:
    """ISO-8601 duration text of each accepted statement in seconds and minutes."""
    secs = C.iso_duration_seconds("duration_iso")
    return accepted.where(F.col("duration_iso").isNotNull()).select(
        "statement_id", "duration_iso", secs.alias("duration_seconds"),
        (secs / 60.0).alias("duration_minutes"),
    )
