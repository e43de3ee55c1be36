"""Typed fact posts and CSV imports on small made-up inputs."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from edupulse.operators.reprocessing import fact_quarantine_reprocess, left_join

T0 = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)

# Made-up session record for the tests.
SESSION = {"session_id": "SES1", "student_id": "STU1", "school_id": "SCH1", "device_id": "D1",
           "platform_id": "P1", "date_id": 20250101, "project_id": "PRJ1",
           "session_duration_minutes": 45}


def _posts(spark, items):
    rows = [(i + 1, ep, T0 + dt.timedelta(seconds=i), b if isinstance(b, str) else json.dumps(b))
            for i, (ep, b) in enumerate(items)]
    return spark.createDataFrame(rows, "post_id bigint, endpoint string, received_at timestamp, body string")


def _files(spark, files):
    rows = [(i + 1, f"f{i}.csv", kind, "SCH1", "staff", T0 + dt.timedelta(minutes=i), text)
            for i, (kind, text) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, data_type string, school_id string, "
                                       "uploaded_by string, uploaded_at timestamp, content string")


def _one_by_one(posts, known):
    """The same rules, one post after the other."""
    loaded, sessions, held, first = set(), set(), [], {}

    def judge(n, endpoint, body):
        key = (endpoint, body["session_id"] if endpoint == "session" else body["content_usage_id"])
        lacks = [f for f, ids in known.items() if f in body and body[f] not in ids]
        if endpoint == "content_usage" and body["session_id"] not in sessions:
            lacks.append("session_id")
        if key in loaded:
            return "duplicate", []
        if lacks:
            return "quarantined", sorted(lacks)
        loaded.add(key)
        if endpoint == "session":
            sessions.add(body["session_id"])
        return "accepted", []

    for n, (endpoint, body) in enumerate(posts, 1):
        first[n] = judge(n, endpoint, body)
        held += [n] if first[n][0] == "quarantined" else []
    again = {n: judge(n, *posts[n - 1]) for n in held}
    return {n: (first[n][0], *again.get(n, first[n])) for n in first}


def test_posts_without_a_reference_are_dealt_out(spark):
    """Posts that name no session match nothing, and don't all go to one task."""
    posts = spark.range(200).select(F.col("id").alias("post_id"), F.when(F.col("id") < 5, F.col("id").cast("string")).alias("ref"))
    known = spark.range(3).select(F.col("id").cast("string").alias("_ref"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = left_join(posts, F.col("ref"), known, "_ref").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 200 and {r["_ref"] for r in found} == {None, "0", "1", "2"}
    assert len({r["task"] for r in found if r["ref"] is None}) > 1
