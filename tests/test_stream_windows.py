"""Activity windows of a stream against the batch job, on small made-up statements."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from edupulse.operators.analytics import activity_session_windows
from edupulse.streaming.windows import activity_windows

SCHEMA = "school_id string, actor_name string, event_timestamp timestamp"


def test_closed_windows_equal_the_batch(spark):
    rng, start = random.Random(4), dt.datetime(2025, 3, 3, 22, tzinfo=dt.timezone.utc)
    rows = [(rng.choice(["A", None]), rng.choice(["S1", "S2", None]), start + dt.timedelta(minutes=10 * rng.randint(0, 60))) for _ in range(90)]
    rows += [("B", "S", start), ("B", "S", start + dt.timedelta(minutes=30)), ("B", "S", start + dt.timedelta(minutes=59, seconds=59))]
    last = [("Z", "S", start + dt.timedelta(days=3))]  # moves the watermark past all others, and stays open itself
    folder = tempfile.mkdtemp(prefix="windows-test-")
    landing, out = os.path.join(folder, "in"), os.path.join(folder, "out")
    query = None
    for part in (rows[::2], rows[1::2], last):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = activity_windows(spark.readStream.schema(SCHEMA).parquet(landing))
        query = stream.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start(out)
        query.awaitTermination()
    expected = activity_session_windows(spark.createDataFrame(rows, SCHEMA))
    found = spark.read.parquet(out).select(*expected.columns)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert found.where(F.col("school_id") == "B").count() == 2
