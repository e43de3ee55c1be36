"""Upload of waiting game events: ordered batches per school server, taken in by the central ingest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.operators import games
from edupulse.operators.ingest import INTERNAL_COLUMNS, MAX_BATCH_ITEMS, central_ingest
from edupulse.plans.delivery import append_new, read_stored
from edupulse.session import store
from edupulse.sources.tables import Tables

OUTCOMES = {"accepted": "inserted", "duplicate": "duplicate", "rejected": "rejected"}


def waiting_batches(queue: DataFrame, batch_size: int) -> DataFrame:
    """Waiting events of `game_statement_queue` with their batch and position; each server's are in order of record."""
    place = F.row_number().over(Window.partitionBy("server_id").orderBy("record_id")) - 1
    return (queue.where("outcome = 'queued' and not synced").withColumn("_place", place)
            .select("record_id", "server_id", "statement", "created_at",
                    (F.floor(F.col("_place") / batch_size) + 1).cast("int").alias("batch_number"),
                    (F.col("_place") % batch_size + 1).cast("int").alias("position")))


def upload_games(tables: Tables, accepted: DataFrame, out_dir: str, batch_size: int = MAX_BATCH_ITEMS) -> DataFrame:
    """Upload all waiting events; returns (record_id, server_id, batch_number, position, outcome) of this run.

    `accepted` is the log of statements taken in before. Each batch is stored as one body, a JSON
    array. New statements go to the raw log, refused ones to the quarantine, and every batch gets a
    sync-log row. Events are marked as uploaded last: a run that breaks off is repeated without harm,
    as all tables take a row only once.
    """
    marks = os.path.join(out_dir, "uploaded_events")
    queue, done = games.game_statement_queue(tables.game_records), read_stored(tables.spark, marks)
    if done is not None:
        queue = queue.join(done.select("record_id"), "record_id", "left_anti")
    events = store(waiting_batches(queue, batch_size), "waiting-events")
    first = F.min("record_id").alias("landing_id")
    statements = F.transform(F.sort_array(F.collect_list(F.struct("position", "statement"))), lambda s: s["statement"])
    bodies = store(events.groupBy("server_id", "batch_number").agg(
        first, F.max("created_at").alias("received_at"), F.concat(F.lit("["), F.array_join(statements, ","), F.lit("]")).alias("body"))
        .withColumn("batch_id", F.concat_ws("-", F.lit("games"), "server_id", F.col("landing_id").cast("string"))), "game-uploads")
    result = central_ingest(bodies, prior=accepted, max_batch=batch_size)
    for name, rows, key in (("game_uploads", bodies, ["batch_id"]),
                            ("raw_statements", result.accepted.drop(*INTERNAL_COLUMNS), ["event_fingerprint"]),
                            ("statement_quarantine", result.quarantine, ["landing_id", "position"]),
                            ("sync_log", result.counters, ["batch_id"])):
        append_new(rows, os.path.join(out_dir, name), *key)
    judged = result.items.select("landing_id", (F.col("position") + 1).alias("position"), F.col("outcome").alias("_outcome"))
    names = F.create_map(*[F.lit(x) for pair in OUTCOMES.items() for x in pair])
    batch = bodies.select(F.col("server_id").alias("_server"), F.col("batch_number").alias("_batch"), "landing_id")
    uploaded = store(events.join(batch, F.col("server_id").eqNullSafe(F.col("_server")) & (F.col("batch_number") == F.col("_batch")))
                     .join(judged, ["landing_id", "position"])
                     .select("record_id", "server_id", "batch_number", "position", names[F.col("_outcome")].alias("outcome")), "uploaded")
    append_new(uploaded, marks, "record_id")
    return uploaded
