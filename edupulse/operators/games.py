"""Game activity of devices: flat records become event statements, each queued
once for upload, and the status page shows what still waits on each server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.functions.columns import ADL_BASE, CONTEXT_KEY, VERB_BASE, fingerprint, uuid_of
from edupulse.operators.validation import TRACKING_DEPTHS

HOME_PAGE = "https://learn.example.net"
GAME_ACTIVITY = "https://lrs.example.net/xapi/activities/game/"
# Verb of each event type; any other is reported as 'interacted'.
GAME_VERBS = {
    "launched": ADL_BASE + "launched",
    "exited": ADL_BASE + "exited",
    "interacted": ADL_BASE + "interacted",
    "progressed": ADL_BASE + "progressed",
    "level_started": VERB_BASE + "game-level-started",
    "level_completed": VERB_BASE + "game-level-completed",
    "level_failed": VERB_BASE + "game-level-failed",
    "hint_requested": VERB_BASE + "hint-requested",
}
# Whole days since the last sync from which a server's alert level applies.
ALERT_DAYS = {"high": 15, "medium": 7, "low": 3}


def game_verb(event_type: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in GAME_VERBS.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, event_type), F.lit(GAME_VERBS["interacted"]))


def game_statement(fp: Column) -> Column:
    """The nested statement of a record as JSON; context keys are written even without a value."""
    context = F.struct("school_id", "device_id", "platform_id", "is_offline", "server_id", "tracking_depth",
                       F.col("level").cast("string").alias("level"))
    return F.to_json(F.struct(
        uuid_of(fp).alias("id"), F.col("occurred_at").alias("timestamp"),
        F.struct(F.lit("Agent").alias("objectType"), F.struct(
            F.col("student_id").alias("name"), F.lit(HOME_PAGE).alias("homePage")).alias("account")).alias("actor"),
        F.struct(F.col("verb_id").alias("id"), F.create_map(
            F.lit("en-US"), F.substring_index("verb_id", "/", -1)).alias("display")).alias("verb"),
        F.struct(F.col("object_id").alias("id"), F.lit("Activity").alias("objectType"), F.struct(
            F.create_map(F.lit("en-US"), F.col("game_name")).alias("name")).alias("definition")).alias("object"),
        F.struct(F.struct(F.col("score").alias("raw")).alias("score"), F.create_map(
            F.lit("https://lrs.example.net/xapi/result/hint-used"), F.col("hint_used")).alias("extensions"))
        .alias("result"),
        F.struct(F.create_map(F.lit(CONTEXT_KEY), context).alias("extensions")).alias("context"),
    ), {"ignoreNullFields": "false"})


def game_statement_queue(game_records: DataFrame) -> DataFrame:
    """Each record with its outcome: queued, duplicate of a queued event, or quarantined with errors."""
    depth = F.coalesce("tracking_depth", F.lit(""))
    errors = F.array_compact(F.array(
        F.when(F.coalesce("student_id", F.lit("")) == "", "student_id"),
        F.when(F.col("school_id").isNull(), "school_id"),
        F.when(F.coalesce(F.char_length("occurred_at"), F.lit(0)) < 19, "occurred_at"),
        F.when((depth != "") & ~depth.isin(*TRACKING_DEPTHS), "tracking_depth")))
    records = game_records.withColumns({
        "errors": errors, "verb_id": game_verb(F.col("event_type")),
        "object_id": F.concat(F.lit(GAME_ACTIVITY), F.col("game_id"))})
    records = records.withColumn("fingerprint", F.when(F.size("errors") == 0, fingerprint(
        *[F.col(c) for c in ("student_id", "verb_id", "object_id", "occurred_at", "school_id")])))
    firsts = (records.where("fingerprint is not null").groupBy("fingerprint")
              .agg(F.min("record_id").alias("_first")))
    outcome = (F.when(F.col("fingerprint").isNull(), "quarantined")
               .when(F.col("record_id") == F.col("_first"), "queued").otherwise("duplicate"))
    return (records.join(firsts, "fingerprint", "left")
            .select("record_id", outcome.alias("outcome"), "verb_id", "object_id", "fingerprint",
                    game_statement(F.coalesce("fingerprint", F.sha2(F.col("record_id").cast("string"), 256)))
                    .alias("statement"), "errors", "server_id", "synced", "created_at"))


def server_status_summary(sync_log: DataFrame, game_records: DataFrame,
                          as_of: str = "2025-06-30 00:00:00") -> DataFrame:
    """Per server: alert level by the age of its last sync, and the game events that wait for upload."""
    last = F.max_by(F.struct("synced_at", "status"), F.struct("synced_at", "sync_id"))
    syncs = sync_log.groupBy("server_id").agg(last.alias("last")).select(
        "server_id", F.col("last.synced_at").alias("last_sync_at"), F.col("last.status").alias("last_sync_status"))
    waiting = (F.col("outcome") == "queued") & ~F.col("synced")
    queues = game_statement_queue(game_records).groupBy("server_id").agg(
        F.count_if(waiting).alias("queue_depth"),
        F.min(F.when(waiting, F.col("created_at"))).alias("oldest_waiting_at"))
    days = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_sync_at")) / 86_400_000_000)
    level = F.when(days.isNull(), "unknown")
    for name, least in ALERT_DAYS.items():
        level = level.when(days >= least, name)
    level = level.otherwise("ok")
    return (syncs.join(queues, "server_id", "full")
            .select("server_id", F.when(level.isin("ok", "unknown"), "ok").otherwise("alert").alias("status"),
                    level.alias("alert_level"), F.coalesce("queue_depth", F.lit(0)).alias("queue_depth"),
                    "oldest_waiting_at", "last_sync_at", "last_sync_status"))
