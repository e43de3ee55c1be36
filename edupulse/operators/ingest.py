"""Central statement ingest: validate, fingerprint, de-duplicate, quarantine.

Items are judged in arrival order (landing_id, then array position):

1. every item of an upload batch (batch_id) holding more than 500 items is
   refused ('batch_too_large');
2. an item that is not a JSON object is 'malformed';
3. missing actor, account-or-mbox, verb.id, object.id, timestamp or one of the
   five required context keys is 'validation_failed';
4. a timestamp that is not ISO-8601 with a zone is 'bad_timestamp';
5. a valid item whose fingerprint was accepted earlier is a duplicate;
6. otherwise an item whose id was accepted earlier is refused ('id_clash');
7. everything else is accepted.

Steps 5-7 depend on which earlier items were accepted, i.e. they form a greedy
matching between ids and fingerprints in arrival order. `resolve_acceptance`
computes it exactly: an item that comes first among all items of both its
fingerprint and its id is accepted, and items sharing a fingerprint or id with it
are then decided. What stays open are the few items of conflict chains, which
share now an id, now a fingerprint. Linked items are grouped, and each group is
judged in arrival order.
Everything here runs on narrow (key, fingerprint, id) columns; the statement
payload is joined back once at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.functions.columns import TIMESTAMP_FORM, fingerprint, uuid_of
from edupulse.session import materialize, store
from edupulse.sources.statements import (
    CENTRAL_CTX_KEYS, ITEM_KEYS, statement_items, with_statement_fields,
)

MAX_BATCH_ITEMS = 500

ACCEPTED_COLUMNS = [
    "statement_id", "batch_id", "server_id", "school_id", "actor_name", "verb_id",
    "object_id", "event_timestamp", "event_fingerprint", "received_at",
]

# Working columns of the ingest that the stored log does not keep.
INTERNAL_COLUMNS = ["is_object", "base_reason", "_first_server", "_first_school", "batch_items",
                    "batch_server_id", "batch_school_id", "outcome", "reason"]


@dataclass
class IngestResult:
    """Outputs of one ingest run.

    items       every item with outcome ('accepted', 'duplicate', 'rejected'),
                reason, batch attribution and all extracted statement fields
    accepted    accepted statements (the raw statement log), with `payload`
    quarantine  rejected items: landing_id, position, reason, payload, received_at
    counters    one row per judged upload batch
    """

    items: DataFrame
    accepted: DataFrame
    quarantine: DataFrame
    counters: DataFrame


def central_ok() -> Column:
    ok = (F.col("has_actor") & (F.col("has_account") | F.col("has_mbox"))
          & F.col("has_verb_id") & F.col("has_object_id") & F.col("has_timestamp"))
    for key in CENTRAL_CTX_KEYS:
        ok = ok & F.col("has_ctx_" + key)
    return ok


def parsed_items(landing: DataFrame) -> DataFrame:
    """Items with extracted fields, base rejection reason and fingerprint."""
    items = with_statement_fields(statement_items(landing))
    base_reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(~central_ok(), F.lit("validation_failed"))
        .when(~F.coalesce(F.col("timestamp_text").rlike(TIMESTAMP_FORM), F.lit(False)),
              F.lit("bad_timestamp"))
    )
    first_server = F.when(F.col("is_object") & F.col("has_ctx_server_id"),
                          F.col("ctx_server_id")).otherwise(F.lit("unknown"))
    first_school = F.when(F.col("is_object") & F.col("has_ctx_school_id"),
                          F.col("ctx_school_id")).otherwise(F.lit("unknown"))
    return items.withColumns({
        "base_reason": base_reason,
        "event_fingerprint": F.when(F.col("is_object"), fingerprint(
            F.col("actor_name"), F.col("verb_id"), F.col("object_id"),
            F.col("timestamp_text"), F.col("ctx_school_id"))),
        "event_timestamp": F.try_to_timestamp(F.col("timestamp_text")),
        "_first_server": first_server,
        "_first_school": first_school,
    })


def arrival_order() -> Column:
    """Arrival order of an item as one decimal (landing_id, then position), so
    group minima run as hash aggregates."""
    return (F.col("landing_id").cast("decimal(38,0)") * F.lit(10 ** 12).cast("decimal(38,0)")
            + F.col("position").cast("decimal(38,0)")).cast("decimal(38,0)")


def batch_summary(narrow: DataFrame) -> DataFrame:
    """Per batch_id: item count and the server/school of its first item."""
    order = arrival_order()
    return narrow.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_items"),
        F.min_by(F.struct(F.col("_first_server").alias("s"), F.col("_first_school").alias("c")),
                 order).alias("_first"),
    ).select("batch_id", "batch_items",
             F.col("_first.s").alias("batch_server_id"),
             F.col("_first.c").alias("batch_school_id"))


def linked_groups(items: DataFrame) -> DataFrame:
    """Items (seq, fp, clash_key) with `chain`, the smallest seq that shared fingerprints and ids lead to.

    Each round takes the smallest chain among the neighbours and then that item's own chain, so
    the distance covered doubles and a long chain takes few rounds.
    """
    found = items.withColumn("chain", F.col("seq"))
    while True:
        by_fp = found.groupBy("fp").agg(F.min("chain").alias("_a"))
        by_id = found.groupBy("clash_key").agg(F.min("chain").alias("_b"))
        near = materialize(found.join(by_fp, "fp").join(by_id, "clash_key").select(
            "seq", "fp", "clash_key", F.col("chain").alias("_old"), F.least("_a", "_b").alias("chain")))
        if near.where("chain <> _old").isEmpty():
            return near.drop("_old")
        heads = near.select(F.col("seq").alias("chain"), F.col("chain").alias("_head"))
        found = materialize(near.join(heads, "chain").select("seq", "fp", "clash_key", F.col("_head").alias("chain")))


def first_in_turn(items: DataFrame) -> DataFrame:
    """(seq, fp) of items accepted when each chain is judged in arrival order.

    A task holds the accepted fingerprints and ids of one chain at a time.
    """
    schema = f"seq decimal(38,0), fp {dict(items.dtypes)['fp']}"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, taken = None, set()
        for batch in batches:
            accepted = []
            for own, fp, key in zip(*[batch[c].to_pylist() for c in ("chain", "fp", "clash_key")], strict=True):
                if own != chain:
                    chain, taken = own, set()
                free = ("fp", fp) not in taken and ("id", key) not in taken
                if free:
                    taken |= {("fp", fp), ("id", key)}
                accepted.append(free)
            yield batch.select(["seq", "fp"]).filter(pa.array(accepted, pa.bool_()))

    return materialize(items.repartition("chain").sortWithinPartitions("chain", "seq")
                       .mapInArrow(judge, schema))


def resolve_acceptance(cands: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Decide accepted / duplicate / id_clash for valid candidate items.

    cands: landing_id, position, fp, clash_key (statement id; a unique
    placeholder when the item has none). prior: fp, clash_key of statements
    accepted before these candidates (or None).
    Returns landing_id, position, outcome, reason.

    The work is done with group minima (partially aggregated, so a
    fingerprint copied millions of times costs no single task more than its
    share) and joins; the adaptive planner splits skewed join keys.
    """
    c = cands.withColumn("seq", arrival_order())
    if prior is not None:
        # only keys that the candidates have; a small batch is broadcast, and the log before it isn't shuffled
        prior_fp = prior.select("fp").join(cands, "fp", "left_semi").distinct().withColumn("_prior_fp", F.lit(True))
        prior_id = prior.select("clash_key").join(cands, "clash_key", "left_semi").distinct().withColumn("_prior_id", F.lit(True))
        c = (c.join(prior_fp, "fp", "left").join(prior_id, "clash_key", "left")
             .withColumn("_prior_fp", F.coalesce("_prior_fp", F.lit(False)))
             .withColumn("_prior_id", F.coalesce("_prior_id", F.lit(False))))
        c = materialize(c.select("landing_id", "position", "seq", "fp", "clash_key",
                                 "_prior_fp", "_prior_id"))
        open_ = c.where(~F.col("_prior_fp") & ~F.col("_prior_id"))
    else:
        c = c.withColumn("_prior_fp", F.lit(False))
        open_ = c
    open_ = open_.select("seq", "fp", "clash_key")

    first_of_fp = open_.groupBy("fp").agg(F.min("seq").alias("seq"))
    first_of_id = open_.groupBy("clash_key").agg(F.min("seq").alias("seq"))
    # An item first among the open items of both its fingerprint and its id is accepted. The
    # fingerprints and ids without such an item are few, and only items with both stay open.
    firsts = store(first_of_fp.join(first_of_id, "seq", "full").select("seq", "fp", "clash_key"), "firsts")
    won = firsts.where("fp is not null and clash_key is not null")
    open_fp = store(firsts.where("clash_key is null").select("fp"), "open-fingerprints")
    open_id = store(firsts.where("fp is null").select("clash_key"), "open-ids")
    open_ = open_.join(open_id, "clash_key", "left_semi").join(open_fp, "fp", "left_semi")
    # of items with the same fingerprint and id only the first can still be accepted
    open_ = materialize(open_.groupBy("fp", "clash_key").agg(F.min("seq").alias("seq")))
    accepted = won.select("seq", "fp")
    if not open_.isEmpty():
        accepted = accepted.unionByName(first_in_turn(linked_groups(open_)))
    accepted = accepted.select("fp", F.col("seq").alias("_acc_seq"))

    d = c.join(accepted, "fp", "left")
    outcome = (F.when(F.col("_acc_seq") == F.col("seq"), F.lit("accepted"))
               .when(F.col("_prior_fp") | (F.col("_acc_seq") < F.col("seq")), F.lit("duplicate"))
               .otherwise(F.lit("rejected")))
    return d.select(
        "landing_id", "position", outcome.alias("outcome"),
        F.when(outcome == "rejected", F.lit("id_clash")).alias("reason"),
    )


def short_key(digest: Column) -> Column:
    """The first 128 bits of a SHA-256 in hex. Keys are shuffled many times, and their texts are four times as long."""
    return F.unhex(F.substring(digest, 1, 32))


def clash_key() -> Column:
    return F.coalesce(F.col("statement_id"),
                      F.concat(F.lit("\u0000"), F.col("landing_id").cast("string"),
                               F.lit(":"), F.col("position").cast("string")))


def judge_items(items: DataFrame, prior: DataFrame | None = None,
                max_batch: int = MAX_BATCH_ITEMS) -> DataFrame:
    """Outcome of every item: landing_id, position, batch attribution,
    batch_items, received_at, outcome, reason. `items` come from `parsed_items`;
    `prior` has the short keys fp and clash_key of statements accepted earlier.
    Written once, as all outputs of the ingest start from it."""
    narrow = items.select(
        "landing_id", "position", "batch_id", "base_reason", "_first_server", "_first_school", "received_at",
        short_key(F.col("event_fingerprint")).alias("fp"), short_key(F.sha2(clash_key(), 256)).alias("clash_key"),
    )
    # null-safe: rows without a batch id are one batch, not lost
    batches = batch_summary(narrow).withColumnRenamed("batch_id", "_batch_id")
    with_batch = narrow.join(batches, F.col("batch_id").eqNullSafe(F.col("_batch_id")))
    reason = F.when(F.col("batch_items") > max_batch, F.lit("batch_too_large")) \
        .otherwise(F.col("base_reason"))
    with_batch = store(with_batch.withColumn("pre_reason", reason).select(
        "landing_id", "position", "batch_id", "batch_items", "batch_server_id",
        "batch_school_id", "received_at", "pre_reason", "fp", "clash_key"), "candidates")
    cands = with_batch.where(F.col("pre_reason").isNull()).select(
        "landing_id", "position", "fp", "clash_key")
    decided = resolve_acceptance(cands, prior)
    out = with_batch.join(decided, ITEM_KEYS, "left")
    return store(out.select(
        "landing_id", "position", "batch_id", "batch_items", "batch_server_id", "batch_school_id", "received_at",
        F.coalesce(F.col("outcome"), F.lit("rejected")).alias("outcome"),
        F.coalesce(F.col("pre_reason"), F.col("reason")).alias("reason"),
    ), "judged")


def central_ingest(landing: DataFrame, prior: DataFrame | None = None,
                   max_batch: int = MAX_BATCH_ITEMS, payload: bool = True) -> IngestResult:
    """Run the central ingest over landing rows.

    Bodies are parsed once: their fields are written to an intermediate table, which
    judging and all outputs read. Without `payload` the statements' JSON is left out.

    `prior` (optional) is the accepted statement log of earlier runs with
    columns statement_id and event_fingerprint; duplicates and id clashes are
    then judged against it too, with no age limit.
    """
    items = store(parsed_items(landing).drop("v", *([] if payload else ["payload"])), "items")
    prior_keys = None
    if prior is not None:
        prior_keys = prior.select(short_key(F.col("event_fingerprint")).alias("fp"),
                                  short_key(F.sha2("statement_id", 256)).alias("clash_key"))
    judged = judge_items(items, prior_keys, max_batch)
    # fingerprints are shuffled as bytes, half as long as their hex text
    packed = items.drop("batch_id").withColumn("event_fingerprint", F.unhex("event_fingerprint"))
    full = packed.join(judged.drop("received_at"), ITEM_KEYS).withColumn(
        "event_fingerprint", F.lower(F.hex("event_fingerprint"))).withColumns({
        "server_id": F.col("batch_server_id"),
        "school_id": F.col("batch_school_id"),
        "statement_id": F.coalesce("statement_id", uuid_of("event_fingerprint")),
    })
    accepted = full.where(F.col("outcome") == "accepted")
    quarantine = full.where(F.col("outcome") == "rejected").select(
        "landing_id", "position", "reason", *(["payload"] if payload else []), "received_at")
    counters = batch_counters(judged, max_batch)
    return IngestResult(full, accepted, quarantine, counters)


def batch_counters(judged: DataFrame, max_batch: int = MAX_BATCH_ITEMS) -> DataFrame:
    """One sync-log row per batch of at most `max_batch` items."""
    agg = (judged.where(F.col("batch_items") <= max_batch)
           .groupBy("batch_id")
           .agg(F.first("batch_server_id").alias("server_id"),
                F.first("batch_school_id").alias("school_id"),
                F.count(F.lit(1)).cast("int").alias("statements_received"),
                F.count_if(F.col("outcome") == "accepted").cast("int").alias("statements_inserted"),
                F.count_if(F.col("outcome") == "duplicate").cast("int").alias("statements_duplicate"),
                F.count_if(F.col("outcome") == "rejected").cast("int").alias("statements_rejected"),
                F.min("received_at").alias("received_at")))
    return agg.select(
        "batch_id", "server_id", "school_id", "statements_received", "statements_inserted",
        "statements_duplicate", "statements_rejected",
        F.when(F.col("statements_rejected") == 0, F.lit("ok")).otherwise(F.lit("partial")).alias("status"),
        "received_at",
    )
