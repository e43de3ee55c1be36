"""Statement items of the landing table.

A landing row holds one uploaded body: a JSON object (one statement), a JSON
array (each element one statement, in order) or anything else (one item that
is not an object). Each body is parsed once into a VARIANT; all later field
access is a path lookup on that value, which also tells an absent key from a
JSON null (needed by the validators).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.functions.columns import (
    COMPLETION_STATUS_KEY, CONTEXT_KEY, CTX, accept_repeated_keys, jnonnull, jpresent, json_body,
)

ITEM_KEYS = ["landing_id", "position"]

# Context fields of the event statements (text values).
CTX_FIELDS = ("school_id", "device_id", "platform_id", "is_offline", "server_id",
              "tracking_depth", "subject_id", "attempt_number", "query_type", "level")
# Context keys the central ingest requires.
CENTRAL_CTX_KEYS = ("school_id", "device_id", "platform_id", "is_offline", "server_id")
# Context keys the device and school-server validators require.
FULL_CTX_KEYS = CENTRAL_CTX_KEYS + ("tracking_depth",)
SCORES = ("raw", "min", "max", "scaled")
# The fields read from a statement, nested as they stand in it.
STATEMENT = {
    "id": "string", "timestamp": "string",
    "actor": {"objectType": "string", "account": {"name": "string"}},
    "verb": {"id": "string"},
    "object": {"id": "string", "definition": {"name": {"en-US": "string"}}},
    "result": {"duration": "string", "completion": "string", "success": "string",
               "score": dict.fromkeys(SCORES, "decimal(18,6)"),
               "extensions": {COMPLETION_STATUS_KEY: "string"}},
    "context": {"extensions": {CONTEXT_KEY: dict.fromkeys(CTX_FIELDS, "string")}},
}


def statement_items(landing: DataFrame) -> DataFrame:
    """One row per item: landing columns, `position` (0-based index inside an
    array body, else 0), `v` (the item as VARIANT, null when unparsable),
    `is_object` and `payload` (item JSON text; the whole body when it cannot
    be parsed)."""
    accept_repeated_keys(landing)
    parsed = landing.select(
        "landing_id", "batch_id", "server_id", "received_at", "body",
        json_body("body").alias("_parsed"),
    )
    arr = F.try_variant_get(F.col("_parsed"), "$", "array<variant>")
    exploded = parsed.select(
        "landing_id", "batch_id", "server_id", "received_at", "body",
        arr.isNotNull().alias("_is_array"),
        F.posexplode(F.when(arr.isNotNull(), arr).otherwise(F.array(F.col("_parsed"))))
        .alias("position", "v"),
    )
    is_object = F.when(
        F.col("_is_array"), F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    ).otherwise(F.col("v").isNotNull() & F.col("body").rlike(r"^\s*\{"))
    payload = F.when(F.col("_is_array"), F.to_json("v")).otherwise(F.col("body"))
    return exploded.select(
        "landing_id", "batch_id", "server_id", "received_at",
        F.col("position").cast("int").alias("position"),
        F.when(is_object, F.col("v")).alias("v"),
        is_object.alias("is_object"),
        payload.alias("payload"),
    )


def struct_type(fields: dict | str) -> str:
    """The SQL type of nested fields."""
    if isinstance(fields, str):
        return fields
    return "struct<" + ", ".join(f"`{name}`: {struct_type(inner)}" for name, inner in fields.items()) + ">"


def ctx_path(name: str) -> str:
    return CTX + "." + name


def with_statement_fields(items: DataFrame) -> DataFrame:
    """Add the extracted statement fields (all text unless noted) used by
    validation, fingerprinting and the staging views.

    One pass over the value gives all fields. Only a field without a value is
    looked up again by its path, to tell an absent key from a JSON null."""
    v, s = F.col("v"), F.col("_statement")
    actor, result = s["actor"], s["result"]
    ctx = s["context"]["extensions"][CONTEXT_KEY]
    cols: dict[str, Column] = {
        "statement_id": s["id"],
        "actor_name": actor["account"]["name"],
        "actor_type": actor["objectType"],
        "verb_id": s["verb"]["id"],
        "object_id": s["object"]["id"],
        "object_name": s["object"]["definition"]["name"]["en-US"],
        "timestamp_text": s["timestamp"],
        "duration_iso": result["duration"],
        "completion_str": result["completion"],
        "success_str": result["success"],
        "completion_status": result["extensions"][COMPLETION_STATUS_KEY],
    }
    for name in SCORES:
        cols["score_" + name] = result["score"][name]
    for name in CTX_FIELDS:
        cols["ctx_" + name] = ctx[name]
    for name in FULL_CTX_KEYS:
        cols["has_ctx_" + name] = ctx[name].isNotNull() | jpresent(v, ctx_path(name))
    cols["has_actor"] = actor.isNotNull() | jnonnull(v, "$.actor")
    cols["has_account"] = actor["account"].isNotNull() | jpresent(v, "$.actor.account")
    cols["has_mbox"] = jpresent(v, "$.actor.mbox")
    cols["has_verb_id"] = s["verb"]["id"].isNotNull()
    cols["has_object_id"] = s["object"]["id"].isNotNull()
    cols["has_timestamp"] = s["timestamp"].isNotNull()
    return (items.withColumn("_statement", F.try_variant_get(v, "$", struct_type(STATEMENT)))
            .withColumns(cols).drop("_statement"))
