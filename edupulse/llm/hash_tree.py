"""Sharding by a weighted hash tree of regions, racks and shards.

A document descends the tree: on each level, every child draws -ln(u) / weight
from a hash of the document's id and the child's path, and the smallest draw
wins. A child wins in proportion to its weight, the sum of the shards below it.
When a weight changes, only draws of that child change, so documents move only
into or out of the subtrees whose weights change. A new shard that stands in a
region of its own takes documents only into itself. All steps are built-in
DataFrame functions; the tree is configuration and stands in the plan.

Defined results: documents with a null id share one shard; rows with the same id
share a shard and get different slots; an empty table gives no rows. Columns
other than those of the result are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.llm.shared import number_rows, stage

#: (region, rack, shard, weight)
Leaf = tuple[int, int, int, float]


def even_tree(regions: int, racks: int, shards: int) -> list[Leaf]:
    """Shards numbered from 0, all of weight 1, evenly over racks and regions."""
    return [(region, rack, (region * racks + rack) * shards + shard, 1.0)
            for region in range(regions) for rack in range(racks) for shard in range(shards)]


def with_new_shard(tree: Sequence[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard in a region of its own."""
    return [*tree, (max(leaf[0] for leaf in tree) + 1, 0, max(leaf[2] for leaf in tree) + 1, weight)]


def _winner(key: Column, children: dict[tuple[int, ...], float]) -> Column:
    """The child with the smallest exponential draw; its rate is the child's weight.

    The top 53 bits of a hash give a number in (0, 1).
    """
    draws = []
    for path, weight in sorted(children.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, *[F.lit(p) for p in path]), 11)
        draw = -F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)
        draws.append(F.struct(draw.alias("draw"), F.lit(path[-1]).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def place(docs: DataFrame, tree: Sequence[Leaf], into: str, key: str = "doc_id") -> DataFrame:
    """The rows with the shard of `key` in column `into`."""
    names = [c for c in docs.columns if c != into]
    levels: list[dict[tuple[int, ...], dict[tuple[int, ...], float]]] = [{}, {}, {}]
    for *path, weight in tree:
        for depth, level in enumerate(levels):
            children = level.setdefault(tuple(path[:depth]), {})
            child = tuple(path[:depth + 1])
            children[child] = children.get(child, 0.0) + weight
    for depth, level in enumerate(levels):
        chosen = F.lit(None).cast("int")
        for parent, children in level.items():
            here = F.lit(True)
            for k, node in enumerate(parent):
                here = here & (F.col(f"_node{k}") == node)
            chosen = F.when(here, _winner(F.col(key), children)).otherwise(chosen)
        docs = docs.withColumn(f"_node{depth}", chosen)
    return docs.select(*names, F.col("_node2").alias(into))


def sharded(docs: DataFrame, tree: Sequence[Leaf]) -> DataFrame:
    """Size, checksum, shard and slot of each document, and its shard if the tree grows by one.

    The size is the text's UTF-8 bytes and 8 more; slots count from 0 in each shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = place(place(rows, tree, "shard"), with_new_shard(tree), "grown_shard")
    return number_rows(stage(rows, "sharded"), ["shard"], "slot")
