"""Near-duplicates by Jaccard similarity, found through bottom-k sketches.

One hash function gives every word shingle a number, and a document's sketch is its
K smallest numbers. Documents are linked if their shingle sets are similar enough:

1. Inverted lists. A similar pair shares at least `least_shared` sketch values. Values
   that only one document retains can't be shared, and a document with too few others
   has no partner. The rest is listed under its rarest values, as many as make sure that
   a similar pair meets in some list; so a phrase that very many documents contain leads
   nowhere by itself.
2. Estimation. The K smallest values of both sketches together are a sketch of the union.
   The share of them that both sketches hold estimates the similarity.
3. Verification. What the estimate leaves is decided on the full shingle sets.

Equal shingle sets are one entry, whatever the number of copies. In a list full of near
copies, all members are first compared with the most typical one, the hub. Members that
this leaves in different groups are then compared by bitmaps of their sets, and the pairs
that may be similar take the way above. So groups are complete, and a dense group does not
emit all its pairs.

A sketch smaller than K is the whole set, so short documents are compared exactly. For
longer ones the number of shared values is random; the limit is set so that a pair at the
least similarity misses it with a probability under MISS.

Defined results: null and blank texts have no shingles and are linked with nothing. Texts
with fewer words than a shingle have one, the whole sequence. Rows with a null id take no
part and have a null component. Rows of the same id are judged each by its own text.
Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.llm.components import connected
from edupulse.llm.shared import ASCII_LOWER, stage

#: Sketch size, and the accepted probability that a pair at the least similarity is overlooked.
K, MISS = 64, 1e-9
#: Bits of the bitmap that tells very different sets apart.
BITMAP = 512


class WordHashes(dict):
    """The hash of each word, computed once; forgets everything when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: bytes | None, size: int, known: WordHashes) -> np.ndarray:
    """The different shingles of a text as ascending signed hashes."""
    words = (text or b"").translate(ASCII_LOWER).split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    length = min(size, len(words))
    found = np.full(max(0, len(words) - length + 1) if words else 0, length, np.uint64)
    for k in range(length):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(found)]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((found ^ (found >> np.uint64(32))).view(np.int64))


def lists_of(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, node, sketch, bitmap); `node` is a checksum of the whole set.

    A bit of the bitmap tells whether an odd number of shingles falls on it.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, nodes, lowest, bitmaps = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingle_set(text.as_py(), shingle, known)
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()))
                lowest.append(found[:K])
                odd = np.bincount(found & (BITMAP - 1), minlength=BITMAP) & 1
                bitmaps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), lists_of(lowest),
                 lists_of(bitmaps)], ["doc_id", "n_shingles", "node", "sketch", "bitmap"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, node binary, sketch array<long>, bitmap array<long>")


def full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) with all shingle hashes of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                sets = [shingle_set(text.as_py(), shingle, known)
                        for text in whole["text"].slice(at, 256).cast(pa.binary())]
                nodes = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([nodes, lists_of(sets)], ["node", "shingles"])

    return docs.select("text").mapInArrow(rows, "node binary, shingles array<long>")


def shared_limit(percent: int) -> int:
    """The greatest number of shared values that a pair with this similarity reaches, but for MISS."""
    share, below = percent / 100, 0.0
    for n in range(K + 1):
        below += comb(K, n) * share ** n * (1 - share) ** (K - n)
        if below > MISS:
            return n
    return K


def least_shared(size: Column, percent: int) -> Column:
    """Sketch values that similar documents share, if the sketch of their union has `size` values or more."""
    return F.least(F.ceil(size * percent / 100), F.lit(shared_limit(percent))).cast("int")


def inverted_lists(entries: DataFrame, percent: int) -> DataFrame:
    """(value, node, weight): the lists in which every similar pair meets. The weight of a
    node is how often its values are retained in all; the original of many edited copies has the greatest."""
    values = entries.select("node", "n_shingles", F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1")
    least = least_shared(F.least("n_shingles", F.lit(K)), percent)
    return (values.join(often, "value").groupBy("node", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("n_docs", "value"))).alias("shared"), F.sum("n_docs").alias("weight"))
            .where(F.size("shared") >= least)
            .select("node", "weight", F.explode(F.slice("shared", F.lit(1), F.size("shared") - least + 1)).alias("at"))
            .select("at.value", "node", "weight"))


def stars_of(lists: DataFrame) -> DataFrame:
    """(hub, node): each list's members with its hub, once for all lists that have the same hub."""
    hubs = lists.groupBy("value").agg(F.max(F.struct("weight", "node")).alias("_hub")).select("value", F.col("_hub.node").alias("hub"))
    return lists.join(hubs, "value").select("hub", "node").distinct()


def other_pairs(stars: DataFrame, groups: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of a hub's members that are still in different groups and may be similar.

    Members of the largest group are not compared with each other, so one side of every
    pair is from the smaller ones. The bits in which two sets' bitmaps differ are a lower
    bound of the number of shingles that only one set has.
    """
    known = entries.select("node", "n_shingles", "bitmap")
    members = stars.join(known, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (members.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("hub").agg(F.max(F.struct("_n", "component")).alias("_most"), F.count(F.lit(1)).alias("_groups"))
               .where("_groups > 1").select("hub", F.col("_most.component").alias("largest")))
    members = members.join(largest, "hub")
    a, b = members.where("component <> largest").alias("a"), members.alias("b")
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    differ = sum(F.bit_count(F.col("a.bitmap")[k].bitwiseXOR(F.col("b.bitmap")[k])) for k in range(BITMAP // 64))
    return (a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.component") != F.col("b.component")) & once
                   & (F.abs(F.col("a.n_shingles") - F.col("b.n_shingles")) * (100 + percent) <= both * (100 - percent))
                   & (differ * (100 + percent) <= both * (100 - percent)))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def estimated(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The pairs whose union sketch has enough values that both sketches hold."""
    sketch = entries.select("node", "sketch")
    union = F.slice(F.array_sort(F.array_union("x.sketch", "y.sketch")), 1, K)
    both = F.size(F.array_intersect(union, F.array_intersect("x.sketch", "y.sketch")))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (pairs.join(sketch.alias("x"), F.col("a") == F.col("x.node"))
            .join(sketch.alias("y"), F.col("b") == F.col("y.node"))
            .where(both >= least_shared(F.size(union), percent)).select("a", "b"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough by their full sets."""
    both = F.size(F.array_intersect("x.shingles", "y.shingles")).cast("long")
    union = F.size("x.shingles") + F.size("y.shingles") - both
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
            .join(sets.alias("y"), F.col("b") == F.col("y.node"))
            .where(both * 100 >= union * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links lead to, the own one included."""
    found = stage(sketches(docs, shingle), "sketches")
    known = found.where("doc_id is not null and n_shingles > 0")
    entries = stage(known.dropDuplicates(["node"]), "entries")
    stars = stage(stars_of(stage(inverted_lists(entries, percent), "lists")), "stars")
    listed = stars.select("node").distinct().join(entries.select("node", "doc_id"), "node")
    sets = stage(full_sets(docs.join(listed.select("doc_id").distinct(), "doc_id", "left_semi"), shingle), "sets")

    def links(pairs: DataFrame) -> DataFrame:
        return stage(verified(estimated(pairs, entries, percent), sets, percent), "links")

    first = links(stars.where("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b")))
    groups = stage(connected(first, "a", "b"), "groups")
    more = links(other_pairs(stars, groups, entries, percent))
    groups = connected(first.union(more), "a", "b")
    member = F.coalesce("component", "node").alias("component")
    grouped = found.join(groups, "node", "left").select("doc_id", "n_shingles", member)
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    owners = grouped.where(linked).groupBy("component").agg(F.min("doc_id").alias("_owner"))
    return grouped.join(owners, "component", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("_owner")).otherwise(F.col("doc_id")).alias("component_id"))
