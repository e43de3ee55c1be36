"""Benchmark decontamination: find short test items inside long documents.

Items and documents are sets of word shingles, ordered by a hash. If a document
holds at least a share t of an item's n shingles, it also holds one of the
item's n - ceil(t n) + 1 smallest: these are the item's MinHash sketch. Items
are partitioned by size (powers of two); a partition's cut-off is the largest
hash in its sketches. Of a document only the hashes under the cut-off of some
partition that fits its size are looked up, so nothing is missed however long
the document is. Pairs found that way are verified on the shingles themselves.
All steps are built-in DataFrame functions.

Words are runs of letters, marks and digits in lower case. Defined results: a
text with fewer words than a shingle has one shingle, its whole word sequence; a
null text or one without words is in nothing and holds nothing; rows with a null
id are not reported; repeated rows are reported once. Other columns are not
looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingle_hashes(text: Column, length: int) -> Column:
    """A hash of each shingle, made from hashes of its words."""
    return F.transform(F.array(F.transform(words(text), lambda w: F.xxhash64(w))), lambda own: F.transform(
        F.slice(own, 1, F.greatest(F.size(own) - F.lit(length - 1), F.lit(1))),
        lambda first, i: F.xxhash64(first, *[F.get(own, i + F.lit(k)) for k in range(1, length)])))[0]


def shingles(text: Column, length: int) -> Column:
    """The distinct shingles themselves."""
    return F.array_distinct(F.transform(F.array(words(text)), lambda own: F.transform(
        F.slice(own, 1, F.greatest(F.size(own) - F.lit(length - 1), F.lit(1))),
        lambda _, i: F.concat_ws(" ", F.slice(own, i + 1, length))))[0])


def _size_class(count: Column) -> Column:
    return F.floor(F.log2(count)).cast("int")


def contained_items(docs: DataFrame, items: DataFrame, length: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared) where a document holds `share` of an item's shingles."""
    sketches = (
        items.where("item_id is not null")
        .select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), length))).alias("own"))
        .where(F.size("own") > 0)
        .withColumn("needed", F.ceil(F.size("own") * F.lit(share)).cast("int"))
        .select("item_id", "needed", _size_class(F.col("needed")).alias("class"),
                F.explode(F.slice("own", F.lit(1), F.size("own") - F.col("needed") + 1)).alias("hash")))
    cutoffs = sketches.groupBy("class").agg(F.max("hash").alias("cutoff")).orderBy("class").collect()
    held = docs.where("doc_id is not null").select(
        "doc_id", shingle_hashes(F.col("text"), length).alias("held")).withColumn("n", F.size("held"))
    # one row per size class at most, whatever the number of items
    cutoff = F.greatest(F.lit(None).cast("long"), F.lit(None).cast("long"),
                        *[F.when(F.col("n") >= 2 ** row["class"], F.lit(row["cutoff"])) for row in cutoffs])
    looked_up = (held.withColumn("cutoff", cutoff)
                 .select("doc_id", "n", F.explode(F.expr("filter(held, h -> h <= cutoff)")).alias("hash")))
    pairs = (looked_up.join(sketches, "hash").where("n >= needed").select("doc_id", "item_id").distinct())
    tested = items.select("item_id", shingles(F.col("text"), length).alias("item"))
    found = (docs.join(pairs, "doc_id").select("doc_id", "item_id", shingles(F.col("text"), length).alias("doc"))
             .join(tested, "item_id")
             .select("doc_id", "item_id", F.size("item").cast("long").alias("n_shingles"),
                     F.size(F.array_intersect("doc", "item")).cast("long").alias("n_shared")))
    return found.where(F.col("n_shared") >= F.col("n_shingles") * F.lit(share)).distinct()
