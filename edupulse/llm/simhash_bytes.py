"""SimHash near-duplicates, found by an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of
their 8 bytes, each at its position. A list of all fingerprints with one byte in
common would hold 1/256 of the corpus, so the index lists fingerprints under
each choice of 8 - d positional bytes. Pairs that meet there pass a count filter:
their shared positional bytes are tallied up to the last one of the list, which
gives exactly the guaranteed minimum in the first list where they meet and so
keeps each pair once. Then the differing bits are counted. Equal fingerprints
are one entry, whatever the number of copies.

Defined results: a text without words, or null, has fingerprint zero and is
linked like any other; documents with a null id take no part in links and have a
null component; rows with the same id stand or fall together. Other columns are
not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.components import connected
from edupulse.llm.shared import ASCII_LOWER, stage


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text over word shingles, as an unsigned number."""
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], 42) for i, j in spans]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[k:k + 4096], axis=1).sum(axis=0, dtype=np.int64)
               for k in range(0, len(hashes), 4096))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's bits as a signed long."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(entries: DataFrame, bits: int) -> DataFrame:
    """Pairs (a, b) of `node` whose fingerprints, all different, differ in at most `bits` bits (under 8)."""
    least = 8 - bits
    lists = F.array(*[F.struct(F.lit(_signed(sum(255 << 8 * p for p in chosen))).alias("mask"),
                               F.lit(chosen[-1]).alias("last"))
                      for chosen in combinations(range(8), least)])
    index = (entries.select("node", "fingerprint", F.explode(lists).alias("at"))
             .select("node", "fingerprint", F.col("at.mask").alias("mask"), F.col("at.last").alias("last"),
                     F.col("fingerprint").bitwiseAND(F.col("at.mask")).alias("shared")))
    # merged: the size estimate leaves out that the lists repeat every entry, and would have the index broadcast
    a, b = index.alias("a"), index.hint("merge").alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    tally = sum(F.when((F.col("a.last") >= p) & (differ.bitwiseAND(F.lit(_signed(255 << 8 * p))) == 0), 1)
                .otherwise(0) for p in range(8))
    return a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.shared") == F.col("b.shared"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(differ) <= bits) & (tally == least)
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest id that links lead to, the own one included."""
    found = stage(fingerprints(docs, shingle), "fingerprints")
    entries = stage(found.where("doc_id is not null").groupBy("fingerprint")
                    .agg(F.min("doc_id").alias("node")), "entries")
    groups = connected(close_pairs(entries, bits), "a", "b")
    owners = (entries.join(groups, "node", "left")
              .select(F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("_owner")))
    return (found.join(owners, found["fingerprint"] == owners["_print"], "left")
            .select("doc_id", "fingerprint",
                    F.when(F.col("doc_id").isNotNull(), F.col("_owner")).alias("component_id")))
