"""Line de-duplication with levelled sorted runs of line hashes.

A line counts by its key: the line without ASCII white space at both ends and
with A to Z lower-cased. Lines whose key occurs in several documents are kept in
one of them only. `LineRuns` remembers which document keeps a key. Every batch
of documents is merge-joined against the runs, keys found there are already
kept elsewhere, and the new ones form a run of their own. Runs are bucketed and
sorted by key, so the older ones are neither shuffled nor sorted again; when a
level has `fanout` runs, they are merged into one run of the next level.

Defined results: a null text has no keys and stays null; an empty text is one
empty line; equal lines within one document stay or go together; documents with
a null id keep all their lines and are not counted; rows with the same id count
as one document. Other columns of the documents pass through unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edupulse.llm.shared import ASCII_LOWER, shared_folder, stage


def keys_of_lines(text: bytes, least_chars: int) -> list[bytes | None]:
    """A 128-bit hash for each line's key, None for keys under `least_chars` code points."""
    found = []
    for line in text.translate(ASCII_LOWER).split(b"\n"):
        line = line.strip()
        long = len(line) >= least_chars and (line.isascii() or len(line.decode()) >= least_chars)
        found.append(xxhash.xxh3_128_digest(line) if long else None)
    return found


def line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """(key, doc_id) once for each key of a document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                own = set(keys_of_lines(text, least_chars)) - {None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())],
                                             ["key", "doc_id"])

    return (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
            .mapInArrow(rows, "key binary, doc_id long"))


class LineRuns:
    """Which document keeps each line key, as sorted runs on levels."""

    def __init__(self, spark: SparkSession, fanout: int = 3) -> None:
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{shared_folder(self.spark)}/{name}").saveAsTable(name))
        return name

    def admit(self, batch: DataFrame) -> None:
        """Add the keys of a batch that no run holds; the largest document id of the batch keeps them."""
        new = batch.groupBy("key").agg(F.max("doc_id").alias("keeper"))
        for name in [name for level in self.levels for name in level]:
            new = new.join(self.spark.table(name), "key", "left_anti")
        self.levels[0].append(self._write(new))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._union(level)))

    def _union(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.union, map(self.spark.table, names))

    def keepers(self) -> DataFrame:
        """(key, keeper) over all runs; no key is in two runs."""
        return self._union([name for level in self.levels for name in level])


def repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3,
                   batches: int = 4) -> DataFrame:
    """(doc_id, keys): the keys whose lines a document loses.

    Keys of fewer than `least_docs` documents are left alone. The others go
    through the runs in `batches` batches from the largest ids down, so the
    largest id keeps a line.
    """
    keys = stage(line_keys(docs, least_chars), "line-keys")
    # staged, so that the join below has plain shuffles on both sides and Spark can split a very common line
    often = stage(keys.groupBy("key").agg(F.count_distinct("doc_id").alias("_docs"))
                  .where(F.col("_docs") >= least_docs).select("key"), "frequent-lines")
    shared = stage(keys.join(often, "key"), "shared-lines")
    cuts = shared.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    runs = LineRuns(docs.sparkSession)
    high = None
    for low in [*sorted(set(cuts), reverse=True), None]:
        batch = shared if low is None else shared.where(F.col("doc_id") >= low)
        runs.admit(batch if high is None else batch.where(F.col("doc_id") < high))
        high = low
    return (shared.join(runs.keepers(), "key").where("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def without_lines(docs: DataFrame, lost: DataFrame, least_chars: int = 20,
                  counts: bool = False) -> DataFrame:
    """The documents without the lines whose keys `lost` lists for them.

    With `counts`, the columns n_lines (before) and n_dropped are added.
    """
    names = docs.columns
    lost = lost.select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_lost"))
    joined = docs.join(lost, docs["doc_id"] == lost["_doc"], "left").select(*[docs[c] for c in names], "_lost")
    schema = StructType([*docs.schema.fields])
    if counts:
        schema.add("n_lines", "long").add("n_dropped", "long")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch["text"].cast(pa.binary()).to_pylist(),
                                  batch["_lost"].to_pylist(), strict=True):
                n = (text or b"").count(b"\n") + 1
                before.append(n)
                if keys:
                    gone = set(keys)
                    kept = [line for line, key in zip(text.split(b"\n"), keys_of_lines(text, least_chars),
                                                      strict=True) if key not in gone]
                    text, n = b"\n".join(kept), len(kept)
                dropped.append(before[-1] - n)
                texts.append(text)
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else batch[c]
                       for c in names]
            if counts:
                columns += [pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(rows, schema)
