"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next one's documents. All stages but the last
return documents with unchanged columns; where a text changes, `n_chars`
follows. The folder holds the tables `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm import bin_completion, containment, line_runs, quality_trees, simhash_bytes
from edupulse.llm.jobs import tokenizer_file
from edupulse.llm.shared import read_table, stage


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_trees.keep_good(docs, quality_trees.train(docs, read_table(spark, folder, "labels")))


def single_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a later document also has."""
    kept = line_runs.without_lines(docs, line_runs.repeated_lines(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else kept


def single_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    gone = simhash_bytes.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = containment.contained_items(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token pieces, with their place in training sequences of 4096 tokens."""
    pieces = bin_completion.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return bin_completion.pack(stage(pieces, "pieces"))


STAGES = [("quality rules", good_quality), ("line dedup", single_lines),
          ("near-duplicates", single_documents), ("benchmark decontamination", free_of_benchmarks),
          ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
