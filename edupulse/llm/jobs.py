"""One function per corpus job: (spark, data folder) -> result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm import (
    bin_completion,
    bottom_sketches,
    containment,
    fill_middle,
    hash_tree,
    kernel_language,
    line_runs,
    quality_trees,
    simhash_bytes,
    suffix_groups,
    token_attribution,
)
from edupulse.llm.shared import read_table, stage


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return quality_trees.judge(docs, quality_trees.train(docs, read_table(spark, folder, "labels")))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a later document also has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_runs.without_lines(docs, line_runs.repeated_lines(docs), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    found = simhash_bytes.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return containment.contained_items(read_table(spark, folder, "documents"),
                                       read_table(spark, folder, "benchmark"))


def tokenizer_file(name: str) -> str:
    """A file of the folder with tokenizer vocabularies, TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 4096 tokens."""
    pieces = bin_completion.token_pieces(read_table(spark, folder, "documents"),
                                         tokenizer_file("word_bpe_49k.json"))
    return bin_completion.pack(stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards: four regions with three racks of two shards each."""
    found = hash_tree.sharded(read_table(spark, folder, "documents"), hash_tree.even_tree(4, 3, 2))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum of the id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = kernel_language.identify(docs, kernel_language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by field and line, when it is trained on with its source and language."""
    return token_attribution.section_tokens(read_table(spark, folder, "documents"), ("source", "lang", "text"),
                                            tokenizer_file("byte_bpe_50k.tiktoken"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte passages that also start elsewhere."""
    found = suffix_groups.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
                        (F.col("n_bytes") - F.col("n_removed")).alias("kept_bytes"))


def document_fill_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as checksums of the result and of the way back."""
    found = fill_middle.rearranged(read_table(spark, folder, "documents"), seed=7)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by shared four-word shingles; the smallest id of a group is kept."""
    found = bottom_sketches.near_duplicates(read_table(spark, folder, "documents"), shingle=4)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
