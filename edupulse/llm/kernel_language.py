"""Language identification with string kernels.

Two texts are as similar as the number of different character n-grams of one to
four characters that both have (a blended-spectrum presence kernel), divided by
the geometric mean of their own numbers. A bounded sample of labelled texts
trains the classifier: some of them are Nystroem landmarks, whose kernel matrix
maps every text to a vector, and ridge regression on these vectors has one
output per language. The similarity of a text to the landmarks is a matrix
product over n-gram presence, so landmarks and regression weights multiply to
one small matrix, and a batch of texts is scored by a single product.

N-grams are counted in tables of 2^18 places, by a hash of lower-cased
characters. Defined results: a null text or one without letters is `und` with
score 0, and so is every text if there is nothing to learn from; on equal scores
the language first in the alphabet wins. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1 << 18
ORDERS = 4
UNKNOWN = "und"


def presence(text: str) -> np.ndarray:
    """Which places of the n-gram tables a text fills, one table per n."""
    data = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    table = np.zeros((ORDERS, PLACES), bool)
    codes = np.zeros(len(data), np.uint32)
    for n in range(min(ORDERS, len(data))):
        codes = codes[:len(data) - n] * np.uint32(0x9E3779B1) + data[n:] + np.uint32(1)
        table[n, (codes ^ codes >> np.uint32(15)) & np.uint32(PLACES - 1)] = True
    return table.reshape(-1)


@dataclass
class Languages:
    """Regression weights [n-gram, language] for the n-grams that landmarks have."""

    names: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        held = np.zeros((len(texts), len(self.grams)), np.float32)
        size = np.ones((len(texts), 1), np.float32)
        for row, text in enumerate(texts):
            table = presence(text)
            held[row] = table[self.grams]
            size[row] = max(np.count_nonzero(table), 1)
        return held @ self.weights / np.sqrt(size)


def fit(texts: list[str], langs: list[str], landmarks: int, ridge: float) -> Languages:
    """Ridge regression on Nystroem features; the first `landmarks` texts are the landmarks."""
    names = sorted(set(langs))
    if not names:
        return Languages([], np.zeros(0, int), np.zeros((0, 0), np.float32))
    tables = [np.flatnonzero(presence(t)) for t in texts]
    grams = np.unique(np.concatenate(tables[:landmarks]))
    held = np.zeros((len(texts), len(grams)), np.float32)
    for row, table in enumerate(tables):
        at = np.searchsorted(grams, table)
        at[at == len(grams)] = 0
        held[row, at[grams[at] == table]] = 1
    held /= np.sqrt([[max(len(t), 1)] for t in tables]).astype(np.float32)
    marks = held[:landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = (held @ marks.T) @ root
    wanted = np.array([[lang == name for name in names] for lang in langs], float)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
    return Languages(names, grams, (marks.T @ (root @ solved)).astype(np.float32))


def train(docs: DataFrame, usable: Column, per_language: int = 400, landmarks: int = 300,
          ridge: float = 0.1) -> Languages:
    """Learn from at most `per_language` usable documents of each language, chosen by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy("_draw", "doc_id")
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = (labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("_draw"))
              .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
              .select("doc_id", "_draw"))
    rows = (labelled.join(chosen, "doc_id").select("_draw", "doc_id", "lang", "text").collect())
    rows.sort(key=lambda r: (r["_draw"], r["doc_id"], r["lang"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], landmarks, ridge)


def identify(docs: DataFrame, model: Languages, batch_size: int = 64) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each text."""
    names = np.array([*model.names, UNKNOWN])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            for first in range(0, len(texts), batch_size):
                part = texts[first:first + batch_size].to_pylist()
                known = [k for k, t in enumerate(part) if t and model.names and any(map(str.isalpha, t))]
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if known:
                    found = model.scores([part[k] for k in known])
                    best[known] = found.argmax(axis=1)
                    score[known] = np.clip(found.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:first + batch_size], pa.array(names[best].tolist()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, lang_pred string, score double")
