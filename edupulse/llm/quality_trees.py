"""Quality rules: fixed limits, then boosted trees over document statistics.

`statistics` counts words, symbols, repeated lines and repeated passages of
whole texts. `fit_trees` boosts small regression trees on labelled documents;
along chosen statistics the score may only fall (more symbols never make a
document better). A model is a set of flat node arrays, so that a batch of
documents descends all trees at once. Models are small and go to the tasks by
closure; texts are read once and nothing is shuffled.

Defined results: a null or empty text has no words and fails the fixed limits;
equal texts get equal verdicts; without labelled documents of both kinds the
trees accept everything. Other columns of the documents are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Model inputs, and the direction in which the score may move as each grows.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeat_share": -1, "upper_share": -1, "marks_per_word": -1, "words_per_line": 0}
VERDICT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, kept boolean, score double")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of `window` words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (ids[k:k + n] ^ (ids[k:k + n] >> np.uint64(29)))
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def document_counts(text: bytes | None) -> tuple[list[int], list[float]]:
    """The five counts of a text, and the model's inputs."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    n = len(words)
    data = np.frombuffer(text, np.uint8)
    chars = sum(map(len, words)) - int(((data & 0xC0) == 0x80).sum())
    symbols = sum(text.count(bytes([s])) for s in SYMBOLS)
    full = [line for line in lines if line and not line.isspace()]
    repeats = len(full) - len(set(full))
    again = repeated_words(words)
    upper = int(((data >= 65) & (data <= 90)).sum())
    marks = text.count(b"!") + text.count(b"?")
    some = max(n, 1)
    return ([n, chars, symbols, repeats, again],
            [np.log1p(n), chars / some, symbols / some, repeats / max(len(full), 1), again / some,
             upper / max(chars, 1), marks / some, n / max(len(full), 1)])


def statistics_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    found = [document_counts(t) for t in texts]
    return (np.array([f[0] for f in found], np.int64).reshape(-1, len(COUNTS)),
            np.array([f[1] for f in found], float).reshape(-1, len(FEATURES)))


@dataclass
class Trees:
    """Complete binary trees as arrays [tree, node]; node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    rate: float

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of good quality per row."""
        trees = np.arange(self.feature.shape[0])
        node = np.zeros((len(inputs), len(trees)), int)
        for _ in range(int(np.log2(self.feature.shape[1] + 1)) - 1):
            at = self.feature[trees, node]
            right = np.take_along_axis(inputs, at, axis=1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.start + self.rate * self.value[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(inputs: np.ndarray, good: np.ndarray, directions: list[int], n_trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0,
              least: float = 2.0) -> Trees:
    """Boost trees on the logistic loss.

    `directions` has +1 or -1 for inputs along which the score may only rise or
    fall. A split that would break this is not taken, and the values below a
    split stay on their side of its midpoint, so the whole tree keeps the rule.
    """
    nodes = 2 ** (depth + 1) - 1
    rows, width = inputs.shape
    share = np.clip(good.mean() if rows else 1.0, 1e-3, 1 - 1e-3)
    model = Trees(np.zeros((n_trees, nodes), int), np.full((n_trees, nodes), np.inf),
                  np.zeros((n_trees, nodes)), float(np.log(share / (1 - share))), rate)
    if not rows or good.min() == good.max():
        return model
    cuts = [np.unique(np.quantile(inputs[:, f], np.linspace(0, 1, bins + 1)[1:-1]))
            for f in range(width)]
    binned = np.stack([np.searchsorted(c, inputs[:, f]) for f, c in enumerate(cuts)], axis=1)
    total = np.full(rows, model.start)
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = good - p, p * (1 - p)
        bounds = {0: (-np.inf, np.inf)}
        node = np.zeros(rows, int)
        for k in range(nodes):
            low, high = bounds[k]
            inside = node == k
            g, h = gradient[inside].sum(), weight[inside].sum()
            model.value[tree, k] = np.clip(g / (h + ridge), low, high)
            if k >= nodes // 2:
                continue
            best = (1e-6, None, None, None)
            for f in range(width):
                size = len(cuts[f]) + 1
                gl = np.cumsum(np.bincount(binned[inside, f], gradient[inside], size))[:-1]
                hl = np.cumsum(np.bincount(binned[inside, f], weight[inside], size))[:-1]
                left = np.clip(gl / (hl + ridge), low, high)
                right = np.clip((g - gl) / (h - hl + ridge), low, high)
                gain = gl**2 / (hl + ridge) + (g - gl)**2 / (h - hl + ridge) - g**2 / (h + ridge)
                allowed = (directions[f] * (right - left) >= 0) & (np.minimum(hl, h - hl) * 4 >= least)
                if allowed.any() and (top := np.where(allowed, gain, -1).argmax()) is not None \
                        and gain[top] > best[0]:
                    best = (gain[top], f, top, (left[top] + right[top]) / 2)
            _, f, cut, middle = best
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            if f is None:
                node[inside] = 2 * k + 1
                continue
            model.feature[tree, k], model.threshold[tree, k] = f, cuts[f][cut]
            node[inside] = 2 * k + 1 + (binned[inside, f] > cut)
            if directions[f]:
                below, above = (low, middle), (middle, high)
                bounds[2 * k + 1], bounds[2 * k + 2] = (below, above) if directions[f] > 0 else (above, below)
        total += rate * model.value[tree, node]
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Trees:
    """Fit the trees on at most `sample` labelled documents, chosen by a hash of their ids.

    The sample is bounded by that parameter, so its ids may be broadcast.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").alias("_good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = statistics_of(batch["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["_good"], pa.array(found.tolist(), pa.list_(pa.float64()))], ["good", "inputs"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("_good", "text").mapInArrow(inputs, "good int, inputs array<double>").collect())
    return fit_trees(np.array([r.inputs for r in rows], float).reshape(-1, len(FEATURES)),
                     np.array([r.good for r in rows], float), list(FEATURES.values()))


def verdicts(texts: list[bytes | None], trees: Trees, least_words: int, most_repeats: int,
             threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, base_failed, kept and score of each text."""
    counts, inputs = statistics_of(texts)
    failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeats * counts[:, 0])
    score = trees.score(inputs)
    return counts, failed, ~failed & (score >= threshold), score


def judge(docs: DataFrame, trees: Trees, least_words: int = 20, most_repeats: int = 30,
          threshold: float = 0.5) -> DataFrame:
    """One row per document: its counts, whether it fails the limits, and the verdict.

    A document fails with fewer than `least_words` words, or with more than
    `most_repeats` percent of its words in repeated passages.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept, score = verdicts(
                batch["text"].cast(pa.binary()).to_pylist(), trees, least_words, most_repeats, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c) for c in counts.T], pa.array(failed), pa.array(kept),
                 pa.array(score)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, VERDICT_SCHEMA)


def keep_good(docs: DataFrame, trees: Trees, least_words: int = 20, most_repeats: int = 30,
              threshold: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, kept, _ = verdicts(
                batch["text"].cast(pa.binary()).to_pylist(), trees, least_words, most_repeats, threshold)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(rows, docs.schema)
