"""Packing of token sequences by bin completion.

Documents become token ids, and those longer than a sequence are cut. Only the
histogram of the lengths matters for packing, and it has at most as many rows as
a sequence has tokens, however many documents there are. Bin completion works on
it: for the largest remaining piece it enumerates the undominated ways to fill
the rest of the sequence, least waste first, and applies each as often as the
counts allow. Branches whose waste leaves no way to beat the best solution so far
are cut. Best-fit decreasing gives the first solution, and now and then completes
the branch at hand to a new one. The plan says how many
pieces of each length go to which place of which sequences, and the pieces look
up their place by their number within their length.

Defined results: a null or empty text is a document with the end token only;
rows with null or repeated ids are documents of their own; an empty table gives
no pieces. Further columns of the pieces pass through.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import length_hint

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edupulse.llm.shared import number_rows
from edupulse.llm.word_tokens import encode_texts, load_tokenizer

#: (times, lengths): so many sequences hold pieces of these lengths.
Pattern = tuple[int, tuple[int, ...]]


def _piece_batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds.values(), strict=True)],
        list(kinds))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of each document as pieces of at most `capacity` (little-endian 32-bit numbers)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   encode_texts(load_tokenizer(tokenizer), batch["text"]), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                found += [(doc_id, start // capacity, start, min(capacity, len(ids) - start),
                           ids[start:start + capacity].tobytes())
                          for start in range(0, len(ids), capacity)]
                if len(found) >= 1000:
                    yield _piece_batch(found)
                    found = []
            if found:
                yield _piece_batch(found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing on a histogram: each length goes where it leaves the smallest gap."""
    bins: dict[int, list[Pattern]] = {}
    gaps: list[int] = []

    def put(times: int, lengths: tuple[int, ...]) -> None:
        gap = capacity - sum(lengths)
        if gap not in bins:
            bins[gap] = []
            insort(gaps, gap)
        bins[gap].append((times, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(left, capacity // length)
                put(left // each, (length,) * each)
                left %= each
                continue
            gap = gaps[at]
            times, lengths = bins[gap].pop()
            if not bins[gap]:
                del bins[gap], gaps[at]
            each = min(gap // length, left)
            used = min(times, left // each)
            put(used, lengths + (length,) * each)
            if times > used:
                put(times - used, lengths)
            left -= used * each
    return [pattern for gap in bins for pattern in bins[gap]]


def fillings(counts: np.ndarray, room: int, most_waste: int, looks: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill `room`, least waste first.

    `counts` has the number of pieces of each length. As long as more than three
    of the largest pieces fit, they go in; the last three places are searched. A
    single piece that fits best dominates all fillings that waste as much or
    more: whatever stands there could stand in the piece's place. Each waste that
    is tried takes one of `looks`.
    """
    counts, head = counts.copy(), ()
    fitting = np.flatnonzero(counts[:room + 1])[::-1]
    while len(fitting) and room > 3 * fitting[0]:
        largest = int(fitting[0])
        copies = min(int(counts[largest]), room // largest - 2)
        head += (largest,) * copies
        counts[largest] -= copies
        room -= copies * largest
        fitting = np.flatnonzero(counts[:room + 1])[::-1]
    if not len(fitting):
        if room <= most_waste:
            yield head
        return
    shortest = int(fitting[-1])
    for waste in range(min(most_waste, room - shortest) + 1):
        if next(looks, None) is None:
            return
        rest = room - waste
        if counts[rest]:
            yield (*head, rest)
            return
        if rest < 2 * shortest:
            continue
        second = rest - fitting
        able = (second > 0) & (second <= fitting)
        pairs, other = fitting[able], second[able]
        good = (counts[other] > 0) & ((other != pairs) | (counts[other] > 1))
        for a, b in zip(pairs[good][:4].tolist(), other[good][:4].tolist(), strict=True):
            yield (*head, a, b)
        if good.any() or rest < 3 * shortest:
            continue
        for a in fitting[:12].tolist():
            second = rest - a - fitting
            able = (second > 0) & (second <= fitting) & (fitting <= a)
            able[able] = counts[second[able]] > 0
            for b, c in zip(fitting[able][:4].tolist(), second[able][:4].tolist(), strict=True):
                if all(counts[k] >= n for k, n in Counter((a, b, c)).items()):
                    yield (*head, a, b, c)
                    break


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the sequences.

    For every size k: pieces over capacity - k share with none of k or more,
    those over half a sequence need one each, and the pieces from k to half a
    sequence must fit into what these leave.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(counts)] = list(counts.values())
    rows, tokens = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(1, capacity // 2 + 1)
    alone, large = rows[-1] - rows[capacity - k], rows[capacity - k] - rows[half]
    gaps = large * capacity - (tokens[capacity - k] - tokens[half])
    over = tokens[half] - tokens[k - 1] - gaps
    return int((alone + large + np.maximum(0, -(-over // capacity))).max())


def complete_bins(counts: dict[int, int], capacity: int, most_looks: int = 20_000) -> list[Pattern]:
    """Patterns that hold all pieces in as few sequences as the search finds.

    The search ends when it reaches the lower bound or has tried `most_looks`
    wastes; the best solution so far stands.
    """
    best = best_fit(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    least = least_bins(counts, capacity) if counts else 0
    used = sum(times for times, _ in best)
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    # each level: the fillings still to try, and what was applied last
    levels: list[list] = []
    patterns: list[Pattern] = []
    waste, looks = 0, iter(range(most_looks))

    def open_level() -> None:
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        spare = (used - 1) * capacity - total - waste
        options = [(largest, *f) for f in islice(fillings(left, capacity - largest, spare, looks), 4)]
        left[largest] += 1
        levels.append([iter(options), None])

    if used > least:
        open_level()
    while levels and used > least and length_hint(looks):
        options, applied = levels[-1]
        if applied:
            times, lengths = applied
            for length in lengths:
                left[length] += times
            waste -= times * (capacity - sum(lengths))
            patterns.pop()
            levels[-1][1] = None
        filling = next(options, None)
        spare = (used - 1) * capacity - total - waste
        lost = capacity - sum(filling) if filling else 0
        if filling is None or lost > spare:
            levels.pop()
            continue
        times = min(int(left[length]) // n for length, n in Counter(filling).items())
        times = min(times, spare // lost) if lost else times
        for length in filling:
            left[length] -= times
        waste += times * lost
        patterns.append((times, filling))
        levels[-1][1] = (times, filling)
        if left.any() and len(levels) % 200 and length_hint(looks):
            open_level()
            continue
        rest = {int(length): int(left[length]) for length in np.flatnonzero(left)}
        whole = patterns + best_fit(rest, capacity)
        if (n := sum(times for times, _ in whole)) < used:
            best, used = whole, n
        if rest:
            open_level()
    return best


def places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first number, sequences, copies in each, first sequence, offset), sorted by the first two."""
    rows, numbers, sequence = [], Counter(), 0
    for times, lengths in patterns:
        offset = 0
        for length, copies in sorted(Counter(lengths).items(), reverse=True):
            rows.append((length, numbers[length], times, copies, sequence, offset))
            numbers[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """The pieces with `sequence_id` and `offset`.

    `pieces` has a column `length` from 1 to `capacity` and gives the same rows
    each time it is read, as a staged table does.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = places(complete_bins(counts, capacity))
    keys = plan[:, 0] << 44 | plan[:, 1]
    # a full piece carries 16 KB of ids, so few rows make a large task
    numbered = number_rows(pieces, ["length"], "_number", rows_per_task=4_000)
    names = pieces.columns
    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = np.asarray(batch["length"]), np.asarray(batch["_number"])
            _, first, _, copies, sequence, offset = plan[
                np.searchsorted(keys, length << 44 | number, side="right") - 1].T
            inside = number - first
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in names], pa.array(sequence + inside // copies),
                 pa.array(offset + inside % copies * length)], schema.names)

    return numbered.mapInArrow(rows, schema)
