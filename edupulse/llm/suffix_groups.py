"""Removal of repeated passages, found in suffix arrays built by Lyndon grouping.

A passage of `least` bytes that starts at two places is removed at both. Texts
are compared as bytes and passages never cross documents.

To bring equal passages together, every start of a passage goes by the smallest
hash among the 256-byte grams inside the passage. Equal passages have equal
smallest hashes. Neighbouring starts with the same gram form a run, and the run's
bytes are hashed as a whole. A run whose hash is alone in the corpus has no
repeats; a run whose bytes occur again is repeated entirely. What is left are
runs that share a gram but differ somewhere. Their bytes are fetched, cut
down to what another string of the gram agrees with, and sorted by `suffix_array`, and a start is repeated if a neighbour in the order agrees in
`least` bytes. Copies of a text or passage are one string there, however many
there are.

A passage that very many documents share, such as a footer, has different text
around it in each of them, so its outermost grams come with a string per document.
Strings of such a crowded gram are not sorted: hashes of their passages are counted,
which spreads one gram over all tasks. Only a block of starts whose common bytes occur
again is looked at passage by passage.

`suffix_array` takes linear time. Its first part refines groups of suffixes from
the largest down, until each group shares its Lyndon prefix: it looks up the
previous smaller suffix of every member and moves that one up within its group.
The second part runs through the order once and emits each suffix into its group
as the suffix behind its Lyndon prefix comes up.

Defined results: null and empty texts stay as they are with no bytes removed;
texts are joined by their checksum, so null or repeated ids do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.shared import stage

GRAM = 256
#: Bytes that are sorted together, if a single gram's strings are not more; short lists stay in the CPU's cache.
BLOCK = 1 << 12
#: Different strings of one gram that are sorted together in one task at most.
CROWD = 1000
#: Starts of such a crowded gram's strings that are looked at together.
STEP = 12


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of `text` in ascending order."""
    data = np.append(np.frombuffer(text, np.uint8).astype(np.int16) + 1, 0)
    order = np.argsort(data, kind="stable")
    n, ranked = len(data), data[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    slots, place = order.tolist(), np.argsort(order, kind="stable").tolist()
    # a group is named by its first slot; `end` holds the slot behind its last
    of_slot = np.repeat(heads, np.diff(np.append(heads, n)))
    group = of_slot[np.array(place)].tolist()
    end = [0] * (n + 1)
    for head, behind in zip(heads.tolist(), [*heads[1:].tolist(), n], strict=True):
        end[head] = behind
    smaller = [-1] * n

    def raise_members(chosen: list[int]) -> None:
        """Move these suffixes to the upper end of their groups, as new groups."""
        before: dict[int, int] = {}
        for j in chosen:
            g = group[j]
            top = end[g] - 1
            before.setdefault(g, top + 1)
            end[g] = top
            at, other = place[j], slots[top]
            slots[at], place[other] = other, at
            slots[top], place[j] = j, top
        heads_of = {g: end[g] for g in before}
        for g, behind in before.items():
            end[heads_of[g]] = behind
        for j in chosen:
            group[j] = heads_of[group[j]]

    last = n
    while last:
        first = group[slots[last - 1]]
        if last - first == 1:
            i = slots[first]
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                g = group[j]
                top = end[g] - 1
                if top > g:
                    at, other = place[j], slots[top]
                    slots[at], place[other] = other, at
                    slots[top], place[j] = j, top
                    end[g], end[top], group[j] = top, top + 1, top
        else:
            times: dict[int, int] = {}
            for i in sorted(slots[first:last]):
                j = i - 1
                while j >= 0 and group[j] >= first:
                    j = smaller[j]
                smaller[i] = j
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
            levels: dict[int, list[int]] = {}
            for j, k in times.items():
                levels.setdefault(k, []).append(j)
            for k in sorted(levels, reverse=True):
                raise_members(levels[k])
        last = first
    found, free, waiting = [n - 1] + [0] * (n - 1), list(range(n)), [True] * n
    waiting[n - 1] = False
    for k in range(n):
        j = found[k] - 1
        while j >= 0 and waiting[j]:
            waiting[j] = False
            g = group[j]
            found[free[g]] = j
            free[g] += 1
            j = smaller[j]
    return found[1:]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position, by doubling the length."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    factor, size = 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(31))


def gram_runs(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run, and its smallest gram hash.

    A run ends where the first place of the smallest gram changes, so no passage
    occurs twice in one run, not even in text that repeats itself.
    """
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    span, n = least - GRAM + 1, len(hashes)
    blocks = np.append(hashes, np.full(-n % span, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, span)
    at = np.arange(blocks.size, dtype=np.int32).reshape(-1, span)
    # a window reaches over two blocks at most: the end of one and the beginning of the next
    ahead = np.minimum.accumulate(blocks, axis=1)
    lower = np.ones(blocks.shape, bool)
    lower[:, 1:] = blocks[:, 1:] < ahead[:, :-1]
    ahead_at = np.maximum.accumulate(np.where(lower, at, 0), axis=1).ravel()[span - 1:n]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1]
    behind_at = np.minimum.accumulate(np.where(blocks == behind, at, at[-1, -1])[:, ::-1], axis=1)[:, ::-1]
    behind_at = behind_at.ravel()[:n - span + 1]
    smallest = np.where(hashes[behind_at] <= hashes[ahead_at], behind_at, ahead_at)
    firsts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    return firsts, np.append(firsts[1:], len(smallest)) - 1, hashes[smallest[firsts]]


def runs_of(texts: DataFrame, least: int) -> DataFrame:
    """(text_key, first, last, gram, content) for every run of passage starts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            keys = batch["text_key"]
            rows, firsts, lasts, grams, contents = [], [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                first, last, gram = gram_runs(text, least)
                rows.append(np.full(len(first), row))
                firsts.append(first)
                lasts.append(last)
                grams.append(gram)
                contents += [digest(text[i:j]) for i, j in zip(first.tolist(), (last + least).tolist(), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(firsts), pa.int32()),
                     pa.array(np.concatenate(lasts), pa.int32()), pa.array(np.concatenate(grams).view(np.int64)),
                     pa.array(np.array(contents, np.uint64).view(np.int64))],
                    ["text_key", "first", "last", "gram", "content"])

    return (texts.where(F.octet_length("text") >= least).select("text_key", "text")
            .mapInArrow(rows, "text_key binary, first int, last int, gram long, content long"))


def repeated_starts(strings: list[bytes], least: int) -> list[np.ndarray]:
    """For each string the starts whose `least` bytes also start elsewhere in the strings."""
    text = b"\n".join(strings)
    string_ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    order = np.array(suffix_array(text))
    order = order[string_ends[np.searchsorted(string_ends, order)] - order >= least]
    same = np.array([text[i:i + least] == text[j:j + least]
                     for i, j in zip(order[:-1].tolist(), order[1:].tolist(), strict=True)], bool)
    hits = np.sort(order[np.append(same, False) | np.append(False, same)])
    begins = np.concatenate([[0], string_ends[:-1] + 1])
    return [part - begin for part, begin in zip(np.split(hits, np.searchsorted(hits, begins[1:])), begins, strict=True)]


def longest_agreement(parts: list[bytes]) -> list[int]:
    """How many first bytes each part shares with the most similar other one: a neighbour in sorted order."""
    found = [0] * len(parts)
    order = sorted(range(len(parts)), key=parts.__getitem__)
    for i, j in pairwise(order):
        size = min(len(parts[i]), len(parts[j]))
        a, b = parts[i][:size], parts[j][:size]
        same = size if a == b else int((np.frombuffer(a, np.uint8) != np.frombuffer(b, np.uint8)).argmax())
        found[i], found[j] = max(found[i], same), max(found[j], same)
    return found


def worth_sorting(rows: list[tuple], least: int) -> list[tuple]:
    """Cut strings of one gram down to the bytes that can belong to a repeated passage.

    Repeated passages agree around the gram, so a string matters only as far as
    some other one agrees to the left and some other one to the right.
    """
    grams = [int(np.flatnonzero(gram_hashes(np.frombuffer(row[3], np.uint8)).view(np.int64) == row[0])[0])
             for row in rows]
    right = longest_agreement([row[3][at:] for row, at in zip(rows, grams, strict=True)])
    left = longest_agreement([row[3][:at][::-1] for row, at in zip(rows, grams, strict=True)])
    return [(gram, key, first + at - before, data[at - before:at + after])
            for (gram, key, first, data), at, before, after in zip(rows, grams, left, right, strict=True)
            if before + after >= least]


def spans_in_strings(strings: DataFrame, least: int) -> DataFrame:
    """(text_key, start, stop): repeated bytes, from rows (gram, text_key, first, bytes) that stand by gram."""
    def spans(block: list[tuple]) -> pa.RecordBatch:
        keys, starts, stops = [], [], []
        for (_, key, first, _), hits in zip(block, repeated_starts([row[3] for row in block], least), strict=True):
            for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
                if len(run):
                    keys.append(key)
                    starts.append(first + int(run[0]))
                    stops.append(first + int(run[-1]) + least)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int32()),
                                           pa.array(stops, pa.int32())], ["text_key", "start", "stop"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        rows = (row for batch in batches
                for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        for _, own in groupby(rows, key=lambda row: row[0]):
            block += worth_sorting(list(own), least)
            if sum(len(row[3]) for row in block) >= BLOCK:
                yield spans(block)
                block = []
        if block:
            yield spans(block)

    return strings.mapInArrow(rows, "text_key binary, start int, stop int")


def hashed_parts(strings: DataFrame, parts: Callable[[tuple], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """(gram, part, text_key, first, start): a hash of the bytes of each (start, begin, end) that `parts` gives for a row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            owners, starts, hashes = [], [], []
            for i, row in enumerate(zip(*[column.to_pylist() for column in batch.columns], strict=True)):
                for start, begin, end in parts(row):
                    owners.append(i)
                    starts.append(start)
                    hashes.append(digest(row[3][begin:end]))
            own = batch.select(["gram", "text_key", "first"]).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own["gram"], pa.array(np.array(hashes, np.uint64).view(np.int64)), own["text_key"], own["first"],
                 pa.array(starts, pa.int32())], ["gram", "part", "text_key", "first", "start"])

    found = strings.mapInArrow(rows, "gram long, part long, text_key binary, first int, start int")
    often = found.groupBy("gram", "part").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return found.join(often, ["gram", "part"])


def spans_of_crowded(strings: DataFrame, least: int) -> DataFrame:
    """(text_key, start, stop): repeated bytes, from rows (gram, text_key, first, bytes) in any order.

    The starts of a string are taken in blocks, counted from the gram, so that equal passages
    lie in blocks of the same place. What all passages of a block have in common is hashed
    first; only where that occurs again are the passages themselves. All starts of a string
    lie closer together than `least` bytes, so its repeated passages overlap and are one span
    from the first to the last.
    """
    def blocks(row: tuple) -> Iterator[tuple[int, int, int]]:
        place = int(np.flatnonzero(gram_hashes(np.frombuffer(row[3], np.uint8)).view(np.int64) == row[0])[0])
        for start in range(place % STEP - (STEP if place % STEP else 0), len(row[3]) - least + 1, STEP):
            yield start, start + STEP - 1, start + least

    def passages(row: tuple) -> Iterator[tuple[int, int, int]]:
        for block in row[4]:
            for start in range(max(0, block), min(block + STEP, len(row[3]) - least + 1)):
                yield start, start, start + least

    common = (hashed_parts(strings, blocks).groupBy("gram", "text_key", "first")
              .agg(F.collect_list("start").alias("blocks")))
    found = hashed_parts(strings.join(common, ["gram", "text_key", "first"])
                         .select("gram", "text_key", "first", "bytes", "blocks"), passages)
    return (found.groupBy("text_key", "first")
            .agg((F.col("first") + F.min("start")).alias("start"), (F.col("first") + F.max("start") + least).alias("stop"))
            .drop("first"))


def strings_of(texts: DataFrame, runs: DataFrame, least: int) -> DataFrame:
    """(gram, text_key, first, bytes): the bytes of runs (gram, text_key, first, last), each once."""
    wanted = runs.groupBy("text_key").agg(F.collect_list(F.struct("gram", "first", "last")).alias("_wanted"))
    return (texts.select("text_key", "text").dropDuplicates(["text_key"]).join(wanted, "text_key")
            .select("text_key", F.explode(F.transform(
                F.array(F.encode("text", "UTF-8")), lambda data: F.transform("_wanted", lambda run: F.struct(
                    run["gram"].alias("gram"), run["first"].alias("first"),
                    F.substring(data, run["first"] + 1, run["last"] - run["first"] + least).alias("bytes"))))[0])
                .alias("run"))
            .select("run.gram", "text_key", "run.first", "run.bytes"))


def repeated_spans(texts: DataFrame, least: int) -> DataFrame:
    """(text_key, spans): where each text has bytes of repeated passages; spans may overlap."""
    runs = stage(runs_of(texts, least), "runs")
    often = stage(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"), F.min("content").alias("_a"),
                                           F.max("content").alias("_b"))
                  .where("_n > 1").select("gram", (F.col("_a") != F.col("_b")).alias("mixed"),
                                          (F.col("_n") > CROWD).alias("common")), "grams")
    shared = stage(runs.join(often, "gram"), "shared-runs")
    contents = stage(shared.groupBy("gram", "content", "mixed", "common").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "first", "last")).alias("at")), "contents")
    whole = (shared.join(contents.where("copies > 1").select("gram", "content"), ["gram", "content"])
             .select("text_key", F.col("first").alias("start"), (F.col("last") + least).alias("stop")))
    differing = contents.where("mixed").select("gram", "at.*")
    crowded = stage(contents.where("mixed and common").groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > CROWD).select("gram"), "crowded-grams")
    strings = strings_of(texts, differing.join(crowded, "gram", "left_anti"), least)
    spans = whole.union(spans_in_strings(strings.repartition("gram").sortWithinPartitions("gram"), least))
    if not crowded.isEmpty():
        strings = stage(strings_of(texts, differing.join(crowded, "gram"), least), "crowded-strings")
        spans = spans.union(spans_of_crowded(strings, least))
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's bytes without repeated passages.

    `kept` is binary, since a passage may begin or end inside a character.
    """
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    found = texts.join(repeated_spans(texts, least), "text_key", "left").select("doc_id", "text", "spans")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
                at, parts, gone, count = 0, [], 0, 0
                for span in sorted((s["start"], s["stop"]) for s in own or ()):
                    if span[0] > at or not count:
                        parts.append(text[at:span[0]])
                        count += 1
                        at = span[0]
                    gone += max(0, span[1] - at)
                    at = max(at, span[1])
                sizes.append(len(text or b""))
                removed.append(gone)
                spans.append(count)
                kept.append(text if not count else b"".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
