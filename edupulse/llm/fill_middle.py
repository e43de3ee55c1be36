"""Fill-in-the-middle training texts: a text's middle is moved behind its end.

A text is cut at random line ends into prefix, middle and suffix. A model that
is trained on the rearranged text learns to write the middle from both sides.
The work is done on whole Arrow batches: texts are split into lists of lines,
the lists are flattened with the number of their text, each line gets its place
and thereby its role, and the lines of each role are put in lists again and joined.

Forms: `psm` is prefix, suffix, middle and `spm` is suffix, prefix, middle, each
behind its marker. Texts that hold a marker themselves stay as they are (`plain`),
so every output leads back to exactly one text (`restored`).

Defined results: null and empty texts are plain with no lines. The cuts depend on
the seed and the id alone, so a repeated row gives the same output, and a null id
counts as empty text. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are rearranged at once; a longer text is one portion.
PORTION = 1 << 25


def lines_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every line with its line feed: the row of its text, its place there from 0, and the line."""
    split = pc.split_pattern(texts, "\n")
    rows, parts = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    sizes = pc.list_value_length(split).to_numpy()
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = places == sizes[rows] - 1
    units = pc.binary_join_element_wise(parts, pc.if_else(pa.array(last), "", "\n"), "")
    some = pc.greater(pc.binary_length(units), 0)
    some_rows = some.to_numpy(zero_copy_only=False)
    return rows[some_rows], places[some_rows], units.filter(some)


def joined(rows: np.ndarray, units: pa.Array, chosen: np.ndarray, n_texts: int) -> pa.Array:
    """For each text its chosen lines, joined."""
    ends = np.cumsum(np.bincount(rows[chosen], minlength=n_texts))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, "")


def rearrange(ids: pa.Array, texts: pa.Array, draws: list[np.ndarray], fim_percent: int,
              spm_percent: int) -> pa.RecordBatch:
    """The rearranged texts of one portion; `draws` holds four random numbers for each text."""
    texts = texts.cast(pa.string()).fill_null("")
    rows, places, units = lines_of(texts)
    n = np.bincount(rows, minlength=len(texts))
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    roles = (places >= cuts[0][rows]).astype(int) + (places >= cuts[1][rows])
    prefix, middle, suffix = (joined(rows, units, roles == role, len(texts)) for role in range(3))
    marked = pc.match_substring_regex(texts, "|".join([PREFIX, SUFFIX, MIDDLE])).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (draws[2] % 100 >= fim_percent))
    spm = pa.array(draws[3] % 100 < spm_percent)
    psm_text = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm_text = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
         *[pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)],
         pc.if_else(plain, texts, pc.if_else(spm, spm_text, psm_text))],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of portions that hold about PORTION bytes each."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // PORTION
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
    yield from zip(starts, np.diff(np.append(starts, len(part))), strict=True)


def rearranged(docs: DataFrame, seed: int, fim_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    `fim_percent` of the texts are rearranged, `spm_percent` of these begin with the suffix.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size in portions(batch["text"]):
                ids, texts, *numbers = batch.slice(first, size).columns
                yield rearrange(ids, texts, [d.to_numpy() for d in numbers], fim_percent, spm_percent)

    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    middle = F.substring_index(output, MIDDLE, -1)
    # what stands between the first marker and the second, and behind the second
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    parts = F.split(F.substring_index(output, MIDDLE, 1), second)
    first = F.substring(parts[0], F.lit(len(PREFIX) + 1), F.length(parts[0]))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, parts[1])) \
        .otherwise(F.concat(parts[1], middle, first))
