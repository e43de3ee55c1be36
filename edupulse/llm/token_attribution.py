"""Token counts by field and line, from one encoding of each document.

Encoding fields one by one counts tokens that the model never sees, since
tokenizers join characters across their borders. So a record is put together as
it will be trained on, encoded once, and the spans of its tokens are
interval-joined to the spans of its sections. A token that crosses a border is
allocated by an explicit rule:

* "first": to the section with its first byte;
* "most": to the section with most of its bytes, the first of them on a tie.

Both keep the sum over all sections equal to the record's token count. The fields
of a record are joined by line feeds, and each line of a field is a section; a
line feed belongs to the line that it ends.

Defined results: a null field is an empty one, and an empty field is one section
that holds at most its line feed; rows with equal or null ids are counted on
their own; an empty table gives no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a file of merge ranks, and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; both arrays hold ascending byte positions and cover the same bytes."""
    starts = np.append(0, token_ends)[:-1].astype(np.int64)
    home = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends, side="left")
        for token in np.flatnonzero(last > home):
            inside = section_ends[home[token]:last[token]]
            edges = np.concatenate([[starts[token]], inside, [token_ends[token]]])
            home[token] += int(np.diff(edges).argmax())
    elif rule != "first":
        raise ValueError(f"unknown rule {rule!r}")
    return np.bincount(home, minlength=len(section_ends))


def section_tokens(docs: DataFrame, fields: Sequence[str], ranks: str, rule: str = "first") -> DataFrame:
    """(doc_id, field, line, start, n_bytes, n_tokens): a row for each line of each field.

    `start` is the line's place in the record's UTF-8 bytes.
    """
    names = pa.array(fields, pa.string())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = byte_tokens(ranks)
        for batch in batches:
            columns = [batch[f"_{k}"].to_pylist() for k in range(len(fields))]
            records, field, line, ends, counts = [], [], [], [], []
            for record in zip(*columns, strict=True):
                parts = [part or "" for part in record]
                text = "\n".join(parts)
                data = np.frombuffer(text.encode(), np.uint8)
                section_ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
                token_ends = np.cumsum(sizes[np.array(encoding.encode_ordinary(text), np.int64)])
                lines = np.array([part.count("\n") + 1 for part in parts])
                records.append(len(section_ends))
                field.append(np.repeat(np.arange(len(parts)), lines))
                line.append(np.concatenate([np.arange(n) for n in lines]))
                ends.append(section_ends)
                counts.append(allocate(token_ends, section_ends, rule))
            if not records:
                continue
            starts = np.concatenate([np.append(0, e[:-1]) for e in ends])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.repeat(np.arange(len(records)), records))),
                 names.take(pa.array(np.concatenate(field))), pa.array(np.concatenate(line), pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(np.concatenate(ends) - starts, pa.int64()),
                 pa.array(np.concatenate(counts), pa.int64())],
                ["doc_id", "field", "line", "start", "n_bytes", "n_tokens"])

    chosen = [F.col(name).cast("string").alias(f"_{k}") for k, name in enumerate(fields)]
    return docs.select(F.col("doc_id").cast("long"), *chosen).mapInArrow(
        rows, "doc_id long, field string, line long, start long, n_bytes long, n_tokens long")
