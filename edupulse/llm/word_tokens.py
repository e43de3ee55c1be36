"""Token ids of whole texts for a byte-pair vocabulary that never joins words.

The tokenizer lower-cases, drops white space and ends every word with a token of
its own, so a text's ids are the ids of its words in a row. Encoding the same
words over and over would be most of the work. A batch of texts is split into
words once, each different word is encoded once, and the ids are put together
with array operations. Words are encoded in blocks, as ids in Python lists take
many times the memory of an array.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: How the tokenizer splits a lower-cased word of printable ASCII characters; a line feed ends each word.
PARTS = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\na-z0-9]+")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def word_ids(tokenizer: Tokenizer, words: list[str], known: dict[str, list[int]]) -> list[list[int]]:
    """Ids of each word; `known` keeps those of parts for the next call.

    Plain words go straight to the vocabulary's merges, part by part. Words with
    other characters, or what could be a special token, take the whole tokenizer.
    """
    plain = [w.isascii() and w.isprintable() and "<|" not in w for w in words]
    merge = tokenizer.model.tokenize
    found, ids = [], []
    for part in PARTS.findall("".join(w.lower() + "\n" for w, p in zip(words, plain, strict=True) if p)):
        if part == "\n":
            found.append(ids)
            ids = []
            continue
        if part not in known:
            known[part] = [token.id for token in merge(part)]
        ids = ids + known[part] if ids else known[part]
    others = iter(tokenizer.encode_batch_fast(
        [w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
    ready = iter(found)
    return [next(ready) if p else next(others).ids for p in plain]


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, block: int = 20_000) -> Iterator[np.ndarray]:
    """The ids of each text, null or empty ones included. At most `block` words are encoded at a time."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten().dictionary_encode()
    sizes, flat, known = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], {}
    for first in range(0, len(words.dictionary), block):
        found = word_ids(tokenizer, words.dictionary[first:first + block].to_pylist(), known)
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        flat.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
    sizes, flat = np.concatenate(sizes), np.concatenate(flat)
    starts = np.cumsum(sizes) - sizes
    at = words.indices.to_numpy()
    bounds = split.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        own = at[first:last]
        size = sizes[own]
        ends = np.cumsum(size)
        yield flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[own] - ends + size, size)]
