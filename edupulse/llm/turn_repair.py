"""Repair of damaged conversations with as few changes as possible.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation, the assistant's last; it may also be empty. Each turn is deleted, kept or given
another role, and turns with empty text may be inserted anywhere. The cheapest edits are
found by iterative-deepening A*: a depth-first search tries edits in ASCII order (Delete,
Insert, Keep, Rerole) and gives up where the cost so far and the least cost of the remaining
turns exceed a bound, which grows until some path succeeds. The first path found is thus the
cheapest, and of equally cheap ones the first in ASCII order. States that failed are kept
with the money they had, so none is searched twice for nothing. The least cost of the
remaining turns leaves out which role came before them.

A turn is `blank` (no characters but white space), a `duplicate` (same role and text as an
earlier turn) or `truncated` (doesn't end in . ! or ?); the first that applies counts. Blank
and duplicate turns must go, truncated ones cost extra if they stay.

The search sees one letter a turn, so a conversation takes a few bytes a turn in its task.
Texts only stream through, behind a row that holds the conversation's edits.

Defined results: a null role or text is one space. Turns without a number come first; turns
with the same number stand in the order of role and the text's checksum. Repeated rows are
duplicates. A null conversation id is a conversation of its own. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of keeping a truncated turn.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 2, 5, 0, 1, 5
#: Rows that are turned into Python values at once.
PORTION = 500
#: Role that must come next, by the role before; "" stands for the beginning.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
TEXT = r"[^\x20\x09-\x0D]"


def edits_from(turns: str, i: int, role: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits at turn `i` in ASCII order: name, cost, next turn, role of the last remaining turn.

    A turn is a letter for its role (s, u, a or o), in upper case if it is truncated, or x if it must go.
    """
    turn = turns[i] if i < len(turns) else ""
    needed = NEXT[role]
    if turn:
        yield "D", DELETE, i + 1, role
    yield "I", INSERT, i, needed
    if turn and turn != "x":
        own, extra = turn.lower(), 0 if turn.islower() else TRUNCATED
        if own == needed or (own == "s" and role == ""):
            yield "K", KEEP + extra, i + 1, own
        yield "R", REROLE + extra, i + 1, needed


def least_costs(turns: str) -> list[int]:
    """For every turn the least cost of repairing it and all behind it, whatever role came before."""
    after = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}
    found = [0]
    for i in range(len(turns) - 1, -1, -1):
        own = {}
        for role in ("a", "u", "s", ""):
            own[role] = min(cost + after[new] for name, cost, _, new in edits_from(turns, i, role) if name != "I")
        for role in ("a", "u", "a", "s", ""):
            own[role] = min(own[role], INSERT + own[NEXT[role]])
        after = own
        found.append(min(own.values()))
    return found[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and names of the cheapest edits, of several the first in ASCII order."""
    least, bound = least_costs(turns), 0
    while True:
        bound, beyond, failed = max(bound, least[0]), [], {}
        path, open_edits, left = [], [edits_from(turns, 0, "")], [bound]
        at = [(0, "")]
        while open_edits:
            i, role = at[-1]
            if i == len(turns) and role in ("", "a"):
                return bound - left[-1], "".join(path)
            for name, cost, i, role in open_edits[-1]:
                money = left[-1] - cost
                if money < least[i]:
                    beyond.append(bound - money + least[i])
                elif money > failed.get((i, role), -1):
                    path.append(name)
                    at.append((i, role))
                    left.append(money)
                    open_edits.append(edits_from(turns, i, role))
                    break
            else:
                failed[at.pop()] = left.pop()
                open_edits.pop()
                if path:
                    path.pop()
        bound = min(beyond)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, key): nulls replaced, and a checksum of the text."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("key"))


def summary(conv_id: object, turns: Iterator[tuple]) -> tuple:
    """Counts and cheapest edits of one conversation, from rows (conv_id, turn, letter, fault) in order."""
    letters, faults, first, last, different = [], [], None, None, 0
    for _, turn, letter, fault in turns:
        letters.append(letter)
        faults.append(fault)
        if turn is not None and turn != last:
            first, last, different = turn if first is None else first, turn, different + 1
    marks = {"b": lambda _: "x", "d": lambda _: "x", "t": str.upper, "": str}
    cost, audit = cheapest_edits("".join(marks[fault](letter) for letter, fault in zip(letters, faults, strict=True)))
    return (conv_id, last - first + 1 - different if different else 0, *[faults.count(fault) for fault in "bdt"],
            sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in pairwise(letters)), cost, audit)


def streamed(rows: DataFrame, work: Callable, columns: str) -> DataFrame:
    """Apply `work` to the rows of each conversation, which stand together; it yields rows of conv_id and `columns`."""
    names = ["conv_id", *[column.split()[0] for column in columns.split(", ")]]

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = []

        def all_rows() -> Iterator[tuple]:
            for batch in batches:
                types[:] = [batch.schema.types[0]]
                for at in range(0, batch.num_rows, PORTION):
                    yield from zip(*[column.slice(at, PORTION).to_pylist() for column in batch.columns], strict=True)

        found = (row for conv_id, own in groupby(all_rows(), key=itemgetter(0)) for row in work(conv_id, own))
        for part in batched(found, PORTION):
            own = [list(column) for column in zip(*part, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(own[0], *types), *map(pa.array, own[1:])], names)

    return rows.mapInArrow(results, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}")


def repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: gaps in the numbers, turns by fault, illegal neighbours, cost and edits."""
    blank, truncated = ~F.col("text").rlike(TEXT), ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    turns = (ordered_turns(conversations)
             .select("conv_id", "turn", "role", "key", blank.alias("blank"), truncated.alias("truncated"))
             .repartition("conv_id"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy(F.asc_nulls_first("turn"))) > 1
    initial = F.substring("role", 1, 1)
    return streamed(
        turns.withColumn("again", earlier)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "key", "again")
        .select("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("letter"),
                F.when(F.col("blank"), "b").when(F.col("again"), "d").when(F.col("truncated"), "t").otherwise("").alias("fault")),
        lambda conv_id, own: [summary(conv_id, own)],
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def edited(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of a repaired conversation; the first row holds its edits, the others its turns."""
    role, digest, place = "", sha256(), 0
    for edit in next(rows)[-1]:
        if edit == "I":
            role, text = ROLES[NEXT[role[:1]]], ""
        else:
            _, own, text, _ = next(rows)
            if edit == "D":
                continue
            role = own if edit == "K" else ROLES[NEXT[role[:1]]]
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, place, role, text, digest.hexdigest()
        place += 1


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, place, role, text, sha256_so_far): the turns of all conversations after the edits of `repairs`.

    The checksum is that of the lines `role:text` up to this turn, so the last one is that of the whole.
    """
    turns = ordered_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    edits = found.select("conv_id", "audit")
    rows = (edits.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "key"))
    return streamed(rows.select("conv_id", "role", "text", "audit"), edited,
                    "place long, role string, text string, sha256_so_far string")
