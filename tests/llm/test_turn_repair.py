"""Conversation repair against a search through all edits. The turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from edupulse.llm import turn_repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string, key string"


def plain_repair(turns):
    """Cheapest edits by Dijkstra's algorithm over whole audit strings; turns are (role, fault)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (i, roles[-1:])
        if state in done:
            continue
        done.add(state)
        options = [("I", 5, i, r) for r in "ua"]
        if i < len(turns):
            role, fault = turns[i]
            options.append(("D", 2, i + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [("K", extra, i + 1, role[:1] or "o")] + [("R", 1 + extra, i + 1, r) for r in "ua"]
        for name, price, j, role in options:
            if re.fullmatch("(s?(ua)*u?)", roles + role):
                heapq.heappush(heap, (cost + price, audit + name, j, roles + role))
    raise AssertionError


def plain_summary(rows):
    rows = [(-1 if t is None else t, *[" " if cell is None else cell for cell in (r, x)]) for t, r, x in rows]
    rows = sorted((t, r, hashlib.md5(x.encode()).hexdigest(), x) for t, r, x in rows)
    seen, turns = set(), []
    for _, role, _, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, fault))
    cost, audit = plain_repair(turns)
    kept, i = [], 0
    for edit in audit:
        needed = "assistant" if kept and kept[-1].startswith("u") else "user"
        if edit == "I":
            kept.append(needed + ":")
            continue
        if edit != "D":
            kept.append((rows[i][1] if edit == "K" else needed) + ":" + rows[i][3])
        i += 1
    numbers = {t for t, *_ in rows if t >= 0}
    initials = [role[:1] for role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == fault for _, f in turns) for fault in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit, "\n".join(kept))


@pytest.mark.parametrize("seed", range(3))
def test_edits_are_the_cheapest_and_first_of_equals(seed):
    rng = random.Random(seed)
    for _ in range(400):
        signs = "".join(rng.choice("suaoSUAOxuaua") for _ in range(rng.randint(0, 11)))
        turns = [({"x": "u"}.get(c, c.lower()), "blank" if c == "x" else "truncated" if c.isupper() else "") for c in signs]
        assert turn_repair.cheapest_edits(signs) == plain_repair(turns), signs


def test_long_conversations_take_linear_time():
    cost, audit = turn_repair.cheapest_edits("ua" * 5000 + "u" + "ua" * 5000 + "s" + "uA" * 300)
    assert len(audit) >= 20_000 and cost > 0


def conversations():
    rng = random.Random(7)
    texts = ["Yes.", "No", "Why?", " ", "", "Well!\n", "ok . ", None]
    found = {}
    for i in range(120):
        roles = ["user", "assistant"] * 5 if i % 3 else ["system", "user", "assistant", "user", "assistant", None, "tool", ""]
        found[i] = [(t if rng.random() < 0.9 else None, roles[t % len(roles)], rng.choice(texts) if rng.random() < 0.5 else f"Turn {t}.")
                    for t in range(rng.randint(1, 9)) if rng.random() < 0.9 for _ in range(1 + (rng.random() < 0.1))]
    return {i: rows for i, rows in found.items() if rows}


def test_repaired_conversations_equal_a_plain_version(spark):
    wanted = conversations()
    rows = [(i, *turn, "other", "other") for i, turns in wanted.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = turn_repair.repairs(table)
    turns = {}
    for r in turn_repair.repaired_turns(table, found).orderBy("conv_id", "place").collect():
        turns.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
        assert r["sha256_so_far"] == hashlib.sha256("\n".join(turns[r["conv_id"]]).encode()).hexdigest()
    assert {r["conv_id"]: (*r[1:], "\n".join(turns.get(r["conv_id"], []))) for r in found.collect()} == {
        i: plain_summary(turns) for i, turns in wanted.items()}


def test_null_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, None, None, None, None, None), (None, 1, "user", "Hi.", None, None)], SCHEMA)
    found = turn_repair.repairs(table)
    assert [tuple(r) for r in found.collect()] == [(None, 0, 1, 0, 0, 1, 4, "DD")]
    assert turn_repair.repaired_turns(table, found).count() == 0
    none = table.where("false")
    assert turn_repair.repairs(none).count() == turn_repair.repaired_turns(none, turn_repair.repairs(none)).count() == 0
