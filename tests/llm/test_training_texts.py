"""Rearranged texts and near-duplicates by sketches, against plain versions on small made-up texts."""

import hashlib
import re

import pytest
from llm.corpus import documents, no_documents, odd_documents, words
from pyspark.sql import functions as F

from edupulse.llm import bottom_sketches, fill_middle


def plain_fill_middle(doc_id, text, seed, fim_percent, spm_percent):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<P>|<S>|<M>", text) or draws[2] % 100 >= fim_percent:
        return len(lines), "plain", None, None, text or ""
    if draws[3] % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("fim_percent", "portion"), [(100, 1 << 25), (60, 50)])
def test_rearranged_texts_and_the_way_back(spark, monkeypatch, fim_percent, portion):
    monkeypatch.setattr(fill_middle, "PORTION", portion)
    texts = [None, "", "\n", "\n\n", "one", "one\n", "a<P>b\nc", "x<\nS>y\n<\nM>", "é½\r\n line\n\x00\n", "ends <P\n>"]
    texts += ["\n".join(words(i * 100 + k, 5) for k in range(i)) for i in range(30)]
    found = fill_middle.rearranged(documents(spark, texts), 3, fim_percent, 40)
    rows = {r["doc_id"]: r for r in found.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:] == (*plain_fill_middle(i, text, 3, fim_percent, 40), text or "")
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def plain_groups(texts, shingle, percent):
    """Sizes of the shingle sets, and the smallest index that links lead to."""
    sets = []
    for text in texts:
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        own = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in own]
        sets.append({tuple(own[i:i + shingle]) for i in range(max(1, len(own) - shingle + 1))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i]] + [group[j] for j in range(len(texts))
                                   if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])])
                 for i in range(len(texts))]
    return [(len(own), g) for own, g in zip(sets, group, strict=True)]


def edited(base, places):
    own = base.split()
    for place in places:
        own[place] = f"new{place}"
    return " ".join(own)


@pytest.mark.parametrize(("shingle", "percent"), [(4, 80), (5, 80), (2, 60)])
def test_groups_equal_a_comparison_of_all_pairs(spark, shingle, percent):
    base, short = words(1, 300), words(2, 30)
    phrase = words(3, 40)
    texts = [edited(base, range(i, 300, 31 - i)) for i in range(1, 25)] + [base.upper(), base]
    texts += [edited(short, [i]) for i in range(12)] + ["a b", "A\tb\n", "a b c", "É b", "é b", "", " \n", None]
    texts += [phrase + " " + words(100 + i, 20 + 3 * i) for i in range(15)] + [" ".join(base.split()[i:]) for i in range(0, 160, 20)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in bottom_sketches.near_duplicates(documents(spark, texts), shingle, percent).collect()}
    wanted = plain_groups(texts, shingle, percent)
    assert [found[i] for i in range(len(texts))] == wanted
    assert 20 < len({g for _, g in wanted}) < len(texts) - 10


def test_a_dense_group_does_not_compare_all_its_pairs(spark, monkeypatch):
    base = words(5, 200)
    texts = [edited(base, [(7 * i) % 200]) for i in range(200)] + [base]
    seen, estimate = [], bottom_sketches.estimated
    monkeypatch.setattr(bottom_sketches, "estimated", lambda pairs, *rest: seen.append(pairs.count()) or estimate(pairs, *rest))
    found = bottom_sketches.near_duplicates(documents(spark, texts), 4)
    assert found.select("component_id").distinct().count() == 1
    assert sum(seen) < 5 * len(texts)


def test_odd_and_empty_documents(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    texts = fill_middle.rearranged(docs, 7)
    assert texts.count() == docs.count() and texts.where("output is null").count() == 0
    groups = bottom_sketches.near_duplicates(docs)
    assert groups.count() == docs.count()
    assert {(r["doc_id"], r["component_id"]) for r in groups.collect()} == {
        (None, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)}
    assert fill_middle.rearranged(none, 7).count() == bottom_sketches.near_duplicates(none).count() == 0
