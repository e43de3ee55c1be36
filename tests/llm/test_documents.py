"""Operators that judge, cut or group documents, against plain versions on small texts."""

import hashlib

import numpy as np
import pytest
from llm.corpus import documents, no_documents, odd_documents, words
from pyspark.sql import functions as F

from edupulse.llm import line_runs, quality_trees, simhash_bytes, suffix_groups


def plain_lines(texts, least_chars=20, least_docs=3):
    def key(line):
        line = line.strip(" \t\n\r\x0b\x0c")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                holders.setdefault(key(line), set()).add(i)
    return ["\n".join(line for line in (text or "").split("\n")
                      if len(holders.get(key(line), ())) < least_docs or max(holders[key(line)]) == i)
            for i, text in enumerate(texts)]


def test_shared_lines_stay_in_the_last_document_only(spark):
    shared, twice = "A line that many documents share", "a line that two documents share"
    texts = [f"{shared}\nown {i}\n  {shared.upper()}\t\n{twice if i < 2 else ''}" for i in range(9)]
    texts += ["É" + "x" * 18, "É" + "x" * 18, "É" + "x" * 18, "é" + "x" * 19, "É" + "x" * 19]
    docs = documents(spark, texts)
    lost = line_runs.repeated_lines(docs)
    kept = {r["doc_id"]: r["text"] for r in line_runs.without_lines(docs, lost).collect()}
    assert [kept[i] for i in range(len(texts))] == plain_lines(texts)


def test_line_runs_merge_levels_and_admit_keys_once(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    for n in range(5):
        runs.admit(spark.createDataFrame([(bytes([k]), 100 - n) for k in range(n, n + 4)], "key binary, doc_id long"))
    keepers = {r["key"][0]: r["keeper"] for r in runs.keepers().collect()}
    assert keepers == {0: 100, 1: 100, 2: 100, 3: 100, 4: 99, 5: 98, 6: 97, 7: 96}
    assert runs.keepers().count() == 8 and len(runs.levels) > 1


def test_simhash_groups_equal_all_pairs(spark):
    base = words(3, 400).split()
    texts = [" ".join(base[:i * 7] + ["new"] + base[i * 7:]) for i in range(25)]
    texts += [words(i, 60) for i in range(50, 80)] + ["", None, texts[0]]
    prints = [simhash_bytes.fingerprint(t.encode() if t else None, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    found = {r["doc_id"]: r["component_id"] for r in simhash_bytes.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 3


def test_fingerprint_index_is_never_broadcast(spark):
    """Every entry stands in many lists, so even a small table of fingerprints makes an index too large for one process."""
    entries = spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    pairs = simhash_bytes.close_pairs(entries, 4)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def assert_repeats_are_removed(spark, texts):
    data = [(t or "").encode() for t in texts]
    starts = {}
    for i, text in enumerate(data):
        for k in range(len(text) - 399):
            starts.setdefault(text[k:k + 400], []).append((i, k))
    gone = [np.zeros(len(t), bool) for t in data]
    for places in starts.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k:k + 400] = True
    found = {r["doc_id"]: r for r in suffix_groups.without_repeats(documents(spark, texts)).collect()}
    for i, text in enumerate(data):
        kept = bytes(b for b, out in zip(text, gone[i], strict=True) if not out)
        assert (found[i]["n_removed"], bytes(found[i]["kept"] or b"")) == (gone[i].sum(), kept)
        assert found[i]["n_spans"] == (np.diff(np.append(0, gone[i].astype(int))) == 1).sum()


def test_passages_that_start_twice_are_removed(spark):
    passage = words(9, 200)[:700]
    texts = ["left " + passage + " right", passage[100:650] + words(4, 50), "é" * 350, words(5, 300), None,
             "ab " * 400, passage[:399], words(6, 200), words(6, 200)]
    assert_repeats_are_removed(spark, texts)


def strings_to_sort(monkeypatch):
    """The tables of strings that are sorted in tasks, filled as the operator runs."""
    seen, sort = [], suffix_groups.spans_in_strings
    monkeypatch.setattr(suffix_groups, "spans_in_strings", lambda strings, least: seen.append(strings) or sort(strings, least))
    return seen


def test_no_task_sorts_all_strings_around_a_common_passage(spark, monkeypatch):
    footer = words(11, 200)[:600]
    texts = [words(1000 + i, 80) + footer + words(5000 + i, 80) for i in range(1100)]
    texts += [texts[0][-900:-100], texts[1][150:1000]]
    seen = strings_to_sort(monkeypatch)
    assert_repeats_are_removed(spark, texts)
    assert seen[0].groupBy("gram").count().where("count > 1000").count() == 0


def test_copies_of_a_text_are_sorted_once(spark, monkeypatch):
    text = words(12, 300)
    seen = strings_to_sort(monkeypatch)
    assert_repeats_are_removed(spark, [text] * 40 + [text[:700] + "edited" + text[700:]])
    assert 0 < seen[0].count() == seen[0].select("gram", "text_key", "first").distinct().count()


@pytest.mark.parametrize("text", [b"", b"a", b"aaaa", b"banana", b"abcabcab", bytes(range(256)), b"\xff\x00\xff"])
def test_suffix_array_sorts_all_suffixes(text):
    assert suffix_groups.suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_quality_trees_keep_the_given_directions():
    rng = np.random.default_rng(5)
    inputs = rng.random((600, 2))
    good = (inputs[:, 0] + 0.3 * np.sin(9 * inputs[:, 1]) + rng.normal(0, 0.2, 600) < 0.6).astype(float)
    model = quality_trees.fit_trees(inputs, good, [-1, 0])
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(model.score(grid)) <= 1e-12).all()
    assert ((model.score(inputs) > 0.5) == good).mean() > 0.85


def test_document_counts():
    text = "a b c d e f g h\na b c d e f g h\n#é $ x".encode()
    counts, _ = quality_trees.document_counts(text)
    assert counts == [19, 20, 2, 1, 16]
    assert quality_trees.document_counts(None)[0] == [0, 0, 0, 0, 0]


def test_odd_documents_have_defined_results(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    trees = quality_trees.fit_trees(np.zeros((0, len(quality_trees.FEATURES))), np.zeros(0), [0] * 8)
    assert quality_trees.judge(docs, trees).where("kept").count() == 5  # the long text and four of forty words
    assert quality_trees.keep_good(docs, trees).columns == docs.columns
    assert quality_trees.judge(none, trees).count() == 0
    kept = line_runs.without_lines(docs, line_runs.repeated_lines(docs, least_docs=2), counts=True)
    assert kept.count() == docs.count() and kept.where("text is null").count() == 2
    groups = simhash_bytes.near_duplicates(docs)
    assert groups.where("doc_id in (1, 2, 3)").select("component_id").distinct().count() == 1
    assert groups.where("doc_id is null and component_id is not null").count() == 0
    repeats = suffix_groups.without_repeats(docs)
    assert repeats.where("doc_id = 7").first()["n_removed"] == 5000
    for operator in (lambda d: line_runs.without_lines(d, line_runs.repeated_lines(d)),
                     simhash_bytes.near_duplicates, suffix_groups.without_repeats):
        assert operator(none).count() == 0


def test_kept_text_is_hashed_as_bytes(spark):
    text = words(8, 10)
    row = suffix_groups.without_repeats(documents(spark, [text])).first()
    assert hashlib.sha256(row["kept"]).digest() == hashlib.sha256(text.encode()).digest()
