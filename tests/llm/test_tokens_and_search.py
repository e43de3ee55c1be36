"""Packing, token counts, sharding, languages, containment and revisits on small inputs."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from llm.corpus import documents, no_documents, odd_documents, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edupulse.llm import (
    bin_completion,
    containment,
    hash_tree,
    kernel_language,
    revisits,
    shared,
    token_attribution,
    word_tokens,
)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("seed", range(8))
def test_packing_holds_every_piece_and_reaches_the_optimum(seed):
    rng = np.random.default_rng(seed)
    # three pieces that fill a sequence, many times over: the optimum is known
    cuts = np.sort(rng.choice(np.arange(1, 100), (40, 2), replace=True), axis=1)
    lengths = [int(n) for a, b in cuts for n in (a, b - a, 100 - b) if n]
    patterns = bin_completion.complete_bins(dict(Counter(lengths)), 100)
    held = Counter()
    for times, pattern in patterns:
        assert sum(pattern) <= 100
        for length in pattern:
            held[length] += times
    assert held == Counter(lengths)
    assert 40 <= sum(times for times, _ in patterns) <= 41


def test_packed_pieces_are_the_tokenizer_s_ids_without_gaps(spark):
    path = vocabulary("word_bpe_49k.json")
    texts = [words(i, 30 + 40 * i) for i in range(12)] + ["Don't <|startoftext|> É é ½ 12\x1c3", "", None]
    pieces = shared.stage(bin_completion.token_pieces(documents(spark, texts), path, capacity=512), "pieces")
    rows = bin_completion.pack(pieces, 512).collect()
    tokenizer, ids, offsets = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r["doc_id"]][r["piece"]] = np.frombuffer(r["ids"], "<u4").tolist()
        offsets[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((ids[i][k] for k in sorted(ids[i])), []) == want
    for places in offsets.values():
        ends = [0] + np.cumsum([n for _, n in sorted(places)]).tolist()
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512


def test_words_of_a_batch_are_encoded_in_blocks(monkeypatch):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = [" ".join(f"w{i}x{k}" for k in range(500)) for i in range(60)] + [None, "É w1x1"]
    sizes, encode = [], word_tokens.word_ids
    monkeypatch.setattr(word_tokens, "word_ids", lambda t, found, *more: sizes.append(len(found)) or encode(t, found, *more))
    found = [ids.tolist() for ids in word_tokens.encode_texts(tokenizer, pa.array(texts))]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert sum(sizes) > 30_000 and max(sizes) <= 20_000


def test_token_counts_add_up_and_follow_the_rule(spark):
    path = vocabulary("byte_bpe_50k.tiktoken")
    texts = ["one line\n\n\nand another\n", "", None, words(1, 50)]
    rows = token_attribution.section_tokens(documents(spark, texts), ("lang", "text"), path).collect()
    encoding, _ = token_attribution.byte_tokens(path)
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert sum(r["n_tokens"] for r in own) == len(encoding.encode_ordinary("en\n" + (text or "")))
        assert len(own) == 2 + (text or "").count("\n")
    ends, sections = np.array([1, 5, 7]), np.array([1, 2, 5, 7])
    assert token_attribution.allocate(ends, sections, "first").tolist() == [1, 1, 0, 1]
    assert token_attribution.allocate(ends, sections, "most").tolist() == [1, 0, 1, 1]


def test_shards_follow_weights_and_only_the_new_one_takes_documents(spark):
    tree = [(0, 0, 0, 1.0), (0, 1, 1, 3.0), (1, 0, 2, 2.0), (1, 0, 3, 2.0)]
    ids = spark.range(8000).withColumnRenamed("id", "doc_id")
    before = hash_tree.place(ids, tree, "shard")
    both = hash_tree.place(before, hash_tree.with_new_shard(tree), "grown").toPandas()
    assert np.allclose(both["shard"].value_counts().sort_index() / 1000, [1, 3, 2, 2], atol=0.25)
    assert set(both[both["shard"] != both["grown"]]["grown"]) == {4}
    heavier = hash_tree.place(before, [*tree[:3], (1, 0, 3, 4.0)], "grown").toPandas()
    moved = heavier[heavier["shard"] != heavier["grown"]]
    assert len(moved) and set(moved["grown"]) <= {2, 3}


def test_numbers_have_no_gaps_however_groups_are_spread(spark):
    rows = shared.stage(spark.range(3000).select((F.col("id") % 7 % 3).alias("g"), "id"), "rows")
    for per_task in (10_000, 100):
        found = shared.number_rows(rows, ["g"], "n", per_task).toPandas()
        assert all(sorted(own["n"]) == list(range(len(own))) for _, own in found.groupby("g"))


def test_languages_are_told_apart_on_held_out_texts(spark):
    def text(lang, seed):
        rng = np.random.default_rng(seed)
        parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ö"], "zz": ["ou", "eau", "é", "tion"]}
        return " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(12))
    langs = ["xx", "yy", "zz"] * 40
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(langs)] + [(900, "12 !", None), (901, None, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = kernel_language.train(docs, F.col("doc_id") < 60)
    found = {r["doc_id"]: r for r in kernel_language.identify(docs, model).collect()}
    assert np.mean([found[i]["lang_pred"] == langs[i] for i in range(60, 120)]) > 0.95
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_items_are_found_in_long_documents(spark):
    items = [words(100 + i, 12 + i) for i in range(6)] + ["too short", "", None, "!!"]
    texts = [words(i, 2000) + " " + items[i].upper().replace(" ", ", ") + ". " + words(50 + i, 900) for i in range(5)]
    partly = items[5].split()
    texts += [" ".join(partly[:15]), " ".join(partly[:8]), "Too short!", None, "", "too short for this"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = containment.contained_items(documents(spark, texts), tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {*((i, i) for i in range(5)), (5, 5), (7, 6)}


# A crawl log made up for the test.
CAPTURES = [
    (1, "http://www.Site.org:80/a?y=2&x=1#top", 10, 200, {"ETag": 'W/"1"', "Content-Length": "9", "Age": "1"}),
    (2, "https://site.org/a?x=1&y=2", 20, 304, {"etag": '"1"', "Content-Length": "0", "AGE": "5"}),
    (3, "http://site.org/a?x=1&y=2", 30, 200, {"Last-Modified": "mon"}),
    (4, "http://site.org/a?x=1&y=2", 30, 304, {"ETag": '"1"'}),
    (5, "http://site.org/a?x=1&y=2", 40, 304, {"Last-Modified": "tue"}),
    (6, "http://site.org/a?x=1&y=2", 50, 304, None),
    (7, "http://site.org/b", 50, 304, {"ETag": '"1"'}),
    (8, None, 50, 304, {"ETag": '"1"'}), (9, "http://site.org/a?x=1&y=2", None, 304, None),
]


def test_revisits_take_the_latest_earlier_response(spark):
    records = spark.createDataFrame(CAPTURES, "record_id long, url string, at long, status int, headers map<string,string>")
    found = {r["record_id"]: r for r in revisits.resolve(
        records.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert {i: (r["source_id"], r["outcome"]) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (1, "resolved"), 5: (3, "changed"), 6: (3, "unchecked"),
        7: (None, "missing"), 8: (None, "missing"), 9: (None, "missing")}
    assert found[2]["headers"] == {"etag": '"1"', "content-length": "9", "age": "5"}


def test_repeated_captures_are_resolved_once_each(spark):
    rows = [CAPTURES[0]] * 2 + [CAPTURES[1]] * 3
    records = spark.createDataFrame(rows, "record_id long, url string, at long, status int, headers map<string,string>")
    found = revisits.resolve(records.withColumn("captured_at", F.timestamp_seconds("at"))).collect()
    assert [(r["record_id"], r["source_id"], r["outcome"]) for r in found] == [(2, 1, "resolved")] * 3


def test_a_busy_url_is_spread_over_ranges(spark):
    rows = spark.range(4000).select(F.lit("u").alias("key"), F.col("id").alias("time"), F.col("id").alias("record_id"),
                                    (F.col("id") % 1000 == 7).alias("full"))
    found = revisits.latest_responses(rows.repartition(8)).toPandas()
    assert len(found) == 4000 - 4 - 7
    assert (found["source_id"] == (found["record_id"] - 7) // 1000 * 1000 + 7).all()


def test_odd_and_empty_tables(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    path, ranks = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.tiktoken")
    tree = hash_tree.even_tree(2, 2, 2)
    items = spark.createDataFrame([(1, words(2, 40)), (1, words(2, 40)), (None, "x"), (2, None)], "item_id long, text string")
    model = kernel_language.train(docs, F.lit(True))
    assert containment.contained_items(docs, items).count() == 2
    for operator in (lambda d: bin_completion.pack(shared.stage(bin_completion.token_pieces(d, path), "p")),
                     lambda d: hash_tree.sharded(d, tree), lambda d: kernel_language.identify(d, model),
                     lambda d: kernel_language.identify(d, kernel_language.train(none, F.lit(True)))):
        assert operator(docs).count() >= docs.count() and operator(none).count() == 0
    assert token_attribution.section_tokens(docs, ("text",), ranks).count() == docs.count() + 2
    assert token_attribution.section_tokens(none, ("text",), ranks).count() == 0
    assert containment.contained_items(none, items).count() == 0
