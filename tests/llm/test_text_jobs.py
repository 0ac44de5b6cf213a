"""Operators on texts against plain Python versions, on small rows with odd ones among them."""

import hashlib
import os
import re
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm import (
    exact_copies,
    fingerprints,
    language_models,
    licenses,
    mixing,
    packing,
    quality,
    repeated_passages,
    simhash,
    url_rules,
)
from shelfcast.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size long, row string"


def passage(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


# Made-up texts: copies, a shared passage, near copies, odd white space, null, empty and one very long text.
TEXTS = [
    passage(1, 60), passage(1, 60), passage(1, 60).upper(), None, "", "  \n\t ", "one", "a b c", passage(2, 40) + " " + passage(3, 30),
    passage(4, 25) + "\n" + passage(3, 30) + "\n\n" + passage(5, 9), passage(6, 400), passage(6, 400) + " end", "x " * 50,
    passage(7, 30000), "Größe\u00a0eins zwei\x0bdrei", passage(3, 13), passage(3, 12),
    "one <|endoftext|> two  <|endoftext|><|end",
]


def plain(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    rows = [(i * 7 % 100, t, [None, "b", "a"][i % 3], 5, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints(docs, texts, none):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, doc in enumerate(order):
        text, after = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[doc]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited) == (row.first_edit is None)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for t in texts.values()})
    assert fingerprints.compare_with_edits(none).count() == 0


def test_repeated_passages(docs, texts, none):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    rows = repeated_passages.remove_repeats(docs).collect()
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 0
    for row in rows:
        own, gone = words[row.doc_id], set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert repeated_passages.remove_repeats(none).count() == 0


def test_windows_of_a_frequent_word_pair_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"of the w{n}" for n in rng.integers(0, 5000, 150)) for _ in range(300)]
    texts += [texts[7][40:900], texts[8][:700] + " of the end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes = repeated_passages.packed_windows(docs.selectExpr("*", "0S text_key")).groupBy("bucket").sum("text_size").collect()
    assert max(size for _, size in sizes) < 100_000

    seen, removed = set(), {}
    for k, text in enumerate(texts):
        words = text.split(" ")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        removed[k] = len({i + j for i, w in enumerate(windows) if w in seen for j in range(13)})
        seen.update(windows)
    assert removed[300] > 100 and removed[301] > 100
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeats(docs).collect()} == removed


def test_exact_copies(docs, texts, none):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(plain(t), []).append(i)
    digests = docs.select("doc_id", exact_copies.text_digest(docs.text).alias("digest"))
    for row in exact_copies.mark_copies(digests).collect():
        own = groups[plain(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
    left = exact_copies.drop_copies(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())
    assert exact_copies.drop_copies(none).count() == 0


def test_simhash(docs, texts, none):
    prints = {}
    for i, t in texts.items():
        words = WORD.findall(plain(t))
        runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(runs)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(group.values())
    assert simhash.near_copies(none).count() == 0


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(4)
    random = np.random.default_rng(0)
    for _ in range(2000):
        bits = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
        assert any(not m & bits for m in masks)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (50, 50)], "a long, b long")
    found = {r.id: r.component_id for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {50: 40}


def test_packing(docs, texts, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.tokenizer_path()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack(packing.cut_documents(docs, path)).toPandas().sort_values(["doc_id", "piece"])
    for doc, own in rows.groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert own["length"].max() <= 1024 and (own["length"].iloc[1:] == 1024).all()
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 1024
    assert packing.pack(packing.cut_documents(none, path)).count() == 0


def test_plan_keeps_room_for_long_pieces():
    for share in (1, 100):
        pieces = np.zeros(1025, np.int64)
        pieces[[681, 341, 342]] = np.array([9000, 6000, 3000]) // share
        plan = packing.plan_sequences(pieces)
        assert sum(times for _, times in plan) == 9000 // share
        assert all(sum(times * lengths[k] for lengths, times in plan) == pieces[k] for k in (681, 341, 342))


def test_mixing(spark, none):
    random = np.random.default_rng(5)
    rows = [(i, [None, "a", "b", "c"][min(3, i % 7)], int(random.integers(0, 400))) for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == 3000 and found["shards"].map(len).max() <= 2
    found["taken"] = found["size"] * found["shards"].map(len)
    sources = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.isclose(sources["target"].sum(), 1.5 * found["size"].sum())
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all()
    assert (abs(sources["taken"] - sources["target"]) < 400).all()
    assert mixing.mix(none).count() == 0


def test_mixed_documents_keep_their_columns(docs, none):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().where("count > 2").count() == 0
    assert mixing.mixed_documents(none).count() == 0


def test_targets_share_out_what_small_sources_cannot_give():
    found = mixing.targets(pd.DataFrame({"size": [10, 100, 100], "weight": [3, 1, 2]}))
    assert np.allclose(found, [20, 295 / 3, 590 / 3])


def test_quality_learns_labels_it_has_not_seen(spark, small_dir, docs, none):
    table = spark.read.parquet(os.path.join(small_dir, "..", "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_dir, "..", "sf0.01", "labels.parquet"))
    scored = quality.score_texts(table, quality.train(table, labels)).join(labels, "doc_id").where(quality.held_out(table.doc_id))
    right = [(r.score >= quality.ACCEPTED) == r.quality for r in scored.select("score", "quality").collect()]
    assert sum(right) >= 0.95 * len(right)
    assert quality.keep_good(docs, labels.where("false")).columns == docs.columns
    assert quality.keep_good(none, labels).count() == 0


def test_language_models_prefer_the_target(spark, none):
    def table(texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    good, bad = ["the cat sat on the mat"] * 100, ["mat the on sat cat the"] * 100
    corpus = table([*good, *bad, None, ""])
    scores = [r.score for r in language_models.score_texts(corpus, table(good)).orderBy("doc_id").collect()]
    assert min(scores[:100]) > 0 > max(scores[100:200]) and scores[200:] == [0, 0]
    assert language_models.score_texts(corpus, none).count() == 202
    assert language_models.score_texts(none, corpus).count() == 0


def test_language_models_equal_plain_ones(spark):
    # Made-up texts: words of a good and of a bad kind, of both kinds, and odd ones.
    draw = np.random.default_rng(1)
    texts = [" ".join(f"{'gb'[i % 2]}{x}" for x in draw.integers(0, 30, 20)) for i in range(60)]
    texts += [texts[0], texts[1], texts[0] + "\n" + texts[1], None, "", " \t ", "new words", "new"]
    good = {i for i in range(0, 60, 2)} | {60, 63, 66}
    words = [["", *WORD.findall(t or ""), ""] for t in texts]

    def count(ids):
        return Counter(w for i in ids for w in words[i][1:]), Counter(p for i in ids for p in pairwise(words[i]))

    whole, size, vocabulary = [count(ids) for ids in (range(len(texts)), good)], [], len({w for t in words for w in t})
    size = [single.total() for single, _ in whole]
    share = (size[1] + 1) / (size[0] + 1)

    def loss(i, k):
        own = count([i] if k == 0 or i in good else [])
        single, double = whole[k][0] - own[0], whole[k][1] - own[1]
        a, b, total = 8 * share**k, 50 * share**k, 0
        for v, w in pairwise(words[i]):
            alone = (single[w] + a) / (size[k] + a * vocabulary)
            total -= log((double[v, w] + b * alone) / (single[v] + b))
        return total / (len(words[i]) - 1)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in sorted(good)], "doc_id long")
    scores = [r.score for r in language_models.score_texts(docs, target, 8, 50).orderBy("doc_id").collect()]
    expected = [loss(i, 0) - loss(i, 1) if len(words[i]) > 2 else 0 for i in range(len(texts))]
    assert np.allclose(scores, expected, atol=1e-4)
    # Half of the texts have words of their own: the target model finds them about twice as likely.
    assert np.mean(scores[:60:2]) - np.mean(scores[1:60:2]) > log(2)


def test_language_models_know_rare_pairs(spark, monkeypatch):
    # Made-up texts: each pair of words occurs 3 times, in one order in the target and in the other outside it.
    texts = [f"a{i} b{i}" if j < 3 else f"b{i} a{i}" for i in range(300) for j in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = docs.where("doc_id % 6 < 3")
    whole = [r.score for r in language_models.score_texts(docs, target).orderBy("doc_id").collect()]
    assert all((score > 0) == (i % 6 < 3) for i, score in enumerate(whole))
    monkeypatch.setattr(language_models, "PART_WORDS", 500)
    assert np.allclose([r.score for r in language_models.score_texts(docs, target).orderBy("doc_id").collect()], whole)


def test_licence_notices(spark, none):
    # Made-up texts around a real notice; one has a word changed.
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"Größe {notice} End", notice.replace("work", "book"), "general public", None, "", notice + " " + notice]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 5, 5] and {r.license for r in found} == {"GPL-3.0"}
    assert all(texts[r.doc_id][r.begin : r.begin + r.length] == r.span for r in found)
    assert found[0].span == notice[:-1] and licenses.scan(none).count() == 0


def test_licence_versions_and_variants(spark):
    # Made-up texts of real notices.
    expected = {
        "All rights reserved.": ["All-rights-reserved"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
    }
    found = licenses.scan(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(expected))] == list(expected.values())


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/", "block")]
    urls = {
        "http://EXAMPLE.org/es/1?q": "example.org/es/", "https://a.example.org/es/xy": "a.example.org/es/x", "http://b.a.example.org/": "org/",
        "http://org": None, "x://badexample.org/es/": "org/", "http://comx/": None, "http://x.com/#a": "com/", "no url": None, "": None, None: None,
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULE_FIELDS)).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page_id: r.rule for r in found} == dict(enumerate(urls.values()))


def test_words_do_not_cross_texts():
    from shelfcast.llm.words import words_of

    words = words_of(pa.array(["a b", "c", None, " d"]))
    assert words.data.tobytes() == b"a b c d " and words.first.tolist() == [0, 2, 3, 3, 4]


def test_texts_without_blocks_have_a_likeness(spark):
    rows = fingerprints.compare_with_edits(spark.createDataFrame([(1, ""), (2, "\n\n")], "doc_id long, text string")).collect()
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in rows)


def test_packing_survives_very_long_white_space(spark):
    import tokenizers

    text = "a" + " " * 2_000_000 + "b"
    path = packing.tokenizer_path()
    pieces = packing.cut_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
    assert ids == [*tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]


def test_mix_goes_on_behind_a_very_long_document(spark):
    """One document holds half of its source, and does not fit; the others still fill the target."""
    for long_id in range(5):
        rows = [(i, "a", 100) for i in range(10, 5010)] + [(long_id, "a", 500_000)] + [(i, "b", 100) for i in range(6000, 8000)]
        mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(3)).toPandas()
        mixed["taken"] = mixed["size"] * mixed["shards"].map(len)
        for _, source in mixed.groupby("source"):
            assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 0.01 * source["target"].iloc[0]
        assert (mixed["taken"] <= 2 * mixed["size"]).all()
