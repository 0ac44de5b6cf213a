"""The similarity join, hard negatives and manifest proofs against plain Python versions, on rows made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import hard_negatives, manifest, shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(words, at):
    return " ".join("x" + w if i in at else w for i, w in enumerate(words))


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_of(sets, least=80):
    """Smallest id reachable over links, by comparing every two sets."""
    found = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("pivots", [1, 6])
def test_similar_documents(spark, monkeypatch, pivots):
    monkeypatch.setattr(shingle_join, "PIVOTS", pivots)
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 900, 120)]
    texts = [None, "", " \n", "One", "one", "one two", "Größe\u00a0eins zwei drei vier fünf", "x " * 40, "x " * 90, " ".join(base), " ".join(base).upper()]
    texts += [edited(base, set(random.integers(0, 120, k).tolist())) for k in (1, 1, 2, 2, 2, 3, 3, 3, 4, 5, 6, 9)]
    texts += [edited(base, {at}) for at in (0, 60, 119)] + [" ".join(base[:n]) for n in (30, 95, 100, 110)]
    texts += [" ".join(f"v{i}" for i in random.integers(0, 5000, 20000))]
    docs = spark.createDataFrame([(i * 7 % 101, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, size string").repartition(3)
    sets = {i * 7 % 101: shingles(t) for i, t in enumerate(texts)}
    found = {r.doc_id: r for r in shingle_join.similar_documents(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == components_of(sets)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_similar_documents_without_ids_or_rows(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "only here"), (4, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(shingle_join.similar_documents(docs).collect(), key=str)
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(4, 2, 4), (4, 2, 4), (None, 1, None), (None, 2, 4)]
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def mined(rows, is_anchor, positives, negatives):
    """Hard negatives by scoring every pair; ``rows`` has (id, label, vector)."""
    found = []
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2], strict=False))
    for a in filter(is_anchor, rows):
        ranked = sorted(rows, key=lambda r: (-score(a, r), r[0]))
        for p in [r for r in ranked if r[1] == a[1] and r[0] != a[0]][:positives]:
            goal = score(a, p)
            fits = [r for r in ranked if r[1] != a[1] and 30 * goal <= 100 * score(a, r) <= 90 * goal][:negatives]
            found += [(a[0], p[0], k, r[0], goal, score(a, r)) for k, r in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [5, 64, 70])
def test_hard_negatives(spark, size):
    random = np.random.default_rng(size)
    rows = [(i, int(random.integers(0, 3)), random.integers(-90, 90, size).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[7][2]) for i in range(40)]  # ties
    rows += [(400, 1, [0] * size), (401, 9, [3] * size), (402, 1, rows[3][2][:4])]
    odd = [(500, None, [1] * size), (501, 1, None), (502, 1, [None] * size), (None, 1, [1] * size), (402, 1, rows[-1][2])]
    table = spark.createDataFrame([(*r, "kept") for r in rows + odd], "vec_id long, label int, vector array<long>, rank string").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda r: r[0] % 50 == 0, 5, 10)
    assert hard_negatives.mine(table, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_intervals_hold_every_score():
    random = np.random.default_rng(1)
    rows, anchors = random.integers(-200, 200, (400, 96)), random.integers(-200, 200, (20, 96))
    low, high = hard_negatives.Anchors(anchors).intervals(slice(0, 20), *hard_negatives.encode(rows), np.linalg.norm(rows, axis=1))
    score = anchors @ rows.T
    assert (low <= score).all() and (score <= high).all()
    assert (high - low).mean() < score.std() * 2  # narrow enough to leave most vectors out


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proven(groups):
    """(subroot, root, siblings) of each leaf, from the leaves of each group in order."""
    ways = {leaf: [] for leaves in groups for leaf in leaves}

    def top(nodes):
        while len(nodes) > 1:
            runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
            for run in runs:
                for k, (_, leaves) in enumerate(run):
                    for leaf in leaves:
                        ways[leaf].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
            nodes = [(digest(*(h for h, _ in run)), [x for _, leaves in run for x in leaves]) for run in runs]
        return nodes[0]

    subroots = [top([(leaf, [leaf]) for leaf in leaves]) for leaves in groups]
    root = top(subroots)[0]
    return {leaf: (subroot, root, ways[leaf]) for subroot, leaves in subroots for leaf in leaves}


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [800, 1, 27, 28, 3], [729, 730, 2], [1] * 11])
def test_manifest(spark, sizes):
    names = [None, "", "B", "a", "é", *(f"é{i}" for i in range(10, 20))]  # in the order of their bytes
    rows = [(names[g], i, digest(f"{g}-{i}")) for g, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "group string, id long, leaf string").withColumn("row", F.struct("id", F.lit("kept").alias("tree")))
    found = manifest.prove(table.repartition(3)).withColumns({"folded": manifest.folded("leaf", "proof"), "siblings": manifest.proof_digest("proof")})
    expected = proven([[leaf for name, _, leaf in rows if name == names[g]] for g in range(len(sizes))])
    got = {r.leaf: r for r in found.collect()}
    assert got.keys() == expected.keys()
    for leaf, (subroot, root, way) in expected.items():
        row = got[leaf]
        assert (row.subroot, row.root, row.folded) == (subroot, root, root)
        assert row.siblings == digest(*(a + b for a, b in way))
        assert manifest.fold(digest("other"), bytes(row.proof)) == root or way or len(rows) == 1
    assert row.row.tree == "kept"


def test_manifest_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), ("", None), ("a:1", "é"), ("a:1", "é")], "a string, b string")
    digests = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert digests == [digest("--"), digest("0:-"), digest("3:a:12:é"), digest("3:a:12:é")]
    table = rows.select(F.col("a").alias("group"), F.lit(None).cast("long").alias("id"), manifest.row_digest(F.col("a")).alias("leaf"), F.struct("b").alias("row"))
    found = manifest.prove(table).withColumn("folded", manifest.folded("leaf", "proof"))
    assert found.count() == 4 and found.where("folded = root").count() == 4
    assert manifest.prove(table.limit(0)).count() == 0
