"""Near duplicates against the exact similarity of all pairs."""

import random

import numpy as np
import pyarrow as pa

from seqprep.llm import near_duplicates as nd


def test_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(0)
    hits, want = [], []
    for _ in range(200):
        h = np.unique(rng.integers(0, 1 << 44, 60).astype(np.uint64))
        w = rng.random((2, len(h))) + 0.1
        a, b = (h[:50], w[0][:50]), (h[8:], np.where(rng.random(len(h)) < 0.7, w[0], w[1])[8:])
        hits.append((nd.weighted_samples(*a) == nd.weighted_samples(*b)).mean())
        want.append(nd.weighted_jaccard(a, b))
    assert abs(np.mean(hits) - np.mean(want)) < 0.02


def plain_classes(rows, idf):
    sets = {}
    for d, t in rows:
        words = (t or "").lower().split()
        h, n, _ = nd.shingles(pa.array([t]))
        assert n.sum() == (max(len(words) - 4, 1) if words else 0)
        sets[d] = h, nd.weigh(h, n, idf)
    root = {d: d for d, _ in rows}
    for a in sorted(root):
        for b in sorted(root):
            if a < b and len(sets[a][0]) and len(sets[b][0]) and nd.weighted_jaccard(sets[a], sets[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def test_classes_match_all_pairs(spark):
    rng = random.Random(6)
    text = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(200)) for _ in range(n)]
    rows = []
    for group in range(12):
        base = text(rng.choice([30, 150, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 60))):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
            rows.append(" ".join(copy))
    rows += [None, "", " ", "a b", "A  b", "a b c", rows[0], "w " * 500, "w " * 500]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(*r, 0) for r in rows] + [rows[2] + (0,), (None, "a b", 0)], "doc_id long, text string, root int").repartition(4)
    idf = nd.shingle_weights(docs)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs).collect()}
    assert got == plain_classes(rows, idf)


def test_weights_follow_exact_frequencies(spark):
    """Far more shingles than counters: those of one document stay rare, shared ones get the weight of their share."""
    rows = []
    for i in range(200):
        shared = [f"all{k}" for k in range(9)] + [f"half{k}" for k in range(9)] * (i % 2)
        rows.append((" ".join(shared + [f"own{i}x{k}" for k in range(4000)]),))
    idf = nd.shingle_weights(spark.createDataFrame(rows, "text string").repartition(4))
    hashes, counts, _ = nd.shingles(pa.array([t for t, in rows]))
    known, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
    assert len(known) > 2 * nd.COUNTERS and set(n) == {1, 100, 200}
    want = np.select([n == 200, n == 100], [1, 1 + 0.1 * np.log(2) / np.log(100)], 1.1)
    assert np.allclose(nd.weigh(hashes, counts, idf), want[at], atol=1e-6)


def test_copies_in_a_large_group_are_found(spark):
    """A third of all rows are copies of one text, each with a few made-up words of its own."""
    rng = random.Random(8)
    text = lambda: [f"w{rng.randrange(10**6)}" for _ in range(200)]
    base, rows = text(), []
    for i in range(300):
        words = text()
        if i % 3 == 0:
            words = list(base)
            for at in rng.sample(range(5, 195, 10), 1 + i % 4):
                words[at] = f"own{i}x{at}"
        rows.append((i, " ".join(words)))
    windows = {i: {tuple(t.split()[k:k + 5]) for k in range(196)} for i, t in rows}
    root = {i: i for i, _ in rows}
    for b in root:
        for a in range(b):
            if len(windows[a] & windows[b]) >= 0.8 * len(windows[a] | windows[b]):
                root = {d: min(root[a], root[b]) if r in (root[a], root[b]) else r for d, r in root.items()}
    assert sum(r == 0 for r in root.values()) == 100
    got = nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.class_id for r in got} == root


def test_comparing_the_rest_across_classes_loses_no_similar_pair(spark, tmp_path):
    """One bucket of near copies with more or fewer words of their own; a few are in one class already."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(60):
        copy = base[:rng.choice([70, 85, 90])]
        for _ in range(rng.choice([0, 1, 2, 5])):
            copy[rng.randrange(len(copy))] = f"own{i}" if rng.random() < 0.7 else "common"
        rows.append((i, " ".join(copy)))
    texts = spark.createDataFrame(rows, "id long, text string").repartition(3)
    hashes, counts, first = nd.shingles(pa.array([t for _, t in rows]))
    known = np.append(np.unique(hashes), ~np.uint64(0))
    weights = known, np.random.default_rng(0).random(len(known)).astype(np.float32) + 0.5
    members = texts.selectExpr("7L bucket", "id", "if(id < 9, 0L, id) root")
    got = nd._pairs_across_classes(members, texts, spark.sparkContext.broadcast(weights), 0.8, str(tmp_path / "rest"))
    got = {(r.a, r.b) for r in got.collect()}
    sets = [(hashes[i:j], nd.weigh(hashes, counts, weights)[i:j]) for i, j in zip(first[:-1], first[1:])]
    across = {(a, b) for b in range(60) for a in range(b) if b >= 9}
    similar = {(a, b) for a, b in across if nd.weighted_jaccard(sets[a], sets[b]) >= 0.8}
    assert similar and similar <= got < across


def test_texts_changed_in_different_places_are_not_compared(spark, tmp_path):
    """Copies of one text with four made-up words each; only those changed in the same places are similar."""
    rng = random.Random(5)
    rows, places = [], [rng.sample(range(5, 195, 6), 4) for _ in range(60)]
    for i in range(120):
        copy = [f"w{k}" for k in range(200)]
        for at in places[i // 2]:
            copy[at] = f"own{i}x{at}"
        rows.append((i, " ".join(copy)))
    texts = spark.createDataFrame(rows, "id long, text string").repartition(3)
    idf = spark.sparkContext.broadcast(nd.shingle_weights(texts))
    got = nd._pairs_across_classes(texts.selectExpr("7L bucket", "id", "id root"), texts, idf, 0.8, str(tmp_path / "rest"))
    got = {(r.a, r.b) for r in got.collect()}
    assert {(i, i + 1) for i in range(0, 120, 2)} <= got and len(got) < 300


def test_long_chain_is_one_class(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90)], "a long, b long")
    got = {r.node: r.root for r in nd.connected_classes(edges, str(tmp_path / "c")).collect()}
    assert got == {i: 0 for i in range(61)} | {90: 90, 100: 90}


def test_empty_table(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
