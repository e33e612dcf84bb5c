"""Quality counts against plain Python, and outliers among made-up vectors."""

import random
import re

import numpy as np

from seqprep.llm.quality_outliers import judge_quality, robust_distances


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w in windows if windows.count(w) > 1}
    covered = {j for i, w in enumerate(windows) if w in twice for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    clean = lambda: " ".join(rng.choice("abcdefgh") * rng.randrange(2, 8) + str(rng.randrange(99)) for _ in range(rng.randrange(60, 200)))
    rows = [(i, clean(), "en", "s") for i in range(300)]
    rows += [(1000 + i, clean().replace(" ", "### "), "en", "s") for i in range(20)]
    odd = [None, "", "\n\n", "a a a a", "a b c a b c", " a\n a\na\n\x0b\n\x0b\nb c", "x" * 3000, "é \U0001f600 # a b c d # a b", "a b c b c b c b c", "w " * 80]
    rows += [(2000 + i, t, None, rng.choice(["s", None])) for i, t in enumerate(odd)] + [rows[0], (None, rows[1][1], "en", "s")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, source string, distance double")
    got = judge_quality(docs.repartition(3)).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    assert len(got) == len(rows)
    for r, (doc, text, _, _) in zip(sorted(got, key=order), sorted(rows, key=order)):
        n = counts(text)
        assert (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (doc, *n)
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert r.kept == (not r.base_failed and not 1000 <= (doc or 0) < 2000)


def test_outliers_do_not_hide_each_other(spark):
    rng = np.random.default_rng(1)
    inner = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 900)
    outer = rng.multivariate_normal([1 + 3, 2 - 3], [[0.01, 0], [0, 0.01]], 150)
    rows = [("en", "g", i, float(a), float(b)) for i, (a, b) in enumerate(np.concatenate([inner, outer]))]
    alone = [("en", "far", -1, 9.0, -9.0), ("en", "near", -2, 1.5, 2.5)]  # judged by their language
    vectors = spark.createDataFrame(rows + alone, "lang string, grp string, row long, x0 double, x1 double")
    got = {r.row: r.distance for r in robust_distances(vectors, 2).collect()}
    assert min(got[i] for i in range(900, 1050)) > 8 and max(got[i] for i in range(900)) < 6
    assert got[-1] > 8 and got[-2] < 3


def plain_distances(groups, x, slack=0.03, prior=100):
    """The estimates and distances of all rows, in NumPy; ``groups`` holds each row's (language, group)."""
    n, d = x.shape
    at = lambda values, share: np.sort(values)[int(np.ceil(share * len(values))) - 1]

    def by_group(stat, counted=np.ones(n, bool)):
        def drawn(rows, wider):
            rows = rows & counted
            k = rows.sum()
            return (k * stat(rows) + prior * wider) / (k + prior) if k else wider

        whole = stat(counted)
        lang = lambda g: np.array([h[0] == g[0] for h in groups])
        return [drawn(np.array([h == g for h in groups]), drawn(lang(g), whole)) for g in groups]

    medians = lambda v: by_group(lambda rows: np.array([at(v[rows, i], 0.5) for i in range(d)]))
    off = x - np.array(medians(x))
    d2 = ((off / (np.array(medians(abs(off))) * 1.4826 + slack)) ** 2).sum(axis=1)
    for _ in range(4):
        central = d2 <= np.array(by_group(lambda rows: at(d2[rows], 0.75))) * (1 + 1e-9)
        means = by_group(lambda rows: x[rows].mean(axis=0), central)
        spreads = by_group(lambda rows: np.cov(x[rows].T, bias=True), central)
        d2 = np.array([(v - m) @ np.linalg.solve(c + slack ** 2 * np.eye(d), v - m) for v, m, c in zip(x, means, spreads)])
    typical = np.array(by_group(lambda rows: at(d2[rows], 0.5)))
    return np.sqrt(d2 * np.minimum(d * (1 - 2 / (9 * d)) ** 3 / typical, 1))


def test_distances_equal_numpy(spark, monkeypatch):
    rng = np.random.default_rng(5)
    groups = [("en", "en-a")] * 120 + [("en", "en-b")] * 7 + [("fr", "fr-a")] * 30 + [("de", "de-a")]
    x = rng.normal(size=(len(groups), 3)) * [1, 2, 0.5] + rng.normal(size=3)
    x[::9] += 12  # made-up junk
    rows = [(*g, i, *map(float, v)) for i, (g, v) in enumerate(zip(groups, x))]
    vectors = spark.createDataFrame(rows, "lang string, grp string, row long, x0 double, x1 double, x2 double")
    monkeypatch.setattr("seqprep.llm.quality_outliers.MAX_BROADCAST_GROUPS", 0)  # the other tests broadcast the groups
    got = {r.row: r.distance for r in robust_distances(vectors, 3).collect()}
    assert np.allclose([got[i] for i in range(len(x))], plain_distances(groups, x), rtol=1e-6)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
