"""Benchmark search against a plain search for every window."""

import hashlib
import random
import re

import pytest

from seqprep.llm import benchmark_leaks
from seqprep.llm.benchmark_leaks import find_benchmark_text


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        q = words(t)
        for k in range(max(len(q) - 10, 0) + 1 if q else 0):
            part = q[k:k + 10]
            for i in range(len(w) - len(part) + 1):
                if w[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
    ids = sorted(str(i) for i in found if i is not None)
    return len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block_words", [2_000_000, 30])
def test_matches_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_WORDS", block_words)
    rng = random.Random(4)
    run = lambda n: " ".join(rng.choice(["The", "an", "É", "é", "x-2", "of,", "İn"]) for _ in range(n))
    items = [(i, run(rng.choice([3, 9, 10, 11, 30]))) for i in range(12)]
    items += [(12, None), (13, ""), (14, " ,.! "), (15, items[0][1]), (None, run(14)), (2, run(12))]
    texts = []
    for _ in range(40):
        middle = (rng.choice(items)[1] or "").replace(" ", rng.choice([" ", " - ", "\n"]))
        texts.append(run(5) + "\n" + middle + "! " + run(rng.randrange(30)))
    texts += [None, "", "...", "an"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    got = find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "leaks", "leaks_"]
    rows = got.select("doc_id", "text", "leaks_.*").collect()
    assert len(rows) == len(texts)
    by_id = {i: [words(t) for j, t in items if j == i] for i, _ in items}
    for r in rows:
        assert tuple(r)[2:7] == expected(r.text, items)
        for s in r.spans:
            part = words(r.text[s.start:s.end])
            assert part == words(r.text)[s.first_word:s.end_word]
            assert any(part[:min(10, len(w))] == w[k:k + 10][:len(part)] for w in by_id[s.item_id] for k in range(len(w)))


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark_text(docs, items).select("leaks.n_words", "leaks.contaminated").collect() == [(2, False)]
    assert find_benchmark_text(docs.where("doc_id > 1"), items).collect() == []
