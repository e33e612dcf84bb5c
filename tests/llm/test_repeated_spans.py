"""Span removal against a plain search over all windows."""

import hashlib
import random

import pytest

from seqprep.llm.repeated_spans import remove_repeated_spans


def expected(rows, span):
    words = [(d, (t or "").split()) for d, t in rows]
    order = lambda d: float("inf") if d is None else d
    first = {}
    for d, w in words:
        for i in range(len(w) - span + 1):
            k = tuple(w[i:i + span])
            first[k] = min(first.get(k, order(d)), order(d))
    out = []
    for d, w in words:
        gone = {j for i in range(len(w) - span + 1) if first[tuple(w[i:i + span])] < order(d) for j in range(i, i + span)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((d, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("span", [12, 50])
def test_matches_search_over_all_windows(spark, span):
    rng = random.Random(span)
    word = lambda: rng.choice(["la", "é", "der", "x1", "of", "Of", "an,", "to"]) + str(rng.randrange(40))
    passage = [word() for _ in range(150)]
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.randrange(0, 120))]
        a = rng.randrange(0, 100)
        text[len(text) // 2:len(text) // 2] = passage[a:a + rng.randrange(5, 150)]
        if i % 9 == 0:
            text += ["same"] * rng.randrange(40, 130)
        if i % 7 == 0 and text:
            text[rng.randrange(len(text))] = "edit"
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(70, rows[3][1]), (70, rows[3][1]), (71, None), (72, ""), (73, " \n "), (None, rows[5][1]), (74, "a b")]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, n_words int, edge string")
    got = sorted((tuple(r) for r in remove_repeated_spans(docs.repartition(5), span).collect()), key=repr)
    assert got == expected(rows, span)


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
