"""The classifier chain on held-out documents and odd rows.  All texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from seqprep.llm import toxicity as tox

WORDS = [f"{a}{b}{c}" for a in ("mor", "tel", "ban", "sul") for b in ("a", "i", "o") for c in ("ren", "dat", "mik", "los", "pun")]
RUDE = ["grobzak", "vulmert", "snirpoth"]
SCHEMA = "doc_id long, text string, toxicity string"


def made_up_documents(n, seed):
    """Documents as (id, text, extra column) and their labels; every fifth is rude, in changing case and endings."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(20, 80))
        if i % 5 == 0:
            for word in rng.choices(RUDE, k=3):
                words[rng.randrange(len(words))] = rng.choice([word, word.title(), word + "en", word + "!"])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 5 != 0), int(i % 5 == 0)))
    return docs, labels


def test_held_out_documents_and_odd_rows(spark):
    docs, labels = made_up_documents(600, 1)
    odd = [(1000, None, None), (1001, "", "x"), (None, "mora ren", "x"), (1002, "grobzak " * 50_000, "x"), docs[7], docs[7]]
    table = spark.createDataFrame(docs + odd, SCHEMA).repartition(3)
    known = spark.createDataFrame(labels[:300] + [(None, 1, 1), (1001, None, 0), labels[0]], "doc_id long, quality int, toxic int")
    scored = tox.score_toxicity(table, tox.fit_toxicity(table, known))
    assert scored.columns == ["doc_id", "text", "toxicity", "toxicity_"]
    rows = scored.select("doc_id", "toxicity_.toxic").collect()
    assert len(rows) == len(docs) + len(odd)
    found = {r.doc_id: r.toxic >= tox.THRESHOLD for r in rows}
    assert np.mean([found[i] == (i % 5 == 0) for i in range(300, 600)]) > 0.97
    assert not found[1000] and not found[1001] and found[1002]


def test_later_models_use_earlier_categories():
    """The second category equals the first, but only the first can be read from the words."""
    rng = np.random.default_rng(0)
    first_label = rng.random(400) < 0.5
    features = np.column_stack([np.where(first_label, 1, 2), rng.integers(10, 20, 400)]).astype(np.int32)
    chain = tox.train_chain(features.ravel(), np.arange(401) * 2, np.column_stack([first_label, first_label]).astype(float))
    assert len(chain[1].bias) == 2 and chain[1].bias[1] > 0


def test_features_ignore_case_repeats_and_order():
    features, first = tox.word_features(pa.array(["Mora tel, mora", None, "TEL mora"]))
    assert first.tolist() == [0, 6, 6, 12]
    assert sorted(features[:6]) == sorted(features[6:])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    chain = tox.fit_toxicity(docs, labels)
    assert tox.score_toxicity(docs, chain).collect() == []
    one = spark.createDataFrame([(1, "mora", "x")], SCHEMA)
    assert tox.score_toxicity(one, chain).first()["toxicity_"].toxic < 1e-9
