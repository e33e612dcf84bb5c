"""Personal data: patterns, the tagger's gradient, and accuracy on unseen texts.  All data are invented."""

import random
import re

import numpy as np
import pytest

from seqprep.llm.char_tagger import CharTagger
from seqprep.llm.personal_data import find_personal_data, luhn, model_spans, pattern_spans, train_tagger


def plain_spans(text):
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [(1, *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[ -]", "", m[0])
        out += [(2, *m.span())] if 16 <= len(d) <= 19 and luhn(d) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [(3, *m.span())] if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return out


def test_patterns():
    rng = random.Random(2)
    pieces = ["a", "@", "b.c", ".", "-", "é", " ", "1", "25", "256", "0001", "+", "(555)", "4111 1111 1111 1111", "1.2.3.4", "x@y.z", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_gradient():
    rng = np.random.default_rng(3)
    tagger = CharTagger(5, 3, hidden=4)
    chars, tags = rng.integers(0, 5, (6, 3)), rng.integers(0, 3, (6, 3))
    _, grad = tagger.loss(chars, tags)
    for name, p in tagger.p.items():
        for at in [tuple(rng.integers(0, n) for n in p.shape) for _ in range(6)]:
            old = p[at]
            p[at] = old + 1e-5
            high = tagger.loss(chars, tags)[0]
            p[at] = old - 1e-5
            low = tagger.loss(chars, tags)[0]
            p[at] = old
            assert grad[name][at] == pytest.approx((high - low) / 2e-5, abs=1e-6), name


def sample(rng):
    n = lambda a: "".join(rng.choice("0123456789") for _ in range(a))
    word = lambda: "".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randrange(2, 9)))
    items = [lambda: f"{word()}.{word()}@{word()}.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
             lambda: f"+{n(1)} ({n(3)}) {n(3)}-{n(4)}", lambda: f"{n(2)}.", word]
    return " ".join(rng.choice(items)() if rng.random() < 0.1 else word() for _ in range(60))


def test_model_and_results(spark):
    rng = random.Random(7)
    rows = [(i, sample(rng), 0) for i in range(250)] + [(900, None, 0), (901, "", 0), (None, "é 1.2.3.4", 0), (902, "7" * 20_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal int")
    tagger = train_tagger(docs)
    hit = total = 0
    for _ in range(60):
        text = sample(rng)
        truth, got = np.zeros(len(text), int), np.zeros(len(text), int)
        for spans, tags in ((pattern_spans(text), truth), (model_spans(tagger, text), got)):
            for k, a, b in spans:
                tags[a:b] = k + 1
        hit, total = hit + ((truth == got) & (truth > 0)).sum(), total + ((truth > 0) | (got > 0)).sum()
    assert hit / total > 0.85
    got = find_personal_data(docs, tagger).select("doc_id", "text", "personal_.*").collect()
    assert len(got) == len(rows)
    for r in got:
        base = pattern_spans(r.text or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in base) for k in range(4))
        assert {f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for k, a, b in base} <= set(r.spans.split(","))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, train_tagger(docs)).collect() == []
