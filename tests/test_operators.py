"""Operators on small rows built by the tests, including odd rows."""

import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqprep.functions import draws
from seqprep.operators import batching, masking, split
from seqprep.operators.cells import current_samples, latest_cells, usable_samples, validate_samples
from seqprep.sources.vocab import VocabError, load_vocab


def test_keyed_draws(spark):
    df = spark.createDataFrame([("42:split:0",), ("42:mask:0:7:3",)], "k string")
    h = F.md5("k")
    got = df.select("k", *[draws.u_from_digest(h, i).alias(f"u{i}") for i in (1, 2, 3)]).collect()
    want = {"42:split:0": (1018445877, 3162721969, 2851664127), "42:mask:0:7:3": (4173805493, 2645852123, 3034653640)}
    for r in got:
        assert (r.u1, r.u2, r.u3) == want[r.k]
    assert [draws.threshold(p) for p in ("0.1", "0.15", "0.8", "0.9")] == [429496729, 644245094, 3435973836, 3865470566]


def vocab_of(spark, n):
    rows = [("<pad>", 0), ("<mask>", 1)] + [(f"GX{i:06d}", i) for i in range(2, n)]
    return load_vocab(spark.createDataFrame(rows, "token string, token_id int"))


def test_hand_sized_pipeline(spark):
    """Vocabulary of 8, 10% test, batches of 2 on one device, epoch 0, p = 0.5."""
    v = vocab_of(spark, 8)
    samples = spark.createDataFrame(
        [(0, [2, 3, 4, 5]), (1, [3, 2]), (2, [7]), (3, [2, 3, 2, 3, 6, 5]), (4, [4, 5, 6]), (5, [6, 7, 2, 4, 3])],
        "sample_id long, input_ids array<int>",
    ).withColumn("length", F.size("input_ids"))
    rows = split.train_test_split(samples, "0.1", 42)
    assert [r.sample_id for r in rows.where("split = 'test'").collect()] == [1]
    rows = batching.assign_batches(rows.where("split = 'train'"), batch_size=2, world_size=1)
    rows = batching.pad_batches(rows, v.pad_id)
    rows = masking.mask_tokens(rows, v.vocab_size, v.pad_id, v.mask_id, "0.5", 42)
    got = {r.sample_id: (r.step, r.input_ids, r.labels) for r in rows.collect()}
    assert got == {
        3: (0, [1, 3, 1, 1, 6, 5], [2, -100, 2, 3, -100, -100]),
        0: (0, [2, 3, 1, 5, 0, 0], [-100, -100, 4, -100, -100, -100]),
        4: (1, [1, 1, 6], [4, 5, 6]),
        2: (1, [1, 0, 0], [7, -100, -100]),
        5: (2, [1, 7, 1, 1, 1], [6, -100, 2, 4, 3]),
    }


def test_exact_split_any_partitioning(spark):
    base = spark.range(100).select(F.col("id").alias("sample_id"))
    results = []
    for parts in (1, 4, 17):
        s = split.train_test_split(base.repartition(parts), "0.07", 42, bucket_bits=4)
        results.append(sorted((r.sample_id, r.split, r.ord) for r in s.collect()))
    assert results[0] == results[1] == results[2]
    test = [r for r in results[0] if r[1] == "test"]
    train = [r for r in results[0] if r[1] == "train"]
    assert len(test) == 7 and len(train) == 93
    assert sorted(r[2] for r in test) == list(range(7))
    assert sorted(r[2] for r in train) == list(range(93))
    one = split.train_test_split(spark.range(1).select(F.col("id").alias("sample_id")), "0.1", 42).collect()
    assert [(r.split, r.ord) for r in one] == [("test", 0)]


def test_exact_split_matches_a_plain_sort(spark):
    base = spark.range(3000).select((F.col("id") * 7919).alias("sample_id"))
    got = {r.sample_id: (r.split, r.ord) for r in split.train_test_split(base, "0.1", 42).collect()}
    import hashlib

    order = sorted(got, key=lambda s: (int(hashlib.md5(f"42:split:{s}".encode()).hexdigest()[:8], 16), s))
    n_test = math.ceil(Fraction(1, 10) * len(order))
    want = {s: ("test", i) if i < n_test else ("train", i - n_test) for i, s in enumerate(order)}
    assert got == want


@pytest.mark.parametrize(
    "rows,message",
    [
        ([("<pad>", 0), ("a", 1)], "missing <mask>"),
        ([("<pad>", 0), ("<mask>", 1), ("a", 1)], "token_id repeats"),
        ([("<pad>", 0), ("<mask>", 1), ("<mask>", 2)], "token repeats"),
        ([("<pad>", 0), ("<mask>", 1), ("a", 3)], "dense"),
    ],
)
def test_broken_dictionary_raises(spark, rows, message):
    with pytest.raises(VocabError, match=message):
        load_vocab(spark.createDataFrame(rows, "token string, token_id int"))


def test_pad_id_is_read_not_assumed(spark):
    v = load_vocab(spark.createDataFrame([("a", 0), ("<mask>", 1), ("<pad>", 2)], "token string, token_id int"))
    assert (v.vocab_size, v.pad_id, v.mask_id) == (3, 2, 1)


def test_validate_and_usable_edge_rows(spark):
    V = 10
    rows = [
        (1, None, None), (2, [], 0), (3, [2, None], 2), (4, [2, 3], 5), (5, [2] * 2048, 2048), (6, [2] * 2049, 2049),
        (7, [-1, 2], 2), (8, [2, V], 2), (9, [0, 1, 2], 3), (10, [2, 3], None),
    ]
    df = spark.createDataFrame(rows, "cell_id long, input_ids array<int>, length int")
    got = {r.cell_id: r.problem for r in validate_samples(df, V).collect()}
    assert got == {1: "null_input", 2: "empty", 3: "bad_token", 4: "length_mismatch", 5: None, 6: "too_long",
                   7: "bad_token", 8: "bad_token", 9: None, 10: None}
    u = {r.sample_id: r.length for r in usable_samples(df, V).collect()}
    assert u == {5: 2048, 6: 2048, 9: 3, 10: 2}


def test_latest_cells_upsert(spark):
    rows = [(1, "2026-01-01", [2]), (1, "2026-01-03", None), (1, "2026-01-03", None), (2, "2026-01-02", [3]), (1, "2026-01-02", [4])]
    df = spark.createDataFrame(rows, "cell_id long, d string, input_ids array<int>").withColumn("delivered_at", F.to_timestamp("d")).drop("d")
    got = {r.cell_id: r.input_ids for r in latest_cells(df).collect()}
    assert got == {1: None, 2: [3]}
    again = {r.cell_id: r.input_ids for r in latest_cells(latest_cells(df)).collect()}
    assert again == got


def test_mask_rates_and_round_trip(spark):
    rows = spark.range(400).select(
        F.col("id").alias("sample_id"), F.transform(F.sequence(F.lit(1), F.lit(250)), lambda x: (x % 50 + 2).cast("int")).alias("input_ids")
    )
    m = masking.mask_tokens(rows, 64, 0, 1, "0.15", 42, with_actions=True, epoch_col=None).collect()
    n = sum(len(r.input_ids) for r in m)
    acts = [a for r in m for a in r.actions]
    sel = sum(a != "none" for a in acts)
    assert abs(sel / n - 0.15) < 0.01
    assert abs(acts.count("mask") / sel - 0.8) < 0.02
    for r in m:
        restored = [lab if lab != -100 else x for x, lab in zip(r.input_ids, r.labels)]
        orig = [(i % 50 + 2) for i in range(1, 251)]
        assert restored == orig
    e1 = masking.mask_tokens(rows.withColumn("epoch", F.lit(1)), 64, 0, 1, "0.15", 42).collect()
    assert any(a.labels != b.labels for a, b in zip(sorted(m, key=lambda r: r.sample_id), sorted(e1, key=lambda r: r.sample_id)))


def test_mask_edges(spark):
    rows = spark.createDataFrame([(1, [0, 1, 5, 6])], "sample_id long, input_ids array<int>")
    none = masking.mask_tokens(rows, 8, 0, 1, "0", 42, epoch_col=None).first()
    assert none.labels == [-100] * 4
    all_ = masking.mask_tokens(rows, 8, 0, 1, "1", 42, epoch_col=None).first()
    assert all_.labels == [-100, -100, 5, 6]


def test_position_actions_match_array_masking(spark):
    rows = spark.range(50).select(
        F.col("id").alias("sample_id"), F.transform(F.sequence(F.lit(1), F.lit(40)), lambda x: (x % 9).cast("int")).alias("input_ids")
    )
    arr = masking.mask_tokens(rows, 16, 0, 1, "0.3", 7, with_actions=True, epoch_col=None)
    a = sorted((r.sample_id, i, act) for r in arr.collect() for i, act in enumerate(r.actions))
    pa = masking.position_actions(rows, 0, 1, "0.3", 7, epoch_col=None)
    b = sorted((r.sample_id, r.pos, r.action) for r in pa.collect())
    assert a == b


def brute_force_scores(x, labels, V, k=5):
    out = {}
    for pos, (t, lab) in enumerate(zip(x, labels)):
        logits = np.array([-((t + pos + v) % 7) for v in range(V)], dtype=np.float64)
        lse = np.log(np.exp(logits - logits.max()).sum()) + logits.max()
        lp = logits - lse
        order = sorted(range(V), key=lambda v: (-lp[v], v))[:k]
        out[pos] = (lab, None if lab == -100 else round(lp[lab], 9), order, [round(lp[v], 9) for v in order])
    return out


@pytest.mark.parametrize("vocab_size", [50, 1 << 15, 40_000])
def test_current_samples_are_the_usable_latest_cells(spark, vocab_size):
    day = lambda n: datetime(2026, 1, n)
    rows = [
        (1, [1, 2], 2, "a", day(1)), (1, [3, vocab_size - 1], 2, "b", day(2)), (1, [3, vocab_size - 1], 2, "b", day(2)),
        (2, [1, 2], 2, "a", day(1)), (2, [1, vocab_size], 2, "a", day(2)),  # the latest version is unusable
        (3, [1, vocab_size], 2, "a", day(1)), (3, [5], None, None, day(2)),
        (4, None, None, "a", day(1)), (5, [], 0, "a", day(1)), (6, [1, None], 2, "a", day(1)), (7, [1, 2, 3, 4], 4, "a", day(1)), (8, [1], 2, "a", day(1)),
    ]
    df = spark.createDataFrame(rows, "cell_id long, input_ids array<int>, length int, tissue string, delivered_at timestamp")
    cells = df.withColumns({"study_id": F.lit(1), "source_file": F.lit("f")})
    got = current_samples(cells, vocab_size, 3, ("tissue",))
    want = usable_samples(latest_cells(cells), vocab_size, 3, ("tissue",))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(got.collect()) == sorted(want.collect()) and {r.sample_id for r in got.collect()} == {1, 3, 7}
