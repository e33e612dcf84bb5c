"""Spans of deliveries from stored summaries against exact counts."""

import math
import os
import random

from pyspark.sql import functions as F

from seqprep.plans.delivery_spans import add_summaries, span_profiles


def test_spans_match_exact_numbers(spark, tmp_path):
    rng, rows = random.Random(1), []
    for month in (1, 2, 4):
        for part in range(2):
            for i in range(150):
                ids = None if i % 20 == 0 else [rng.randrange(300 * month) if rng.random() < 0.9 else None for _ in range(rng.randrange(60))]
                rows.append((rng.randrange(400), ids, f"{month}-{part}", f"2026-0{month}-1{part} 00:00:{i % 60:02}.{i:06}"))
    rows += [(9, None, "7", "2026-07-01 00:00:00")] + rows[:30]
    df = spark.createDataFrame(rows, "cell_id long, input_ids array<int>, source_file string, d string").withColumn("delivered_at", F.to_timestamp("d"))
    path = str(tmp_path / "s")
    add_summaries(df.where("source_file < '4'"), path)
    before = {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}
    add_summaries(df.where("source_file >= '4'"), path)
    assert before < {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}
    got = {(r.first_month.month, r.last_month.month): r for r in span_profiles(spark, path).collect()}
    assert got.keys() == {(a, b) for a in (1, 2, 4, 7) for b in (1, 2, 4, 7) if a <= b}
    for (a, b), r in got.items():
        own = list({(c, d): (c, ids) for c, ids, f, d in rows if a <= int(f[0]) <= b}.values())
        sizes = sorted(len(ids) for _, ids in own if ids is not None)
        tokens = {t for _, ids in own for t in ids or [] if t is not None}
        assert (r.n_rows, r.n) == (len(own), len(sizes))
        assert abs(r.est_cells - len({c for c, _ in own})) <= 0.05 * len(own) and abs(r.est_tokens - len(tokens)) <= 0.05 * len(tokens)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not sizes:
                assert value is None
                continue
            low, high = max(1, math.floor((q - 0.01) * len(sizes))), min(len(sizes), math.ceil((q + 0.01) * len(sizes)))
            assert sizes[low - 1] <= value <= sizes[high - 1]
