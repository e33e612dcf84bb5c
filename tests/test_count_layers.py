"""Pair counts kept in layers, against counts of the latest versions in plain Python."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from seqprep.sources.count_layers import CountLayers

DAY = 86_400_000_000
START = datetime(2026, 1, 1, tzinfo=timezone.utc)
FIRST = int(START.timestamp()) * 1_000_000


def counted(rows, days: int) -> dict:
    latest = {}
    for cell, day, ids in sorted(rows, key=lambda r: r[1]):
        if day < days:
            latest[cell] = ids
    return Counter(p for ids in latest.values() if ids for p in zip([-1, *ids], ids))


def test_unfinished_layer_is_not_read(spark, tmp_path):
    versions = spark.createDataFrame([(1, START, [5, 6])], "cell_id long, delivered_at timestamp, input_ids array<int>")
    layers = CountLayers(spark, f"{tmp_path}/counts")
    assert layers.layers() == []
    (tmp_path / "counts" / f"0-{FIRST + 9 * DAY}-stopped").mkdir(parents=True)
    layers.update(versions, FIRST + DAY)
    assert {(r.context, r.token_id, r["count"]) for r in layers.read().collect()} == {(-1, 5, 1), (5, 6, 1)}
