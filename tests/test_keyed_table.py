"""Stored tables: deliveries in any order, repeats, untouched files and stopped updates."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seqprep.sources.keyed_table import KeyedTable

SCHEMA = "id long, at int, ids array<int>"


def files(path):
    return {str(f) for f in Path(path, "data").rglob("*.parquet")}


def current(table):
    return {r.id: (r.at, r.ids) for r in table.read().collect()}


def test_deliveries_in_any_order_give_the_latest_rows(spark, tmp_path):
    rng = random.Random(1)
    versions = {(rng.randrange(40), rng.randrange(9)) for _ in range(150)}
    rows = [(i, at, [i, at] if at % 3 else None) for i, at in versions]
    want = {i: max((at, ids) for j, at, ids in rows if j == i) for i, _ in versions}
    rng.shuffle(rows)
    for name, cuts in (("one", [150]), ("three", [50, 60, 150])):
        table, start = KeyedTable(spark, str(tmp_path / name), ["id"], "at"), 0
        for end in cuts:
            table.upsert(spark.createDataFrame(rows[start:end] + rows[start:start + 5], SCHEMA))
            start = end
        assert current(table) == want
        before = files(table.path)
        assert table.upsert(spark.createDataFrame(rows[:70], SCHEMA)).count() == 0
        assert files(table.path) == before and current(table) == want


def test_only_touched_parts_are_written(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], "at", F.concat(F.lit("p"), F.col("id") % 4))
    table.upsert(spark.createDataFrame([(i, 0, [i]) for i in range(20)], SCHEMA))
    got = table.upsert(spark.createDataFrame([(1, 1, [7]), (5, 1, [5]), (2, 1, None), (6, 1, [6]), (3, -1, [0]), (7, 1, [7]), (99, 0, None)], SCHEMA),
                       keep=F.col("ids").isNotNull(), content=["ids"])
    assert sorted((r.id, r.status, r.part) for r in got.collect()) == [(1, "replaced", "p1"), (2, "removed", "p2")]
    assert table.parts() == {"p0": 0, "p1": 1, "p2": 1, "p3": 0}
    assert current(table) == {i: (i == 1, [7 if i == 1 else i]) for i in range(20) if i != 2}
    table.upsert(spark.createDataFrame([(i, 2, None) for i in range(0, 20, 4)], SCHEMA), keep=F.col("ids").isNotNull())
    assert "p0" not in table.parts() and len(current(table)) == 14


def test_a_stopped_update_leaves_the_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], "at")
    with pytest.raises(ValueError, match="no rows"):
        table.read()
    table.upsert(spark.createDataFrame([(1, 0, [1])], SCHEMA))
    # an update that stopped after its data, before the list of parts
    part = next(iter(table.parts()))
    spark.createDataFrame([(1, 5, [9])], SCHEMA).write.parquet(f"{table.path}/data/version=1/part={part}")
    assert current(table) == {1: (0, [1])}
    table.upsert(spark.createDataFrame([(1, 5, [5])], SCHEMA))
    assert current(table) == {1: (5, [5])}
