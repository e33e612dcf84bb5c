"""Refreshed shards against shards written once, cells seen in training, and damaged copies."""

import hashlib

from pyspark.sql import functions as F

from seqprep.operators.table_diff import differing_buckets, differing_keys
from seqprep.plans.shard_checks import seen_cells
from seqprep.plans.shard_refresh import refresh, shard_report, shard_table

CELLS = "cell_id long, input_ids array<int>, length int, d string"


def cells(spark, rows):
    # made-up deliveries
    return spark.createDataFrame([(i, ids, None, d) for i, ids, d in rows], CELLS).withColumn("delivered_at", F.to_timestamp("d")).drop("d")


def place(i, shards):
    h = hashlib.md5(f"42:split:{i}".encode()).hexdigest()
    return "test" if int(h[:8], 16) < 429496729 else "train", int(h[8:16], 16) % shards


def test_refreshed_shards_equal_shards_written_once(spark, tmp_path):
    first = [(i, [2, i % 5], "2026-01-01") for i in range(60)] + [(70, [99], "2026-01-01"), (3, [2, 3], "2026-01-01")]
    later = [(1, [4], "2026-02-01"), (2, [2, 2], "2026-02-01"), (4, [2, 99], "2026-02-01"), (80, [3], "2026-02-01"), (70, [3], "2026-02-01"),
             (81, None, "2026-02-01"), (5, [2, 0], "2026-01-01")]
    table = shard_table(spark, str(tmp_path / "a"), 8)
    refresh(table, cells(spark, first), 9, 8)
    changes = refresh(table, cells(spark, later), 9, 8)
    # cell 2 came again with equal ids
    status = {1: "replaced", 4: "removed", 80: "added", 70: "added"}
    assert {r.sample_id: r.status for r in changes.collect()} == status
    once = shard_table(spark, str(tmp_path / "b"), 8)
    refresh(once, cells(spark, first + later), 9, 8)
    rows = lambda t: sorted((r.sample_id, r.input_ids, r.length, r.split, r.shard_id) for r in t.read().collect())
    assert rows(table) == rows(once) and all((r[3], r[4]) == place(r[0], 8) for r in rows(once))
    report = {(r.split, r.shard_id): r for r in shard_report(table, changes).collect()}
    assert sum(r.n_samples for r in report.values()) == len(rows(once))
    for shard, r in report.items():
        names = [s for i, s in status.items() if place(i, 8) == shard]
        assert [r.n_added, r.n_replaced, r.n_removed] == [names.count(s) for s in ("added", "replaced", "removed")] and r.rewritten == bool(names)
    assert refresh(table, cells(spark, later), 9, 8).count() == 0


def test_seen_cells(spark):
    rows = [(1, "train", 5), (1, "train", 5), (1, "test", 6), (1, "test", 7), (2, "test", 5), (2, "train", 6), (2, "test", 6), (3, "train", 9)]
    got = seen_cells(spark.createDataFrame(rows, "set_id long, split string, cell_id long")).collect()
    assert {(r.train_set, r.test_set): (r.n_test, r.n_seen, r.seen_share) for r in got} == {
        (1, 1): (2, 0, 0.0), (1, 2): (2, 1, 0.5), (2, 1): (2, 1, 0.5), (2, 2): (2, 1, 0.5), (3, 3): (0, 0, None)}


def test_differing_keys(spark):
    schema = "k long, ids array<int>, n int"
    rows = [(i, [i, None], None if i % 2 else 1) for i in range(100)]
    a = spark.createDataFrame(rows + [(7, [1], 1)], schema)
    assert differing_buckets(a, a.repartition(7), ["k"], ["ids", "n"], 16) == []
    b = [r for r in rows if r[0] not in (3, 5)] + [(7, [1], 1), (5, [None, 5], None), (-1, [1], 1), (9, [9, None], None)]
    b = spark.createDataFrame(b, schema)
    assert len(differing_buckets(a, b, ["k"], ["ids", "n"], 1024)) == 4
    got = {r.k: (r.status, r.n_source, r.n_copy) for r in differing_keys(a, b, ["k"], ["ids", "n"]).collect()}
    assert got == {3: ("lost", 1, 0), 5: ("changed", 1, 1), -1: ("added", 0, 1), 9: ("repeated", 1, 2)}


def test_differing_keys_shuffle_no_wide_columns(spark):
    a = spark.createDataFrame([(i, [i] * 3, 1) for i in range(20)], "k long, ids array<int>, n int")
    found = differing_keys(a, a.withColumn("n", F.lit(2)), ["k"], ["ids", "n"], 4)
    assert {r.status for r in found.collect()} == {"changed"} and found.count() == 20
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("ids" in line for line in grouped)
