"""Sources, sinks and streams: round trips, restarts and failure cases."""

import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from table_rows import rows_of
from seqprep.operators.cells import latest_cells
from seqprep.schemas import CELL_CORPUS
from seqprep.sources import shards as SH
from seqprep.sources.arrow_ipc import scan_arrow_corpus
from seqprep.streaming import jobs as S
from seqprep.streaming.changelog import run_available, write_batch


def cells(spark, rows):
    # made-up cell deliveries for the test
    df = spark.createDataFrame(rows, "cell_id long, input_ids array<int>, length int, study_id long, tissue string, source_file string, d string")
    return df.withColumn("delivered_at", F.to_timestamp("d")).drop("d").select([f.name for f in CELL_CORPUS.fields])


def profile_of(df):
    cur = latest_cells(df).where(F.col("input_ids").isNotNull()).withColumn("size", F.least(F.size("input_ids"), F.lit(2048)))
    g = cur.withColumn("bucket", F.expr("cast(size div 256 as int)"))
    return g.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_samples"), F.sum("size").cast("long").alias("n_tokens"),
                                   F.min("size").cast("int").alias("min_length"), F.max("size").cast("int").alias("max_length"))


def test_stream_profile_restarts_and_replaces_versions(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    first = [(1, [2] * 300, 300, 9, "lung", "a", "2026-01-01"), (2, [3] * 10, 10, 9, "lung", "a", "2026-01-01"),
             (2, [3] * 10, 10, 9, "lung", "a", "2026-01-01")]
    second = [(1, [2] * 5, 5, 9, "lung", "b", "2026-02-01"), (2, None, None, 9, "lung", "b", "2026-02-01"),
              (3, [4] * 3000, 3000, 8, "skin", "b", "2026-02-01"), (1, [7] * 900, 900, 9, "lung", "b", "2025-12-01")]
    cells(spark, first).write.parquet(f"{base}/src/w1")
    S.corpus_profile_stream(spark, f"{base}/src/*", f"{base}/out")
    cells(spark, second).write.parquet(f"{base}/src/w2")
    S.corpus_profile_stream(spark, f"{base}/src/*", f"{base}/out")
    n_batches = len(os.listdir(f"{base}/out/cells"))
    S.corpus_profile_stream(spark, f"{base}/src/*", f"{base}/out")
    assert len(os.listdir(f"{base}/out/cells")) == n_batches
    got = rows_of(S.corpus_profile_view(spark, f"{base}/out"))
    assert got == rows_of(profile_of(cells(spark, first + second)))
    assert got == [(0, 1, 5, 5, 5), (8, 1, 2048, 2048, 2048)]


def test_prepare_incremental_writes_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="incr-")
    rows = [(1, [2, 3, 4], 3, 9, "x", "a", "2026-01-01"), (1, [2, 3, 4], 3, 9, "x", "a", "2026-01-01"),
            (2, [2, 99], 2, 9, "x", "a", "2026-01-01"), (3, [5] * 2100, 2100, 9, "x", "a", "2026-01-02")]
    cells(spark, rows[:2]).write.parquet(f"{base}/src/w1")
    S.prepare_incremental_stream(spark, f"{base}/src/*", f"{base}/out", 16, 0, 1)
    cells(spark, rows[2:]).write.parquet(f"{base}/src/w2")
    S.prepare_incremental_stream(spark, f"{base}/src/*", f"{base}/out", 16, 0, 1)
    S.prepare_incremental_stream(spark, f"{base}/src/*", f"{base}/out", 16, 0, 1)
    got = S.prepared_rows(spark, f"{base}/out").collect()
    assert sorted(r.cell_id for r in got) == [1, 1, 2, 3]
    by = {r.cell_id: r for r in got}
    assert by[2].problem == "bad_token" and by[2].split is None and by[2].input_ids == [2, 99]
    assert by[3].problem is None and len(by[3].input_ids) == 2048 and len(by[3].labels) == 2048


def test_shards_round_trip(spark):
    base = tempfile.mkdtemp(prefix="shards-")
    rows = spark.range(25).select(
        F.col("id").alias("sample_id"), F.array(F.col("id").cast("int")).alias("input_ids"), F.lit(1).alias("length"),
        F.when(F.col("id") < 5, "test").otherwise("train").alias("split"),
        F.when(F.col("id") < 5, F.col("id")).otherwise(F.col("id") - 5).alias("ord"),
    )
    manifest = SH.write_shards(rows, f"{base}/s", rows_per_shard=8)
    m = sorted((r.split, r.shard_id, r.n_samples, r.min_ord, r.max_ord) for r in manifest.collect())
    assert m == [("test", 0, 5, 0, 4), ("train", 0, 8, 0, 7), ("train", 1, 8, 8, 15), ("train", 2, 4, 16, 19)]
    back = SH.scan_shards(spark, f"{base}/s", "train")
    assert sorted(r.ord for r in back.collect()) == list(range(20))
    with pytest.raises(SH.ShardError):
        SH.scan_shards(spark, f"{base}/s", "valid")
    with pytest.raises(SH.ShardError):
        SH.write_shards(rows, f"{base}/s", rows_per_shard=8)


def test_arrow_corpus_both_framings_several_tasks(spark):
    base = tempfile.mkdtemp(prefix="arrow-")
    schema = pa.schema([("input_ids", pa.list_(pa.int16())), ("length", pa.int32())])
    want = []
    for n, framing in enumerate(["stream", "file"]):
        with pa.OSFile(f"{base}/part-{n}.arrow", "wb") as sink:
            w = pa.ipc.new_stream(sink, schema) if framing == "stream" else pa.ipc.new_file(sink, schema)
            for b in range(3):
                ids = [[n, b, i] for i in range(4)] + [None, [None, 5]]
                w.write_batch(pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int16())), pa.array([3] * 6, pa.int32())], schema=schema))
                want.extend(ids)
            w.close()
    df = scan_arrow_corpus(spark, base, rows_per_partition=10)
    assert df.rdd.getNumPartitions() >= 4
    got = sorted(df.collect(), key=lambda r: r.sample_id)
    assert [r.sample_id for r in got] == list(range(len(want)))
    assert [r.input_ids for r in got] == want


def test_state_has_a_few_parts_for_each_core(spark, tmp_path):
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.range(9).write.parquet(f"{tmp_path}/in")
    counts = spark.readStream.schema("id long").parquet(f"{tmp_path}/in").groupBy("id").count()
    spark.conf.set(name, 10 * cores)
    try:
        run_available(counts, write_batch(f"{tmp_path}/out"), f"{tmp_path}/checkpoint")
        assert spark.conf.get(name) == str(10 * cores)
    finally:
        spark.conf.set(name, before)
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == 2 * cores
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9
