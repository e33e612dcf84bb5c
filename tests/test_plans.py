"""Plan checks: pruning, pushdown and no Python on the JVM-side paths."""

import tempfile

from pyspark.sql import functions as F

from table_rows import tables
from seqprep.plans import corpus_jobs
from seqprep.sources import shards as SH


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_masking_and_split_stay_in_the_jvm(spark):
    for job in (corpus_jobs.mask_tokens, corpus_jobs.train_test_split, corpus_jobs.pad_batches):
        p = plan_of(job(spark, tables("sf0.001")))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_narrow_jobs_read_no_unneeded_columns(spark):
    p = plan_of(corpus_jobs.corpus_profile(spark, tables("sf0.001")))
    assert "tissue" not in p and "source_file" not in p


def test_scan_shards_prunes_partitions(spark):
    base = tempfile.mkdtemp(prefix="plan-")
    rows = spark.range(10).select(
        F.col("id").alias("sample_id"), F.array(F.lit(2)).alias("input_ids"), F.lit(1).alias("length"),
        F.when(F.col("id") < 2, "test").otherwise("train").alias("split"), F.col("id").alias("ord"),
    )
    SH.write_shards(rows, f"{base}/s", rows_per_shard=4)
    p = plan_of(SH.scan_shards(spark, f"{base}/s", "test"))
    assert "PartitionFilters: [isnotnull(split" in p and "(split" in p
