"""Checks of stored shard sets against themselves and their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqprep.operators.table_diff import differing_keys
from seqprep.sources.shards import SHARD_COLUMNS, SHARD_SCHEMA

SHARD = ["set_id", "split", "shard_id"]


def check_shard_order(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per shard in either table: gaps and repeats in ``ord``, and whether the manifest fits.

    ``rows`` has set_id, split, shard_id, ord and length, one row per stored
    sample.  A shard follows on if it starts right after the nearest earlier
    shard that has rows, or at 0 if there is none.
    """
    per_ord = rows.groupBy(*SHARD, "ord").agg(F.count("*").alias("n"), F.sum("length").alias("tokens"))
    found = per_ord.groupBy(*SHARD).agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_ords"), F.sum("tokens").alias("tokens"),
        F.min("ord").alias("low"), F.max("ord").alias("high"))
    before = Window.partitionBy("set_id", "split").orderBy("shard_id")  # one row per shard
    found = found.withColumn("follows_on", F.col("low") == F.coalesce(F.lag("high").over(before) + 1, F.lit(0)))
    both = found.join(manifest.dropDuplicates(SHARD), SHARD, "full")
    fits = (F.col("n_samples") == F.col("n_rows")) & (F.col("n_tokens") == F.col("tokens")) & (
        F.col("min_ord") == F.col("low")) & (F.col("max_ord") == F.col("high"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return both.select(
        *SHARD, count(F.col("n_rows")).alias("n_rows"), count(F.col("high") - F.col("low") + 1 - F.col("n_ords")).alias("n_missing"),
        count(F.col("n_rows") - F.col("n_ords")).alias("n_repeated"), "follows_on", F.coalesce(fits, F.lit(False)).alias("manifest_matches"))


def shard_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored shards with lost, repeated or misplaced samples, or a wrong manifest row."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return check_shard_order(read("shard_rows"), read("shard_manifest"))


def seen_cells(rows: DataFrame) -> DataFrame:
    """For each ordered pair of shard sets that share a cell, how many test cells of one the other trained on.

    ``rows`` has set_id, split and cell_id, one row per stored sample; a cell counts once however often it is stored.
    """
    in_split = lambda name: F.max((F.col("split") == name).cast("int"))
    cells = rows.groupBy("set_id", "cell_id").agg(in_split("train").alias("train"), in_split("test").alias("test"))
    # a cell is in few sets, so listing its pairs of sets stays small
    per_cell = cells.groupBy("cell_id").agg(F.collect_list(F.struct("set_id", "train", "test")).alias("sets"))
    pairs = per_cell.select(F.explode("sets").alias("a"), "sets").select("a", F.explode("sets").alias("b"))
    seen = pairs.groupBy(F.col("a.set_id").alias("train_set"), F.col("b.set_id").alias("test_set")).agg(
        F.sum(F.col("a.train") * F.col("b.test")).cast("long").alias("n_seen"))
    tests = cells.groupBy(F.col("set_id").alias("test_set")).agg(F.sum("test").cast("long").alias("n_test"))
    share = F.when(F.col("n_test") > 0, F.col("n_seen") / F.col("n_test"))
    return seen.join(tests, "test_set").select("train_set", "test_set", "n_test", "n_seen", share.alias("seen_share"))


def seen_test_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many held-out cells of each stored shard set a model trained on another set has already seen."""
    return seen_cells(spark.read.parquet(f"{tables_dir}/shard_rows.parquet"))


def verify_copy(spark: SparkSession, source: str, copy: str) -> DataFrame:
    """Samples that were lost, added, repeated or changed when the shards under ``source`` were copied to ``copy``."""
    read = lambda path: spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").select(SHARD_COLUMNS)
    return differing_keys(read(source), read(copy), ["sample_id"], ["input_ids", "length", "split", "ord", "shard_id"])


def written_shards_check(spark: SparkSession, path: str) -> DataFrame:
    """The same check on a folder that ``write_shards`` wrote."""
    add_set = lambda df: df.withColumn("set_id", F.lit(0).cast("long"))
    return check_shard_order(add_set(spark.read.parquet(f"{path}/shards")), add_set(spark.read.parquet(f"{path}/manifest")))
