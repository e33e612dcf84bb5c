"""Sample shards: each split written as zstd Parquet shards with a manifest.

Layout under the output folder::

    shards/split=<s>/shard_id=<n>/part-*.zstd.parquet   rows sorted by ord
    manifest/                                          one row per shard
    quarantine/                                        unusable cells and why
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLITS = ("train", "test")
SHARD_COLUMNS = ["sample_id", "input_ids", "length", "split", "ord", "shard_id"]
SHARD_SCHEMA = "sample_id long, input_ids array<int>, length int, split string, ord long, shard_id int"


class ShardError(ValueError):
    """A shard folder that exists, or a split that was never written."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def shard_manifest(shards: DataFrame) -> DataFrame:
    """``(split, shard_id, n_samples, n_tokens, min_ord, max_ord)`` per shard."""
    return shards.groupBy("split", "shard_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("length").cast("long").alias("n_tokens"),
        F.min("ord").alias("min_ord"),
        F.max("ord").alias("max_ord"),
    )


def write_shards(samples: DataFrame, path: str, rows_per_shard: int = 10_000, overwrite: bool = False,
                 quarantine: DataFrame | None = None) -> DataFrame:
    """Write split samples as zstd shards plus a manifest; return the manifest.

    ``shard_id = ord div rows_per_shard``.  Rows are clustered by shard and
    sorted by ``ord`` inside it, so each shard is one task and one file and a
    reader can stream a split in order.  Fails if ``path`` exists unless
    ``overwrite``.
    """
    spark = samples.sparkSession
    if _exists(spark, path) and not overwrite:
        raise ShardError(f"output exists: {path}")
    mode = "overwrite" if overwrite else "errorifexists"
    rows = samples.withColumn("shard_id", F.expr(f"cast(ord div {rows_per_shard} as int)")).select(SHARD_COLUMNS)
    laid = rows.repartition("split", "shard_id").sortWithinPartitions("ord")
    laid.write.mode(mode).option("compression", "zstd").partitionBy("split", "shard_id").parquet(f"{path}/shards")
    written = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").select(SHARD_COLUMNS)
    shard_manifest(written).write.mode(mode).parquet(f"{path}/manifest")
    if quarantine is not None:
        quarantine.write.mode(mode).option("compression", "zstd").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/manifest")


def scan_shards(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split back, with ``ord`` and ``shard_id``, reading only its files.

    A small corpus can leave ``train`` or ``test`` without rows.  Any other
    split must appear in the manifest (one row per shard) or it raises.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    known = {r["split"] for r in manifest.select("split").distinct().collect()} | set(SPLITS)
    if split not in known:
        raise ShardError(f"unknown split {split!r}; written: {sorted(known)}")
    rows = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").where(F.col("split") == split)
    return rows.select(SHARD_COLUMNS)
