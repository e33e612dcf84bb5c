"""Training shards that follow the corpus: a delivery rewrites only the shards whose samples change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.functions import cells as C
from seqprep.functions import draws
from seqprep.operators import split
from seqprep.plans.corpus import SEED, TEST_SIZE, Corpus
from seqprep.session import job_dir
from seqprep.sources.keyed_table import KeyedTable

SHARDS = 64
FIRST_REFRESH = "2026-04-27"


def _shard(sample_id: str, shards: int):
    return (draws.u_from_digest(draws.digest(SEED, "split", F.col(sample_id)), 2) % shards).cast("int")


def shard_table(spark: SparkSession, path: str, shards: int = SHARDS) -> KeyedTable:
    """Stored samples by ``split`` and ``shard_id``; both follow from the sample's id alone."""
    name = F.when(draws.below(draws.digest(SEED, "split", F.col("sample_id")), 1, TEST_SIZE), "test").otherwise("train")
    return KeyedTable(spark, path, ["sample_id"], "delivered_at", F.concat_ws("-", name, _shard("sample_id", shards)))


def refresh(table: KeyedTable, rows: DataFrame, vocab_size: int, shards: int = SHARDS) -> DataFrame:
    """Bring stored shards up to date with delivered corpus rows, and return the changed samples with ``status``.

    Shards hold the usable samples cut to the model's limit.  A cell that is no
    longer usable leaves its shard; one that came again with equal ids leaves
    the shard's file as it is.  Deliveries must come in order.
    """
    ids = F.col("input_ids")
    samples = rows.select(F.col("cell_id").alias("sample_id"), "delivered_at", C.usable(ids, F.col("length"), vocab_size).alias("usable"),
                          C.cut(ids).alias("input_ids"))
    samples = split.threshold_split(samples, TEST_SIZE, SEED).drop("u1").withColumns(
        {"length": F.size("input_ids"), "shard_id": _shard("sample_id", shards)})
    return table.upsert(samples, keep=F.col("usable"), content=["input_ids"])


def shard_report(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Samples, tokens and changes of every shard that has samples or had some before the changes."""
    shard = ["split", "shard_id"]
    stored = table.read() if table.parts() else changes.where("false")
    now = stored.groupBy(shard).agg(F.count("*").alias("n_samples"), F.sum("length").cast("long").alias("n_tokens"))
    counts = changes.groupBy(shard).agg(*[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("added", "replaced", "removed")])
    names = ["n_samples", "n_tokens", "n_added", "n_replaced", "n_removed"]
    both = now.join(counts, shard, "full").select(*shard, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
    return both.withColumn("rewritten", F.expr("n_added + n_replaced + n_removed > 0"))


def refresh_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store shards of the corpus as of the first refresh, merge what came later, and report each shard's changes."""
    c = Corpus.open(spark, tables_dir)
    table = shard_table(spark, f"{job_dir(spark, 'refresh_shards')}/shards")
    first = F.col("delivered_at") < F.lit(FIRST_REFRESH).cast("timestamp")
    refresh(table, c.raw().where(first), c.vocab.vocab_size)
    return shard_report(table, refresh(table, c.raw().where(~first), c.vocab.vocab_size))
