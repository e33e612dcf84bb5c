"""An idempotent changelog sink for streaming aggregates.

Each micro-batch's changed rows are written to ``<path>/batch_id=<n>``,
overwriting that folder.  Spark replays a failed batch with the same id and
the same input, so a replay rewrites the same folder: nothing is lost and
nothing is counted twice.  Readers take each key's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts of the state for each core.  Every batch opens and saves all parts, however few rows it has.
PARTS_PER_CORE = 2
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_available(stream: DataFrame, write, checkpoint: str, output_mode: str = "update") -> None:
    """Pass every file available now to ``write(batch, batch_id)``, then stop; progress lives in ``checkpoint``.

    State is kept in RocksDB, on disk, as it grows with the keys seen.  A new
    checkpoint gets a few parts of state for each core; later runs keep their number.
    """
    spark = stream.sparkSession
    conf = spark.conf
    before = {name: conf.get(name) for name in (STATE_STORE, PARTITIONS)}
    conf.set(STATE_STORE, ROCKSDB)
    conf.set(PARTITIONS, min(int(before[PARTITIONS]), PARTS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        q = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def current_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest row per key over all batches of the changelog."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != "batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*[c for c in cols if c not in key]), "batch_id").alias("_r"))
    return latest.select(*key, *[F.col("_r")[c].alias(c) for c in cols if c not in key])


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the newest batch (for complete-mode outputs)."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(F.broadcast(newest), "batch_id").drop("batch_id")
