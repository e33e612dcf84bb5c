"""Structured Streaming jobs: they read new files as they arrive and resume from a checkpoint.

Every job takes a source folder of Parquet files with the declared schema,
a folder for its own output, and a checkpoint folder.  Running a job again
with the same checkpoint processes only new files; a run with no new files
writes nothing.  Results equal the batch jobs over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.functions import cells as C
from seqprep.operators import masking, metrics as M, split
from seqprep.schemas import CELL_CORPUS, STEP_LOG, TOKEN_PREDICTIONS
from seqprep.session import ship_package
from seqprep.streaming import changelog
from seqprep.streaming.run_progress import PROGRESS, STEPS_PER_STATE, RunProgress

LATE_AFTER_SEC = 3600


def _read(spark: SparkSession, schema, source: str, files_per_trigger: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(source)


def corpus_profile_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Keep each cell's latest version (state in the checkpoint) as files stream in.

    State holds one small row per cell: its latest delivered_at and cut size.
    A later delivery replaces the earlier version; exact repeats change nothing.
    """
    s = _read(spark, CELL_CORPUS, source, files_per_trigger)
    # least() skips NULL, so a null array must stay NULL explicitly
    size = F.when(F.col("input_ids").isNotNull(), F.least(F.size("input_ids"), F.lit(C.MAX_LENGTH))).cast("int")
    per_cell = s.select("cell_id", "delivered_at", size.alias("size")).groupBy("cell_id").agg(
        F.max_by("size", "delivered_at").alias("size"), F.max("delivered_at").alias("delivered_at")
    )
    changelog.run_available(per_cell, changelog.write_batch(f"{out}/cells"), f"{out}/checkpoint", "update")


def corpus_profile_view(spark: SparkSession, out: str, bucket: int = 256) -> DataFrame:
    """The length profile over the current cell versions kept by the stream."""
    cur = changelog.current_rows(spark, f"{out}/cells", ["cell_id"]).where(F.col("size").isNotNull())
    g = cur.withColumn("bucket", F.expr(f"cast(size div {bucket} as int)"))
    return g.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("size").cast("long").alias("n_tokens"),
        F.min("size").cast("int").alias("min_length"),
        F.max("size").cast("int").alias("max_length"),
    )


def run_summary_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Upsert a run table keyed by run_id as step records stream in.

    State holds each step's highest attempt, in blocks of steps.  A batch
    changes the sums of the blocks it touches; their runs are then summed anew
    over one small row per block.
    """
    ship_package()
    s = _read(spark, STEP_LOG, source, files_per_trigger)
    ts = F.unix_micros("ts")
    late = (F.unix_micros("logged_at") - ts > LATE_AFTER_SEC * 1_000_000).cast("int")
    rows = s.select("run_id", F.floor(F.col("step") / STEPS_PER_STATE).alias("block"), F.col("step").cast("long").alias("step"),
                    "attempt", ts.alias("ts"), "n_samples", F.coalesce(late, F.lit(0)).alias("late"))
    changed = rows.groupBy("run_id", "block").transformWithStateInPandas(RunProgress(), PROGRESS, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(f"{out}/blocks")(batch, batch_id)
        touched = spark.read.parquet(f"{out}/blocks/batch_id={batch_id}").select("run_id").distinct()
        blocks = changelog.current_rows(spark, f"{out}/blocks", ["run_id", "block"]).join(touched, "run_id", "left_semi")
        runs = blocks.groupBy("run_id").agg(
            F.sum("n_rows").alias("n_rows_received"), F.sum("n_late").alias("n_late"), F.sum("n_steps").alias("n_steps"),
            F.max("last_step").alias("last_step"), F.timestamp_micros(F.max("last_ts")).alias("last_ts"), F.sum("n_samples").alias("n_samples"))
        changelog.write_batch(f"{out}/runs")(runs, batch_id)

    changelog.run_available(changed, write, f"{out}/checkpoint", "update")


def run_summary_view(spark: SparkSession, out: str) -> DataFrame:
    """The run table as of the last batch."""
    return changelog.current_rows(spark, f"{out}/runs", ["run_id"])


def checkpoint_metrics_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Keep per-checkpoint metrics current as prediction files stream in.

    Exact repeats are dropped against the positions already seen (state in
    the checkpoint), then additive sums per (run, checkpoint, copy) are kept;
    each batch rewrites the small metrics table under its batch id.
    """
    s = _read(spark, TOKEN_PREDICTIONS, source, files_per_trigger).dropDuplicates(M.PREDICTION_KEY)
    ok = M.valid(F.col("label_logprob"))
    g = s.groupBy("run_id", "ckpt_epoch", "model_copy").agg(
        F.count(F.lit(1)).alias("n_masked"),
        F.count_if(ok).alias("n_scored"),
        F.sum(F.when(ok, -F.col("label_logprob"))).alias("nll"),
        F.sum(M.top1_hit(F.col("top_ids"), F.col("label")).cast("long")).alias("h1"),
        F.sum(M.topk_hit(F.col("top_ids"), F.col("label")).cast("long")).alias("h5"),
    )
    changelog.run_available(g, changelog.write_batch(f"{out}/metrics"), f"{out}/checkpoint", "complete")


def checkpoint_metrics_view(spark: SparkSession, out: str) -> DataFrame:
    m = changelog.latest_batch(spark, f"{out}/metrics")
    loss = F.when(F.col("n_scored") > 0, F.col("nll") / F.col("n_scored"))
    return m.select(
        "run_id", "ckpt_epoch", "model_copy", "n_masked", "n_scored", loss.alias("loss"), F.exp(loss).alias("perplexity"),
        (F.col("h1") / F.col("n_masked")).alias("top1_accuracy"), (F.col("h5") / F.col("n_masked")).alias("top5_accuracy"),
    )


def prepare_incremental_stream(
    spark: SparkSession, source: str, out: str, vocab_size: int, pad_id: int, mask_id: int,
    files_per_trigger: int | None = None, p="0.15", seed: int = 42, test_size="0.1",
) -> None:
    """Prepare each arriving corpus row: check, split by threshold, mask at epoch 0.

    Stateless and exactly once: the Parquet file sink and the checkpoint
    record which files were done.  Rows with a problem keep their raw ids and
    get no split or labels, so they land in their own partition.
    """
    s = _read(spark, CELL_CORPUS, source, files_per_trigger)
    ids = F.col("input_ids")
    rows = s.withColumn("problem", C.problem(ids, F.col("length"), vocab_size, max_length=None))
    rows = rows.withColumn("sample_id", F.col("cell_id")).withColumn("_kept", C.cut(ids))
    rows = split.threshold_split(rows, test_size, seed).withColumn("split", F.when(F.col("problem").isNull(), F.col("split")))
    good = F.col("problem").isNull()
    final = rows.withColumn("_masked", masking.corrupt(F.col("_kept"), masking.mask_prefix(F.col("sample_id"), F.lit(0), seed), vocab_size, pad_id, mask_id, p))
    final = final.select(
        "cell_id", "delivered_at", "source_file", "problem", "split",
        F.when(good, F.transform("_masked", lambda m: m["input_id"])).otherwise(ids).alias("input_ids"),
        F.when(good, F.transform("_masked", lambda m: m["label"])).alias("labels"),
    )
    q = (
        final.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
        .partitionBy("split").trigger(availableNow=True).start()
    )
    q.awaitTermination()


def prepared_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rows").select("cell_id", "delivered_at", "source_file", "problem", "split", "input_ids", "labels")
