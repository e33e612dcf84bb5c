"""Jobs over training runs and their step logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqprep.operators import steps as S
from seqprep.session import job_dir
from seqprep.sources.keyed_table import KeyedTable
from seqprep.sources.tables import read_table

# Learning-rate schedule of the reference run: peak 5e-4, linear warm-up over
# the first 6% of the run, then linear decay to 0.02 of the peak at the end.
LR_PEAK = 5e-4
LR_WARMUP = 0.06
LR_FINAL_SHARE = 0.02
LR_REL_TOL = 0.01
LR_ABS_TOL = 1e-12
STALL_RATIO = 10.0
LATE_SEC = 3600


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "step_log")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ingest_steps(_log(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_runs")


def ingest_step_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per (run_id, step), the highest attempt, in a stored table that later records update."""
    table = KeyedTable(spark, f"{job_dir(spark, 'ingest_step_log')}/steps", S.STEP_KEY, "attempt")
    log = _log(spark, tables_dir)
    table.upsert(log)
    return (table.read() if table.parts() else log).select(log.columns)


def throughput_by_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples and tokens per second by device count and batch size."""
    d = S.step_durations(_clean(spark, tables_dir)).where(F.col("duration_sec").isNotNull())
    rows = d.join(_runs(spark, tables_dir).select("run_id", "world_size", "batch_size"), "run_id")
    g = rows.groupBy("world_size", "batch_size").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_steps"),
        (F.sum("n_samples") / F.sum("duration_sec")).alias("samples_per_sec"),
        (F.sum("n_tokens") / F.sum("duration_sec")).alias("tokens_per_sec"),
    )
    return g.withColumn("samples_per_device_sec", F.col("samples_per_sec") / F.col("world_size"))


def _defined_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.step_durations(_clean(spark, tables_dir)).where(F.col("duration_sec").isNotNull())


def stalled_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean steps longer than ten times their run's median step."""
    d = _defined_durations(spark, tables_dir)
    med = d.groupBy("run_id").agg(F.percentile("duration_sec", 0.5).alias("median_sec"))
    rows = d.join(med, "run_id").where(F.col("duration_sec") > STALL_RATIO * F.col("median_sec"))
    return rows.select(
        "run_id", "step", "epoch", "duration_sec", "median_sec", (F.col("duration_sec") / F.col("median_sec")).alias("ratio")
    )


def restart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each automatic resume stopped and restarted, steps run twice and the pause."""
    log = _log(spark, tables_dir).dropDuplicates(["run_id", "step", "attempt"])
    per_attempt = log.groupBy("run_id", "attempt").agg(
        F.max("step").alias("max_step"),
        F.min("step").alias("min_step"),
        F.min_by("epoch", "step").alias("min_step_epoch"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    # one row per (run, attempt): a small table, ordered per run
    w = Window.partitionBy("run_id").orderBy("attempt")
    rows = per_attempt.withColumn("stop_step", F.lag("max_step").over(w)).withColumn("prev_last_ts", F.lag("last_ts").over(w))
    rows = rows.where(F.col("attempt") > 0)
    repeated = F.greatest(F.col("stop_step") - F.col("min_step") + 1, F.lit(0)).cast("long")
    return rows.select(
        "run_id", "attempt", "stop_step",
        F.col("min_step").alias("resume_step"),
        F.col("min_step_epoch").alias("resume_epoch"),
        repeated.alias("repeated_steps"),
        S.seconds_between(F.col("first_ts"), F.col("prev_last_ts")).alias("gap_sec"),
    )


def speed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling samples per second (window 500) and time remaining at every clean step."""
    return S.speed_monitor(_clean(spark, tables_dir), _runs(spark, tables_dir), 500)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: progress, samples, tokens, wall and device time, restarts, final loss."""
    raw = _log(spark, tables_dir)
    clean = S.ingest_steps(raw)
    ok_loss = S.valid_loss(F.col("loss"))
    c = clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.max("step").alias("last_step"),
        F.sum("n_samples").cast("long").alias("n_samples"),
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.max_by(F.when(ok_loss, F.col("loss")), F.when(ok_loss, F.col("step"))).alias("final_loss"),
    )
    r = raw.groupBy("run_id").agg(
        S.seconds_between(F.max("ts"), F.min("ts")).alias("wall_sec"),
        (F.count_distinct("attempt") - 1).cast("int").alias("n_restarts"),
    )
    runs = _runs(spark, tables_dir)
    out = runs.join(c, "run_id", "left").join(r, "run_id", "left")
    return out.select(
        "run_id", "run_name", "status",
        F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"),
        "last_step",
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        "wall_sec",
        (F.col("wall_sec") * F.col("world_size") / 3600.0).alias("device_hours"),
        F.coalesce("n_restarts", F.lit(0)).cast("int").alias("n_restarts"),
        "final_loss",
    )


def run_eta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest progress and expected end of each run still reported as running."""
    runs = _runs(spark, tables_dir).where(F.col("status") == "running").select("run_id")
    mon = S.speed_monitor(_clean(spark, tables_dir), _runs(spark, tables_dir), 500).join(runs, "run_id", "left_semi")
    last = mon.groupBy("run_id").agg(F.max_by(F.struct("step", "ts", "samples_per_sec", "eta_sec"), "step").alias("r"))
    eta_us = F.floor(F.col("r.eta_sec") * 1_000_000).cast("long")
    end = F.timestamp_micros(F.unix_micros(F.col("r.ts")) + eta_us)
    return last.select(
        "run_id",
        F.col("r.step").alias("step"),
        F.col("r.ts").alias("ts"),
        F.col("r.samples_per_sec").alias("samples_per_sec"),
        F.col("r.eta_sec").alias("eta_sec"),
        F.when(F.col("r.eta_sec").isNotNull(), end).alias("expected_end"),
    )


def losses_per_epoch(clean: DataFrame) -> DataFrame:
    ok = S.valid_loss(F.col("loss"))
    loss = F.when(ok, F.col("loss"))
    return clean.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count_if(ok).alias("n_loss"),
        F.avg(loss).alias("mean_loss"),
        F.min(loss).alias("min_loss"),
        F.max(loss).alias("max_loss"),
        F.avg("lr").alias("mean_lr"),
    )


def loss_by_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss and learning rate per run and epoch."""
    return losses_per_epoch(_clean(spark, tables_dir))


def lr_schedule_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged learning rates against the warm-up and linear-decay schedule."""
    clean = _clean(spark, tables_dir)
    totals = S.epoch0_steps(clean).join(_runs(spark, tables_dir).select("run_id", "max_epochs"), "run_id")
    totals = totals.select("run_id", (F.col("max_epochs") * F.col("S")).alias("T"))
    rows = clean.where(F.col("lr").isNotNull()).join(totals, "run_id", "left")
    # a run without epoch-0 steps has no schedule length: no expectation
    f = F.when(F.col("T") > 0, F.col("step") / F.col("T"))
    expected = F.when(f < LR_WARMUP, LR_PEAK * f / LR_WARMUP).otherwise(
        LR_PEAK * (1 - (1 - LR_FINAL_SHARE) * (f - LR_WARMUP) / (1 - LR_WARMUP))
    )
    rows = rows.withColumn("expected", expected).withColumn("dev", F.abs(F.col("lr") - F.col("expected")))
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.max("dev").alias("max_abs_dev"),
        F.count_if(F.col("dev") > LR_ABS_TOL + LR_REL_TOL * F.col("expected")).alias("n_off"),
    )


def step_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 step time per run (rank error well under 1%)."""
    d = _defined_durations(spark, tables_dir)
    g = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return g.select("run_id", "n", F.col("q")[0].alias("p50_sec"), F.col("q")[1].alias("p90_sec"), F.col("q")[2].alias("p99_sec"))
