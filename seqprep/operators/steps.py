"""Training step logs: clean steps, step durations and rolling throughput."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqprep.operators.cells import upsert_latest

STEP_KEY = ["run_id", "step"]
#: Step numbers that one task orders at a time.
STEPS_PER_BLOCK = 65_536


def ingest_steps(log: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert step records into a step table keyed by (run_id, step).

    The highest ``attempt`` wins, so a step logged again after a resume takes
    the resumed values; rows equal in (run_id, step, attempt) are copies.
    Arrival order never matters, and re-ingesting rows changes nothing.
    """
    base = current if current is not None else log
    return upsert_latest(base, log, STEP_KEY, "attempt")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def step_durations(clean: DataFrame) -> DataFrame:
    """Clean steps with ``duration_sec`` where it is defined.

    A step's duration is its ts minus the ts of the same run's clean step one
    lower, defined only when that step exists with the same attempt and the
    difference is positive.  This is an equi-join on (run_id, step - 1), so a
    run with most of the rows is still spread over many tasks.
    """
    prev = clean.select(
        "run_id", (F.col("step") + 1).alias("step"), F.col("ts").alias("prev_ts"), F.col("attempt").alias("prev_attempt")
    )
    joined = clean.join(prev, STEP_KEY, "left")
    d = seconds_between(F.col("ts"), F.col("prev_ts"))
    ok = F.col("prev_ts").isNotNull() & (F.col("prev_attempt") == F.col("attempt")) & (d > 0)
    return joined.withColumn("duration_sec", F.when(ok, d)).drop("prev_ts", "prev_attempt")


def valid_loss(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def epoch0_steps(clean: DataFrame) -> DataFrame:
    """``(run_id, S)``: clean steps with epoch 0, the steps of one epoch."""
    return clean.groupBy("run_id").agg(F.count_if(F.col("epoch") == 0).alias("S"))


def numbered_steps(clean: DataFrame, block: int = STEPS_PER_BLOCK) -> DataFrame:
    """Each run's steps in order: 0-based ``k``, samples so far ``total`` and the run's first ``ts_0``.

    Rows are counted inside blocks of step numbers, then moved on by the rows
    of all earlier blocks.  So a long run is numbered by many tasks, and only
    one row per block is ordered over the whole run.
    """
    rows = clean.select("run_id", F.floor(F.col("step") / block).alias("block"), "step", "ts", "n_samples")
    sums = rows.groupBy("run_id", "block").agg(F.count("*").alias("n"), F.sum("n_samples").alias("samples"), F.min_by("ts", "step").alias("ts"))
    of_run = Window.partitionBy("run_id").orderBy("block")
    before = of_run.rowsBetween(Window.unboundedPreceding, -1)
    up_to = of_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sums.select(
        "run_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("k_0"),
        F.coalesce(F.sum("samples").over(before), F.lit(0)).alias("total_0"), F.first("ts").over(up_to).alias("ts_0"))
    in_block = Window.partitionBy("run_id", "block").orderBy("step")
    so_far = F.sum("n_samples").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({"k": F.row_number().over(in_block) - 1, "total": F.coalesce(so_far, F.lit(0))})
    return rows.join(offsets, ["run_id", "block"]).select(
        "run_id", "step", "ts", "ts_0", (F.col("k") + F.col("k_0")).alias("k"), (F.col("total") + F.col("total_0")).alias("total"))


def speed_monitor(clean: DataFrame, runs: DataFrame, window: int = 500, block: int = STEPS_PER_BLOCK) -> DataFrame:
    """Rolling samples per second and time remaining at every clean step.

    Rows of a run are ordered by step with 0-based index k.  samples_per_sec
    is the samples of rows k-w+1..k over ts_k - ts_(k-w); NULL for k < w or
    when no time passed.  ``eta_sec = (total_steps - step - 1) * (ts_k - ts_0) / k``
    with ``total_steps = max_epochs * S``; NULL at k = 0 or for an unknown run, and floored at 0.
    Row k-w is found by a join on k, so no task needs a whole run.
    """
    rows = numbered_steps(clean, block)
    back = rows.select("run_id", (F.col("k") + window).alias("k"), F.col("ts").alias("ts_back"), F.col("total").alias("total_back"))
    rows = rows.join(back, ["run_id", "k"], "left")
    span = seconds_between(F.col("ts"), F.col("ts_back"))
    sps = F.when(span > 0, (F.col("total") - F.col("total_back")) / span)
    totals = epoch0_steps(clean).join(runs.select("run_id", "max_epochs"), "run_id", "left").select(
        "run_id", (F.col("max_epochs") * F.col("S")).cast("long").alias("total_steps")
    )
    rows = rows.join(totals, "run_id", "left")
    elapsed = seconds_between(F.col("ts"), F.col("ts_0"))
    eta = (F.col("total_steps") - F.col("step") - 1) * elapsed / F.col("k")
    eta = F.when(F.col("k") == 0, F.lit(None).cast("double")).otherwise(F.when(eta < 0, 0.0).otherwise(eta))
    return rows.select("run_id", "step", "ts", sps.alias("samples_per_sec"), "total_steps", eta.alias("eta_sec"))
