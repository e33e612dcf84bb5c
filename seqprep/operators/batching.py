"""Batch planning: devices, steps, slots, epochs, padding and collation.

A batch is identified by its key ``(split, epoch, rank, step)``; ``rank`` is
the device.  Batch size is per device.  Planning is integer arithmetic on the
split order ``ord``, so it needs no shuffle; only padding (which needs each
batch's longest sample) and collation group rows by the batch key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_KEY = ("split", "rank", "step")


def assign_batches(
    df: DataFrame,
    batch_size: int = 16,
    world_size: int = 1,
    microbatch_size: int | None = None,
    max_batches: int | dict[str, int] = -1,
    drop_last: bool = False,
) -> DataFrame:
    """Add ``rank``, ``step``, ``slot`` and ``microbatch`` from ``ord``.

    ``rank = ord % world_size``, ``i = ord div world_size``,
    ``step = i div batch_size``, ``slot = i % batch_size`` and
    ``microbatch = slot div microbatch_size`` (one microbatch by default).
    A short last batch is kept unless ``drop_last``; no sample is repeated to
    even out devices.  ``max_batches`` keeps steps below the limit per split
    and rank (-1 keeps all); a dict sets it per split.
    """
    if batch_size < 1 or world_size < 1:
        raise ValueError("batch_size and world_size must be positive")
    mb = microbatch_size or batch_size
    out = df.withColumn("rank", (F.col("ord") % world_size).cast("int"))
    out = out.withColumn("step", F.expr(f"cast((ord div {world_size}) div {batch_size} as long)"))
    out = out.withColumn("slot", F.expr(f"cast((ord div {world_size}) % {batch_size} as int)"))
    out = out.withColumn("microbatch", F.expr(f"cast(slot div {mb} as int)"))
    limit = _limit_expr(max_batches)
    if limit is not None:
        out = out.where(limit.isNull() | (F.col("step") < limit))  # a split without a limit keeps all
    if drop_last:
        out = drop_short_batches(out, batch_size)
    return out


def _limit_expr(max_batches) -> Column | None:
    if isinstance(max_batches, dict):
        expr = None
        for split, n in max_batches.items():
            if n is None or n < 0:
                continue
            expr = (F.when(F.col("split") == split, F.lit(n)) if expr is None else expr.when(F.col("split") == split, F.lit(n)))
        return None if expr is None else expr.otherwise(F.lit(None).cast("long"))
    if max_batches is None or max_batches < 0:
        return None
    return F.lit(max_batches)


def drop_short_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Drop the rows of batches with fewer than ``batch_size`` samples."""
    w = Window.partitionBy(*BATCH_KEY)
    return df.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == batch_size).drop("_n")


def steps_per_split(plan: DataFrame) -> DataFrame:
    """``(split, n_steps)``: distinct kept steps of each split (tiny table)."""
    return plan.groupBy("split").agg(F.count_distinct("step").alias("n_steps"))


def expand_epochs(plan: DataFrame, epochs: int = 10, eval_every: int = 5, eval_split: str = "test", start_epoch: int = 0) -> DataFrame:
    """Repeat the batch plan per epoch and number steps globally.

    Each epoch has the same order.  ``global_step = epoch * S + step`` with S
    the split's number of kept steps.  Rows of ``eval_split`` appear only in
    epochs where ``(epoch + 1) % eval_every == 0``.  The per-split step table
    has one row per split and is broadcast.  ``start_epoch`` resumes a run:
    earlier epochs are not generated at all.
    """
    if epochs < 1 or not 0 <= start_epoch < epochs:
        raise ValueError("need 0 <= start_epoch < epochs")
    s = F.broadcast(steps_per_split(plan))
    all_epochs = F.sequence(F.lit(start_epoch), F.lit(epochs - 1))
    visible = F.when(
        F.col("split") == eval_split,
        F.filter(all_epochs, lambda e: (e + 1) % eval_every == 0),
    ).otherwise(all_epochs)
    out = plan.join(s, "split").withColumn("epoch", F.explode(visible))
    return out.withColumn("global_step", (F.col("epoch") * F.col("n_steps") + F.col("step")).cast("long")).drop("n_steps")


def add_batch_width(df: DataFrame, keys=BATCH_KEY, length_col: str = "length") -> DataFrame:
    """Add ``width``, the longest sample of each batch (window over the batch key)."""
    return df.withColumn("width", F.max(F.col(length_col)).over(Window.partitionBy(*keys)))


def pad_to(ids: Column, width: Column, pad_id: int) -> Column:
    return F.concat(ids, F.array_repeat(F.lit(pad_id), F.greatest(width - F.size(ids), F.lit(0))))


def attention_mask(ids: Column, width: Column) -> Column:
    n = F.size(ids)
    return F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.greatest(width - n, F.lit(0))))


def pad_batches(df: DataFrame, pad_id: int, keys=BATCH_KEY) -> DataFrame:
    """Right-pad each batch's samples to the batch's longest one; add the attention mask.

    Padding goes to the batch maximum, not to the model limit.  ``length`` is
    unchanged.  A precomputed ``width`` column is used when present, so the
    batch maxima can be found on narrow rows and joined to the arrays.
    """
    if "width" not in df.columns:
        df = add_batch_width(df, keys)
    width = F.col("width")
    return df.withColumn("attention_mask", attention_mask(F.col("input_ids"), width)).withColumn(
        "input_ids", pad_to(F.col("input_ids"), width, pad_id)
    ).drop("width")


def collate_batches(plan: DataFrame, keys=BATCH_KEY) -> DataFrame:
    """One row per batch: its ``samples`` (slot, sample_id, input_ids) in slot order and their greatest length as ``width``.

    A batch holds at most ``batch_size`` rows, so each group is bounded.
    """
    samples = F.array_sort(F.collect_list(F.struct("slot", "sample_id", "input_ids")))
    return plan.groupBy(*keys).agg(samples.alias("samples"), F.max("length").alias("width"))
