"""Masked-token corruption by the 80/10/10 rule with keyed draws.

For position ``pos`` of sample ``sample_id`` in epoch ``epoch`` the digest
of ``'<seed>:mask:<epoch>:<sample_id>:<pos>'`` gives u1, u2, u3.  A token that
is neither pad nor mask is selected when u1 < floor(p * 2**32).  A selected
token becomes ``<mask>`` when u2 is under the 0.8 threshold, a random id
``u3 % vocab_size`` under the 0.9 threshold, and otherwise stays; its label is
the original id, and every other position gets label -100.  This is the
masking rule of Devlin et al., BERT (2019), section 3.1.

All work is one pass of array higher-order functions inside the JVM; there
is no Python UDF and no explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqprep.functions import draws
from seqprep.operators.batching import pad_to

IGNORE_LABEL = -100
MASK_SHARE = "0.8"
MASK_OR_RANDOM_SHARE = "0.9"


def _u(h: Column, which: int) -> Column:
    return draws.u_from_digest(h, which)


def corrupt(
    ids: Column,
    prefix: Column,
    vocab_size: int,
    pad_id: int,
    mask_id: int,
    p=0.15,
) -> Column:
    """Per position ``struct(input_id, label, action)`` for an id array.

    ``prefix`` is the per-row key ``'<seed>:mask:<epoch>:<sample_id>'``; it
    is part of every position's key.  u2 and u3 are only computed at
    selected positions.
    """
    def outcome(x: Column, i: Column) -> Column:
        # One pass per position.  The CASE branches are evaluated lazily, so
        # an unselected position (most of them) costs a single digest.
        h = F.md5(F.concat_ws(":", prefix, i.cast("string")))
        none = F.struct(x.alias("input_id"), F.lit(IGNORE_LABEL).alias("label"), F.lit("none").alias("action"))
        eligible = x.isNotNull() & (x != pad_id) & (x != mask_id)
        return (
            F.when(~eligible | ~draws.below(h, 1, p), none)
            .when(draws.below(h, 2, MASK_SHARE), F.struct(F.lit(mask_id).alias("input_id"), x.alias("label"), F.lit("mask").alias("action")))
            .when(
                draws.below(h, 2, MASK_OR_RANDOM_SHARE),
                F.struct((_u(h, 3) % vocab_size).cast("int").alias("input_id"), x.alias("label"), F.lit("random").alias("action")),
            )
            .otherwise(F.struct(x.alias("input_id"), x.alias("label"), F.lit("keep").alias("action")))
        )

    return F.transform(ids, outcome)


def mask_prefix(sample_id: Column, epoch: Column, seed: int = 42) -> Column:
    return F.concat_ws(":", F.lit(str(seed)), F.lit("mask"), epoch.cast("string"), sample_id.cast("string"))


def mask_tokens(
    df: DataFrame,
    vocab_size: int,
    pad_id: int,
    mask_id: int,
    p=0.15,
    seed: int = 42,
    with_actions: bool = False,
    epoch_col: str | None = "epoch",
) -> DataFrame:
    """Replace ``input_ids`` by the corrupted ids and add ``labels``.

    Masks change each epoch (epoch 0 when the frame has no ``epoch_col``) and
    do not depend on batching or partitioning.  With ``with_actions`` an
    ``actions`` array records the branch drawn: 'mask', 'random', 'keep' or
    'none'.  Writing the labels back over selected positions restores the input.
    """
    epoch = F.col(epoch_col) if epoch_col and epoch_col in df.columns else F.lit(0)
    out = df.withColumn("_prefix", mask_prefix(F.col("sample_id"), epoch, seed))
    out = out.withColumn("_m", corrupt(F.col("input_ids"), F.col("_prefix"), vocab_size, pad_id, mask_id, p))
    # Fields are read through lambdas: plain field extraction would let the
    # optimizer copy the whole corruption expression into each consumer.
    out = out.withColumn("input_ids", F.transform("_m", lambda m: m["input_id"]))
    out = out.withColumn("labels", F.transform("_m", lambda m: m["label"]))
    if with_actions:
        out = out.withColumn("actions", F.transform("_m", lambda m: m["action"]))
    return out.drop("_m", "_prefix")


def mask_batches(batches: DataFrame, vocab_size: int, pad_id: int, mask_id: int, p=0.15, seed: int = 42) -> DataFrame:
    """Replace each batch's ``samples`` by rectangular arrays of corrupted ids, attention and labels.

    Takes batches of ``collate_batches``, repeated for each ``epoch``.  Each
    sample gets the draws that :func:`mask_tokens` gives it outside a batch.
    """
    keyed = F.transform("samples", lambda s: F.struct(
        s["sample_id"].alias("id"), s["input_ids"].alias("ids"), mask_prefix(s["sample_id"], F.col("epoch"), seed).alias("key")))
    masked = F.transform(keyed, lambda s: F.struct(
        s["id"].alias("id"), corrupt(s["ids"], s["key"], vocab_size, pad_id, mask_id, p).alias("tokens")))

    def filled(value, fill: int) -> Column:
        return F.transform("_m", lambda s: pad_to(F.transform(s["tokens"], value), F.col("width"), fill))

    return batches.withColumn("_m", masked).withColumns({
        "n_samples": F.size("samples"),
        "sample_ids": F.transform("_m", lambda s: s["id"]),
        "input_ids": filled(lambda t: t["input_id"], pad_id),
        "attention_mask": filled(lambda t: F.lit(1), 0),
        "labels": filled(lambda t: t["label"], IGNORE_LABEL),
    }).drop("_m", "samples", "width")


ACTIONS = ("none", "mask", "random", "keep")


def position_actions(df: DataFrame, pad_id: int, mask_id: int, p=0.15, seed: int = 42, epoch_col: str | None = "epoch") -> DataFrame:
    """One row per real position with the drawn branch, without rebuilding arrays.

    Same draws as :func:`mask_tokens`, but on exploded positions, where the
    digest and comparisons run in generated code.  For reports that only
    count; ``eligible`` is False for pad and mask ids.
    """
    epoch = F.col(epoch_col) if epoch_col and epoch_col in df.columns else F.lit(0)
    keep = [c for c in df.columns if c != "input_ids"]
    ex = df.select(*keep, F.posexplode("input_ids").alias("pos", "t"))
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("mask"), epoch.cast("string"), F.col("sample_id").cast("string"), F.col("pos").cast("string")))
    eligible = F.col("t").isNotNull() & (F.col("t") != pad_id) & (F.col("t") != mask_id)
    ex = ex.withColumn("eligible", eligible).withColumn("_h", h)
    action = (
        F.when(~F.col("eligible") | ~draws.below(F.col("_h"), 1, p), F.lit("none"))
        .when(draws.below(F.col("_h"), 2, MASK_SHARE), F.lit("mask"))
        .when(draws.below(F.col("_h"), 2, MASK_OR_RANDOM_SHARE), F.lit("random"))
        .otherwise(F.lit("keep"))
    )
    return ex.withColumn("action", action).drop("_h")
