"""Reproducible train/test splits.

The exact split orders all samples by a keyed hash and gives the first
ceil(test_size * N) to ``test``.  A total order over the whole table would
normally need one task (an unpartitioned ``row_number``).  Instead the top
bits of the hash pick one of ``2**bucket_bits`` buckets: Spark counts each
bucket, a running sum over that small table gives each bucket's offset, and a
sample's global rank is its bucket's offset plus its rank inside the bucket.
Buckets are hash ranges, so they stay balanced however skewed the data is.

Only the narrow columns (sample_id, hash, length) take part in ranking; the
result is joined back to the wide rows on ``sample_id``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqprep.functions import draws

def split_hash(seed: int, sample_id) -> "F.Column":
    return draws.u1(seed, "split", sample_id)


def exact_split_plan(
    ids: DataFrame, test_size=0.1, seed: int = 42, bucket_bits: int = 16, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(sample_id, split, ord, u1)`` for a frame of unique, non-null ``sample_id``.

    ``ord`` is the 0-based, gap-free position within the split.  The bucket
    table holds at most ``2**bucket_bits`` rows, whatever the data size, so it
    is broadcast.  ``carry`` names narrow columns to pass through.
    """
    frac = Fraction(str(test_size))
    if not 0 <= frac <= 1:
        raise ValueError("test_size must lie in [0, 1]")
    shift = 32 - bucket_bits
    hashed = ids.select("sample_id", *carry).withColumn("u1", split_hash(seed, F.col("sample_id")))
    hashed = hashed.withColumn("bucket", F.shiftright(F.col("u1"), shift).cast("int"))
    # The bucket counts read the same columns as the ranking branch, so Spark
    # reuses one exchange for both.
    counts = hashed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"_n_{c}") for c in carry]
    )
    whole = Window.partitionBy()
    offsets = counts.select(
        "bucket",
        (F.sum("n").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
        F.sum("n").over(whole).alias("n_total"),
    ).fillna(0, ["offset"])
    in_bucket = Window.partitionBy("bucket").orderBy("u1", "sample_id")
    ranked = hashed.withColumn("r", F.row_number().over(in_bucket) - 1)
    g = ranked.join(F.broadcast(offsets), "bucket").withColumn("rank", F.col("offset") + F.col("r"))
    # ceil(frac * N) in exact integer arithmetic
    n_test = F.expr(
        f"(n_total * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}"
    )
    is_test = F.col("rank") < n_test
    return g.select(
        "sample_id",
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(is_test, F.col("rank")).otherwise(F.col("rank") - n_test).cast("long").alias("ord"),
        "u1",
        *carry,
    )


def train_test_split(df: DataFrame, test_size=0.1, seed: int = 42, exact: bool = True, bucket_bits: int = 16) -> DataFrame:
    """Add ``split`` (and ``ord`` when exact) to a frame keyed by ``sample_id``.

    Order is ``(u1 of md5('<seed>:split:<sample_id>'), sample_id)``.  With
    ``exact=False`` a sample is ``test`` when its u1 is under
    floor(test_size * 2**32); a sample's split then never changes as others
    arrive, and there is no ``ord``.
    """
    if not exact:
        return threshold_split(df, test_size, seed)
    plan = exact_split_plan(df, test_size, seed, bucket_bits).drop("u1")
    return df.join(plan, "sample_id")


def threshold_split(df: DataFrame, test_size=0.1, seed: int = 42) -> DataFrame:
    """Add ``split`` and ``u1`` by a per-sample hash threshold (stateless)."""
    cut = draws.threshold(test_size)
    u = split_hash(seed, F.col("sample_id"))
    return df.withColumn("u1", u).withColumn(
        "split", F.when(F.col("u1") < F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    )
