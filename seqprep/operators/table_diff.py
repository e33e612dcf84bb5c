"""Finding the rows in which two large tables differ without joining them whole.

Both sides are summed up in one digest per hash bucket, whatever the order of
their rows, so two equal tables cost one narrow pass each.  Only in buckets
whose digests differ are rows compared, by a SHA-256 digest of their content, so
wide columns are never shuffled, however many buckets differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def bucket_digests(df: DataFrame, key: list[str], content: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``bucket``, its number of rows, and two sums of 64-bit row hashes with different seeds."""
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *key, *[F.to_json(F.struct(c)) for c in content]).cast("decimal(20,0)"))
    return df.groupBy(F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket")).agg(F.count("*").alias("n"), total(1).alias("d1"), total(2).alias("d2"))


def differing_buckets(a: DataFrame, b: DataFrame, key: list[str], content: list[str], buckets: int = BUCKETS) -> list[int]:
    """Buckets with another number of rows or other digests; at most ``buckets`` numbers."""
    sums = lambda df, name: bucket_digests(df, key, content, buckets).select("bucket", F.struct("n", "d1", "d2").alias(name))
    both = sums(a, "a").join(sums(b, "b"), "bucket", "full")
    return sorted(r.bucket for r in both.where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket").collect())


def differing_keys(a: DataFrame, b: DataFrame, key: list[str], content: list[str], buckets: int = BUCKETS) -> DataFrame:
    """One row per key that the sides don't hold alike, with its rows on each side and a status.

    ``status`` is the first that applies: ``lost`` (not in ``b``), ``added`` (not
    in ``a``), ``repeated`` (other number of rows) or ``changed`` (other content).
    Arrays compare in order; nulls equal nulls.
    """
    found = differing_buckets(a, b, key, content, buckets)
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))

    def side(df: DataFrame, name: str) -> DataFrame:
        # the digests of a key's rows as one sorted list: copies of a key are few
        rows = df.where(bucket.isin(found)) if len(found) < buckets else df
        rows = rows.select(*key, F.unhex(F.sha2(F.to_json(F.struct(*content)), 256)).alias("digest"))
        return rows.groupBy(*key).agg(F.count("*").alias(f"n_{name}"), F.array_sort(F.collect_list("digest")).alias(f"rows_{name}"))

    both = side(a, "source").join(side(b, "copy"), key, "full")
    n, m = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_source", "n_copy"))
    status = F.when(m == 0, "lost").when(n == 0, "added").when(n != m, "repeated").when(~F.col("rows_source").eqNullSafe(F.col("rows_copy")), "changed")
    return both.select(*key, status.alias("status"), n.alias("n_source"), m.alias("n_copy")).where("status is not null")
