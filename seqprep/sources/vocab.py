"""The token dictionary: token names, ids and the two special tokens."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.sources.tables import read_table

PAD_TOKEN = "<pad>"
MASK_TOKEN = "<mask>"


class VocabError(ValueError):
    """The dictionary cannot serve a model: repeats, gaps or missing specials."""


@dataclass(frozen=True)
class Vocab:
    """The dictionary table plus the sizes and ids every operator needs."""

    table: DataFrame
    vocab_size: int
    pad_id: int
    mask_id: int

    @property
    def n_genes(self) -> int:
        return self.vocab_size - 2


def vocab_stats(dictionary: DataFrame) -> DataFrame:
    """One-row summary used to validate a dictionary (an aggregate, no collect)."""
    return dictionary.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("token").alias("n_tokens"),
        F.count_distinct("token_id").alias("n_ids"),
        F.count_if(F.col("token").isNull() | F.col("token_id").isNull()).alias("n_null"),
        F.min("token_id").alias("min_id"),
        F.max("token_id").alias("max_id"),
        F.count_if(F.col("token") == PAD_TOKEN).alias("n_pad"),
        F.count_if(F.col("token") == MASK_TOKEN).alias("n_mask"),
        F.max(F.when(F.col("token") == PAD_TOKEN, F.col("token_id"))).alias("pad_id"),
        F.max(F.when(F.col("token") == MASK_TOKEN, F.col("token_id"))).alias("mask_id"),
    )


def load_vocab(dictionary: DataFrame) -> Vocab:
    """Validate a ``(token, token_id)`` table and derive size and special ids.

    Raises :class:`VocabError` when a token or id repeats, ids are not exactly
    0 to vocab_size - 1, or ``<pad>`` / ``<mask>`` is missing.  The special
    ids are read from the table, never assumed.  Only the one-row summary
    reaches the Spark driver.
    """
    s = vocab_stats(dictionary).first()
    n = s["n_rows"]
    if n == 0:
        raise VocabError("empty token dictionary")
    if s["n_null"]:
        raise VocabError("null token or token_id")
    if s["n_tokens"] != n:
        raise VocabError("a token repeats")
    if s["n_ids"] != n:
        raise VocabError("a token_id repeats")
    if s["min_id"] != 0 or s["max_id"] != n - 1:
        raise VocabError("token ids are not dense from 0")
    if s["n_pad"] != 1:
        raise VocabError(f"missing {PAD_TOKEN}")
    if s["n_mask"] != 1:
        raise VocabError(f"missing {MASK_TOKEN}")
    return Vocab(dictionary, int(n), int(s["pad_id"]), int(s["mask_id"]))


def read_vocab(spark: SparkSession, tables_dir: str) -> Vocab:
    return load_vocab(read_table(spark, tables_dir, "token_dictionary"))


def vocab_summary(dictionary: DataFrame) -> DataFrame:
    """The derived values as a one-row DataFrame computed by Spark.

    The checks of :func:`load_vocab` run inside the query through
    ``raise_error``, so the job fails instead of returning a row.
    """
    s = vocab_stats(dictionary)
    n = F.col("n_rows")
    checks = [
        (n == 0, "empty token dictionary"),
        (F.col("n_null") > 0, "null token or token_id"),
        (F.col("n_tokens") != n, "a token repeats"),
        (F.col("n_ids") != n, "a token_id repeats"),
        ((F.col("min_id") != 0) | (F.col("max_id") != n - 1), "token ids are not dense from 0"),
        (F.col("n_pad") != 1, f"missing {PAD_TOKEN}"),
        (F.col("n_mask") != 1, f"missing {MASK_TOKEN}"),
    ]
    verdict = F.lit(None).cast("string")
    for cond, msg in reversed(checks):
        verdict = F.when(cond, F.lit(msg)).otherwise(verdict)
    checked = s.withColumn("verdict", verdict).withColumn(
        "ok", F.when(F.col("verdict").isNotNull(), F.raise_error(F.col("verdict"))).otherwise(F.lit(True))
    )
    return checked.select(
        F.when(F.col("ok"), n.cast("int")).alias("vocab_size"),
        F.col("pad_id").cast("int").alias("pad_id"),
        F.col("mask_id").cast("int").alias("mask_id"),
        (n - 2).cast("int").alias("n_genes"),
    )
