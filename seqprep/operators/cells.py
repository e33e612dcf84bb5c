"""Cell-level operators: current versions, validation, projection, usable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqprep.functions import cells as C

CELL_COLUMNS = ["cell_id", "input_ids", "length", "study_id", "tissue", "source_file", "delivered_at"]


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """Merge ``incoming`` rows into a keyed table; the greatest ``order`` wins.

    Rows equal in (key, order) must be copies, so any of them may win a tie.
    The merge is a ``max_by`` aggregate: Spark combines each key's rows inside
    every map task before the shuffle, so a key holding a large share of the
    rows still reaches the reducer as one row per task.  Re-applying the same
    or older rows returns the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = current.columns
    both = current.unionByName(incoming.select(cols)) if current is not incoming else current
    rest = [c for c in cols if c not in keys]
    merged = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return merged.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(cols)


def latest_cells(corpus: DataFrame) -> DataFrame:
    """One current row per cell: the delivery with the greatest ``delivered_at``.

    Content is not checked; a bad latest row wins over an older good one.
    """
    return upsert_latest(corpus, corpus, "cell_id", "delivered_at")


def validate_samples(cells: DataFrame, vocab_size: int, max_length: int = C.MAX_LENGTH) -> DataFrame:
    """Add ``problem`` (first that applies) and ``n_ids``; drops nothing."""
    return cells.withColumn("n_ids", F.size("input_ids")).withColumn(
        "problem", C.problem(F.col("input_ids"), F.col("length"), vocab_size, max_length)
    )


def project_samples(cells: DataFrame, id_col: str = "cell_id", max_length: int | None = C.MAX_LENGTH) -> DataFrame:
    """Cast cells to ``(sample_id, input_ids, length)``, keeping non-null arrays.

    With ``max_length``, arrays are cut to their first ``max_length`` ids and a
    cut sample's ``length`` is the kept size; otherwise the stated length is
    copied, or the array size when it is missing.
    """
    ids = F.col("input_ids").cast("array<int>")
    kept = C.cut(ids, max_length) if max_length is not None else ids
    was_cut = F.size(ids) > max_length if max_length is not None else F.lit(False)
    length = F.when(~was_cut & F.col("length").isNotNull(), F.col("length").cast("int")).otherwise(F.size(kept))
    return cells.where(F.col("input_ids").isNotNull()).select(
        F.col(id_col).cast("long").alias("sample_id"), kept.alias("input_ids"), length.alias("length")
    )


def usable_samples(cells: DataFrame, vocab_size: int, max_length: int = C.MAX_LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current cells the model can take, as samples cut to ``max_length`` ids.

    Usable means a non-empty array with no null element, every id in
    [0, vocab_size), and a ``length`` that is missing or equals the array size.
    ``length`` becomes the kept size.  ``keep`` names extra cell columns to carry.
    """
    kept = C.cut(F.col("input_ids"), max_length)
    return cells.where(C.usable(F.col("input_ids"), F.col("length"), vocab_size)).select(
        F.col("cell_id").alias("sample_id"),
        kept.alias("input_ids"),
        F.size(kept).cast("int").alias("length"),
        *keep,
    )


def current_samples(corpus: DataFrame, vocab_size: int, max_length: int = C.MAX_LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same rows as :func:`usable_samples` of :func:`latest_cells`, with less to shuffle.

    Each version is checked and cut where it is read, and its ids travel as two
    bytes each where the vocabulary allows.  Unusable versions travel without
    ids, as one that is the latest still hides its older ones.
    """
    usable = C.usable(F.col("input_ids"), F.col("length"), vocab_size)
    sent = F.when(usable, C.cut(F.col("input_ids"), max_length)).cast("array<smallint>" if vocab_size <= 1 << 15 else "array<int>")
    latest = corpus.groupBy("cell_id").agg(F.max_by(F.struct(sent.alias("input_ids"), *keep), "delivered_at").alias("_row"))
    ids = F.col("_row.input_ids")
    return latest.where(ids.isNotNull()).select(
        F.col("cell_id").alias("sample_id"), ids.cast("array<int>").alias("input_ids"), F.size(ids).cast("int").alias("length"),
        *[F.col("_row")[c].alias(c) for c in keep])
