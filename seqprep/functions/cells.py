"""Column expressions over cells: problems, usability, cutting, tissue labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LENGTH = 2048  # the model's position limit

PROBLEMS = ("null_input", "empty", "length_mismatch", "too_long", "bad_token")


def has_bad_token(ids: Column, vocab_size: int) -> Column:
    """True when an element is null or outside [0, vocab_size)."""
    return F.exists(ids, lambda x: x.isNull() | (x < 0) | (x >= vocab_size))


def has_null_element(ids: Column) -> Column:
    return F.exists(ids, lambda x: x.isNull())


def length_mismatch(ids: Column, length: Column) -> Column:
    return length.isNotNull() & (length != F.size(ids))


def problem(ids: Column, length: Column, vocab_size: int, max_length: int | None = MAX_LENGTH) -> Column:
    """The first problem that keeps the model from taking a cell, else NULL.

    In order: ``null_input``, ``empty``, ``length_mismatch``, ``too_long``
    (skipped when ``max_length`` is None) and ``bad_token``.  Pad and mask
    ids inside a cell are not a problem.
    """
    expr = F.when(ids.isNull(), F.lit("null_input")).when(F.size(ids) == 0, F.lit("empty"))
    expr = expr.when(length_mismatch(ids, length), F.lit("length_mismatch"))
    if max_length is not None:
        expr = expr.when(F.size(ids) > max_length, F.lit("too_long"))
    return expr.when(has_bad_token(ids, vocab_size), F.lit("bad_token"))


def usable(ids: Column, length: Column, vocab_size: int) -> Column:
    """A cell the model can take once cut to its first ``MAX_LENGTH`` ids."""
    return (
        ids.isNotNull()
        & (F.size(ids) > 0)
        & ~has_bad_token(ids, vocab_size)
        & (length.isNull() | (length == F.size(ids)))
    )


def cut(ids: Column, max_length: int = MAX_LENGTH) -> Column:
    """The first ``max_length`` elements in stored order (all if fewer)."""
    return F.when(F.size(ids) > max_length, F.slice(ids, 1, max_length)).otherwise(ids)


def clean_tissue(tissue: Column) -> Column:
    """Trim, lower-case and turn '_' into spaces; blank becomes NULL."""
    trimmed = F.regexp_replace(tissue, r"^\s+|\s+$", "")
    t = F.regexp_replace(F.lower(trimmed), "_", " ")
    return F.when(t == "", F.lit(None)).otherwise(t)
