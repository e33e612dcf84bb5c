"""Keyed random draws.

Every random choice is a pure function of a text key: the md5 hex digest of
the key's parts joined by ':'.  Hex characters 1-8, 9-16 and 17-24 of the
digest, read as unsigned integers, give three independent draws u1, u2, u3
in [0, 2**32).  A probability p means ``u < floor(p * 2**32)`` with p taken
as an exact decimal.  Because a draw depends only on its key, results survive
repartitioning, task retries and reruns, and SQL engines can reproduce them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32


def threshold(p) -> int:
    """floor(p * 2**32) for a probability given as a decimal string or number."""
    frac = Fraction(str(p))
    if frac < 0 or frac > 1:
        raise ValueError(f"probability out of range: {p}")
    return (frac.numerator * TWO_32) // frac.denominator


def hex_threshold(p) -> str:
    """The threshold of ``p`` as 8 lowercase hex digits.

    Fixed-width lowercase hex strings sort like the numbers they encode, so
    ``substring(digest, 1, 8) < hex_threshold(p)`` tests ``u1 < floor(p * 2**32)``
    without converting the digest to a number.
    """
    t = threshold(p)
    return "1" + "0" * 8 if t >= TWO_32 else format(t, "08x")


def below(hex_digest: Column, which: int, p) -> Column:
    """``u_which < floor(p * 2**32)`` by comparing hex digits."""
    h = hex_threshold(p)
    part = F.substring(hex_digest, 1 + 8 * (which - 1), 8)
    return F.lit(True) if len(h) > 8 else part < F.lit(h)


def key(*parts) -> Column:
    """The draw key: parts joined by ':' (numbers in decimal)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def digest(*parts) -> Column:
    return F.md5(key(*parts))


def u_from_digest(hex_digest: Column, which: int) -> Column:
    """Draw number ``which`` (1, 2 or 3) of a digest, as a bigint in [0, 2**32)."""
    start = 1 + 8 * (which - 1)
    return F.conv(F.substring(hex_digest, start, 8), 16, 10).cast("bigint")


def u1(*parts) -> Column:
    return u_from_digest(digest(*parts), 1)
