"""Paths of the test tables and comparable forms of their rows."""

import math
import os
from datetime import datetime, timezone


def tables(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def norm(v):
    """Comparable form of a value: rounded floats, tuples for lists, naive UTC times."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
