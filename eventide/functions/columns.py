"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms``.

    Uses a floor modulo, so negative times fall in the window before zero.
    """
    ts = as_col(ts_ms)
    return ts - F.pmod(ts - F.lit(offset_ms), F.lit(size_ms))
