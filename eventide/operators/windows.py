"""Tumbling and sliding event-time windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open ``[start, end)``. They are computed
with integer arithmetic on the ``bigint`` time column rather than through a
timestamp, so any 64-bit time works, and the expressions stay inside
whole-stage code generation. A sliding window assigns each row to
``ceil(size / slide)`` windows with one ``explode`` of a constant array, and
aggregations on top of that get Spark's partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import as_col, window_start


def with_tumbling_window(df: DataFrame, ts_col: str, size_ms: int,
                         start_col: str = "window_start_ms",
                         end_col: str | None = "window_end_ms") -> DataFrame:
    """Add the bounds of the tumbling window holding each row's time."""
    out = df.withColumn(start_col, window_start(ts_col, size_ms))
    if end_col:
        out = out.withColumn(end_col, F.col(start_col) + F.lit(size_ms))
    return out


def with_sliding_windows(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int,
                         start_col: str = "window_start_ms",
                         end_col: str = "window_end_ms") -> DataFrame:
    """One row per (input row, window holding it) for windows of ``size_ms``
    starting every ``slide_ms``."""
    n = -(-size_ms // slide_ms)
    last_start = window_start(ts_col, slide_ms)
    k = F.explode(F.array(*[F.lit(i) for i in range(n)]))
    out = (df.withColumn("_k", k)
           .withColumn(start_col, last_start - F.col("_k") * F.lit(slide_ms))
           .withColumn(end_col, F.col(start_col) + F.lit(size_ms))
           .drop("_k"))
    if size_ms % slide_ms:
        out = out.where(as_col(ts_col) < F.col(end_col))
    return out


def window_aggregate(df: DataFrame, keys: list[str], ts_col: str, size_ms: int,
                     aggs: list, slide_ms: int | None = None) -> DataFrame:
    """Group by keys and window (tumbling, or sliding when ``slide_ms`` is set)."""
    if slide_ms and slide_ms != size_ms:
        w = with_sliding_windows(df, ts_col, size_ms, slide_ms)
    else:
        w = with_tumbling_window(df, ts_col, size_ms)
    return w.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)
