"""Time-bounded joins between feeds.

* **Interval join**: each left row pairs with the right rows of the same key
  whose time lies in ``[left + lower, left + upper]``. The key is extended by
  a time bucket as wide as the interval, and each left row probes the buckets
  the interval touches, so a hot key is spread over many tasks and no pair
  outside the bound is ever formed.
* **Window join**: rows of the same key and tumbling window; the window is
  part of the equi-join key.
* **State join**: each row of a feed takes the state that the latest control
  row set. Both are laid in one order and the state is carried forward with a
  bucketed scan, so neither side is broadcast and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_aggregate, time_bucket
from eventide.operators.windows import with_tumbling_window


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Inner join with ``left_ts + lower <= right_ts <= left_ts + upper``.

    Column names of the two sides must differ except for ``key``; the result
    keeps one ``key`` column.
    """
    width = max(1, upper_ms - lower_ms + 1)
    lo_b = F.floor((F.col(left_ts) + F.lit(lower_ms)) / F.lit(width))
    hi_b = F.floor((F.col(left_ts) + F.lit(upper_ms)) / F.lit(width))
    probes = left.withColumn("_jb", F.explode(F.sequence(lo_b, hi_b)))
    builds = right.withColumn("_jb", F.floor(F.col(right_ts) / F.lit(width)))
    cond = ((probes[key] == builds[key]) & (probes["_jb"] == builds["_jb"])
            & (builds[right_ts] >= probes[left_ts] + F.lit(lower_ms))
            & (builds[right_ts] <= probes[left_ts] + F.lit(upper_ms)))
    joined = probes.join(builds, cond, "inner")
    return joined.drop(builds[key]).drop(probes["_jb"]).drop(builds["_jb"])


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """All pairs of left and right rows with the same key and tumbling window.
    The result has ``key`` and ``window_start_ms`` once."""
    lw = with_tumbling_window(left, left_ts, size_ms, end_col=None)
    rw = with_tumbling_window(right, right_ts, size_ms, end_col=None)
    return lw.join(rw, [key, "window_start_ms"], "inner")


def carry_state(feed: DataFrame, control: DataFrame, keys: list[str], ts_col: str, bucket_ms: int) -> DataFrame:
    """``feed`` with ``state``: what the last control row of the same keys set, null before the first.

    ``control`` has the keys, ``ts_col``, ``seq`` (its order at one instant),
    ``state`` of any sortable type, and ``after``: true if a row takes effect
    only after the feed's rows of its instant, false if before them.
    """
    phase = F.when(F.col("after"), 2).otherwise(0)
    sets = control.select(*keys, ts_col, phase.alias("_phase"),
                          F.struct(F.col(ts_col).alias("at"), phase.alias("phase"), "seq", "state").alias("_set"))
    rows = feed.select(*keys, ts_col, F.lit(1).alias("_phase"), F.struct(*feed.columns).alias("_row"))
    scan = prefix_aggregate(rows.unionByName(sets, allowMissingColumns=True), keys, [ts_col, "_phase"],
                            time_bucket(ts_col, bucket_ms), F.col("_set"), "_last")
    return scan.where(F.col("_row").isNotNull()).select("_row.*", F.col("_last.state").alias("state"))
