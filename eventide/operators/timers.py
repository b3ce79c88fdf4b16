"""Keyed timers: follow-ups, re-armed alert timers and payment deadlines.

Timer semantics follow a keyed stream processor: at one instant rows are
applied first and timers fire after them, so a row exactly at a deadline is
seen before the timer. In batch, end of input fires every armed timer.

Timers whose next deadline depends on the previous firing (rise alerts,
buffered counts, failure bursts) form a chain per key. Chains are computed
per (key, time bucket) with a scan over small per-bucket summaries
(:mod:`eventide.operators.chains`), so a busy key is never walked by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.chains import armed_timer_alerts, buffered_firings
from eventide.operators.ordered import prefix_aggregate, time_bucket

DEFAULT_BUCKET_MS = 3_600_000
SEGMENTS_PER_GROUP = 256


def _previous_row(df: DataFrame, key: str, ts_col: str, seq_col: str, value: str,
                  bucket_ms: int, out_col: str) -> DataFrame:
    """Add the key's previous row's ``ts`` and ``value`` in ``(ts, seq)`` order."""
    with_prev = prefix_aggregate(df, [key], [ts_col, seq_col], time_bucket(ts_col, bucket_ms),
                                 F.struct(F.col(ts_col).alias("t"), F.col(seq_col).alias("s"),
                                          F.col(value).alias("v")),
                                 "_prev", kind="max", inclusive=False)
    return (with_prev.withColumn(out_col, F.col("_prev.v"))
            .withColumn(f"{out_col}_ts", F.col("_prev.t")).drop("_prev"))


# ----------------------------------------------------------- rise alerts


def rising_value_alerts(df: DataFrame, key: str, ts_col: str, seq_col: str, value_col: str,
                        delay_ms: int = 1000, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """A strict rise over the key's previous value arms a timer at
    ``ts + delay`` unless one is armed; a strict fall cancels it; the timer
    fires once and disarms. Returns ``key``, ``alert_ts_ms``.

    The previous value comes from the bucketed scan; the timer chain is
    computed per time bucket (:func:`eventide.operators.chains.armed_timer_alerts`).
    """
    rows = df.where(F.col(value_col).isNotNull() & F.col(ts_col).isNotNull()) \
             .select(F.col(key).alias("key"), F.col(ts_col).alias("ts"), F.col(seq_col).alias("seq"),
                     F.col(value_col).alias("v"))
    prev = _previous_row(rows, "key", "ts", "seq", "v", bucket_ms, "_pv")
    moves = prev.select("key", "ts", "seq",
                        F.coalesce(F.col("v") > F.col("_pv"), F.lit(False)).alias("arm"),
                        F.coalesce(F.col("v") < F.col("_pv"), F.lit(False)).alias("cancel"))
    alerts = armed_timer_alerts(moves, delay_ms, 1, bucket_ms)
    return alerts.select(F.col("key").alias(key), "alert_ts_ms")


# ------------------------------------------------------ buffered counts


def buffered_timer_counts(df: DataFrame, key: str, ts_col: str, seq_col: str,
                          delay_ms: int = 10_000, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """A row arms a timer at ``ts + delay`` unless one is armed; a firing
    reports ``total_count`` (rows of the key up to the deadline) and
    ``new_count`` (rows since the previous firing).

    A key that reports more often than the delay never resets, so the chain of
    firings is computed per time bucket (see :mod:`eventide.operators.chains`)
    rather than per key. Rows of one instant are counted in full, so the
    arrival column does not matter here.
    """
    fired = buffered_firings(df, key, ts_col, delay_ms, bucket_ms)
    return fired.select(key, "fire_ts_ms", F.col("total_count").cast("bigint"),
                        F.col("new_count").cast("bigint"))


# ------------------------------------------------------- failure bursts


def failure_burst_alerts(df: DataFrame, key: str, ts_col: str, seq_col: str, is_reset: Column,
                         delay_ms: int = 5000, more_than: int = 2,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Non-reset rows are failures: the first arms a timer at ``ts + delay``;
    a reset row clears the failures and cancels the timer; at the deadline,
    more than ``more_than`` failures raise an alert, then all is cleared.
    Returns ``key``, ``alert_ts_ms``, ``fail_count``.
    """
    ok = F.coalesce(is_reset, F.lit(False))
    rows = df.where(F.col(ts_col).isNotNull()).select(
        F.col(key).alias("key"), F.col(ts_col).alias("ts"), F.col(seq_col).alias("seq"),
        (~ok).alias("arm"), ok.alias("cancel"))
    alerts = armed_timer_alerts(rows, delay_ms, more_than + 1, bucket_ms)
    return alerts.select(F.col("key").alias(key), "alert_ts_ms", F.col("arm_count").alias("fail_count"))


# ------------------------------------------------------ payment status


def payment_status(df: DataFrame, key: str, ts_col: str, is_create: Column,
                   deadline_ms: int = 10_000) -> DataFrame:
    """One status per key: ``paid`` when the first payment comes no later than
    create + deadline (or with no create), ``paid_late`` after it, ``unpaid``
    with a create and no payment. Map-side partial aggregation keeps a hot
    key cheap."""
    agg = df.groupBy(key).agg(
        F.min(F.when(is_create, F.col(ts_col))).alias("create_ts_ms"),
        F.min(F.when(~is_create, F.col(ts_col))).alias("pay_ts_ms"))
    c, p = F.col("create_ts_ms"), F.col("pay_ts_ms")
    status = (F.when(p.isNotNull() & (c.isNull() | (p <= c + F.lit(deadline_ms))), F.lit("paid"))
              .when(p.isNotNull(), F.lit("paid_late"))
              .otherwise(F.lit("unpaid")))
    return agg.select(key, status.alias("status"), "create_ts_ms", "pay_ts_ms")
