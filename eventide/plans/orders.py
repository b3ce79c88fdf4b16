"""Order payment: a create followed by a pay, and payment deadlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import followed_within
from eventide.operators.timers import payment_status
from eventide.sources.tables import read_table

DEADLINE_MS = 10_000


def create_then_pay(events: DataFrame, within_ms: int = DEADLINE_MS) -> DataFrame:
    """For each ``create``: ``paid`` when the order's next event is a ``pay``
    less than ``within_ms`` later, ``timeout`` when no next event comes in
    time, and nothing when another event comes first."""
    m = followed_within(events, "order_id", "ts_ms", "seq", F.col("event_type") == "create",
                        F.col("event_type") == "pay", within_ms)
    status = F.when(F.col("status") == "matched", F.lit("paid")).otherwise(F.lit("timeout"))
    return m.select(F.col("seq").alias("create_seq"), "order_id", F.col("ts_ms").alias("create_ts_ms"),
                    status.alias("status"), F.col("next_ts_ms").alias("pay_ts_ms"))


def order_pay_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return create_then_pay(read_table(spark, base_dir, "order_events"))


def order_statuses(events: DataFrame, deadline_ms: int = DEADLINE_MS) -> DataFrame:
    kept = events.where(F.col("event_type").isNotNull())
    return payment_status(kept, "order_id", "ts_ms", F.col("event_type") == "create", deadline_ms)


def order_pay_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_statuses(read_table(spark, base_dir, "order_events"))


ORDER_PAY_PATTERN_SQL = """
SELECT seq AS create_seq, order_id, ts_ms AS create_ts_ms,
  CASE WHEN nts IS NOT NULL AND nts - ts_ms < 10000 THEN 'paid' ELSE 'timeout' END AS status,
  CASE WHEN nts IS NOT NULL AND nts - ts_ms < 10000 THEN nts END AS pay_ts_ms
FROM (SELECT *, lead(ts_ms) OVER w AS nts, lead(event_type) OVER w AS ntype
      FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, seq))
WHERE event_type = 'create' AND (nts IS NULL OR nts - ts_ms >= 10000 OR ntype = 'pay')
"""

ORDER_PAY_TIMER_SQL = """
SELECT order_id,
  CASE WHEN p IS NOT NULL AND (c IS NULL OR p <= c + 10000) THEN 'paid' WHEN p IS NOT NULL THEN 'paid_late'
       ELSE 'unpaid' END AS status, c AS create_ts_ms, p AS pay_ts_ms
FROM (SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts_ms END) AS c,
             min(CASE WHEN event_type <> 'create' THEN ts_ms END) AS p
      FROM order_events WHERE event_type IS NOT NULL GROUP BY order_id)
"""
