"""Clicks joined to the same user's browses: by interval and by window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join, window_join
from eventide.sources.tables import read_table

TEN_MIN_MS = 600_000


def clicks_and_browses(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    timed = actions.where(F.col("ts_ms").isNotNull())
    clicks = timed.where(F.col("action") == "click").select(
        "user_id", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"))
    browses = timed.where(F.col("action") == "browse").select(
        "user_id", F.col("seq").alias("browse_seq"), F.col("ts_ms").alias("browse_ts_ms"))
    return clicks, browses


def click_browse_pairs(actions: DataFrame, lower_ms: int = -TEN_MIN_MS, upper_ms: int = 0) -> DataFrame:
    clicks, browses = clicks_and_browses(actions)
    j = interval_join(clicks, browses, "user_id", "click_ts_ms", "browse_ts_ms", lower_ms, upper_ms)
    return j.select("click_seq", "browse_seq", "user_id", "click_ts_ms", "browse_ts_ms")


def click_browse_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_browse_pairs(read_table(spark, base_dir, "user_actions"))


def action_window_join(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    clicks, browses = clicks_and_browses(read_table(spark, base_dir, "user_actions"))
    j = window_join(clicks, browses, "user_id", "click_ts_ms", "browse_ts_ms", size_ms)
    return j.select("click_seq", "browse_seq", "user_id", "window_start_ms", "click_ts_ms", "browse_ts_ms")


CLICK_BROWSE_INTERVAL_JOIN_SQL = """
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user_id, c.ts_ms AS click_ts_ms, b.ts_ms AS browse_ts_ms
FROM user_actions c JOIN user_actions b ON c.user_id = b.user_id
  AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms
WHERE c.action = 'click' AND b.action = 'browse'
"""

ACTION_WINDOW_JOIN_SQL = """
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user_id,
  c.ts_ms - (((c.ts_ms % 5000) + 5000) % 5000) AS window_start_ms, c.ts_ms AS click_ts_ms, b.ts_ms AS browse_ts_ms
FROM user_actions c JOIN user_actions b ON c.user_id = b.user_id
  AND c.ts_ms - (((c.ts_ms % 5000) + 5000) % 5000) = b.ts_ms - (((b.ts_ms % 5000) + 5000) % 5000)
WHERE c.action = 'click' AND b.action = 'browse'
"""
