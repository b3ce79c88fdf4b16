"""Streaming jobs bound to the raw tables: each table file is read as a
stream source, and the job runs to the end of the available input under a
fresh folder in the session's shared root (checkpoint, state and outputs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.hot_items import BEHAVIOR_CSV_PARSE_SQL, VALID_BEHAVIOR_SQL
from eventide.plans.orders import ORDER_PAY_PATTERN_SQL, ORDER_PAY_TIMER_SQL
from eventide.plans.sensors import GATE_SWITCHED_READINGS_SQL, SMOKE_FIRE_ALERT_SQL
from eventide.plans.text import WORD_COUNT_TOTALS_SQL
from eventide.plans.typed_lines import ALLOWED_LATENESS_UPDATES_SQL, VALID_TYPED_SQL
from eventide.session import job_folder
from eventide.sinks.files import write_table
from eventide.sources.tables import table_glob
from eventide.streaming import jobs, live_patterns, live_windows, ordered_streams, stateful


def sensor_stream_checkpointed(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.copy_stream(spark, table_glob(base_dir, "sensor_readings"),
                            job_folder(spark, "sensor_stream_checkpointed"))


def append_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.append_ids_stream(spark, table_glob(base_dir, "sensor_readings"),
                                  job_folder(spark, "append_stream"))


def behavior_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.behavior_ingest_stream(spark, table_glob(base_dir, "behavior_log"),
                                       job_folder(spark, "behavior_stream_ingest"))


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.word_count_stream(spark, table_glob(base_dir, "text_lines"),
                                  job_folder(spark, "word_count_stream"))


def order_timeout_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.order_status_stream(spark, table_glob(base_dir, "order_events"),
                                    job_folder(spark, "order_timeout_stream"))


def hot_items_stream_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.hot_items_stream(spark, table_glob(base_dir, "behavior_log"),
                                 job_folder(spark, "hot_items_stream_top3"))


def sensor_window_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.sensor_window_stats(spark, table_glob(base_dir, "sensor_readings"),
                                    job_folder(spark, "sensor_window_stats_stream"))


def interval_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordered_streams.interval_join_stream(spark, table_glob(base_dir, "user_actions"),
                                                job_folder(spark, "interval_join_stream"))


def login_fail_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordered_streams.login_fail_stream(spark, table_glob(base_dir, "login_events"),
                                             job_folder(spark, "login_fail_stream"))


def smoke_fire_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordered_streams.smoke_alert_stream(spark, table_glob(base_dir, "sensor_readings"),
                                              table_glob(base_dir, "smoke_levels"),
                                              job_folder(spark, "smoke_fire_alert_stream"))


def sensor_window_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose five-second window had closed when they arrived."""
    return jobs.sensor_window_stats(spark, table_glob(base_dir, "sensor_readings"),
                                    job_folder(spark, "sensor_window_late_rows"), late=True)


def sensor_stores_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.sensor_stores_stream(spark, table_glob(base_dir, "sensor_readings"),
                                     job_folder(spark, "sensor_stores_stream"))


def hourly_visitors_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.hourly_visitors_stream(spark, table_glob(base_dir, "behavior_log"),
                                       job_folder(spark, "hourly_visitors_stream"))


def text_file_scan_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.text_scan_stream(spark, table_glob(base_dir, "text_lines"), job_folder(spark, "text_file_scan_stream"))


def top2_temperature_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of every sensor's two highest temperatures."""
    return stateful.top2_changes(spark, table_glob(base_dir, "sensor_readings"), job_folder(spark, "top2_temperature_changes"))


def order_timeout_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment status that each order takes on, in order."""
    return stateful.order_emissions(spark, table_glob(base_dir, "order_events"), job_folder(spark, "order_timeout_emissions"))


def sensor_outages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors that fell silent for more than ten minutes, and when they came back."""
    return stateful.sensor_outages(spark, table_glob(base_dir, "sensor_readings"), job_folder(spark, "sensor_outages_stream"))


def live_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of typed lines per key and five-second window as they are emitted; dropped lines are counted in a side table."""
    root = job_folder(spark, "live_window_counts")
    emitted, dropped = live_windows.live_window_counts(spark, table_glob(base_dir, "typed_lines"), root)
    write_table(dropped, f"{root}/dropped_counts")
    return emitted


def order_pay_pattern_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders paid right after their creation or not followed up in time, as a stream that waits an hour for late events."""
    return live_patterns.create_then_pay_stream(spark, table_glob(base_dir, "order_events"), job_folder(spark, "order_pay_pattern_stream"))


def temperature_rise_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of sensors that keep from falling for a second after a rise, as a stream that waits an hour for late readings."""
    return live_patterns.rise_alerts_stream(spark, table_glob(base_dir, "sensor_readings"), job_folder(spark, "temperature_rise_alert_stream"))


# ------------------------------------------------------- reference SQL

ORDER_PAY_PATTERN_STREAM_SQL = f"""
WITH in_time AS (SELECT * FROM (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM order_events)
  WHERE newest IS NULL OR ts_ms >= newest - 3600000)
{ORDER_PAY_PATTERN_SQL.replace("order_events", "in_time")}
"""

LIVE_WINDOW_COUNTS_SQL = f"""
WITH v AS (SELECT key, line_no, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws,
             max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS e0, ts_ms - 5000 AS e1
           FROM ({VALID_TYPED_SQL})),
ticks AS (SELECT line_no, e1 - (((e1 % 5000) + 5000) % 5000) AS ws FROM v
          WHERE e1 - (((e1 % 1000) + 1000) % 1000) > e0 AND ((e1 % 5000) + 5000) % 5000 >= 1000)
SELECT DISTINCT key, ws AS window_start_ms, 'partial' AS kind, line_count FROM (
  SELECT v.key, v.ws, t.line_no, count(*) AS line_count FROM ticks t JOIN v ON v.ws = t.ws AND v.line_no <= t.line_no GROUP BY ALL)
UNION ALL ({ALLOWED_LATENESS_UPDATES_SQL})
"""

SENSOR_OUTAGES_STREAM_SQL = """
SELECT sensor_id, ts_ms AS silent_from_ms, next_ms AS silent_until_ms FROM (
  SELECT DISTINCT sensor_id, ts_ms, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS next_ms,
         max(ts_ms) OVER () AS newest FROM sensor_readings)
WHERE coalesce(next_ms, newest) - ts_ms > 600000
"""

SENSOR_STREAM_CHECKPOINTED_SQL = "SELECT * FROM sensor_readings"
# Streams whose final result equals a batch job over the whole input.
BEHAVIOR_STREAM_INGEST_SQL = BEHAVIOR_CSV_PARSE_SQL
WORD_COUNT_STREAM_SQL = WORD_COUNT_TOTALS_SQL
ORDER_TIMEOUT_STREAM_SQL = ORDER_PAY_TIMER_SQL
SMOKE_FIRE_ALERT_STREAM_SQL = SMOKE_FIRE_ALERT_SQL
APPEND_STREAM_SQL = "SELECT sensor_id AS id FROM sensor_readings"

HOT_ITEMS_STREAM_TOP3_SQL = f"""
WITH v AS (SELECT offset_id, item_id, ts_ms,
             max(ts_ms) OVER (ORDER BY offset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'pv'),
w AS (SELECT item_id, pm, (ts_ms - (((ts_ms % 300000) + 300000) % 300000)) - k * 300000 AS ws FROM v, range(12) t(k)),
c AS (SELECT ws AS window_start_ms, ws + 3600000 AS window_end_ms, item_id, count(*) AS view_count
      FROM w WHERE pm IS NULL OR pm - 1 < ws + 3600000 - 1 GROUP BY ALL)
SELECT window_start_ms, window_end_ms, CAST(r AS INTEGER) AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS r FROM c)
WHERE r <= 3
"""

SENSOR_WINDOW_STATS_STREAM_SQL = """
WITH v AS (SELECT sensor_id, ts_ms, temperature,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
             ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT sensor_id, ws AS window_start_ms, ws + 5000 AS window_end_ms, max(temperature) AS high,
  min(temperature) AS low, CAST(sum(CAST(temperature AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_temperature,
  count(*) AS reading_count
FROM v WHERE wm IS NULL OR ws + 5000 - 1 > wm GROUP BY sensor_id, ws
"""

SENSOR_WINDOW_LATE_ROWS_SQL = """
SELECT seq, sensor_id, ts_ms, temperature, received_ms, ws AS window_start_ms, wm AS wm_ms FROM (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
         ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE ws + 4999 <= wm
"""

SENSOR_STORES_STREAM_SQL = """
SELECT sensor_id, arg_max(temperature, seq) FILTER (temperature IS NOT NULL) AS temp,
  CAST(arg_max(temperature, seq) FILTER (temperature IS NOT NULL) AS VARCHAR) AS kv_value, count(*) AS document_count
FROM sensor_readings GROUP BY sensor_id
"""

HOURLY_VISITORS_STREAM_SQL = f"""
SELECT ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS view_count,
  count(DISTINCT user_id) AS visitor_count
FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'pv' GROUP BY ALL
"""

TEXT_FILE_SCAN_STREAM_SQL = "SELECT line_no, value FROM text_lines"

INTERVAL_JOIN_STREAM_SQL = """
WITH a AS (SELECT seq, user_id, ts_ms, action FROM user_actions
           WHERE ts_ms IS NOT NULL AND action IN ('click', 'browse')),
w AS (SELECT *,
  max(CASE WHEN action = 'click' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mc,
  max(CASE WHEN action = 'browse' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM a),
ok AS (SELECT * FROM w WHERE mc IS NULL OR mb IS NULL OR ts_ms >= least(mc, mb) - 1)
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user_id, c.ts_ms AS click_ts_ms, b.ts_ms AS browse_ts_ms
FROM ok c JOIN ok b ON c.user_id = b.user_id AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms
WHERE c.action = 'click' AND b.action = 'browse'
"""

LOGIN_FAIL_STREAM_SQL = """
WITH w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM login_events),
f AS (SELECT * FROM w WHERE (m IS NULL OR ts_ms >= m - 1) AND event_type = 'fail')
SELECT user_id, seq AS first_seq, ts_ms AS first_ts_ms, t3 AS third_ts_ms, ip_addr AS ip_1, ip2 AS ip_2, ip3 AS ip_3
FROM (SELECT *, lead(ts_ms, 2) OVER x AS t3, lead(ip_addr, 1) OVER x AS ip2, lead(ip_addr, 2) OVER x AS ip3,
             lead(seq, 2) OVER x AS s3
      FROM f WINDOW x AS (PARTITION BY user_id ORDER BY ts_ms, seq))
WHERE s3 IS NOT NULL AND t3 - ts_ms < 5000
"""


def keyed_process_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gate switch as a user keyed process function over the command and
    reading feeds as streams (see :mod:`eventide.streaming.keyed`)."""
    from eventide.plans.user_functions import GateSwitch
    from eventide.streaming.keyed import keyed_process_stream as run

    return run(spark, {"commands": (table_glob(base_dir, "gate_commands"), "gate_commands"),
                       "readings": (table_glob(base_dir, "sensor_readings"), "sensor_readings")},
               job_folder(spark, "keyed_process_stream"), "sensor_id", "ts_ms", "seq", GateSwitch,
               "seq bigint, sensor_id string, ts_ms bigint, temperature double")


KEYED_PROCESS_STREAM_SQL = GATE_SWITCHED_READINGS_SQL
