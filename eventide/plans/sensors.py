"""Jobs over the temperature feed, the shared smoke-level feed and gate commands.

Sensor ids are compared exactly as stored (``Sensor_5`` and `` sensor_5``
are other sensors). Event time is ``ts_ms``; processing time is the recorded
arrival clock ``received_ms``, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.formatting import (ms_to_timestamp, next_whole_second, sensor_record_text,
                                           timestamp_display)
from eventide.functions.hashing import string_hash32
from eventide.operators import joins, running, timers
from eventide.operators.ordered import prefix_aggregate, sequence_bucket, time_bucket
from eventide.operators.ranking import top_values
from eventide.operators.windows import window_aggregate
from eventide.session import job_folder
from eventide.sinks.files import write_routed, write_table, write_text
from eventide.sources.tables import read_table

SECOND = 1000
HOUR_MS = 3_600_000
#: Time slices in which a feed is scanned: short ones where all sensors share a scan, longer ones per sensor.
SHARED_BUCKET_MS, SENSOR_BUCKET_MS = 10 * SECOND, 300 * SECOND


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def _non_null(spark, base_dir) -> DataFrame:
    return readings(spark, base_dir).where(F.col("temperature").isNotNull())


def register_sensor_view(spark: SparkSession, base_dir: str, name: str = "sensor") -> DataFrame:
    """Temporary view with the feed's columns renamed: ``id``, ``ts`` (UTC
    timestamp of the event time) and ``temperature``."""
    view = readings(spark, base_dir).select(
        F.col("sensor_id").alias("id"), ms_to_timestamp("ts_ms").alias("ts"), "temperature")
    view.createOrReplaceTempView(name)
    return view


# ------------------------------------------------- projections and routes


def project_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).select("seq", "sensor_id", "temperature")


def filter_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).where(F.col("sensor_id") == "sensor_1")


def sql_view_select(spark: SparkSession, base_dir: str) -> DataFrame:
    register_sensor_view(spark, base_dir)
    return spark.sql("SELECT id FROM sensor")


def time_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).select(
        "seq", "sensor_id", "temperature", ms_to_timestamp("ts_ms").alias("ts"),
        ms_to_timestamp("received_ms").alias("pt"))


def sensor_union_filtered(spark: SparkSession, base_dir: str,
                          ids: tuple[str, ...] = ("sensor_1", "sensor_2", "sensor_3")) -> DataFrame:
    """Each id filtered separately, then merged keeping every row. Catalyst
    pushes each filter into its own scan of the same file."""
    src = readings(spark, base_dir)
    parts = [src.where(F.col("sensor_id") == i) for i in ids]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_readings(df: DataFrame, high: float = 87.0, low: float = 32.0) -> DataFrame:
    """Every row to ``main``; ``t > high`` also to ``high``; ``low < t <= high`` also to ``mid``."""
    t = F.col("temperature")
    routes = F.array_compact(F.array(
        F.lit("main"),
        F.when(t > high, F.lit("high")),
        F.when((t > low) & (t <= high), F.lit("mid"))))
    return df.withColumn("route", F.explode(routes))


def sensor_side_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes rows and writes each route to its own output folder in one pass."""
    routed = route_readings(readings(spark, base_dir)).select(
        "seq", "route", "sensor_id", "ts_ms", "temperature")
    folder = job_folder(spark, "sensor_side_outputs")
    write_routed(routed, folder)
    back = spark.read.parquet(folder)
    return back.select("seq", "route", "sensor_id", "ts_ms", "temperature")


def sensor_readings_text(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = readings(spark, base_dir).select(
        "seq", sensor_record_text("sensor_id", "ts_ms", "temperature").alias("line"))
    folder = job_folder(spark, "sensor_readings_text")
    write_table(lines, f"{folder}/table")
    written = spark.read.parquet(f"{folder}/table")
    write_text(written, "line", f"{folder}/text")
    return written


def epoch_time_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).select(
        "seq", ms_to_timestamp("ts_ms").alias("ts"), next_whole_second("ts_ms").alias("next_second_ms"),
        timestamp_display("ts_ms").alias("display"))


def scaled_string_hash(spark: SparkSession, base_dir: str, factor: int = 31) -> DataFrame:
    return readings(spark, base_dir).select(
        "seq", F.col("sensor_id").alias("id"), string_hash32("sensor_id", factor).alias("hash"))


def flat_map_repeat(spark: SparkSession, base_dir: str,
                    repeats: dict[str, int] | None = None) -> DataFrame:
    """Each row whose level equals a mapped value exactly, that many times."""
    repeats = repeats or {"HIGH": 2, "LOW": 1}
    n = F.lit(0)
    for value, count in repeats.items():
        n = F.when(F.col("level") == value, F.lit(count)).otherwise(n)
    smoke = read_table(spark, base_dir, "smoke_levels")
    return smoke.select("seq", F.explode(F.array_repeat(F.col("level"), n)).alias("level"))


# ------------------------------------------------------------- windows


def group_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).groupBy("sensor_id").agg(F.max("temperature").alias("max_temperature"))


def tumbling_min_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_aggregate(_non_null(spark, base_dir), ["sensor_id"], "ts_ms", 5 * SECOND,
                            [F.min("temperature").alias("min_temperature")])


def _avg_per_window(spark, base_dir) -> DataFrame:
    return window_aggregate(_non_null(spark, base_dir), ["sensor_id"], "ts_ms", 5 * SECOND,
                            [F.count(F.lit(1)).alias("reading_count"),
                             exact_sum("temperature").alias("_sum")])


def exact_sum(col: str):
    """Sum of doubles as a double, with all their digits.

    Taken over decimals while every value is below 1e15, so the total does
    not depend on the order in which rows are added; beyond that, over doubles.
    """
    exact = F.try_sum(F.col(col).try_cast("decimal(38,18)")).cast("double")
    return F.coalesce(F.when(F.max(F.abs(col)) < 1e15, exact), F.sum(col))


def tumbling_avg_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _avg_per_window(spark, base_dir)
    return a.select("sensor_id", "window_start_ms", "window_end_ms", "reading_count",
                    (F.col("_sum") / F.col("reading_count")).alias("avg_temperature"))


def tumbling_avg_with_end(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _avg_per_window(spark, base_dir).withColumn("avg_temperature", F.col("_sum") / F.col("reading_count"))
    msg = F.concat(F.lit("sensor "), F.col("sensor_id"), F.lit(" window end "),
                   F.col("window_end_ms").cast("string"), F.lit(" avg "),
                   F.col("avg_temperature").cast("decimal(38,10)").cast("string"))
    return a.select("sensor_id", "window_end_ms", "avg_temperature", msg.alias("message"))


def tumbling_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    w = window_aggregate(_non_null(spark, base_dir), ["sensor_id"], "ts_ms", 5 * SECOND,
                         [F.max("temperature").alias("high"), F.min("temperature").alias("low")])
    return w.select("sensor_id", "high", "low", "window_start_ms", "window_end_ms")


def sliding_min_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_aggregate(_non_null(spark, base_dir), ["sensor_id"], "ts_ms", 10 * SECOND,
                            [F.min("temperature").alias("min_temperature")], slide_ms=5 * SECOND)


def proctime_tumble_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per sensor per 10 s of the arrival clock."""
    return window_aggregate(readings(spark, base_dir), ["sensor_id"], "received_ms", 10 * SECOND,
                            [F.count(F.lit(1)).alias("reading_count")])


SQL_TUMBLE_COUNT = """
SELECT id, count(id) AS id_count,
       unix_millis(window.start) AS window_start_ms, unix_millis(window.end) AS window_end_ms
FROM sensor WHERE id = 'sensor_1'
GROUP BY id, window(ts, '10 seconds')
"""

SQL_HOP_COUNT = """
SELECT id, count(id) AS id_count,
       unix_millis(window.start) AS window_start_ms, unix_millis(window.end) AS window_end_ms
FROM sensor WHERE id = 'sensor_1'
GROUP BY id, window(ts, '10 seconds', '5 seconds')
"""


def sql_tumble_count(spark: SparkSession, base_dir: str) -> DataFrame:
    register_sensor_view(spark, base_dir)
    return spark.sql(SQL_TUMBLE_COUNT)


def sql_hop_count(spark: SparkSession, base_dir: str) -> DataFrame:
    register_sensor_view(spark, base_dir)
    return spark.sql(SQL_HOP_COUNT)


def top2_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    top = top_values(readings(spark, base_dir), ["sensor_id"], "temperature", 2)
    return top.select("sensor_id", F.col("rank").cast("int"), "temperature")


# -------------------------------------------------------- running state


def running_max_reading(spark: SparkSession, base_dir: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    best = running.running_max_row(_non_null(spark, base_dir), "sensor_id", "ts_ms", "seq",
                                   "temperature", time_bucket("ts_ms", bucket_ms))
    return best.select("seq", "sensor_id", F.col("_best.v").alias("max_temperature"),
                       F.col("_best.seq").alias("max_seq"), F.col("_best.ts").alias("max_ts_ms"))


def retract_changelog(spark: SparkSession, base_dir: str, sensor: str = "sensor_1",
                      rows_per_bucket: int = 1 << 20) -> DataFrame:
    rows = readings(spark, base_dir).where(F.col("sensor_id") == sensor)
    log = running.retract_changelog_of_max(rows, F.lit(sensor), "seq", "temperature",
                                           sequence_bucket("seq", rows_per_bucket))
    return log.withColumnRenamed("max_value", "max_temperature")


def processing_time_followups(spark: SparkSession, base_dir: str, delay_ms: int = 10 * SECOND) -> DataFrame:
    src = readings(spark, base_dir)
    echo = src.select(F.lit("echo").alias("kind"), "sensor_id", F.col("received_ms").alias("at_ms"), "seq")
    timers_ = (src.select("sensor_id", (F.col("received_ms") + F.lit(delay_ms)).alias("at_ms")).distinct()
               .select(F.lit("timer").alias("kind"), "sensor_id", "at_ms", F.lit(None).cast("bigint").alias("seq")))
    return echo.unionByName(timers_)


# ------------------------------------------------------ control streams


def smoke_alerts(hot: DataFrame, smoke: DataFrame, bucket_ms: int = SHARED_BUCKET_MS) -> DataFrame:
    """Rows of ``hot`` (readings already above the threshold) whose time falls
    while the latest valid smoke row (by ``(ts_ms, seq)``, at or before the
    reading) says ``HIGH``; ``LOW`` holds before any smoke row.
    """
    levels = smoke.where(F.col("level").isin("HIGH", "LOW") & F.col("ts_ms").isNotNull()).select(
        "ts_ms", "seq", F.col("level").alias("state"), F.lit(False).alias("after"))
    alerts = joins.carry_state(hot, levels, [], "ts_ms", bucket_ms).where(F.col("state") == "HIGH")
    return alerts.select(
        "seq", "sensor_id", F.col("ts_ms").alias("alert_ts_ms"), "temperature",
        F.concat(F.lit("WARN!!!!"), sensor_record_text("sensor_id", "ts_ms", "temperature")).alias("message"))


def smoke_fire_alert(spark: SparkSession, base_dir: str, threshold: float = 20.0) -> DataFrame:
    """Readings above ``threshold`` while the latest smoke level is ``HIGH``."""
    hot = readings(spark, base_dir).where(F.col("temperature") > threshold)
    return smoke_alerts(hot, read_table(spark, base_dir, "smoke_levels"))


def smoke_periods(smoke: DataFrame, bucket_ms: int = SHARED_BUCKET_MS) -> DataFrame:
    """The smoke rows that begin or end a period of high smoke, as control rows
    whose state holds the period's ``start_ms`` and ``end_ms`` (both null outside one)."""
    levels = (smoke.where(F.col("level").isin("HIGH", "LOW")).groupBy("ts_ms")
              .agg(F.max_by("level", "seq").alias("level")))
    bucket, high = time_bucket("ts_ms", bucket_ms), F.col("level") == "HIGH"
    levels = prefix_aggregate(levels, [], ["ts_ms"], bucket, F.struct("ts_ms", "level"), "_before", inclusive=False)
    levels = levels.where(~high | ~F.col("_before.level").eqNullSafe("HIGH"))
    levels = prefix_aggregate(levels, [], ["ts_ms"], bucket, F.when(~high, F.col("ts_ms")), "_next_low", kind="min",
                              inclusive=False, descending=True)
    return levels.select("ts_ms", F.lit(0).alias("seq"), F.lit(False).alias("after"),
                         F.struct(F.when(high, F.col("ts_ms")).alias("start_ms"),
                                  F.when(high, F.col("_next_low")).alias("end_ms")).alias("state"))


def fire_incident_report(spark: SparkSession, base_dir: str, threshold: float = 20.0) -> DataFrame:
    """The smoke alerts as incidents: per sensor and period of high smoke, when
    readings were above ``threshold``, how many and how high."""
    hot = readings(spark, base_dir).where(F.col("temperature") > threshold).select("sensor_id", "ts_ms", "temperature")
    periods = smoke_periods(read_table(spark, base_dir, "smoke_levels"))
    alerts = joins.carry_state(hot, periods, [], "ts_ms", SHARED_BUCKET_MS).where(F.col("state.start_ms").isNotNull())
    return alerts.groupBy("sensor_id", F.col("state.start_ms").alias("period_start_ms"),
                          F.col("state.end_ms").alias("period_end_ms")).agg(
        F.min("ts_ms").alias("first_alert_ms"), F.max("ts_ms").alias("last_alert_ms"),
        F.count(F.lit(1)).alias("alert_count"), F.max("temperature").alias("peak_temperature"))


def gate_switches(commands: DataFrame) -> DataFrame:
    """When each sensor's gate opens and closes, as control rows.

    A command opens the gate before the readings of its instant; the end of
    any command's duration closes it after those of that instant.
    """
    known = commands.where(F.col("duration_ms").isNotNull())
    opens = known.select("sensor_id", "ts_ms", F.lit(True).alias("state"), F.lit(False).alias("after"))
    closes = known.select("sensor_id", (F.col("ts_ms") + F.col("duration_ms")).alias("ts_ms"),
                          F.lit(False).alias("state"), F.lit(True).alias("after"))
    return opens.unionByName(closes).withColumn("seq", F.lit(0))


def gate_switched_readings(spark: SparkSession, base_dir: str, bucket_ms: int = SENSOR_BUCKET_MS) -> DataFrame:
    """Readings that arrive while their sensor's gate is open."""
    feed = readings(spark, base_dir).select("seq", "sensor_id", "ts_ms", "temperature")
    switches = gate_switches(read_table(spark, base_dir, "gate_commands"))
    return joins.carry_state(feed, switches, ["sensor_id"], "ts_ms", bucket_ms).where("state").drop("state")


def temperature_rise_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    return timers.rising_value_alerts(readings(spark, base_dir), "sensor_id", "ts_ms", "seq",
                                      "temperature", delay_ms=SECOND)


def buffered_timer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return timers.buffered_timer_counts(readings(spark, base_dir), "sensor_id", "ts_ms", "seq",
                                        delay_ms=10 * SECOND)


# ------------------------------------------------------- reference SQL


def _ws(col: str, size: int) -> str:
    return f"({col} - ((({col} % {size}) + {size}) % {size}))"


def _double_text(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


PROJECT_READINGS_SQL = "SELECT seq, sensor_id, temperature FROM sensor_readings"
FILTER_READINGS_SQL = "SELECT * FROM sensor_readings WHERE sensor_id = 'sensor_1'"
SQL_VIEW_SELECT_SQL = "SELECT sensor_id AS id FROM sensor_readings"
TIME_ATTRIBUTES_SQL = """SELECT seq, sensor_id, temperature, make_timestamp(ts_ms * 1000) AS ts,
  make_timestamp(received_ms * 1000) AS pt FROM sensor_readings"""
SENSOR_UNION_FILTERED_SQL = "SELECT * FROM sensor_readings WHERE sensor_id IN ('sensor_1', 'sensor_2', 'sensor_3')"
SENSOR_SIDE_OUTPUTS_SQL = """
SELECT seq, 'main' AS route, sensor_id, ts_ms, temperature FROM sensor_readings
UNION ALL SELECT seq, 'high', sensor_id, ts_ms, temperature FROM sensor_readings WHERE temperature > 87
UNION ALL SELECT seq, 'mid', sensor_id, ts_ms, temperature FROM sensor_readings WHERE temperature > 32 AND temperature <= 87
"""
SENSOR_READINGS_TEXT_SQL = f"""
SELECT seq, CASE WHEN temperature IS NOT NULL THEN 'SensorReading{{id=''' || sensor_id || ''', timestamp=' || ts_ms
  || ', temperature=' || {_double_text('temperature')} || '}}' END AS line FROM sensor_readings
"""
EPOCH_TIME_CONVERT_SQL = """
SELECT seq, make_timestamp(ts_ms * 1000) AS ts, ts_ms + (1000 - (ts_ms % 1000)) AS next_second_ms,
  strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
  coalesce(nullif(rtrim(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0') AS display
FROM sensor_readings
"""
SCALED_STRING_HASH_SQL = """
WITH u AS (
  SELECT seq, sensor_id, flatten(list_transform(string_split(sensor_id, ''), lambda c:
    CASE WHEN unicode(c) > 65535 THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
         ELSE [unicode(c)] END)) AS units
  FROM sensor_readings),
h AS (SELECT seq, sensor_id,
  CASE WHEN sensor_id = '' THEN 0 ELSE list_reduce(list_prepend(0::HUGEINT, units::HUGEINT[]), lambda x, y: (x * 31 + y) % 4294967296) END AS h
  FROM u)
SELECT seq, sensor_id AS id, CAST(((h * 31 + 2147483648) % 4294967296) - 2147483648 AS INTEGER) AS hash FROM h
"""
FLAT_MAP_REPEAT_SQL = """
SELECT seq, level FROM (SELECT seq, level, unnest(range(CASE WHEN level = 'HIGH' THEN 2 WHEN level = 'LOW' THEN 1 ELSE 0 END)) AS i
FROM smoke_levels)
"""
GROUP_MAX_TEMPERATURE_SQL = "SELECT sensor_id, max(temperature) AS max_temperature FROM sensor_readings GROUP BY sensor_id"
TUMBLING_MIN_TEMP_SQL = f"""
SELECT sensor_id, {_ws('ts_ms', 5000)} AS window_start_ms, {_ws('ts_ms', 5000)} + 5000 AS window_end_ms,
  min(temperature) AS min_temperature FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""
TUMBLING_AVG_TEMP_SQL = f"""
SELECT sensor_id, {_ws('ts_ms', 5000)} AS window_start_ms, {_ws('ts_ms', 5000)} + 5000 AS window_end_ms,
  count(*) AS reading_count, CAST(sum(CAST(temperature AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""
TUMBLING_AVG_WITH_END_SQL = f"""
SELECT sensor_id, window_end_ms, avg_temperature,
  'sensor ' || sensor_id || ' window end ' || window_end_ms || ' avg ' || CAST(CAST(avg_temperature AS DECIMAL(38,10)) AS VARCHAR) AS message
FROM (SELECT sensor_id, {_ws('ts_ms', 5000)} + 5000 AS window_end_ms, CAST(sum(CAST(temperature AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_temperature
      FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL)
"""
TUMBLING_HIGH_LOW_SQL = f"""
SELECT sensor_id, max(temperature) AS high, min(temperature) AS low, {_ws('ts_ms', 5000)} AS window_start_ms,
  {_ws('ts_ms', 5000)} + 5000 AS window_end_ms FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""
SLIDING_MIN_TEMP_SQL = f"""
SELECT sensor_id, ws AS window_start_ms, ws + 10000 AS window_end_ms, min(temperature) AS min_temperature
FROM (SELECT sensor_id, temperature, {_ws('ts_ms', 5000)} - k * 5000 AS ws FROM sensor_readings, range(2) t(k)
      WHERE temperature IS NOT NULL) GROUP BY ALL
"""
PROCTIME_TUMBLE_COUNT_SQL = f"""
SELECT sensor_id, {_ws('received_ms', 10000)} AS window_start_ms, {_ws('received_ms', 10000)} + 10000 AS window_end_ms,
  count(*) AS reading_count FROM sensor_readings GROUP BY ALL
"""
SQL_TUMBLE_COUNT_SQL = f"""
SELECT sensor_id AS id, count(*) AS id_count, {_ws('ts_ms', 10000)} AS window_start_ms,
  {_ws('ts_ms', 10000)} + 10000 AS window_end_ms FROM sensor_readings WHERE sensor_id = 'sensor_1' GROUP BY ALL
"""
SQL_HOP_COUNT_SQL = f"""
SELECT id, count(*) AS id_count, ws AS window_start_ms, ws + 10000 AS window_end_ms
FROM (SELECT sensor_id AS id, {_ws('ts_ms', 5000)} - k * 5000 AS ws FROM sensor_readings, range(2) t(k)
      WHERE sensor_id = 'sensor_1') GROUP BY ALL
"""
TOP2_TEMPERATURES_SQL = """
SELECT sensor_id, CAST(r AS INTEGER) AS rank, temperature FROM (
  SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS r
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE r <= 2
"""
RUNNING_MAX_READING_SQL = """
SELECT seq, sensor_id, b.v AS max_temperature, b.s AS max_seq, b.t AS max_ts_ms FROM (
  SELECT seq, sensor_id, max({'v': temperature, 't': ts_ms, 's': seq}) OVER (
    PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM sensor_readings WHERE temperature IS NOT NULL)
"""
RETRACT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, temperature,
    max(temperature) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old,
    count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb
  FROM sensor_readings WHERE sensor_id = 'sensor_1'),
e AS (
  SELECT seq, old, CASE WHEN old IS NULL THEN temperature ELSE greatest(old, temperature) END AS new,
    CASE WHEN nb = 0 THEN 1
         WHEN old IS DISTINCT FROM (CASE WHEN old IS NULL THEN temperature ELSE greatest(old, temperature) END) THEN 2
         ELSE 0 END AS emits
  FROM r),
p AS (SELECT *, coalesce(sum(emits) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS pos
      FROM e WHERE emits > 0)
SELECT CAST(pos AS BIGINT) AS change_no, true AS is_add, 'sensor_1' AS id, new AS max_temperature FROM p WHERE emits = 1
UNION ALL SELECT CAST(pos AS BIGINT), false, 'sensor_1', old FROM p WHERE emits = 2
UNION ALL SELECT CAST(pos + 1 AS BIGINT), true, 'sensor_1', new FROM p WHERE emits = 2
"""
PROCESSING_TIME_FOLLOWUPS_SQL = """
SELECT 'echo' AS kind, sensor_id, received_ms AS at_ms, seq FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer', sensor_id, received_ms + 10000, CAST(NULL AS BIGINT) FROM sensor_readings
"""
SMOKE_FIRE_ALERT_SQL = f"""
WITH s AS (SELECT ts_ms, level, lead(ts_ms) OVER (ORDER BY ts_ms, seq) AS nxt
           FROM smoke_levels WHERE level IN ('HIGH', 'LOW'))
SELECT r.seq, r.sensor_id, r.ts_ms AS alert_ts_ms, r.temperature,
  'WARN!!!!' || 'SensorReading{{id=''' || r.sensor_id || ''', timestamp=' || r.ts_ms || ', temperature=' || {_double_text('r.temperature')} || '}}' AS message
FROM sensor_readings r JOIN s ON r.ts_ms >= s.ts_ms AND (s.nxt IS NULL OR r.ts_ms < s.nxt)
WHERE s.level = 'HIGH' AND r.temperature > 20
"""
GATE_SWITCHED_READINGS_SQL = """
WITH cmd AS (SELECT sensor_id, ts_ms, ts_ms + duration_ms AS x FROM gate_commands WHERE duration_ms IS NOT NULL),
lc AS (SELECT r.seq, r.sensor_id, r.ts_ms, r.temperature, max(c.ts_ms) AS cts
       FROM sensor_readings r JOIN cmd c ON c.sensor_id = r.sensor_id AND c.ts_ms <= r.ts_ms
       GROUP BY r.seq, r.sensor_id, r.ts_ms, r.temperature)
SELECT seq, sensor_id, ts_ms, temperature FROM lc
WHERE NOT EXISTS (SELECT 1 FROM cmd c2 WHERE c2.sensor_id = lc.sensor_id AND c2.ts_ms <= lc.cts
                  AND c2.x >= lc.cts AND c2.x < lc.ts_ms)
"""

FIRE_INCIDENT_REPORT_SQL = """
WITH l AS (SELECT ts_ms, arg_max(level, seq) AS level FROM smoke_levels WHERE level IN ('HIGH', 'LOW') GROUP BY ts_ms),
c AS (SELECT *, lag(level) OVER (ORDER BY ts_ms) AS before FROM l),
p AS (SELECT ts_ms AS period_start_ms, (SELECT min(ts_ms) FROM l WHERE l.level = 'LOW' AND l.ts_ms > c.ts_ms) AS period_end_ms
      FROM c WHERE level = 'HIGH' AND before IS DISTINCT FROM 'HIGH')
SELECT sensor_id, period_start_ms, period_end_ms, min(ts_ms) AS first_alert_ms, max(ts_ms) AS last_alert_ms,
  count(*) AS alert_count, max(temperature) AS peak_temperature
FROM sensor_readings JOIN p ON ts_ms >= period_start_ms AND (period_end_ms IS NULL OR ts_ms < period_end_ms)
WHERE temperature > 20 GROUP BY ALL
"""
