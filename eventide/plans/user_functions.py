"""Jobs that run user-defined functions over the feeds, from the API and SQL."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.operators.windows import window_aggregate
from eventide.plans import text
from eventide.plans.sensors import (GATE_SWITCHED_READINGS_SQL, SCALED_STRING_HASH_SQL, TOP2_TEMPERATURES_SQL,
                                    TUMBLING_HIGH_LOW_SQL, readings, register_sensor_view)
from eventide.sources.tables import read_table


def scalar_udf_hash(spark: SparkSession, base_dir: str, factor: int = 31) -> DataFrame:
    """``hashcode(id)`` registered for SQL with the job's factor."""
    register_sensor_view(spark, base_dir)
    udfs.register_hashcode(spark, factor)
    return spark.sql("SELECT id, hashcode(id) AS hash FROM sensor")


def table_udf_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """``split(s)`` table function used through a lateral join in SQL."""
    read_table(spark, base_dir, "text_lines").select(F.col("value").alias("s")).createOrReplaceTempView("t")
    udfs.register_split(spark, "#")
    return spark.sql("SELECT s, word, length FROM t, LATERAL split(s)")


def aggregate_udf_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """``avgTemp`` per sensor id from SQL, over temperatures that each task has folded first."""
    agg = udfs.AvgTemp()
    feed = readings(spark, base_dir).select(F.col("sensor_id").alias("id"), "temperature")
    udfs.fold_values(feed, "id", "temperature", agg, "temperature").createOrReplaceTempView("sensor")
    udfs.register_user_aggregate(spark, "avgTemp", agg)
    return spark.sql("SELECT id, avgTemp(temperature) AS avg_temp FROM sensor GROUP BY id")


def table_aggregate_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    top = udfs.table_aggregate(readings(spark, base_dir), "sensor_id", "temperature", udfs.TopN(2),
                               "temperature double, rank int")
    return top.select("sensor_id", "rank", "temperature")


def lifecycle_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """``temperature + 1`` with a per-task setup and teardown."""

    def setup():
        return {"increment": 1.0}

    def add(resource, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": pdf["seq"], "value": pdf["temperature"] + resource["increment"]})

    def teardown(resource):
        resource.clear()

    src = readings(spark, base_dir).select("seq", "temperature")
    return udfs.lifecycle_map(src, add, "seq bigint, value double", setup, teardown)


def _high_low_row(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"sensor_id": pdf["sensor_id"], "high": pdf["_max"], "low": pdf["_min"],
                         "window_start_ms": pdf["window_start_ms"], "window_end_ms": pdf["window_end_ms"]})


def window_udf_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """User window logic over natively pre-aggregated maximum and minimum."""
    nn = readings(spark, base_dir).where(F.col("temperature").isNotNull())
    windowed = window_aggregate(nn, ["sensor_id"], "ts_ms", 5000,
                                [F.max("temperature").alias("_max"), F.min("temperature").alias("_min")])
    return udfs.window_process(windowed, _high_low_row,
                               "sensor_id string, high double, low double, window_start_ms bigint, "
                               "window_end_ms bigint")


class GateSwitch(udfs.KeyedProcessFunction):
    """Two inputs per sensor: a command opens the gate and sets a timer at
    ``ts + duration``; any timer closes it; readings pass while it is open."""

    def process(self, ctx, input_name, row):
        if input_name == "commands":
            if row["duration_ms"] is not None and not pd.isna(row["duration_ms"]):
                ctx.state["open"] = True
                ctx.register_timer(int(row["ts_ms"]) + int(row["duration_ms"]))
        elif ctx.state.get("open"):
            ctx.emit(int(row["seq"]), row["sensor_id"], int(row["ts_ms"]),
                     None if pd.isna(row["temperature"]) else float(row["temperature"]))

    def on_timer(self, ctx, ts):
        ctx.state["open"] = False


def keyed_process_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gate switch written as a user keyed process function with state,
    event-time timers and two inputs; it must agree with the native join."""
    cmds = read_table(spark, base_dir, "gate_commands")
    reads = readings(spark, base_dir).select("seq", "sensor_id", "ts_ms", "temperature")
    return udfs.keyed_process({"commands": cmds, "readings": reads}, "sensor_id", "ts_ms", "seq",
                              GateSwitch, "seq bigint, sensor_id string, ts_ms bigint, temperature double")


SCALAR_UDF_HASH_SQL = f"SELECT id, hash FROM ({SCALED_STRING_HASH_SQL})"
TABLE_AGGREGATE_TOP2_SQL = TOP2_TEMPERATURES_SQL
WINDOW_UDF_HIGH_LOW_SQL = TUMBLING_HIGH_LOW_SQL
KEYED_PROCESS_UDF_SQL = GATE_SWITCHED_READINGS_SQL
TABLE_UDF_SPLIT_SQL = text.TABLE_UDF_SPLIT_SQL
AGGREGATE_UDF_AVG_SQL = """
SELECT sensor_id AS id, CAST(sum(CAST(temperature AS DECIMAL(38,6))) AS DOUBLE) / count(temperature) AS avg_temp
FROM sensor_readings GROUP BY sensor_id
"""
LIFECYCLE_MAP_SQL = "SELECT seq, temperature + 1 AS value FROM sensor_readings"
