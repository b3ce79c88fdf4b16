"""Explicit schemas of the raw event tables and their readers.

Nothing is inferred from data: every read passes a fixed schema, as the
records of the original jobs were fixed classes. Times are epoch
milliseconds in ``bigint``; arrival order is the table's sequence column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "behavior_log": _schema(("offset_id", L), ("value", S), ("arrival_ms", L)),
    "sensor_readings": _schema(("seq", L), ("sensor_id", S), ("ts_ms", L),
                               ("temperature", D), ("received_ms", L)),
    "smoke_levels": _schema(("seq", L), ("level", S), ("ts_ms", L)),
    "gate_commands": _schema(("sensor_id", S), ("duration_ms", L), ("ts_ms", L)),
    "login_events": _schema(("seq", L), ("user_id", S), ("ip_addr", S),
                            ("event_type", S), ("ts_ms", L)),
    "order_events": _schema(("seq", L), ("order_id", S), ("event_type", S), ("ts_ms", L)),
    "user_actions": _schema(("seq", L), ("user_id", S), ("ts_ms", L), ("action", S)),
    "text_lines": _schema(("line_no", L), ("value", S)),
    "typed_lines": _schema(("line_no", L), ("source", S), ("value", S)),
}

# The arrival-order column of each table (None: the table has no arrival order).
SEQUENCE_COLUMN = {
    "behavior_log": "offset_id",
    "sensor_readings": "seq",
    "smoke_levels": "seq",
    "gate_commands": None,
    "login_events": "seq",
    "order_events": "seq",
    "user_actions": "seq",
    "text_lines": "line_no",
    "typed_lines": "line_no",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly one table's file, for use as a stream source
    (a file stream source takes a folder or a glob, not a file)."""
    return os.path.join(base_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder (or glob) of Parquet files of one table.

    Each new file is a batch of messages; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)
