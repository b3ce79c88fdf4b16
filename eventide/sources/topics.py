"""Message topics as feeds.

A topic record has Kafka's layout (``key`` and ``value`` as binary, ``topic``,
``partition``, ``offset``, ``timestamp``). :func:`topic_as_log` turns it into
the click-log layout the parsing jobs take: ``offset_id`` (the record's
offset, made unique across partitions when there are several),
``value`` (UTF-8 text) and ``arrival_ms`` (the broker timestamp). The same
transform serves a batch read and a stream read, so every job that takes the
log table can run on a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_STRIDE = 1 << 40  # offsets per partition before ids of two partitions could meet


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` with Spark's Kafka source (the Kafka connector
    must be on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_as_log(records: DataFrame, single_partition: bool = False) -> DataFrame:
    """Kafka records as click-log rows: ``offset_id``, ``value``, ``arrival_ms``, and ``partition`` unless there is only one.

    Arrival numbers rise within a partition; between partitions there is no order.
    """
    offset = F.col("offset") if single_partition else (
        F.col("partition").cast("bigint") * F.lit(PARTITION_STRIDE) + F.col("offset"))
    return records.select(offset.cast("bigint").alias("offset_id"),
                          F.col("value").cast("string").alias("value"),
                          F.unix_millis(F.col("timestamp")).alias("arrival_ms"), *([] if single_partition else ["partition"]))
