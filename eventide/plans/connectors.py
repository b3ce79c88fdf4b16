"""Jobs that feed external stores: a message topic, a key-value hash, a
keyed database table and a search index.

Each job shapes the rows the store receives and writes them with a
replay-safe writer. Where no broker is configured for the session, the topic is
written to a folder under the shared root; so are the three stores, and each
job returns what its store then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks import connectors
from eventide.session import job_folder
from eventide.sources.tables import read_table

KAFKA_CONF = "spark.eventide.kafka.bootstrap"


def behavior_topic_publish(spark: SparkSession, base_dir: str, topic: str = "hotitems") -> DataFrame:
    """Every non-null log line, unchanged, as one keyless message."""
    messages = connectors.topic_messages(read_table(spark, base_dir, "behavior_log"), topic)
    servers = spark.conf.get(KAFKA_CONF, None)
    if servers:
        connectors.publish_kafka(messages, servers, {"topic": topic})
        return messages
    path = connectors.publish_folder(messages, job_folder(spark, "behavior_topic_publish"))
    return spark.read.parquet(path).select("topic", F.col("key").cast("string"), "value")


def sensor_latest_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the latest temperature of every sensor, as text, in the hash ``sensor``."""
    store = job_folder(spark, "sensor_latest_kv")
    connectors.put_entries(connectors.hash_entries(read_table(spark, base_dir, "sensor_readings")), store)
    return connectors.stored_entries(spark, store, "field", connectors.HASH_SCHEMA).drop("seq")


def sensor_upsert_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert each sensor's latest temperature into the keyed table ``sensor(id, temp)``."""
    store = job_folder(spark, "sensor_upsert_table")
    connectors.put_entries(connectors.upsert_rows(read_table(spark, base_dir, "sensor_readings")), store)
    return connectors.stored_entries(spark, store, "id", connectors.TABLE_SCHEMA).drop("seq")


def sensor_index_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index every reading as a search document, with the arrival number as id."""
    store = job_folder(spark, "sensor_index_docs")
    connectors.put_entries(connectors.index_documents(read_table(spark, base_dir, "sensor_readings")), store)
    return connectors.stored_entries(spark, store, "doc_id", connectors.DOCUMENT_SCHEMA, "doc_id").drop("sensor_id")


BEHAVIOR_TOPIC_PUBLISH_SQL = """
SELECT 'hotitems' AS topic, CAST(NULL AS VARCHAR) AS key, value FROM behavior_log WHERE value IS NOT NULL
"""
SENSOR_LATEST_KV_SQL = """
SELECT 'sensor' AS hash_name, sensor_id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""
SENSOR_UPSERT_TABLE_SQL = """
SELECT sensor_id AS id, arg_max(temperature, seq) AS temp FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY sensor_id
"""
SENSOR_INDEX_DOCS_SQL = """
SELECT seq AS doc_id, CASE WHEN temperature IS NOT NULL THEN 'SensorReading{id=''' || sensor_id || ''', timestamp='
  || ts_ms || ', temperature=' || CAST(temperature AS VARCHAR) || '}' END AS data FROM sensor_readings
"""
