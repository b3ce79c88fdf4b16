"""Streaming jobs over recorded feeds, each restartable from its checkpoint.

Every job takes a stream ``source`` (a folder or glob of Parquet files of one
table; each new file is a batch of messages) and a ``root`` folder for its
checkpoint, state and outputs, runs until the available input is consumed,
and returns its final output as a batch DataFrame. Running a job again on
the same root resumes from the checkpoint: nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_leading
from eventide.operators.windows import window_start
from eventide.plans.hot_items import PARSED_COLUMNS, rank_items
from eventide.sinks import connectors
from eventide.sinks.files import open_routes
from eventide.sources.lines import tag_behavior_lines
from eventide.sources.tables import stream_table
from eventide.streaming.runner import BatchVersions, run_available
from eventide.streaming.windowed import ExactWindowStream

HOUR_MS = 3_600_000
#: Stands after every batch number.
AT_END = (1 << 62)


def _ck(root: str) -> str:
    return os.path.join(root, "checkpoint")


# ------------------------------------------------------- native streams


def copy_stream(spark: SparkSession, source: str, root: str, table: str = "sensor_readings",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy a feed into a Parquet folder; the file sink's log and the
    checkpointed offsets make it exactly-once across stops and restarts."""
    out = os.path.join(root, "out")
    stream = stream_table(spark, source, table, max_files_per_trigger)
    run_available(stream.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", _ck(root)))
    return spark.read.parquet(out)


def append_ids_stream(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """``SELECT id FROM sensor`` over the stream, appended to a Parquet sink."""
    out = os.path.join(root, "out")
    stream = stream_table(spark, source, "sensor_readings", max_files_per_trigger)
    stream.createOrReplaceTempView("sensor_stream")
    ids = spark.sql("SELECT sensor_id AS id FROM sensor_stream")
    run_available(ids.writeStream.outputMode("append").format("parquet").option("path", out)
                  .option("checkpointLocation", _ck(root)))
    return spark.read.parquet(out)


def _log_stream(spark, source, max_files_per_trigger, log_stream):
    """The click log as a stream: given (a topic read through
    :func:`eventide.sources.topics.topic_as_log`, say) or read from files."""
    if log_stream is not None:
        return log_stream
    return stream_table(spark, source, "behavior_log", max_files_per_trigger)


def behavior_ingest_stream(spark: SparkSession, source: str | None, root: str,
                           max_files_per_trigger: int | None = None,
                           log_stream: DataFrame | None = None) -> DataFrame:
    """Parse the click-log topic into a table, quarantining invalid messages,
    with one routed file sink (``route=parsed`` / ``route=quarantine``)."""
    out = os.path.join(root, "out")
    stream = _log_stream(spark, source, max_files_per_trigger, log_stream)
    tagged = tag_behavior_lines(stream).withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine")))
    with open_routes(spark):
        run_available(tagged.writeStream.format("parquet").partitionBy("route").option("path", out)
                      .option("checkpointLocation", _ck(root)))
    return spark.read.parquet(out).where(F.col("route") == "parsed").select(*PARSED_COLUMNS)


def text_scan_stream(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files as they arrive, each line once."""
    return copy_stream(spark, source, root, "text_lines", max_files_per_trigger)


def sensor_stores_stream(spark: SparkSession, source: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed a key-value hash, a keyed table and a search index from one stream of readings.

    Returns, per sensor, what the three stores hold. Entries are ordered by
    arrival number, so neither the order of files nor a replay matters.
    """
    hash_, table, index = (os.path.join(root, "stores", name) for name in ("hash", "table", "index"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            connectors.put_entries(connectors.hash_entries(rows), hash_, batch_id)
            connectors.put_entries(connectors.upsert_rows(rows), table, batch_id)
            connectors.put_entries(connectors.index_documents(rows), index, batch_id)
        finally:
            rows.unpersist()

    stream = stream_table(spark, source, "sensor_readings", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", _ck(root)))
    docs = connectors.stored_entries(spark, index, "doc_id", connectors.DOCUMENT_SCHEMA, "doc_id")
    temps = connectors.stored_entries(spark, table, "id", connectors.TABLE_SCHEMA)
    texts = connectors.stored_entries(spark, hash_, "field", connectors.HASH_SCHEMA)
    return (docs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("document_count"))
            .join(temps.select(F.col("id").alias("sensor_id"), "temp"), "sensor_id", "left")
            .join(texts.select(F.col("field").alias("sensor_id"), F.col("value").alias("kv_value")), "sensor_id", "left")
            .select("sensor_id", "temp", "kv_value", "document_count"))


def _upsert_log(name: str, root: str):
    """``foreachBatch`` writer of a keyed table as a log of per-batch changes;
    reading takes each key's latest change."""

    def write(batch: DataFrame, batch_id: int) -> None:
        BatchVersions(batch.sparkSession, root).write(batch.withColumn("_batch", F.lit(batch_id)),
                                                     name, batch_id)

    return write


def _latest_per_key(spark: SparkSession, root: str, name: str, keys: list[str], schema: str) -> DataFrame:
    log = BatchVersions(spark, root).read_all(name, schema + ", _batch bigint")
    cols = [c.strip().split()[0] for c in schema.split(",")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols if c not in keys])


def word_count_stream(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word totals: Spark's stateful aggregation in update mode, with
    each batch's changed totals upserted into a keyed table."""
    stream = stream_table(spark, source, "text_lines", max_files_per_trigger)
    words = stream.select(F.explode(split_keep_leading("value", " ")).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    run_available(totals.writeStream.outputMode("update").foreachBatch(_upsert_log("totals", root))
                  .option("checkpointLocation", _ck(root)))
    return _latest_per_key(spark, root, "totals", ["word"], "word string, word_count bigint")


def hourly_visitors_stream(spark: SparkSession, source: str | None, root: str,
                           max_files_per_trigger: int | None = None, log_stream: DataFrame | None = None) -> DataFrame:
    """Page views and distinct visitors of every hour, late lines included.

    Spark keeps the views of each hour and user; each batch upserts the counts it changed.
    """
    views = tag_behavior_lines(_log_stream(spark, source, max_files_per_trigger, log_stream)).where(
        F.col("reason").isNull() & (F.col("behavior") == "pv"))
    counts = views.groupBy(window_start("ts_ms", HOUR_MS).alias("hour_start_ms"), "user_id").agg(
        F.count(F.lit(1)).alias("views"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert_log("visitors", root))
                  .option("checkpointLocation", _ck(root)))
    latest = _latest_per_key(spark, root, "visitors", ["hour_start_ms", "user_id"],
                             "hour_start_ms bigint, user_id string, views bigint")
    return latest.groupBy("hour_start_ms").agg(F.sum("views").alias("view_count"), F.count(F.lit(1)).alias("visitor_count"))


def order_status_stream(spark: SparkSession, source: str, root: str, deadline_ms: int = 10_000,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment status per order as a stream, upserted into a keyed table.

    Spark's stateful aggregation keeps each order's first create, first
    payment and latest event time. A batch emits ``paid`` or ``paid_late`` for
    orders whose payment arrived, and ``unpaid`` for orders whose deadline
    (create + ``deadline_ms``) the newest event time has passed without a
    payment; orders still inside their deadline wait in a small state of
    pending orders (at most the orders created in the last ``deadline_ms``).
    A payment after an ``unpaid`` emits the ``paid_late`` correction. At end
    of input the pending orders are unpaid.
    """
    schema = "order_id string, status string, create_ts_ms bigint, pay_ts_ms bigint"
    stream = stream_table(spark, source, "order_events", max_files_per_trigger)
    kept = stream.where(F.col("event_type").isNotNull())
    is_create = F.col("event_type") == "create"
    agg = kept.groupBy("order_id").agg(
        F.min(F.when(is_create, F.col("ts_ms"))).alias("create_ts_ms"),
        F.min(F.when(~is_create, F.col("ts_ms"))).alias("pay_ts_ms"),
        F.max("ts_ms").alias("_last_ts"))
    store = BatchVersions(spark, os.path.join(root, "state"))
    c, p = F.col("create_ts_ms"), F.col("pay_ts_ms")
    status = (F.when(p.isNotNull() & (c.isNull() | (p <= c + F.lit(deadline_ms))), F.lit("paid"))
              .when(p.isNotNull(), F.lit("paid_late")).otherwise(F.lit("unpaid")))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        updated = batch.persist()
        try:
            meta_path = store.latest_before("meta", batch_id)
            prev_max = None
            if meta_path is not None:
                prev_max = spark_.read.parquet(meta_path).collect()[0]["max_ts"]
            batch_max = updated.agg(F.max("_last_ts")).collect()[0][0]
            new_max = max([m for m in (prev_max, batch_max) if m is not None], default=None)
            pend_path = store.latest_before("pending", batch_id)
            rows = updated.select("order_id", "create_ts_ms", "pay_ts_ms")
            if pend_path is not None:
                waiting = spark_.read.parquet(pend_path).join(rows.select("order_id"), "order_id", "left_anti")
                rows = rows.unionByName(waiting)
            due = F.lit(False) if new_max is None else (c + F.lit(deadline_ms) < F.lit(new_max))
            known = p.isNotNull() | due
            out = rows.where(known).select("order_id", status.alias("status"), "create_ts_ms", "pay_ts_ms")
            store.write(out.withColumn("_batch", F.lit(batch_id).cast("bigint")), "status", batch_id)
            store.write(rows.where(~known), "pending", batch_id)
            store.write(spark_.createDataFrame([(new_max,)], "max_ts bigint"), "meta", batch_id)
        finally:
            updated.unpersist()

    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_fn)
                  .option("checkpointLocation", _ck(root)))
    last = store.latest("pending")
    if last is not None:
        flushed = spark.read.parquet(last).select("order_id", status.alias("status"), "create_ts_ms", "pay_ts_ms")
        store.write_at_end(flushed.withColumn("_batch", F.lit(AT_END).cast("bigint")), "status")
    return _latest_per_key(spark, os.path.join(root, "state"), "status", ["order_id"], schema)


# --------------------------------------------- exact per-row watermarks


def hot_items_stream(spark: SparkSession, source: str | None, root: str, n: int = 3,
                     max_files_per_trigger: int | None = None,
                     log_stream: DataFrame | None = None, partitions: int = 1) -> DataFrame:
    """Top ``n`` viewed items per sliding hour from the click-log topic; each
    window is emitted once, when the per-row watermark (no disorder bound)
    passes its end, or at end of input. Invalid lines are quarantined.

    ``partitions`` is the topic's number of partitions. With several, a view is
    late by the times of its own partition, and a window closes when all
    partitions have passed it.
    """
    stream = _log_stream(spark, source, max_files_per_trigger, log_stream)
    tagged = tag_behavior_lines(stream)
    proc = ExactWindowStream(
        os.path.join(root, "state"), ["item_id"], "ts_ms", "offset_id", HOUR_MS, 300_000, 0,
        [("view_count", "count", None)], lambda closed: rank_items(closed, n), partitions=partitions)
    quarantine = BatchVersions(spark, os.path.join(root, "state"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            quarantine.write(parsed.where(F.col("reason").isNotNull()).select("offset_id", "value", "reason"),
                             "quarantine", batch_id)
            views = parsed.where(F.col("reason").isNull() & (F.col("behavior") == "pv")) \
                          .select("offset_id", "item_id", "ts_ms", *[c for c in ("partition",) if c in parsed.columns])
            proc(views, batch_id)
        finally:
            parsed.unpersist()

    run_available(tagged.writeStream.foreachBatch(batch_fn).option("checkpointLocation", _ck(root)))
    proc.finish(spark)
    return proc.results(spark, "window_start_ms bigint, window_end_ms bigint, rank int, "
                               "item_id string, view_count bigint")


def sensor_window_stats(spark: SparkSession, source: str, root: str, bound_ms: int = 5000,
                        size_ms: int = 5000, max_files_per_trigger: int | None = None,
                        late: bool = False) -> DataFrame:
    """High, low, mean and count per sensor per tumbling window with a
    disorder bound; rows of windows already closed on arrival go to a late
    output, returned instead if ``late``, and count nowhere."""
    stream = stream_table(spark, source, "sensor_readings", max_files_per_trigger)
    # Decimals add up to the same whatever the batches; doubles serve sums with values too large for them.
    decimal = F.col("temperature").try_cast("decimal(38,18)")
    rows = stream.where(F.col("temperature").isNotNull()).withColumns(
        {"_decimal": decimal, "_too_large": (decimal.isNull() | (F.abs("temperature") >= 1e15)).cast("bigint")})

    def emit(closed: DataFrame) -> DataFrame:
        total = F.coalesce(F.when(F.col("_too_large") == 0, F.col("_sum").cast("double")), F.col("_plain_sum"))
        return closed.select("sensor_id", "window_start_ms", "window_end_ms", "high", "low",
                             (total / F.col("reading_count")).alias("avg_temperature"),
                             F.col("reading_count").cast("bigint"))

    proc = ExactWindowStream(
        os.path.join(root, "state"), ["sensor_id"], "ts_ms", "seq", size_ms, None, bound_ms,
        [("high", "max", "temperature"), ("low", "min", "temperature"),
         ("_sum", "sum", "_decimal"), ("_too_large", "sum", "_too_large"), ("_plain_sum", "sum", "temperature"),
         ("reading_count", "count", None)], emit)
    run_available(rows.writeStream.foreachBatch(proc).option("checkpointLocation", _ck(root)))
    if late:
        return proc.late_rows(spark, "seq bigint, sensor_id string, ts_ms bigint, temperature double, "
                                     "received_ms bigint, window_start_ms bigint, wm_ms bigint")
    proc.finish(spark)
    return proc.results(spark, "sensor_id string, window_start_ms bigint, window_end_ms bigint, "
                               "high double, low double, avg_temperature double, reading_count bigint")
