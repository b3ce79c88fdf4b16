"""Keyed logic on streams, with Spark's own state and timers.

A processor keeps a little state per key in Spark's state store and is called
with the key's new rows and when event time passes one of its timers. State,
timers, source offsets and the files written belong to one checkpoint, so a stop
and a restart lose and repeat nothing.

Some results hold only if no more input comes: a status at the end of a recorded
log, say. They are worked out from the stored state and kept apart, and a job that
is run again later goes on as if it had never ended.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.operators.ordered import prefix_aggregate, sequence_bucket
from eventide.sources.lines import tag_behavior_lines
from eventide.sources.tables import stream_table
from eventide.streaming.runner import BatchVersions, in_order, partition_progress, run_available

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROWS_PER_BUCKET = 1 << 17


def run_processor(stream: DataFrame, key: str | list[str], processor: StatefulProcessor, schema: str, root: str,
                  time_mode: str = "None") -> DataFrame:
    """Append what ``processor`` returns for each ``key`` of ``stream`` to a table under ``root``, and read all of it."""
    spark, out = stream.sparkSession, os.path.join(root, "out")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    keys = [key] if isinstance(key, str) else key
    rows = stream.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", time_mode)
    run_available(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", os.path.join(root, "checkpoint")))
    return spark.read.schema(schema).parquet(out)


def run_by_key(totals: DataFrame, write: Callable[[DataFrame, int], None], root: str) -> None:
    """Run a streaming aggregation, handing ``write`` the keys that each batch has changed.

    Fit for very many keys: no Python code is called for a key.
    """
    totals.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def once(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            write(changed, batch_id)
        finally:
            changed.unpersist()

    run_available(totals.writeStream.outputMode("update").foreachBatch(once).option("checkpointLocation", os.path.join(root, "checkpoint")))


def stored_state(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The state variable ``name`` of every key, as the last batch left it: ``key`` and ``value`` (or ``list_element``)."""
    return spark.read.format("statestore").option("stateVarName", name).load(os.path.join(root, "checkpoint"))


def in_arrival_order(rows: Iterator[pd.DataFrame], order_col: str) -> pd.DataFrame:
    """A key's new rows of one batch."""
    return pd.concat(list(rows)).sort_values(order_col, kind="stable")


# ------------------------------------------------------------- progress


def stamped_stream(rows: DataFrame, root: str, order_col: str, ts_col: str,
                   shape: Callable[[DataFrame], DataFrame] = lambda stamped: stamped.drop("before_ms")) -> DataFrame:
    """``rows`` as a stream again, each with ``newest_ms``: the largest ``ts_col`` of all rows up to it.

    ``shape`` may work on each batch before it is handed on, and also finds
    ``before_ms``, the largest time before the row. It must keep the largest ``newest_ms``.

    What a row finds depends on how far event time had come when it arrived, not
    on the batch it came in. Each batch takes the running maximum over its rows,
    starting from the one before, and hands its rows on as one folder. A folder
    appears complete and once, also if a batch is run again.
    """
    spark, feed = rows.sparkSession, BatchVersions(rows.sparkSession, os.path.join(root, "stamped"))

    def stamp(batch: DataFrame, batch_id: int) -> None:
        if batch_id in feed.completed("rows"):
            return
        before = feed.latest_before("progress", batch_id)
        newest, last = batch.sparkSession.read.parquet(before).first() if before else (None, None)
        last = in_order(batch, order_col, last)
        stamped = prefix_aggregate(batch, [], [order_col], sequence_bucket(order_col, ROWS_PER_BUCKET), F.col(ts_col),
                                   "before_ms", kind="max", inclusive=False)
        stamped = stamped.withColumn("before_ms", F.greatest("before_ms", F.lit(newest).cast("bigint")))
        stamped = stamped.withColumn("newest_ms", F.greatest("before_ms", ts_col)).select(*rows.columns, "before_ms", "newest_ms")
        feed.publish(shape(stamped), "rows", batch_id)
        newest = spark.read.parquet(feed.path("rows", batch_id)).agg(F.max("newest_ms")).first()[0] or newest
        feed.write(batch.sparkSession.createDataFrame([(newest, last)], "newest bigint, last bigint"), "progress", batch_id)

    unknown = F.lit(None).cast("bigint")
    schema = shape(rows.withColumn("before_ms", unknown).withColumn("newest_ms", unknown)).schema
    run_available(rows.writeStream.foreachBatch(stamp).option("checkpointLocation", os.path.join(root, "stamped", "checkpoint")))
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(root, "stamped", "rows"))


def settling_stream(rows: DataFrame, root: str, order_col: str, ts_col: str, bound_ms: int) -> DataFrame:
    """``rows`` as a stream again, without those more than ``bound_ms`` behind the newest before them.

    Its watermark passes a time once no row of that time can come any more.
    """
    in_time = F.col("before_ms").isNull() | (F.col(ts_col) >= F.col("before_ms") - bound_ms)
    stamped = stamped_stream(rows, root, order_col, ts_col, lambda found: found.where(in_time).drop("before_ms"))
    return stamped.withColumn("event_time", F.timestamp_millis("newest_ms")).withWatermark("event_time", f"{bound_ms + 1} milliseconds")


def topic_with_progress(rows: DataFrame, root: str, order_col: str, ts_col: str, partitions: int, wanted: Column) -> DataFrame:
    """The ``wanted`` rows of a topic as a stream again, with ``reached_ms``: the time that every partition had reached with their batch.

    Partitions have no order between them, so time is that of the slowest. It is
    null until all have spoken. Each batch has a row with nothing but that time.
    """
    spark, feed = rows.sparkSession, BatchVersions(rows.sparkSession, os.path.join(root, "stamped"))

    def stamp(batch: DataFrame, batch_id: int) -> None:
        if batch_id in feed.completed("rows"):
            return
        path = feed.latest_before("progress", batch_id)
        progress, slowest = partition_progress(batch, batch.sparkSession.read.parquet(path) if path else None, ts_col, order_col, partitions)
        feed.write(progress, "progress", batch_id)
        time = batch.sparkSession.createDataFrame([(slowest,)], "reached_ms bigint")
        feed.publish(batch.where(wanted).withColumn("reached_ms", F.lit(slowest).cast("bigint")).unionByName(time, allowMissingColumns=True),
                     "rows", batch_id)

    schema = rows.withColumn("reached_ms", F.lit(None).cast("bigint")).schema
    run_available(rows.writeStream.foreachBatch(stamp).option("checkpointLocation", os.path.join(root, "stamped", "checkpoint")))
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(root, "stamped", "rows"))


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The table that ``changes`` lead to: per key the row of the highest ``version``, unless that is a removal."""
    values = [c for c in changes.columns if c not in (*keys, "version")]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("last"))
    return last.where("NOT last.is_removed").select(*keys, *[f"last.{c}" for c in values if c != "is_removed"])


# ------------------------------------------------------- top two changes


class TopTwo(StatefulProcessor):
    """Changes of a key's two highest values; only the two are kept."""

    def init(self, handle) -> None:
        self.top = handle.getValueState("top", "first double, second double, changes long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first, second, n = self.top.get() if self.top.exists() else (None, None, 0)
        out = []
        for value in in_arrival_order(rows, "seq")["temperature"].tolist():
            if second is not None and value <= second:
                continue
            new = (value, first) if first is None or value > first else (first, value)
            for rank, old, now in ((1, first, new[0]), (2, second, new[1])):
                if now != old:
                    out += [(False, rank, old)] if old is not None else []
                    out.append((True, rank, now))
            first, second = new
        if out:
            self.top.update((first, second, n + len(out)))
            yield pd.DataFrame([(key[0], n + i, *change) for i, change in enumerate(out, 1)],
                               columns=["sensor_id", "change_no", "is_add", "rank", "temperature"])

    def close(self) -> None:
        pass


def top2_changes(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Changelog of every sensor's two highest temperatures: retractions of old values and additions of new ones."""
    readings = stream_table(spark, source, "sensor_readings", max_files_per_trigger).where("temperature IS NOT NULL")
    return run_processor(readings.select("sensor_id", "seq", "temperature"), "sensor_id", TopTwo(),
                         "sensor_id string, change_no bigint, is_add boolean, rank int, temperature double", root)


# --------------------------------------------------------- order statuses


EMISSION = "status string, create_ts_ms bigint, pay_ts_ms bigint"


def _emissions(history: Column, event_ms: Column, deadline_ms: int) -> Column:
    """Statuses that an order has taken on once event time is ``event_ms``, as an array in order.

    A row first moves event time, which may end the wait for a payment, and then
    joins its order. Time that passes after the last row may end the wait as well.
    """
    none = F.lit(None).cast("bigint")
    step = lambda created, paid, now: F.struct(created.alias("created"), paid.alias("paid"), now.alias("now"))
    steps = F.flatten(F.transform(F.array_sort(history), lambda r: F.array(
        step(none, none, r["newest_ms"] - 1), step(r["created"], r["paid"], r["newest_ms"] - 1))))

    def look(order: Column, at: Column) -> Column:
        created, paid = F.least(order["created"], at["created"]), F.least(order["paid"], at["paid"])
        due = created + F.lit(deadline_ms)
        status = (F.when(paid.isNotNull(), F.when(created.isNull() | (paid <= due), "paid").otherwise("paid_late"))
                  .when(at["now"] >= due, "unpaid"))
        emitted = F.array(F.struct(status.alias("status"), created.alias("create_ts_ms"), paid.alias("pay_ts_ms")))
        is_new = status.isNotNull() & ~status.eqNullSafe(F.try_element_at(order["log"], F.lit(-1))["status"])
        return F.struct(created.alias("created"), paid.alias("paid"),
                        F.when(is_new, F.concat(order["log"], emitted)).otherwise(order["log"]).alias("log"))

    start = F.struct(none.alias("created"), none.alias("paid"), F.array().cast(f"array<struct<{EMISSION}>>").alias("log"))
    return F.aggregate(F.concat(steps, F.array(step(none, none, event_ms))), start, look, lambda order: order["log"])


def order_emissions(spark: SparkSession, source: str, root: str, deadline_ms: int = 10_000,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Every status that an order takes on, in order: unpaid at its deadline, and a correction if a payment still comes.

    Event time is the largest time of all rows so far, less 1. Orders that still
    wait when the input ends are unpaid. Spark's aggregation keeps the rows of each
    order; orders without a status yet wait in a table of their own.
    """
    events = stream_table(spark, source, "order_events", max_files_per_trigger).where("event_type IS NOT NULL")
    is_create = F.col("event_type") == "create"
    row = F.struct("seq", F.when(is_create, F.col("ts_ms")).alias("created"), F.when(~is_create, F.col("ts_ms")).alias("paid"), "newest_ms")
    orders = stamped_stream(events, root, "seq", "ts_ms").groupBy("order_id").agg(
        F.collect_list(row).alias("history"), F.max("seq").alias("seq"), F.max("newest_ms").alias("newest_ms"))
    store = BatchVersions(spark, root)

    def emit(changed: DataFrame, batch_id: int) -> None:
        read = changed.sparkSession.read
        before, waiting = (store.latest_before(name, batch_id) for name in ("seen", "waiting"))
        last, passed = read.parquet(before).first() if before else (None, None)
        seq, newest = changed.agg(F.max("seq"), F.max("newest_ms")).first()
        if seq is None:
            seq, newest = last, passed
        at = lambda ms: F.lit(None if ms is None else ms - 1).cast("bigint")
        known = F.filter("history", lambda r: r["seq"] <= F.lit(last).cast("bigint"))
        found = changed.select("order_id", _emissions(F.col("history"), at(newest), deadline_ms).alias("log"),
                               F.size(_emissions(known, at(passed), deadline_ms)).alias("emitted"),
                               F.array_min(F.transform("history", lambda r: r["created"])).alias("create_ts_ms"))
        new = found.select("order_id", "emitted", F.posexplode("log").alias("at", "e")).where("at >= emitted").select(
            "order_id", (F.col("at") + 1).alias("emission_no"), "e.*")
        still = found.where(F.size("log") == 0).select("order_id", "create_ts_ms")
        if waiting:
            others = read.parquet(waiting).join(changed.select("order_id"), "order_id", "left_anti")
            due = F.col("create_ts_ms") + deadline_ms <= at(newest)
            new, still = new.unionByName(_unpaid(others.where(due))), still.unionByName(others.where(~due))
        store.write(new, "out", batch_id)
        store.write(still, "waiting", batch_id)
        store.write(changed.sparkSession.createDataFrame([(seq, newest)], "seq bigint, newest_ms bigint"), "seen", batch_id)

    run_by_key(orders, emit, root)
    emitted, waiting = store.read_all("out", f"order_id string, emission_no int, {EMISSION}"), store.latest("waiting")
    return emitted.unionByName(_unpaid(spark.read.parquet(waiting))) if waiting else emitted


def _unpaid(waiting: DataFrame) -> DataFrame:
    """The first status of orders whose wait has ended."""
    return waiting.select("order_id", F.lit(1).alias("emission_no"), F.lit("unpaid").alias("status"), "create_ts_ms",
                          F.lit(None).cast("bigint").alias("pay_ts_ms"))


# --------------------------------------------------------- sensor outages


class Outages(StatefulProcessor):
    """Silences of a key, corrected when late rows fall into them.

    Kept are the spans in which the key reported without a longer silence, not its
    rows. A timer reports a silence that still lasts.
    """

    def __init__(self, longest_ms: int):
        self.longest_ms = longest_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.spans = handle.getListState("spans", "begin long, finish long")
        self.seen = handle.getValueState("seen", "version long, open_from long")

    def _closed(self, spans: list[tuple[int, int]]) -> dict[int, int | None]:
        return {a[1]: b[0] for a, b in zip(spans, spans[1:])}

    def _changed(self, key: str, old: dict, new: dict, version: int) -> tuple[pd.DataFrame, int]:
        rows = [(key, t, None, True) for t in old if t not in new] + [(key, t, u, False) for t, u in new.items() if t not in old or old[t] != u]
        out = pd.DataFrame([(*r, version + i) for i, r in enumerate(rows, 1)],
                           columns=["sensor_id", "silent_from_ms", "silent_until_ms", "is_removed", "version"])
        return out.astype({"silent_until_ms": "Int64"}), version + len(rows)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        old = [tuple(s) for s in self.spans.get()] if self.spans.exists() else []
        version, open_from = self.seen.get() if self.seen.exists() else (0, None)
        times = np.unique(np.concatenate([part["ts_ms"].to_numpy() for part in rows]))
        begins, ends = (np.array(x, np.int64) for x in (zip(*old) if old else ((), ())))
        begin, finish = np.concatenate([begins, times]), np.concatenate([ends, times])
        order = np.argsort(begin, kind="stable")
        begin, finish = begin[order], np.maximum.accumulate(finish[order])
        cuts = np.flatnonzero(begin[1:] - finish[:-1] > self.longest_ms)
        new = list(zip(begin[np.r_[0, cuts + 1]].tolist(), finish[np.r_[cuts, len(begin) - 1]].tolist()))
        before, after = self._closed(old), self._closed(new)
        last = new[-1][1]
        if open_from is not None:
            before[open_from] = None
            if open_from == last:
                after[last] = None
            else:
                open_from = None
        out, version = self._changed(key[0], before, after, version)
        self.spans.put(new)
        self.seen.update((version, open_from))
        if not old or last != old[-1][1]:
            self.handle.registerTimer(last + self.longest_ms)
        if len(out):
            yield out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = list(self.spans.get())[-1][1]
        version, open_from = self.seen.get()
        if open_from is None and last + self.longest_ms <= timerValues.getCurrentWatermarkInMs():
            out, version = self._changed(key[0], {}, {last: None}, version)
            self.seen.update((version, last))
            yield out

    def close(self) -> None:
        pass


def sensor_outages(spark: SparkSession, source: str, root: str, longest_ms: int = 600_000,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Silences of sensors of more than ``longest_ms``, reported while they last and closed when the sensor is back.

    A silence lasts once any sensor has a reading so much later. No reading is too
    late: one from within a silence shortens, splits or removes it.
    """
    readings = stream_table(spark, source, "sensor_readings", max_files_per_trigger).select("seq", "sensor_id", "ts_ms")
    stamped = stamped_stream(readings, root, "seq", "ts_ms").withColumn("event_time", F.timestamp_millis("newest_ms"))
    changes = run_processor(stamped.withWatermark("event_time", "1 millisecond"), "sensor_id", Outages(longest_ms),
                            "sensor_id string, silent_from_ms bigint, silent_until_ms bigint, is_removed boolean, version bigint",
                            root, "EventTime")
    return latest_rows(changes, ["sensor_id", "silent_from_ms"])


# -------------------------------------------------------- abandoned carts


def abandoned_carts(log_stream: DataFrame, root: str, partitions: int, within_ms: int = 86_400_000) -> DataFrame:
    """Items put in a cart, with the first purchase within ``within_ms`` or as abandoned.

    ``log_stream`` is a click-log topic of so many ``partitions``. A cart is reported
    as abandoned once all of them have passed its time, or when the input ends. No
    line is too late: a purchase that comes afterwards corrects the table. Spark's
    aggregation keeps the times of each user and item; carts that are not reported
    yet wait in a table of their own.
    """
    spark, keys = log_stream.sparkSession, ["user_id", "item_id"]
    lines = tag_behavior_lines(log_stream).where("reason IS NULL AND ts_ms IS NOT NULL")
    lines = lines.select("partition", "offset_id", *keys, "behavior", "ts_ms")
    rows = topic_with_progress(lines, root, "offset_id", "ts_ms", partitions, F.col("behavior").isin("cart", "buy"))
    time = F.when(F.col("ts_ms").isNotNull(), F.struct("ts_ms", (F.col("behavior") == "buy").alias("is_buy")))
    times = rows.groupBy(*keys).agg(F.collect_set(time).alias("times"), F.max("reached_ms").alias("reached_ms"))
    store = BatchVersions(spark, root)
    # The smallest time of a purchase at or after the row's.
    bought = F.min(F.when(F.col("is_buy"), F.col("ts_ms"))).over(Window.partitionBy(*keys).orderBy(F.desc("ts_ms")))

    def report(changed: DataFrame, batch_id: int) -> None:
        reached = changed.agg(F.max("reached_ms")).first()[0]
        carts = changed.select(*keys, F.inline("times")).withColumn("bought", bought).where("NOT is_buy").select(
            *keys, F.col("ts_ms").alias("cart_ts_ms"), F.when(F.col("bought") <= F.col("ts_ms") + within_ms, F.col("bought")).alias("buy_ts_ms"))
        waiting = store.latest_before("waiting", batch_id)
        if waiting:
            carts = carts.unionByName(changed.sparkSession.read.parquet(waiting).join(changed.select(*keys), keys, "left_anti"))
        known = F.col("buy_ts_ms").isNotNull() | F.coalesce(F.col("cart_ts_ms") + within_ms < F.lit(reached).cast("bigint"), F.lit(False))
        store.write(_with_status(carts.where(known)).withColumn("version", F.lit(batch_id).cast("bigint")), "out", batch_id)
        store.write(carts.where(~known), "waiting", batch_id)

    run_by_key(times, report, root)
    schema = "user_id string, item_id string, cart_ts_ms bigint, status string, buy_ts_ms bigint"
    reports = store.read_all("out", f"{schema}, version bigint").withColumn("is_removed", F.lit(False))
    waiting, table = store.latest("waiting"), latest_rows(reports, [*keys, "cart_ts_ms"])
    return table.unionByName(_with_status(spark.read.parquet(waiting))) if waiting else table


def _with_status(carts: DataFrame) -> DataFrame:
    status = F.when(F.col("buy_ts_ms").isNull(), "abandoned").otherwise("bought")
    return carts.select("user_id", "item_id", "cart_ts_ms", status.alias("status"), "buy_ts_ms")
