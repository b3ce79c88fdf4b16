"""Streams whose results depend on arrival order: an interval join of two
inputs, a failed-login pattern and an alert on a shared control feed.

Each runs as ``foreachBatch`` with per-row watermarks (see
:mod:`eventide.streaming.windowed`), a small carried state and per-batch
outputs, so the final output is the same however the stream is cut into
batches and across restarts. State holds only rows that can still take part
in a future result; everything older than the watermark horizon is evicted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_aggregate, sequence_bucket
from eventide.operators.patterns import consecutive_matches
from eventide.operators.joins import interval_join
from eventide.plans.sensors import smoke_alerts
from eventide.sources.tables import stream_table
from eventide.streaming.runner import BatchVersions, in_order, run_available

ROWS_PER_BUCKET = 1 << 17


def _ck(root: str) -> str:
    return os.path.join(root, "checkpoint")


def _meta(spark, store: BatchVersions, batch_id: int) -> dict:
    path = store.latest_before("meta", batch_id)
    if path is None:
        return {}
    rows = spark.read.parquet(path).collect()
    return rows[0].asDict() if rows else {}


def _write_meta(spark, store: BatchVersions, batch_id: int, values: dict) -> None:
    schema = ", ".join(f"{k} bigint" for k in values)
    store.write(spark.createDataFrame([tuple(values.values())], schema), "meta", batch_id)


def _prefix_max(df: DataFrame, order_col: str, value, out_col: str, carried) -> DataFrame:
    out = prefix_aggregate(df, [], [order_col], sequence_bucket(order_col, ROWS_PER_BUCKET), value,
                           out_col, kind="max", inclusive=False)
    if carried is not None:
        out = out.withColumn(out_col, F.greatest(F.col(out_col), F.lit(carried)))
    return out


def _max_or(prev, new):
    vals = [v for v in (prev, new) if v is not None]
    return max(vals) if vals else None


# ------------------------------------------------------- interval join


def interval_join_stream(spark: SparkSession, source: str, root: str, lower_ms: int = -600_000,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks paired with the same user's browses in ``[click + lower, click]``.

    Clicks and browses are two inputs of one feed, in arrival order. Each
    input's watermark is the largest time of its earlier rows minus 1 ms; the
    join's watermark is the smaller one (none until both have a row). A row
    behind the join's watermark on arrival is late and joins nothing. Pairs
    are emitted once, in the batch of their later row.
    """
    store = BatchVersions(spark, os.path.join(root, "state"))
    stream = stream_table(spark, source, "user_actions", max_files_per_trigger)
    actions = stream.where(F.col("ts_ms").isNotNull() & F.col("action").isin("click", "browse"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        meta = _meta(spark_, store, batch_id)
        rows = batch.select("seq", "user_id", "ts_ms", "action").persist()
        try:
            last = in_order(rows, "seq", meta.get("last_seq"))
            is_click = F.col("action") == "click"
            w = _prefix_max(rows, "seq", F.when(is_click, F.col("ts_ms")), "_mc", meta.get("max_click"))
            w = _prefix_max(w, "seq", F.when(~is_click, F.col("ts_ms")), "_mb", meta.get("max_browse"))
            wm = F.when(F.col("_mc").isNotNull() & F.col("_mb").isNotNull(),
                        F.least("_mc", "_mb") - F.lit(1))
            fresh = w.where(~F.coalesce(F.col("ts_ms") < wm, F.lit(False))) \
                     .select("seq", "user_id", "ts_ms", "action", F.lit(batch_id).alias("_batch"))
            buf_path = store.latest_before("buffer", batch_id)
            pool = fresh if buf_path is None else spark_.read.parquet(buf_path).unionByName(fresh)
            clicks = pool.where(is_click).select(
                "user_id", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"),
                (F.col("_batch") == batch_id).alias("_cnew"))
            browses = pool.where(~is_click).select(
                "user_id", F.col("seq").alias("browse_seq"), F.col("ts_ms").alias("browse_ts_ms"),
                (F.col("_batch") == batch_id).alias("_bnew"))
            pairs = interval_join(clicks, browses, "user_id", "click_ts_ms", "browse_ts_ms", lower_ms, 0)
            # Only pairs with a row of this batch are new; older pairs were emitted before.
            store.write(pairs.where(F.col("_cnew") | F.col("_bnew")).select(
                "click_seq", "browse_seq", "user_id", "click_ts_ms", "browse_ts_ms"), "out", batch_id)
            stats = rows.groupBy().agg(F.max(F.when(is_click, F.col("ts_ms"))).alias("c"),
                                       F.max(F.when(~is_click, F.col("ts_ms"))).alias("b")).collect()[0]
            max_c, max_b = _max_or(meta.get("max_click"), stats["c"]), _max_or(meta.get("max_browse"), stats["b"])
            keep = pool
            if max_c is not None and max_b is not None:
                wm_end = min(max_c, max_b) - 1
                keep = pool.where((is_click & (F.col("ts_ms") >= wm_end))
                                  | (~is_click & (F.col("ts_ms") >= wm_end + lower_ms)))
            store.write(keep, "buffer", batch_id)
            _write_meta(spark_, store, batch_id, {"max_click": max_c, "max_browse": max_b, "last_seq": last})
        finally:
            rows.unpersist()

    run_available(actions.writeStream.foreachBatch(batch_fn).option("checkpointLocation", _ck(root)))
    return store.read_all("out", "click_seq bigint, browse_seq bigint, user_id string, "
                                 "click_ts_ms bigint, browse_ts_ms bigint")


# -------------------------------------------------- failed-login pattern


def login_fail_stream(spark: SparkSession, source: str, root: str, within_ms: int = 5000,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Three ``fail`` rows of a user within ``within_ms``, other events skipped,
    over the rows that were not late (``ts < wm`` with ``wm`` the largest
    earlier time minus 1 ms). A match is emitted once, when the watermark
    reaches its third row (no later row can then fall between its rows), or
    at end of input."""
    store = BatchVersions(spark, os.path.join(root, "state"))
    stream = stream_table(spark, source, "login_events", max_files_per_trigger)
    schema = ("user_id string, first_seq bigint, first_ts_ms bigint, third_ts_ms bigint, "
              "ip_1 string, ip_2 string, ip_3 string")

    def matches(pool: DataFrame) -> DataFrame:
        m = consecutive_matches(pool, "user_id", "ts_ms", "seq", F.lit(True), 3, within_ms,
                                ["ip_addr", "_batch"])
        return m.select("user_id", "first_seq", "first_ts_ms", F.col("last_ts_ms").alias("third_ts_ms"),
                        F.col("ip_addr_1").alias("ip_1"), F.col("ip_addr_2").alias("ip_2"),
                        F.col("ip_addr_3").alias("ip_3"),
                        F.greatest("_batch_1", "_batch_2", "_batch_3").alias("_newest"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        meta = _meta(spark_, store, batch_id)
        rows = batch.where(F.col("ts_ms").isNotNull()).persist()
        try:
            last = in_order(rows, "seq", meta.get("last_seq"))
            w = _prefix_max(rows, "seq", F.col("ts_ms"), "_m", meta.get("max_ts"))
            late = F.coalesce(F.col("ts_ms") < F.col("_m") - F.lit(1), F.lit(False))
            fresh = (w.where(~late & (F.col("event_type") == "fail"))
                     .select("seq", "user_id", "ip_addr", "ts_ms", F.lit(batch_id).cast("bigint").alias("_batch")))
            buf_path = store.latest_before("buffer", batch_id)
            pool = fresh if buf_path is None else spark_.read.parquet(buf_path).unionByName(fresh)
            batch_max = rows.agg(F.max("ts_ms")).collect()[0][0]
            max_ts = _max_or(meta.get("max_ts"), batch_max)
            if max_ts is None:
                store.write(spark_.createDataFrame([], schema), "out", batch_id)
                store.write(pool, "buffer", batch_id)
                _write_meta(spark_, store, batch_id, {"max_ts": None, "wm_end": meta.get("wm_end"), "last_seq": last})
                return
            wm_end, wm_prev = max_ts - 1, meta.get("wm_end")
            m = matches(pool)
            final_now = F.col("third_ts_ms") <= F.lit(wm_end)
            done_before = (F.lit(wm_prev is not None) & (F.col("third_ts_ms") <= F.lit(wm_prev if wm_prev is not None else 0))
                           & (F.col("_newest") < F.lit(batch_id)))
            store.write(m.where(final_now & ~done_before).drop("_newest"), "out", batch_id)
            store.write(pool.where(F.col("ts_ms") >= F.lit(wm_end - within_ms)), "buffer", batch_id)
            _write_meta(spark_, store, batch_id, {"max_ts": max_ts, "wm_end": wm_end, "last_seq": last})
        finally:
            rows.unpersist()

    run_available(stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", _ck(root)))
    # End of input: matches still waiting for the watermark are final now.
    last = store.latest("buffer")
    if last is not None:
        ids = store.completed("buffer")
        meta = _meta(spark, store, ids[-1] + 1)
        pending = matches(spark.read.parquet(last))
        if meta.get("wm_end") is not None:
            pending = pending.where(F.col("third_ts_ms") > F.lit(meta["wm_end"]))
        store.write_at_end(pending.drop("_newest"), "out")
    return store.read_all("out", schema)


# ------------------------------------------------ shared control stream


def smoke_alert_stream(spark: SparkSession, readings_source: str, smoke_source: str, root: str,
                       threshold: float = 20.0, smoke_delay_ms: int = 0,
                       reading_bound_ms: int = 3_600_000,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on readings above ``threshold`` while the shared smoke level is
    ``HIGH``, with both feeds as one stream.

    The smoke state is keyless: every sensor sees the same level. A reading
    waits until the smoke feed has moved more than ``smoke_delay_ms`` past its
    time, so the smoke rows at or before it have arrived; then the latest of
    them decides. State is the waiting readings, the smoke rows that a
    reading within ``reading_bound_ms`` of the newest reading can still need,
    and the last smoke row before those. A reading further behind the newest
    reading of earlier batches is late: it goes to a late output, since the
    smoke rows it would need may have been evicted.
    """
    store = BatchVersions(spark, os.path.join(root, "state"))
    reads = stream_table(spark, readings_source, "sensor_readings", max_files_per_trigger)
    smoke = stream_table(spark, smoke_source, "smoke_levels", max_files_per_trigger)
    tagged = (reads.where(F.col("temperature") > threshold)
              .select("seq", "sensor_id", "ts_ms", "temperature", F.lit(None).cast("string").alias("level"),
                      F.lit("reading").alias("_kind"))
              .unionByName(smoke.where(F.col("level").isin("HIGH", "LOW") & F.col("ts_ms").isNotNull())
                           .select("seq", F.lit(None).cast("string").alias("sensor_id"), "ts_ms",
                                   F.lit(None).cast("double").alias("temperature"), "level",
                                   F.lit("smoke").alias("_kind"))))
    alert_schema = "seq bigint, sensor_id string, alert_ts_ms bigint, temperature double, message string"

    def decide(pending: DataFrame, smoke_rows: DataFrame, upto) -> tuple[DataFrame, DataFrame]:
        ready = pending if upto is None else pending.where(F.col("ts_ms") < F.lit(upto))
        waiting = pending.limit(0) if upto is None else pending.where(F.col("ts_ms") >= F.lit(upto))
        return smoke_alerts(ready, smoke_rows), waiting

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        meta = _meta(spark_, store, batch_id)
        rows = batch.persist()
        try:
            new_read = rows.where(F.col("_kind") == "reading").select("seq", "sensor_id", "ts_ms", "temperature")
            prev_read_max = meta.get("reading_max")
            if prev_read_max is not None:
                too_old = F.col("ts_ms") < F.lit(prev_read_max - reading_bound_ms)
                store.write(new_read.where(too_old), "late", batch_id)
                new_read = new_read.where(~too_old)
            new_smoke = rows.where(F.col("_kind") == "smoke").select("seq", "level", "ts_ms")
            p_path, s_path = store.latest_before("pending", batch_id), store.latest_before("smoke", batch_id)
            pending = new_read if p_path is None else spark_.read.parquet(p_path).unionByName(new_read)
            smoke_rows = new_smoke if s_path is None else spark_.read.parquet(s_path).unionByName(new_smoke)
            stats = rows.groupBy().agg(
                F.max(F.when(F.col("_kind") == "smoke", F.col("ts_ms"))).alias("s"),
                F.max(F.when(F.col("_kind") == "reading", F.col("ts_ms"))).alias("r")).collect()[0]
            smoke_max = _max_or(meta.get("smoke_max"), stats["s"])
            reading_max = _max_or(prev_read_max, stats["r"])
            horizon = None if smoke_max is None else smoke_max - smoke_delay_ms
            if horizon is None:
                alerts, waiting = spark_.createDataFrame([], alert_schema), pending
            else:
                alerts, waiting = decide(pending, smoke_rows, horizon)
            store.write(alerts, "out", batch_id)
            store.write(waiting, "pending", batch_id)
            cuts = [c for c in (horizon, None if reading_max is None else reading_max - reading_bound_ms)
                    if c is not None]
            if cuts:
                cut = min(cuts)
                before = smoke_rows.where(F.col("ts_ms") < F.lit(cut))
                last = before.agg(F.max(F.struct("ts_ms", "seq", "level")).alias("_b")).where(F.col("_b").isNotNull())
                base = last.select(F.col("_b.seq").alias("seq"), F.col("_b.level").alias("level"),
                                   F.col("_b.ts_ms").alias("ts_ms"))
                smoke_rows = smoke_rows.where(F.col("ts_ms") >= F.lit(cut)).unionByName(base)
            store.write(smoke_rows, "smoke", batch_id)
            _write_meta(spark_, store, batch_id, {"smoke_max": smoke_max, "reading_max": reading_max})
        finally:
            rows.unpersist()

    run_available(tagged.writeStream.foreachBatch(batch_fn).option("checkpointLocation", _ck(root)))
    last_p, last_s = store.latest("pending"), store.latest("smoke")
    if last_p is not None and last_s is not None:
        alerts, _ = decide(spark.read.parquet(last_p), spark.read.parquet(last_s), None)
        store.write_at_end(alerts, "out")
    return store.read_all("out", alert_schema)
