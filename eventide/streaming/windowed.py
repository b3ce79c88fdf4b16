"""Event-time window aggregation on a stream with an exact per-row watermark.

Spark's built-in watermark advances once per micro-batch, so whether a row
is dropped depends on how the stream was cut into batches. Here the
watermark in force for each row is ``(largest event time among all earlier
rows) - bound - 1``, as a per-row stream processor defines it: the largest
time of earlier batches is carried as one number of state, and inside a batch
the exclusive prefix maximum in arrival order is taken with the bucketed scan.
A (row, window) pair whose window had closed on arrival (``end - 1 <= wm``)
is late; accepted pairs are pre-aggregated per batch and merged into the
state of open windows. A window is emitted exactly once, in the batch whose
rows move the watermark past its end, or at end of input.

A topic of several partitions has no order between them. Each partition then has
a watermark of its own, by which its rows are late or not, and a window closes once
the smallest of them passes its end. So the result does not depend on how the
partitions interleave, and a partition that lags or is silent holds windows open.

State is only the open windows (those within the bound of the newest time) plus
two numbers per partition, so it does not grow with the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_aggregate, sequence_bucket
from eventide.operators.windows import window_start, with_sliding_windows, with_tumbling_window
from eventide.streaming.runner import BatchVersions, partition_progress

_MERGE = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
_FN = {"sum": F.try_sum, "min": F.min, "max": F.max}


class ExactWindowStream:
    """Per-batch processor for ``foreachBatch``.

    ``aggs`` is a list of ``(name, kind, column)`` with kind ``count``,
    ``sum``, ``min`` or ``max``. ``emit`` turns a
    DataFrame of closed windows (keys, ``window_start_ms``, ``window_end_ms``
    and the aggregates) into output rows. ``partitions`` is the number of
    partitions of the source; with several, rows name theirs in ``partition``.
    """

    def __init__(self, root: str, keys: list[str], ts_col: str, order_col: str, size_ms: int,
                 slide_ms: int | None, bound_ms: int, aggs: list[tuple[str, str, str | None]],
                 emit: Callable[[DataFrame], DataFrame], rows_per_bucket: int = 1 << 17, partitions: int = 1):
        self.root = root
        self.keys, self.ts_col, self.order_col = keys, ts_col, order_col
        self.size_ms, self.slide_ms, self.bound_ms = size_ms, slide_ms, bound_ms
        self.aggs, self.emit = aggs, emit
        self.rows_per_bucket, self.partitions = rows_per_bucket, partitions
        self.slide = slide_ms or size_ms
        if size_ms % self.slide:
            raise ValueError("a window must be a whole number of slides long")

    # -- helpers
    def _windows(self, df: DataFrame) -> DataFrame:
        if self.slide_ms and self.slide_ms != self.size_ms:
            return with_sliding_windows(df, self.ts_col, self.size_ms, self.slide_ms)
        return with_tumbling_window(df, self.ts_col, self.size_ms)

    def _partial(self, df: DataFrame) -> DataFrame:
        """Aggregates per window of the pairs of row and window that are on time.

        Rows are aggregated by slide, and by how many of its windows had closed,
        before the few results are copied to their windows.
        """
        exprs = [F.count(F.lit(1)).alias(name) if kind == "count" else _FN[kind](col).alias(name) for name, kind, col in self.aggs]
        slides = df.groupBy(*self.keys, "_slide", "_closed").agg(*exprs)
        start = F.explode(F.sequence(F.col("_slide") - (self.size_ms - self.slide), F.col("_slide"), F.lit(self.slide).cast("bigint")))
        windows = slides.withColumn("window_start_ms", start).withColumn("window_end_ms", F.col("window_start_ms") + self.size_ms)
        return self._merge(windows.where(F.col("window_end_ms") > F.col("_closed")))

    def _merge(self, df: DataFrame) -> DataFrame:
        exprs = [_FN[_MERGE[kind]](name).alias(name) for name, kind, _ in self.aggs]
        return df.groupBy(*self.keys, "window_start_ms", "window_end_ms").agg(*exprs)

    # -- the batch function
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = BatchVersions(spark, self.root)
        rows = batch.where(F.col(self.ts_col).isNotNull())
        if "partition" not in rows.columns:
            rows = rows.withColumn("partition", F.lit(0))
        cached = []
        try:
            path = store.latest_before("meta", batch_id)
            before = spark.read.parquet(path) if path else None
            progress, newest = partition_progress(rows, before, self.ts_col, self.order_col, self.partitions)
            seen = prefix_aggregate(rows, ["partition"], [self.order_col],
                                    sequence_bucket(self.order_col, self.rows_per_bucket),
                                    F.col(self.ts_col), "_seen", kind="max", inclusive=False)
            if before is not None:
                old = F.broadcast(before.select("partition", "max_ts"))  # a row per partition
                seen = seen.join(old, "partition", "left").withColumn("_seen", F.greatest("_seen", "max_ts")).drop("max_ts")
            # Windows up to ``_closed`` had ended when the row arrived.
            reached = F.floor((F.col("wm_ms") + 1) / self.slide) * self.slide
            tagged = (seen.withColumn("wm_ms", F.col("_seen") - F.lit(self.bound_ms + 1)).drop("_seen")
                      .withColumn("_slide", window_start(self.ts_col, self.slide))
                      .withColumn("_closed", F.greatest("_slide", reached)).persist())
            cached.append(tagged)
            late = self._windows(tagged.where(F.col("_closed") > F.col("_slide"))).where(F.col("window_end_ms") <= F.col("_closed"))
            store.write(late.drop("_slide", "_closed"), "late", batch_id)
            partial = self._partial(tagged)
            prev_open = store.latest_before("open", batch_id)
            if prev_open is not None:
                partial = self._merge(partial.unionByName(spark.read.parquet(prev_open)))
            merged = partial.persist()
            cached.append(merged)
            closed = F.lit(False) if newest is None else F.col("window_end_ms") <= F.lit(newest - self.bound_ms)
            store.write(self.emit(merged.where(closed)), "out", batch_id)
            store.write(merged.where(~closed), "open", batch_id)
            store.write(progress, "meta", batch_id)
        finally:
            for df in cached:
                df.unpersist()

    def finish(self, spark) -> None:
        """End of input: every open window is reported; its state stays for input that may still come."""
        store = BatchVersions(spark, self.root)
        last = store.latest("open")
        if last is not None:
            store.write_at_end(self.emit(spark.read.parquet(last)), "out")

    def results(self, spark, schema: str) -> DataFrame:
        return BatchVersions(spark, self.root).read_all("out", schema)

    def late_rows(self, spark, schema: str) -> DataFrame:
        return BatchVersions(spark, self.root).read_all("late", schema)
