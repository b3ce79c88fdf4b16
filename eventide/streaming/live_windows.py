"""Window counts of a live stream: partial while a window is open, first at its close, updated by late rows.

What a row does depends on how far event time had come when it arrived. Each
batch stamps its rows with that time, and counts them per key, window and tick
before they are shuffled, so a busy key sends a few rows per window. Ticks go to
their window as rows of their own, since any key's row can move time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.functions.columns import window_start
from eventide.sources.lines import valid_keyed_lines
from eventide.sources.tables import stream_table
from eventide.streaming.stateful import run_processor, stamped_stream, stored_state

#: The start of the year 2200. Windows after it close when the input ends; their times do not fit Python's timestamps.
LATEST_MS = 7_258_118_400_000
#: What the first row finds.
BEFORE_ALL = -(1 << 62)
EMISSIONS = "key string, window_start_ms bigint, kind string, line_count bigint"


def _counted_per_tick(stamped: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int, tick_ms: int, slices: int) -> DataFrame:
    """Rows per key, window and tick that time had reached before them; and the ticks that time reached with a row.

    A window's keys are spread over ``slices`` groups, and its ticks go to each.
    """
    before, after = F.col("before_ms") - bound_ms, F.col("newest_ms") - bound_ms
    start = window_start("ts_ms", size_ms)
    fate = (F.when(before >= start + size_ms + lateness_ms, "dropped").when(before >= start + size_ms, "update").otherwise("counted"))

    def step(kind: Column, key: Column, window: Column, time: Column) -> Column:
        return F.struct(kind.alias("kind"), key.alias("key"), window.alias("window_start_ms"),
                        F.coalesce(window_start(time, tick_ms), F.lit(BEFORE_ALL)).alias("reached_ms"))

    row = step(fate, F.col("key"), start, before)
    tick = step(F.lit("tick"), F.lit(None).cast("string"), window_start(after, size_ms), after)
    ticked = (window_start(after, tick_ms) > before) & (after - window_start(after, size_ms) >= tick_ms)
    steps = stamped.select("newest_ms", F.explode(F.when(ticked, F.array(row, tick)).otherwise(F.array(row))).alias("step"))
    counts = steps.groupBy("step").agg(F.count(F.lit(1)).alias("lines"), F.max("newest_ms").alias("newest_ms"))
    groups = F.when(F.col("step.kind") == "tick", F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(
        F.array(F.pmod(F.hash("step.key"), F.lit(slices))))
    return counts.select("step.*", "lines", "newest_ms", F.explode(groups).alias("slice"))


class LiveCounts(StatefulProcessor):
    """Counts of some keys in one window, until no late row can change them."""

    def __init__(self, close_ms: int, expire_ms: int):
        self.close_ms, self.expire_ms = close_ms, expire_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.counts = handle.getListState("counts", "name string, lines long, partial long, is_closed boolean")

    def _emitted(self, window: int, rows: list[tuple]) -> Iterator[pd.DataFrame]:
        if rows:
            yield pd.DataFrame([(name, window, kind, n) for name, kind, n in rows], columns=["key", "window_start_ms", "kind", "line_count"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        steps = pd.concat(list(rows))
        # A tick comes after the rows that found time before it.
        steps = steps.assign(is_row=steps["kind"] != "tick").sort_values(["reached_ms", "is_row"])
        known = {r[0]: tuple(r[1:]) for r in self.counts.get()} if self.counts.exists() else {}
        counts, out = dict(known), []
        for kind, name, n in zip(steps["kind"], steps["key"], steps["lines"].tolist()):
            if kind == "tick":
                for name, (lines, partial, is_closed) in counts.items():
                    if lines != partial:
                        out.append((name, "partial", lines))
                        counts[name] = (lines, lines, is_closed)
            elif kind == "dropped":
                out.append((name, "dropped", n))
            else:
                lines, partial, is_closed = counts.get(name, (0, 0, False))
                if kind == "update":
                    if lines and not is_closed:
                        out.append((name, "first", lines))
                    out += [(name, "update" if i > 1 else "first", i) for i in range(lines + 1, lines + n + 1)]
                    is_closed = True
                counts[name] = (lines + n, partial, is_closed)
        if counts != known:
            self.counts.put([(name, *c) for name, c in counts.items()])
        if counts and not known:
            for delay in (self.close_ms, self.expire_ms):
                self.handle.registerTimer(max(key[0] + delay - 1, 1))
        yield from self._emitted(key[0], out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        counts = [tuple(r) for r in self.counts.get()] if self.counts.exists() else []
        if expiredTimerInfo.getExpiryTimeInMs() >= key[0] + self.expire_ms - 1:
            self.counts.clear()
        else:
            self.counts.put([(name, lines, partial, True) for name, lines, partial, _ in counts])
        yield from self._emitted(key[0], [(name, "first", lines) for name, lines, _, is_closed in counts if not is_closed])

    def close(self) -> None:
        pass


def live_window_counts(spark: SparkSession, source: str, root: str, size_ms: int = 5000, bound_ms: int = 5000, lateness_ms: int = 5000,
                       tick_ms: int = 1000, slices: int = 4, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every count that a key's window emits, and the number of dropped lines per key.

    Event time is the largest time so far less ``bound_ms``. While it passes
    through a window, each tick emits counts that have changed as ``partial``. At its end
    the window emits ``first``; for ``lateness_ms`` more, each late line emits an
    ``update``, and later ones are dropped. Windows still open when the input ends
    emit their first count then. ``tick_ms`` divides the other times.
    """
    if any(t % tick_ms for t in (size_ms, bound_ms, lateness_ms)):
        raise ValueError("tick_ms must divide the window's size, the bound and the lateness")
    lines = valid_keyed_lines(stream_table(spark, source, "typed_lines", max_files_per_trigger)).select("line_no", "key", "ts_ms")
    steps = stamped_stream(lines, root, "line_no", "ts_ms",
                           lambda stamped: _counted_per_tick(stamped, size_ms, bound_ms, lateness_ms, tick_ms, slices))
    event_ms = F.greatest(F.least("newest_ms", F.lit(LATEST_MS)), F.lit(1))
    timed = steps.withColumn("event_time", F.timestamp_millis(event_ms)).withWatermark("event_time", "1 millisecond")
    close_ms = size_ms + bound_ms
    emitted = run_processor(timed, ["window_start_ms", "slice"], LiveCounts(close_ms, close_ms + lateness_ms), EMISSIONS, root, "EventTime")
    still_open = stored_state(spark, root, "counts").where("NOT list_element.is_closed").select(
        F.col("list_element.name").alias("key"), "key.window_start_ms", F.lit("first").alias("kind"),
        F.col("list_element.lines").alias("line_count"))
    dropped = emitted.where("kind = 'dropped'").groupBy("key").agg(F.sum("line_count").alias("dropped_lines"))
    return emitted.where("kind <> 'dropped'").unionByName(still_open), dropped
