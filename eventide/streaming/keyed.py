"""Keyed process functions on streams, run by Spark's stateful processor.

The same user logic as :func:`eventide.functions.udfs.keyed_process` (state per
key, event-time timers, one or more inputs) runs live. Spark keeps each key's
context and the rows that still wait, and wakes the key when event time passes
them; rows and timers are then applied in order of event time, as in the batch
form. Event time is that of the slowest input: one that is silent holds all back,
also after a restart.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.functions.udfs import KeyedContext, KeyedProcessFunction
from eventide.sources.tables import stream_table
from eventide.streaming.stateful import run_processor, stored_state

#: A waiting row: its place in the order, the input it came from and its columns as JSON.
WAITING = "ts: long, priority: int, seq: long, input: string, row: string"
ORDER = ["ts", "priority", "seq", "input", "row"]
#: Waiting rows of a key are stored, and read again, so many at a time.
ROWS_PER_PART = 100
#: Emitted rows are handed on so many at a time.
ROWS_PER_OUTPUT = 10_000


def _context(key: str, saved: str | None) -> KeyedContext:
    ctx = KeyedContext()
    ctx.key = key
    if saved:
        values = json.loads(saved)
        ctx.state, ctx.timers = values["state"], set(values["timers"])
    return ctx


def _advance(fn: KeyedProcessFunction, ctx: KeyedContext, rows: Iterable[tuple], limit: int | None,
             columns: list[str]) -> Iterator[pd.DataFrame]:
    """Apply ``rows`` (in order, none beyond ``limit``) and every timer up to ``limit``; without one, all."""
    for ts, _, _, name, row in chain(rows, [(None,) * 5]):
        until = ts - 1 if ts is not None else limit
        while ctx.timers and (until is None or min(ctx.timers) <= until):
            ctx.now = min(ctx.timers)
            ctx.timers.discard(ctx.now)
            fn.on_timer(ctx, ctx.now)
        if ts is not None:
            ctx.now = ts
            fn.process(ctx, name, json.loads(row))
        if len(ctx.out) >= ROWS_PER_OUTPUT or ts is None and ctx.out:
            emitted, ctx.out = ctx.out, []
            yield pd.DataFrame.from_records(emitted, columns=columns)


class _Processor(StatefulProcessor):
    """Waiting rows of a key are kept as sorted runs, cut into parts.

    Runs are merged when their rows are due, with one part of each in memory.
    """

    def __init__(self, fn_factory: Callable[[], KeyedProcessFunction], columns: list[str]):
        self.fn_factory, self.columns = fn_factory, columns

    def init(self, handle) -> None:
        self.fn, self.handle = self.fn_factory(), handle
        self.context = handle.getValueState("context", "saved string")
        self.runs = handle.getListState("runs", "ts long, run long, part int, parts int")
        self.waiting = handle.getMapState("waiting", "run long, part int", f"rows array<struct<{WAITING}>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        runs = list(self.runs.get()) if self.runs.exists() else []
        free, new = max((r[1] for r in runs), default=-1) + 1, []
        for run, batch in enumerate(rows, free):
            found = sorted((int(ts), int(p), int(s), i, r) for ts, p, s, i, r in batch[ORDER].itertuples(index=False))
            parts = range(0, len(found), ROWS_PER_PART)
            for part, start in enumerate(parts):
                self.waiting.updateValue((run, part), (found[start:start + ROWS_PER_PART],))
            new.append((found[0][0], run, 0, len(parts)))
        self.runs.appendList(new)
        self.handle.registerTimer(min(new)[0])
        yield from ()

    def _due(self, run: int, part: int, parts: int, passed: int, left: list[tuple]) -> Iterator[tuple]:
        """Take the rows up to ``passed`` out of a run; what stays of it is added to ``left``."""
        for at in range(part, parts):
            rows = [tuple(r) for r in self.waiting.getValue((run, at))[0]]
            due = [r for r in rows if r[0] <= passed]
            yield from due
            if later := rows[len(due):]:
                self.waiting.updateValue((run, at), (later,))
                left.append((later[0][0], run, at, parts))
                return
            self.waiting.removeKey((run, at))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        runs = [tuple(r) for r in self.runs.get()] if self.runs.exists() else []
        ctx = _context(key[0], self.context.get()[0] if self.context.exists() else None)
        due, left = [r for r in runs if r[0] <= passed], [r for r in runs if r[0] > passed]
        if not due and not any(t <= passed for t in ctx.timers):
            return  # an earlier timer of this key has seen to it
        yield from _advance(self.fn, ctx, heapq.merge(*[self._due(*r[1:], passed, left) for r in due]), passed, self.columns)
        self.context.update((json.dumps({"state": ctx.state, "timers": sorted(ctx.timers)}),))
        if left:
            self.runs.put(left)
        elif runs:
            self.runs.clear()
        if later := [*ctx.timers, *(r[0] for r in left)]:
            self.handle.registerTimer(int(min(later)))

    def close(self) -> None:
        pass


def keyed_process_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], root: str,
                         key: str, ts_col: str, seq_col: str | None,
                         fn_factory: Callable[[], KeyedProcessFunction], out_schema: str,
                         bound_ms: int = 0, priority: dict[str, int] | None = None,
                         max_files_per_trigger: int | None = None, at_end: bool = True) -> DataFrame:
    """Run a keyed process function over one or more streams.

    ``sources`` maps an input name to ``(path, table)``; each input's rows are
    read as a stream of that table. Rows more than ``bound_ms`` behind the newest
    of the slowest input are late and left out. Returns the emitted rows and, with
    ``at_end``, those that the rows and timers still waiting lead to if no more
    input comes. State must be plain values, lists and dicts.
    """
    priority = priority or {name: i for i, name in enumerate(sources)}
    streams = []
    for name, (path, table) in sources.items():
        rows = stream_table(spark, path, table, max_files_per_trigger).where(F.col(ts_col).isNotNull())
        seq = F.col(seq_col) if seq_col in rows.columns else F.lit(0)
        streams.append(rows.select(
            F.col(key).cast("string").alias("key"), F.col(ts_col).alias("ts"), F.lit(priority[name]).alias("priority"),
            seq.cast("bigint").alias("seq"), F.lit(name).alias("input"),
            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"),
            F.timestamp_millis(ts_col).alias("event_time")).withWatermark("event_time", f"{bound_ms + 1} milliseconds"))
    merged = streams[0]
    for other in streams[1:]:
        merged = merged.unionByName(other)
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    columns = [c.strip().split()[0] for c in out_schema.split(",")]
    out = run_processor(merged, "key", _Processor(fn_factory, columns), out_schema, root, "EventTime")
    if not at_end:
        return out

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(b[["key", "saved", *ORDER]].itertuples(index=False, name=None) for b in batches)
        for name, found in groupby(rows, lambda r: r[0]):
            first = next(found)
            saved = first[1] if isinstance(first[1], str) else None
            waiting = (r[2:] for r in (found if saved else chain([first], found)))
            ordered = ((int(ts), int(p), int(s), i, r) for ts, p, s, i, r in waiting)
            yield from _advance(fn_factory(), _context(name, saved), ordered, None, columns)

    place = [F.lit(0).cast(t).alias(c) for c, t in (("ts", "bigint"), ("priority", "int"), ("seq", "bigint"))]
    contexts = stored_state(spark, root, "context").select(F.col("key.key").alias("key"), "value.saved", *place)
    waiting = stored_state(spark, root, "waiting").select(F.col("key.key").alias("key"), F.inline("user_map_value.rows"))
    left = contexts.unionByName(waiting, allowMissingColumns=True).repartition("key")
    # A key's context comes first, then its rows in order.
    left = left.sortWithinPartitions("key", F.col("saved").isNull(), *ORDER)
    return out.unionByName(left.mapInPandas(finish, out_schema))
