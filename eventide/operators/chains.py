"""Re-armed fixed-length timers, computed in parallel per time bucket.

A row arms a timer at ``ts + delay`` unless one is armed; the timer fires
after the rows of its own instant and disarms, and the next row after it arms
again. The firing times form a chain in which each link depends on the one
before, so a key that reports more often than ``delay`` all week is a single
chain. It is still computed without ordering the key in one task:

1. **Per (key, bucket)** of ``bucket_ms`` (at least ``delay``), the bucket's
   own rows decide where the chain leaves the bucket for every deadline it can
   arrive with (none, or one in the first ``delay`` ms of the bucket).
   Following the chain from every possible first row with memoisation visits
   each row once, and the answers collapse into a few deadline ranges.
2. **Per key**, a scan over those small summaries (one row per bucket) finds
   the deadline each bucket really starts with, and the firings that fall in
   buckets without rows.
3. **Per (key, bucket)** again, the chain is walked from its real start and
   every firing is emitted with the count of the key's rows up to it.

Steps 1 and 3 are sorted ``mapInPandas`` walks over rows partitioned by (key,
bucket); step 2 touches only the summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import cut_lineage, prefix_aggregate, time_bucket

SUMMARY_SCHEMA = ("key string, _b bigint, n bigint, none_exit bigint, "
                  "lo array<bigint>, hi array<bigint>, ex array<bigint>")
PLAN_SCHEMA = "kind string, key string, _b bigint, entry bigint, before bigint, fire_ts_ms bigint"
FIRE_SCHEMA = "key string, fire_ts_ms bigint, total_count bigint"


class _Run:
    """One run of equal group columns: numpy views of its columns."""

    __slots__ = ("cols", "s", "e")

    def __init__(self, cols: dict, s: int, e: int):
        self.cols, self.s, self.e = cols, s, e

    def __getitem__(self, name: str):
        return self.cols[name][self.s:self.e]

    def first(self, name: str):
        return self.cols[name][self.s]


def _groups(batches: Iterator[pd.DataFrame], cols: tuple[str, ...]) -> Iterator[_Run]:
    """Complete runs of equal ``cols`` from batches sorted by them. Each batch
    is turned into numpy arrays once; runs are index ranges over them."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        arrays = {c: pdf[c].to_numpy() for c in pdf.columns}
        change = np.zeros(len(pdf) - 1, dtype=bool)
        for c in cols:
            v = arrays[c]
            change |= v[1:] != v[:-1]
        edges = np.concatenate([[0], np.nonzero(change)[0] + 1, [len(pdf)]])
        for s, e in zip(edges[:-2], edges[1:-1]):
            yield _Run(arrays, int(s), int(e))
        carry = pdf.iloc[int(edges[-2]):]
    if carry is not None and len(carry):
        arrays = {c: carry[c].to_numpy() for c in carry.columns}
        yield _Run(arrays, 0, len(carry))


def _bucket_exits(ts: np.ndarray, start: int, end: int, delay: int):
    """Where the chain leaves a bucket: for no incoming deadline, and for each
    range of incoming deadlines in ``[start, start + delay)``. An exit is the
    pending deadline carried into a later bucket, or None (disarmed)."""
    n = len(ts)
    memo: dict[int, int | None] = {}

    def follow(p: int):
        path = []
        while True:
            if p >= n:
                result = None
                break
            if p in memo:
                result = memo[p]
                break
            path.append(p)
            d = int(ts[p]) + delay
            if d >= end:
                result = d
                break
            p = int(np.searchsorted(ts, d, side="right"))
        for q in path:
            memo[q] = result
        return result

    none_exit = follow(0)
    pieces: list[list] = []
    p_lo = int(np.searchsorted(ts, start, side="right"))
    p_hi = int(np.searchsorted(ts, start + delay - 1, side="right"))
    for p in range(p_lo, p_hi + 1):
        lo = start if p == 0 else max(start, int(ts[p - 1]))
        hi = start + delay if p >= n else min(start + delay, int(ts[p]))
        if lo >= hi:
            continue
        ex = follow(p)
        if pieces and pieces[-1][2] == ex and pieces[-1][1] == lo:
            pieces[-1][1] = hi
        else:
            pieces.append([lo, hi, ex])
    return none_exit, pieces


def _summaries(bucket_ms: int, delay: int):
    def run(batches):
        out = []
        for g in _groups(batches, ("key", "_b")):
            ts = np.sort(g["ts"].astype("int64"))
            b = int(g.first("_b"))
            none_exit, pieces = _bucket_exits(ts, b * bucket_ms, (b + 1) * bucket_ms, delay)
            out.append((g.first("key"), b, len(ts), none_exit,
                        [p[0] for p in pieces], [p[1] for p in pieces], [p[2] for p in pieces]))
            if len(out) >= 4096:
                yield pd.DataFrame(out, columns=["key", "_b", "n", "none_exit", "lo", "hi", "ex"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["key", "_b", "n", "none_exit", "lo", "hi", "ex"])
    return run


def _resolve(bucket_ms: int):
    """Per key, in bucket order: each bucket's incoming deadline and count of
    earlier rows, plus firings that land in buckets without rows."""
    def run(batches):
        out = []
        for g in _groups(batches, ("key",)):
            key = g.first("key")
            pending, before = None, 0
            for b, n, none_exit, lo, hi, ex in zip(g["_b"], g["n"], g["none_exit"], g["lo"], g["hi"], g["ex"]):
                start = int(b) * bucket_ms
                if pending is not None and pending < start:
                    out.append(("fire", key, None, None, before, pending))
                    pending = None
                out.append(("entry", key, int(b), pending, before, None))
                if pending is None:
                    nxt = none_exit
                else:
                    nxt = None
                    for a, z, e in zip(lo, hi, ex):
                        if a <= pending < z:
                            nxt = e
                            break
                pending = None if nxt is None or pd.isna(nxt) else int(nxt)
                before += int(n)
            if pending is not None:
                out.append(("fire", key, None, None, before, pending))
        if out:
            # For a firing row, ``before`` is the key's row count up to the firing.
            yield pd.DataFrame(out, columns=["kind", "key", "_b", "entry", "before", "fire_ts_ms"])
    return run


def _emit(bucket_ms: int, delay: int):
    def run(batches):
        keys, fires, totals = [], [], []

        def fire(key, at, total):
            keys.append(key)
            fires.append(at)
            totals.append(total)

        for g in _groups(batches, ("key", "_b")):
            ts = np.sort(g["ts"].astype("int64"))
            key, end = g.first("key"), (int(g.first("_b")) + 1) * bucket_ms
            entry, before = g.first("entry"), int(g.first("before"))
            p, n = 0, len(ts)
            if entry is not None and not pd.isna(entry):
                p = int(np.searchsorted(ts, int(entry), side="right"))
                fire(key, int(entry), before + p)
            while p < n:
                d = int(ts[p]) + delay
                if d >= end:
                    break
                p = int(np.searchsorted(ts, d, side="right"))
                fire(key, d, before + p)
        if keys:
            yield pd.DataFrame({"key": pd.Series(keys, dtype="object"),
                                "fire_ts_ms": np.asarray(fires, dtype="int64"),
                                "total_count": np.asarray(totals, dtype="int64")})
    return run


def buffered_firings(df: DataFrame, key: str, ts_col: str, delay_ms: int = 10_000,
                     bucket_ms: int = 3_600_000) -> DataFrame:
    """Firings of the re-armed timer per key: ``key``, ``fire_ts_ms``,
    ``total_count`` (rows of the key up to the firing) and ``new_count``
    (rows since the previous firing)."""
    if bucket_ms < delay_ms:
        raise ValueError("bucket_ms must be at least the timer delay")
    rows = (df.where(F.col(ts_col).isNotNull())
            .select(F.col(key).cast("string").alias("key"), F.col(ts_col).alias("ts"))
            .withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint")))
    rows = cut_lineage(rows.repartition("key", "_b"), "timer_rows")
    grouped = rows.repartition("key", "_b").sortWithinPartitions("key", "_b", "ts")
    summaries = grouped.mapInPandas(_summaries(bucket_ms, delay_ms), SUMMARY_SCHEMA)
    plan = cut_lineage(summaries.repartition("key").sortWithinPartitions("key", "_b")
                       .mapInPandas(_resolve(bucket_ms), PLAN_SCHEMA), "timer_plan")
    entries = plan.where(F.col("kind") == "entry").select("key", "_b", "entry", "before")
    walked = (grouped.join(entries, ["key", "_b"]).sortWithinPartitions("key", "_b", "ts")
              .select("key", "_b", "ts", "entry", "before")
              .mapInPandas(_emit(bucket_ms, delay_ms), FIRE_SCHEMA))
    orphans = plan.where(F.col("kind") == "fire").select(
        "key", "fire_ts_ms", F.col("before").alias("total_count"))
    fired = walked.unionByName(orphans)
    prev = prefix_aggregate(fired, ["key"], ["fire_ts_ms"], time_bucket("fire_ts_ms", bucket_ms),
                            F.col("total_count"), "_prev", kind="max", inclusive=False)
    return prev.select(F.col("key").alias(key), "fire_ts_ms", "total_count",
                       (F.col("total_count") - F.coalesce(F.col("_prev"), F.lit(0))).alias("new_count"))


# ------------------------------------------------- arm / cancel timers
#
# A second family: rows that *arm* a timer when none is armed (a rise, a
# failure), rows that *cancel* it (a fall, a success), and an alert when the
# timer fires with at least ``min_count`` arming rows since it was armed.
# After a cancel or a firing the state is empty, so the chain continues from a
# row position alone and the same bucket summaries apply: a bucket's exit
# depends only on how many of its rows the incoming deadline covers.

ARM_SCHEMA = "key string, alert_ts_ms bigint, arm_count bigint"
ARM_SUMMARY_SCHEMA = ("key string, _b bigint, n bigint, none_exit bigint, none_count bigint, "
                      "lo array<bigint>, hi array<bigint>, ex array<bigint>, exc array<bigint>")
ARM_PLAN_SCHEMA = ("kind string, key string, _b bigint, entry bigint, entry_count bigint, "
                   "alert_ts_ms bigint, arm_count bigint")


class _ArmWalk:
    """Walks one bucket's rows (sorted by time, then arrival)."""

    def __init__(self, ts, arm, cancel, end: int, delay: int):
        self.ts, self.end, self.delay = ts, end, delay
        n = len(ts)
        self.n = n
        self.arms_before = np.concatenate([[0], np.cumsum(arm.astype("int64"))])
        # Next arming row and next cancelling row at or after each position.
        idx = np.arange(n)
        self.next_arm = np.append(np.minimum.accumulate(np.where(arm, idx, n)[::-1])[::-1], n)
        self.next_cancel = np.append(np.minimum.accumulate(np.where(cancel, idx, n)[::-1])[::-1], n)
        self.memo: dict[int, tuple] = {}

    def arms(self, a: int, b: int) -> int:
        return int(self.arms_before[b] - self.arms_before[a])

    def from_entry(self, d: int, count: int):
        """Handle an incoming timer due at ``d``: returns (position where the
        empty state resumes, firing or None)."""
        p = int(np.searchsorted(self.ts, d, side="right"))
        c = int(self.next_cancel[0])
        if c < p:
            return c + 1, None
        return p, (d, count + self.arms(0, p))

    def run(self, q: int, fires: list | None = None):
        """From the empty state at row ``q``: firings inside the bucket (into
        ``fires``) and the exit, ``(deadline, count)`` or None."""
        path = []
        while True:
            if fires is None and q in self.memo:
                result = self.memo[q]
                break
            path.append(q)
            a = int(self.next_arm[q]) if q < self.n else self.n
            if a >= self.n:
                result = None
                break
            d = int(self.ts[a]) + self.delay
            c = int(self.next_cancel[a + 1]) if a + 1 < self.n else self.n
            upto = int(np.searchsorted(self.ts, d, side="right"))
            if c < upto:
                q = c + 1
                continue
            if d >= self.end:
                result = (d, self.arms(a, self.n))
                break
            if fires is not None:
                fires.append((d, self.arms(a, upto)))
            q = upto
        if fires is None:
            for x in path:
                self.memo[x] = result
        return result


def _arm_frames(g):
    return g["ts"].astype("int64"), g["arm"].astype(bool), g["cancel"].astype(bool)


def _arm_summaries(bucket_ms: int, delay: int):
    cols = ["key", "_b", "n", "none_exit", "none_count", "lo", "hi", "ex", "exc"]

    def run(batches):
        out = []
        for g in _groups(batches, ("key", "_b")):
            ts, arm, cancel = _arm_frames(g)
            b = int(g.first("_b"))
            start = b * bucket_ms
            w = _ArmWalk(ts, arm, cancel, start + bucket_ms, delay)
            none = w.run(0)
            pieces = []
            p_lo = int(np.searchsorted(ts, start, side="right"))
            p_hi = int(np.searchsorted(ts, start + delay - 1, side="right"))
            for p in range(p_lo, p_hi + 1):
                lo = start if p == 0 else max(start, int(ts[p - 1]))
                hi = start + delay if p >= len(ts) else min(start + delay, int(ts[p]))
                if lo >= hi:
                    continue
                q, _ = w.from_entry(lo, 0)
                ex = w.run(q)
                if pieces and pieces[-1][2] == ex and pieces[-1][1] == lo:
                    pieces[-1][1] = hi
                else:
                    pieces.append([lo, hi, ex])
            out.append((g.first("key"), b, len(ts), None if none is None else none[0],
                        None if none is None else none[1], [x[0] for x in pieces], [x[1] for x in pieces],
                        [None if x[2] is None else x[2][0] for x in pieces],
                        [None if x[2] is None else x[2][1] for x in pieces]))
            if len(out) >= 4096:
                yield pd.DataFrame(out, columns=cols)
                out = []
        if out:
            yield pd.DataFrame(out, columns=cols)
    return run


def _arm_resolve(bucket_ms: int, min_count: int):
    cols = ["kind", "key", "_b", "entry", "entry_count", "alert_ts_ms", "arm_count"]

    def run(batches):
        out = []
        for g in _groups(batches, ("key",)):
            key = g.first("key")
            pending = None
            for row in zip(g["_b"], g["none_exit"], g["none_count"], g["lo"], g["hi"], g["ex"], g["exc"]):
                b, none_exit, none_count, lo, hi, ex, exc = row
                start = int(b) * bucket_ms
                if pending is not None and pending[0] < start:
                    if pending[1] >= min_count:
                        out.append(("alert", key, None, None, None, pending[0], pending[1]))
                    pending = None
                out.append(("entry", key, int(b), None if pending is None else pending[0],
                            None if pending is None else pending[1], None, None))
                if pending is None:
                    nxt = None if pd.isna(none_exit) else (int(none_exit), int(none_count))
                else:
                    nxt = None
                    for a, z, e, ec in zip(lo, hi, ex, exc):
                        if a <= pending[0] < z:
                            nxt = None if e is None or pd.isna(e) else (int(e), int(ec))
                            break
                pending = nxt
            if pending is not None and pending[1] >= min_count:
                out.append(("alert", key, None, None, None, pending[0], pending[1]))
        if out:
            yield pd.DataFrame(out, columns=cols)
    return run


def _arm_emit(bucket_ms: int, delay: int, min_count: int):
    def run(batches):
        out = []
        for g in _groups(batches, ("key", "_b")):
            ts, arm, cancel = _arm_frames(g)
            key, b = g.first("key"), int(g.first("_b"))
            w = _ArmWalk(ts, arm, cancel, (b + 1) * bucket_ms, delay)
            entry, entry_count = g.first("entry"), g.first("entry_count")
            q, fires = 0, []
            if entry is not None and not pd.isna(entry):
                q, first = w.from_entry(int(entry), int(entry_count))
                if first is not None:
                    fires.append(first)
            w.run(q, fires)
            out.extend((key, d, c) for d, c in fires if c >= min_count)
        if out:
            yield pd.DataFrame(out, columns=["key", "alert_ts_ms", "arm_count"])
    return run


def armed_timer_alerts(rows: DataFrame, delay_ms: int, min_count: int = 1,
                       bucket_ms: int = 3_600_000) -> DataFrame:
    """Alerts of an arm/cancel timer per key.

    ``rows`` has ``key``, ``ts``, ``seq`` and booleans ``arm`` and ``cancel``.
    An arming row arms a timer at ``ts + delay`` when none is armed and, while
    armed, adds one to the count; a cancelling row disarms and clears. The
    timer fires after the rows of its instant; a firing with at least
    ``min_count`` arming rows is an alert. Returns ``key``, ``alert_ts_ms``,
    ``arm_count``.
    """
    if bucket_ms < delay_ms:
        raise ValueError("bucket_ms must be at least the timer delay")
    staged = (rows.select("key", "ts", "seq", "arm", "cancel")
              .withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint")))
    staged = cut_lineage(staged.repartition("key", "_b"), "timer_rows")
    grouped = staged.repartition("key", "_b").sortWithinPartitions("key", "_b", "ts", "seq")
    summaries = grouped.mapInPandas(_arm_summaries(bucket_ms, delay_ms), ARM_SUMMARY_SCHEMA)
    plan = cut_lineage(summaries.repartition("key").sortWithinPartitions("key", "_b")
                       .mapInPandas(_arm_resolve(bucket_ms, min_count), ARM_PLAN_SCHEMA), "timer_plan")
    entries = plan.where(F.col("kind") == "entry").select("key", "_b", "entry", "entry_count")
    walked = (grouped.join(entries, ["key", "_b"]).sortWithinPartitions("key", "_b", "ts", "seq")
              .select("key", "_b", "ts", "seq", "arm", "cancel", "entry", "entry_count")
              .mapInPandas(_arm_emit(bucket_ms, delay_ms, min_count), ARM_SCHEMA))
    orphans = plan.where(F.col("kind") == "alert").select("key", "alert_ts_ms", "arm_count")
    return walked.unionByName(orphans)
