"""User-defined function surface: scalar, table, aggregate, table-aggregate,
per-task lifecycle, window and keyed-process functions.

Built-in operators never go through here; these let users run their own
logic on Spark. Every form is batched through Arrow (``pandas_udf``,
``mapInPandas``, Arrow-optimised ``udtf``), never row-at-a-time pickling.

User aggregates run in two phases, as Spark's own aggregates do: each task
folds its rows into one small accumulator per key (map-side, no shuffle),
then accumulators are shuffled by key and merged in one sorted pass. So no
group is ever handed to Python whole, however hot its key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from eventide.functions.hashing import string_hash32_py

HASH_FACTOR_CONF = "spark.eventide.hashcode.factor"
DEFAULT_HASH_FACTOR = 12


# ---------------------------------------------------------------- scalar


def hashcode_udf(factor: int):
    """Vectorised scalar function: the 32-bit string hash times ``factor``."""

    @pandas_udf("int")
    def hashcode(s: pd.Series) -> pd.Series:
        return s.map(lambda v: string_hash32_py(v, factor)).astype("Int32")

    return hashcode


def register_hashcode(spark: SparkSession, factor: int | None = None, name: str = "hashcode"):
    """Register ``hashcode`` for SQL; the factor is a job parameter read from
    the session (``spark.eventide.hashcode.factor``) unless given."""
    if factor is None:
        factor = int(spark.conf.get(HASH_FACTOR_CONF, str(DEFAULT_HASH_FACTOR)))
    fn = hashcode_udf(factor)
    spark.udf.register(name, fn)
    return fn


# ----------------------------------------------------------------- table


def split_fields_py(s: str | None, sep: str) -> list[str]:
    """Split keeping leading and inner empty fields, dropping trailing ones;
    an empty string is one empty field."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_len_py(s: str) -> int:
    return len(s.encode("utf-16-le", "surrogatepass")) // 2


def split_udtf(sep: str = "#"):
    """Table function ``split(s)`` returning ``(word, length)`` per field."""

    @udtf(returnType="word: string, length: int", useArrow=True)
    class SplitWords:
        def eval(self, s: str | None):
            for w in split_fields_py(s, sep):
                yield w, utf16_len_py(w)

    return SplitWords


def register_split(spark: SparkSession, sep: str = "#", name: str = "split"):
    fn = split_udtf(sep)
    spark.udtf.register(name, fn)
    return fn


# ------------------------------------------------------------- aggregates


class UserAggregate:
    """A user aggregate: ``create`` an accumulator, ``add`` a batch of values
    (a pandas Series), ``merge`` two accumulators and produce a ``result``.
    Accumulators are lists matching ``acc_type`` (a Spark array type)."""

    acc_type = "array<double>"
    result_type = "double"

    def create(self) -> list:
        raise NotImplementedError

    def add(self, acc: list, values: pd.Series) -> list:
        raise NotImplementedError

    def merge(self, a: list, b: list) -> list:
        raise NotImplementedError

    def result(self, acc: list):
        raise NotImplementedError


class AvgTemp(UserAggregate):
    """Mean from a (sum, count) accumulator; each batch is summed without rounding in between."""

    acc_type = "array<double>"

    def create(self):
        return [0.0, 0.0]

    def add(self, acc, values):
        v = values.dropna().to_numpy(dtype="float64")
        return [math.fsum([acc[0], *v]), acc[1] + len(v)]

    def merge(self, a, b):
        return [a[0] + b[0], a[1] + b[1]]

    def result(self, acc):
        if acc[1] == 0:
            return None
        return acc[0] / acc[1]


class TopN(UserAggregate):
    """The ``n`` largest values as a sorted list; a repeated value can take
    several places. Emits one row per place."""

    acc_type = "array<double>"

    def __init__(self, n: int = 2):
        self.n = n

    def create(self):
        return []

    def add(self, acc, values):
        v = values.dropna().to_numpy(dtype="float64")
        top = np.sort(np.concatenate([np.asarray(acc, dtype="float64"), v]))[::-1][: self.n]
        return [float(x) for x in top]

    def merge(self, a, b):
        return sorted(a + b, reverse=True)[: self.n]

    def rows(self, acc):
        return [(float(v), i + 1) for i, v in enumerate(acc)]


#: Keys whose accumulators a task holds before it passes them on.
HELD_KEYS = 100_000


def fold_values(df: DataFrame, key: str, value: str, agg: UserAggregate, out_col: str = "acc") -> DataFrame:
    """Accumulators of each task's values by key, made without a shuffle. A key may have several."""

    def table(accs: dict) -> pd.DataFrame:
        return pd.DataFrame({key: pd.Series(list(accs), dtype="object"), out_col: list(accs.values())})

    def run(batches: Iterator[pd.DataFrame]):
        accs: dict = {}
        for pdf in batches:
            for k, part in pdf.groupby(key, sort=False, dropna=False):
                accs[k] = agg.add(accs.get(k, agg.create()), part[value])
            if len(accs) > HELD_KEYS:
                yield table(accs)
                accs = {}
        if accs:
            yield table(accs)

    return df.select(key, value).mapInPandas(run, f"{key} string, {out_col} {agg.acc_type}")


def _merge_accumulators(partials: DataFrame, key: str, agg: UserAggregate,
                        emit: Callable[[object, list], list[tuple]], out_schema: str) -> DataFrame:
    """Reduce side: partials shuffled by key, sorted, merged in one pass."""
    parts = partials.repartition(key).sortWithinPartitions(key)

    def run(batches: Iterator[pd.DataFrame]):
        # A null key is a group of its own, so "no group yet" is told by the accumulator.
        cur, acc, rows = None, None, []
        for pdf in batches:
            for k, a in zip(pdf[key].to_numpy(), pdf["acc"]):
                a = list(a)
                if acc is not None and k != cur:
                    rows.extend(emit(cur, acc))
                    acc = None
                cur = k
                acc = a if acc is None else agg.merge(acc, a)
            if rows:
                yield pd.DataFrame.from_records(rows, columns=[c.split()[0] for c in out_schema.split(",")])
                rows = []
        if acc is not None:
            rows.extend(emit(cur, acc))
        if rows:
            yield pd.DataFrame.from_records(rows, columns=[c.split()[0] for c in out_schema.split(",")])

    return parts.mapInPandas(run, out_schema)


def user_aggregate(df: DataFrame, key: str, value: str, agg: UserAggregate,
                   out_col: str = "value") -> DataFrame:
    """One row per key: ``agg.result`` over the key's values."""
    partials = fold_values(df, key, value, agg)
    schema = f"{key} string, {out_col} {agg.result_type}"
    return _merge_accumulators(partials, key, agg, lambda k, a: [(k, agg.result(a))], schema)


def table_aggregate(df: DataFrame, key: str, value: str, agg: TopN,
                    out_schema: str = "value double, rank int") -> DataFrame:
    """Several rows per key: ``agg.rows`` over the key's values."""
    partials = fold_values(df, key, value, agg)
    schema = f"{key} string, {out_schema}"
    return _merge_accumulators(partials, key, agg,
                               lambda k, a: [(k, *r) for r in agg.rows(a)], schema)


def register_user_aggregate(spark: SparkSession, name: str, agg: UserAggregate):
    """Register ``name(column)`` for SQL. The column holds plain values, or
    accumulators of them made by :func:`fold_values`; with these, SQL moves a few
    accumulators per key instead of all its values."""

    @pandas_udf(agg.result_type)
    def aggregate(column: pd.Series) -> float:
        if not pd.api.types.is_object_dtype(column):
            return agg.result(agg.add(agg.create(), column))
        acc = agg.create()
        for other in column:
            acc = agg.merge(acc, list(other))
        return agg.result(acc)

    return spark.udf.register(name, aggregate)


# ------------------------------------------------------- lifecycle map


def lifecycle_map(df: DataFrame, fn: Callable, schema: str, setup: Callable | None = None,
                  teardown: Callable | None = None) -> DataFrame:
    """``fn(resource, batch) -> batch`` with ``setup()`` run once before a
    task's rows and ``teardown(resource)`` once after them, never per row."""

    def run(batches: Iterator[pd.DataFrame]):
        resource = setup() if setup else None
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


# ---------------------------------------------------------- window func


def window_process(windowed: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply user logic to each window given its key, bounds and the
    incremental aggregate computed natively beforehand. ``fn`` receives a
    batch of windows (one row each) and returns one row per window."""

    def run(batches: Iterator[pd.DataFrame]):
        for pdf in batches:
            yield fn(pdf)

    return windowed.mapInPandas(run, schema)


# ---------------------------------------------------------- keyed process


class KeyedContext:
    """What a keyed process function sees: the current key, its state (a
    dict that persists across the key's rows), event-time timers and the
    output collector."""

    def __init__(self):
        self.key = None
        self.state: dict = {}
        self.timers: set[int] = set()
        self.out: list[tuple] = []
        self.now: int | None = None

    def register_timer(self, ts: int):
        self.timers.add(int(ts))

    def delete_timer(self, ts: int):
        self.timers.discard(int(ts))

    def emit(self, *row):
        self.out.append(tuple(row))


class KeyedProcessFunction:
    """User logic per key: ``process(ctx, input_name, row)`` for each row in
    event-time order, ``on_timer(ctx, ts)`` when an event-time timer fires.
    At one instant rows of lower ``priority`` inputs go first, then timers."""

    def process(self, ctx: KeyedContext, input_name: str, row: dict):
        raise NotImplementedError

    def on_timer(self, ctx: KeyedContext, ts: int):
        pass


def keyed_process(inputs: dict[str, DataFrame], key: str, ts_col: str, seq_col: str | None,
                  fn_factory: Callable[[], KeyedProcessFunction], out_schema: str,
                  priority: dict[str, int] | None = None) -> DataFrame:
    """Run a keyed process function over one or more keyed inputs.

    Inputs are tagged, unioned, shuffled by key and sorted by
    ``(key, ts, priority, seq)``; one ``mapInPandas`` pass walks each key's
    rows in order with its state, firing due timers before later rows and all
    remaining timers at the end of the key's rows.
    """
    priority = priority or {name: i for i, name in enumerate(inputs)}
    cols = sorted({c for df in inputs.values() for c in df.columns})
    tagged = None
    for name, df in inputs.items():
        t = df
        for c in cols:
            if c not in df.columns:
                t = t.withColumn(c, F.lit(None))
        t = t.select(*cols).withColumn("_input", F.lit(name)).withColumn("_prio", F.lit(priority[name]))
        if seq_col is None or seq_col not in df.columns:
            t = t.withColumn("_seq", F.lit(0).cast("bigint"))
        else:
            t = t.withColumn("_seq", F.col(seq_col))
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    ordered = (tagged.where(F.col(ts_col).isNotNull()).repartition(key)
               .sortWithinPartitions(key, ts_col, "_prio", "_seq"))
    out_cols = [c.strip().split()[0] for c in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]):
        fn = fn_factory()
        ctx = KeyedContext()

        def fire_until(limit):
            while ctx.timers:
                t = min(ctx.timers)
                if limit is not None and t >= limit:
                    break
                ctx.timers.discard(t)
                ctx.now = t
                fn.on_timer(ctx, t)

        def flush():
            if ctx.out:
                rows, ctx.out = ctx.out, []
                return pd.DataFrame.from_records(rows, columns=out_cols)
            return None

        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = rec[key]
                if k != ctx.key:
                    if ctx.key is not None:
                        fire_until(None)
                    ctx.key, ctx.state, ctx.timers = k, {}, set()
                ts = int(rec[ts_col])
                fire_until(ts)
                ctx.now = ts
                fn.process(ctx, rec["_input"], rec)
            out = flush()
            if out is not None:
                yield out
        if ctx.key is not None:
            fire_until(None)
        out = flush()
        if out is not None:
            yield out

    return ordered.mapInPandas(run, out_schema)
