"""Event patterns over each key's rows in ``(ts, seq)`` order.

Patterns here are short and bounded in time ("three fails within 5 s",
"create then the next event within 10 s"), so they are evaluated with
``lead`` over a window partitioned by (key, time bucket) after a halo copy of
the first ``within`` milliseconds of every bucket into the previous one. A
match is reported only by the row that starts it and owns it, so no match
is lost at a bucket edge and none is reported twice, while a hot key is
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import with_halo

DEFAULT_BUCKET_MS = 3_600_000


def consecutive_matches(df: DataFrame, key: str, ts_col: str, seq_col: str,
                        step: Column, n: int, within_ms: int, carry: list[str],
                        bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Runs of ``n`` directly consecutive rows of a key that all satisfy
    ``step``, with ``last.ts - first.ts < within_ms``. Matches may overlap;
    each row starts at most one.

    Returns ``key``, ``first_seq``, ``first_ts_ms``, ``last_ts_ms`` and, for
    every column in ``carry``, ``<col>_1 .. <col>_n`` in order.
    """
    base = df.withColumn("_step", F.coalesce(step, F.lit(False)))
    halo = with_halo(base, ts_col, max(bucket_ms, within_ms), within_ms)
    w = Window.partitionBy(key, "_bucket").orderBy(ts_col, seq_col)
    cols = {}
    ok = F.col("_step")
    for i in range(1, n):
        cols[f"_step_{i}"] = F.lead("_step", i).over(w)
        cols[f"_ts_{i}"] = F.lead(ts_col, i).over(w)
        ok = ok & F.coalesce(F.col(f"_step_{i}"), F.lit(False))
        for c in carry:
            cols[f"{c}_{i + 1}"] = F.lead(c, i).over(w)
    with_next = halo.withColumns(cols)
    last_ts = F.col(f"_ts_{n - 1}") if n > 1 else F.col(ts_col)
    matched = with_next.where(F.col("_owned") & ok & ((last_ts - F.col(ts_col)) < F.lit(within_ms)))
    return matched.select(
        key, F.col(seq_col).alias("first_seq"), F.col(ts_col).alias("first_ts_ms"),
        last_ts.alias("last_ts_ms"),
        *[F.col(c).alias(f"{c}_1") for c in carry],
        *[F.col(f"{c}_{i}") for i in range(2, n + 1) for c in carry])


def followed_within(df: DataFrame, key: str, ts_col: str, seq_col: str, first: Column,
                    then: Column, within_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """For each row satisfying ``first``: look at the key's next row.

    * next row within ``within_ms`` (strictly) satisfying ``then``: status ``matched``;
    * next row within the bound not satisfying it: no output;
    * no next row within the bound: status ``timeout``.

    Returns the first row's columns with ``next_ts_ms`` (null on timeout) and ``status``.
    """
    base = df.withColumn("_first", F.coalesce(first, F.lit(False))) \
             .withColumn("_then", F.coalesce(then, F.lit(False)))
    halo = with_halo(base, ts_col, max(bucket_ms, within_ms), within_ms)
    w = Window.partitionBy(key, "_bucket").orderBy(ts_col, seq_col)
    nxt = halo.withColumn("_n_ts", F.lead(ts_col).over(w)).withColumn("_n_then", F.lead("_then").over(w))
    in_time = F.col("_n_ts").isNotNull() & ((F.col("_n_ts") - F.col(ts_col)) < F.lit(within_ms))
    status = (F.when(in_time & F.col("_n_then"), F.lit("matched"))
              .when(~in_time, F.lit("timeout")))
    out = (nxt.where(F.col("_owned") & F.col("_first"))
           .withColumn("status", status)
           .where(F.col("status").isNotNull())
           .withColumn("next_ts_ms", F.when(F.col("status") == "matched", F.col("_n_ts"))))
    return out.drop("_first", "_then", "_bucket", "_owned", "_n_ts", "_n_then")
