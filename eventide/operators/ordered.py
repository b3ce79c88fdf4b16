"""Ordered scans that never sort a whole key (or the whole table) in one task.

Many operators here are defined over rows in arrival or event-time order:
running counts, running maxima, a global watermark that is the maximum
event time seen so far, "the next row" of a key. Written as a window
function partitioned by the key alone, a key holding a third of all rows
would be sorted by one task, and a keyless scan would run in one task.

Instead rows are cut into **buckets** along the order (a range of the
sequence number, or of event time). Each (key, bucket) is scanned by a
window function, a small summary table (one row per key and bucket)
carries the aggregate of all earlier buckets, and the two are combined.
The summary grows with the number of buckets, not with the rows, so it is
the only thing that is ever ordered per key.

Lookahead of a bounded time (the next row within 5 s, say) uses a **halo**:
rows near the start of a bucket are also copied to the previous bucket,
so a window over (key, bucket) sees every row it can need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def prefix_aggregate(df: DataFrame, keys: list[str], order_cols: list, bucket: Column,
                     value: Column, out_col: str, kind: str = "max",
                     inclusive: bool = True, descending: bool = False) -> DataFrame:
    """Add ``out_col`` = aggregate of ``value`` over the key's rows up to this one.

    ``bucket`` must not decrease along ``order_cols`` (ascending order; or not
    increase when ``descending``, which scans from the end). ``inclusive``
    includes the row itself; otherwise only earlier rows count. ``kind`` is
    ``max``, ``min`` or ``sum``; structs compare field by field, so a max of
    ``struct(ts, seq, payload)`` is the payload of the latest row.
    """
    agg = _AGGS[kind]
    b_col, v_col = "_pa_bucket", "_pa_value"
    order = [c.desc() if descending else c.asc()
             for c in (F.col(o) if isinstance(o, str) else o for o in order_cols)]
    base = df.withColumn(b_col, bucket).withColumn(v_col, value)
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys, b_col).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    local = base.withColumn("_pa_local", agg(v_col).over(w_in))

    # The summary is taken from the windowed rows, so it reuses their shuffle
    # and partitioning (keys, bucket) instead of reading the input again.
    summary = local.groupBy(*keys, b_col).agg(agg(v_col).alias("_pa_b"))
    b_order = F.col(b_col).desc() if descending else F.col(b_col).asc()
    w_sum = Window.partitionBy(*keys).orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*[F.col(k).alias(f"_pa_k_{k}") for k in keys],
                           F.col(b_col).alias("_pa_cb"), agg("_pa_b").over(w_sum).alias("_pa_carry"))
    on = F.col(b_col) == F.col("_pa_cb")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_pa_k_{k}"))
    joined = local.join(carry, on, "left")
    out = joined.withColumn(out_col, _combine(kind, F.col("_pa_local"), F.col("_pa_carry")))
    return out.drop("_pa_local", "_pa_carry", "_pa_cb", v_col, b_col,
                    *[f"_pa_k_{k}" for k in keys])


def cut_lineage(df: DataFrame, stage: str = "stage") -> DataFrame:
    """Write ``df`` as a table in a fresh folder under the session's shared
    root and continue from the stored rows. Used between chained ordered
    scans, so a later stage neither recomputes earlier ones nor carries their
    whole lineage (a lost executor then recomputes from the stored rows). The
    rows are computed once, unlike an eager ``checkpoint()``."""
    from eventide.session import job_folder

    spark = df.sparkSession
    path = job_folder(spark, stage)
    df.write.parquet(path)
    return spark.read.parquet(path)


def sequence_bucket(seq_col: str, rows_per_bucket: int) -> Column:
    """A bucket of consecutive sequence numbers (for arrival-order scans)."""
    return F.floor(F.col(seq_col) / F.lit(rows_per_bucket))


def time_bucket(ts_col: str, bucket_ms: int) -> Column:
    return F.floor(F.col(ts_col) / F.lit(bucket_ms))


def with_halo(df: DataFrame, ts_col: str, bucket_ms: int, halo_ms: int,
              bucket_col: str = "_bucket", owned_col: str = "_owned") -> DataFrame:
    """Assign rows to time buckets, copying rows in the first ``halo_ms`` of a
    bucket to the previous bucket as not-owned halo rows.

    A window over ``(key, bucket_col)`` then sees, for every owned row, all
    later rows of the key up to ``halo_ms`` past the bucket's end, which is
    enough for any lookahead bounded by ``halo_ms``. One pass: a row becomes
    one or two rows through ``explode``.
    """
    if halo_ms > bucket_ms:
        raise ValueError("halo must not be longer than a bucket")
    b = F.floor(F.col(ts_col) / F.lit(bucket_ms))
    in_halo = (F.col(ts_col) - b * F.lit(bucket_ms)) < F.lit(halo_ms)
    copies = F.when(in_halo, F.array(F.struct(b.alias("b"), F.lit(True).alias("o")),
                                     F.struct((b - 1).alias("b"), F.lit(False).alias("o")))) \
        .otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("o"))))
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn(bucket_col, F.col("_copy.b"))
            .withColumn(owned_col, F.col("_copy.o"))
            .drop("_copy"))
