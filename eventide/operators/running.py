"""Running aggregates with one output per input row, and retract changelogs.

These are the batch form of a keyed stream that emits after every row: a
running count per word, the hottest reading so far per sensor, and the
changelog of an updating aggregate (retract the old row, add the new). All
use the bucketed prefix scan, so a hot key is scanned in pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import cut_lineage, prefix_aggregate


def running_count(df: DataFrame, key: str, order_cols: list[str], bucket: Column,
                  out_col: str = "running_count") -> DataFrame:
    """Rows of the same key up to and including this one, in order."""
    out = prefix_aggregate(df, [key], order_cols, bucket, F.lit(1).cast("bigint"), out_col,
                           kind="sum", inclusive=True)
    return out.withColumn(out_col, F.col(out_col).cast("bigint"))


def running_max_row(df: DataFrame, key: str, ts_col: str, seq_col: str, value_col: str,
                    bucket: Column) -> DataFrame:
    """The row with the highest value so far per key, the later row (by
    ``(ts, seq)``) winning a tie. Adds ``_best`` as ``struct(v, ts, seq)``."""
    return prefix_aggregate(df, [key], [ts_col, seq_col], bucket,
                            F.struct(F.col(value_col).alias("v"), F.col(ts_col).alias("ts"),
                                     F.col(seq_col).alias("seq")),
                            "_best", kind="max", inclusive=True)


def retract_changelog_of_max(df: DataFrame, key_value: Column, order_col: str, value_col: str,
                             bucket: Column) -> DataFrame:
    """Changelog of ``MAX(value)`` over rows in ``order_col`` order (one group).

    The first row adds its result; a row that changes the result retracts the
    old row and adds the new; an unchanged result emits nothing. Returns
    ``change_no`` (1-based), ``is_add``, ``id`` and ``max_value``.
    """
    before = prefix_aggregate(df, [], [order_col], bucket, F.col(value_col), "_old",
                              kind="max", inclusive=False)
    before = prefix_aggregate(before, [], [order_col], bucket, F.lit(1).cast("bigint"), "_n_before",
                              kind="sum", inclusive=False)
    first = F.coalesce(F.col("_n_before"), F.lit(0)) == 0
    new = F.greatest(F.col("_old"), F.col(value_col))
    changed = ~F.col("_old").eqNullSafe(new)
    emits = F.when(first, F.lit(1)).when(changed, F.lit(2)).otherwise(F.lit(0))
    tagged = cut_lineage(before.withColumn("_new", new).withColumn("_first", first)
                         .withColumn("_emits", emits).where(F.col("_emits") > 0)
                         .select(order_col, "_old", "_new", "_first", "_emits"), "changelog")
    pos = prefix_aggregate(tagged, [], [order_col], bucket, F.col("_emits").cast("bigint"), "_pos",
                           kind="sum", inclusive=False)
    pos = pos.withColumn("_pos", F.coalesce(F.col("_pos"), F.lit(0)) + 1)
    entries = F.when(F.col("_first"), F.array(F.struct(F.lit(0).alias("d"), F.lit(True).alias("a"),
                                                       F.col("_new").alias("m")))) \
        .otherwise(F.array(F.struct(F.lit(0).alias("d"), F.lit(False).alias("a"), F.col("_old").alias("m")),
                           F.struct(F.lit(1).alias("d"), F.lit(True).alias("a"), F.col("_new").alias("m"))))
    out = pos.withColumn("_e", F.explode(entries))
    return out.select((F.col("_pos") + F.col("_e.d")).cast("bigint").alias("change_no"),
                      F.col("_e.a").alias("is_add"), key_value.alias("id"),
                      F.col("_e.m").alias("max_value"))
