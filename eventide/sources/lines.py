"""Parsers of line-oriented messages into typed rows, with a reject route.

Each parser returns one DataFrame with every input row tagged by ``reason``:
null for a row that parsed, else why it did not. A single pass over the input
therefore feeds both the parsed output and the quarantine, and a writer can
split them with ``partitionBy`` in one job instead of scanning twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_all

# An optional sign then 1 to 15 ASCII digits, and nothing else.
SECONDS_PATTERN = r"^[+-]?[0-9]{1,15}\z"

BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior"]


def tag_behavior_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``user_id,item_id,category_id,behavior,seconds`` lines.

    Fields 1 to 4 are kept exactly as written; the fifth must be a signed
    integer of at most 15 digits and becomes ``ts_ms``; fields after the fifth
    are ignored. Adds the four fields, ``ts_ms`` and ``reason``.
    """
    v = F.col(value_col)
    fields = split_all(v, ",")
    n = F.size(fields)
    seconds = F.when(n >= 5, F.element_at(fields, 5))
    reason = (F.when(v.isNull(), F.lit("null value"))
              .when(n < 5, F.lit("fewer than five fields"))
              .when(~seconds.rlike(SECONDS_PATTERN), F.lit("time is not whole seconds")))
    out = df.withColumn("_fields", fields).withColumn("reason", reason)
    cols = [F.when(F.col("reason").isNull(), F.element_at("_fields", i + 1)).alias(name)
            for i, name in enumerate(BEHAVIOR_FIELDS)]
    ts = F.when(F.col("reason").isNull(),
                F.element_at("_fields", 5).try_cast("bigint") * F.lit(1000)).alias("ts_ms")
    return out.select(*df.columns, *cols, ts, "reason")


def parsed_behavior(tagged: DataFrame) -> DataFrame:
    """The rows that parsed, in the output layout of the parse job."""
    return tagged.where(F.col("reason").isNull()).select(
        "offset_id", *BEHAVIOR_FIELDS, "ts_ms", "arrival_ms")


def quarantined(tagged: DataFrame, id_col: str, value_col: str = "value") -> DataFrame:
    """The rows that did not parse: id, raw value and reason."""
    return tagged.where(F.col("reason").isNotNull()).select(id_col, value_col, "reason")


def tag_keyed_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``<key> <seconds>`` lines split on single spaces.

    Empty fields are kept, so a leading or double space makes an empty field.
    Valid lines have at least two fields and a signed integer second field;
    later fields are ignored. Adds ``key``, ``ts_ms`` and ``reason``.
    """
    v = F.col(value_col)
    fields = split_all(v, " ")
    n = F.size(fields)
    second = F.when(n >= 2, F.element_at(fields, 2))
    reason = (F.when(v.isNull(), F.lit("null value"))
              .when(n < 2, F.lit("fewer than two fields"))
              .when(~second.rlike(SECONDS_PATTERN), F.lit("time is not whole seconds")))
    out = df.withColumn("_fields", fields).withColumn("reason", reason)
    return out.select(
        *df.columns,
        F.when(F.col("reason").isNull(), F.element_at("_fields", 1)).alias("key"),
        F.when(F.col("reason").isNull(),
               F.element_at("_fields", 2).try_cast("bigint") * F.lit(1000)).alias("ts_ms"),
        "reason")


def valid_keyed_lines(df: DataFrame) -> DataFrame:
    """``line_no, source, key, ts_ms`` of the typed lines that parse."""
    return (tag_keyed_lines(df).where(F.col("reason").isNull())
            .select("line_no", "source", "key", "ts_ms"))
