"""Event-time watermarks over a recorded log, and what they do to results.

A watermark here is the stream engine's progress clock as each row
arrives: ``(largest event time among earlier rows) - bound - 1``, null before
the first row. It is global across keys. Over a recorded log with an arrival
column this is an exclusive prefix maximum in arrival order, computed with
the bucketed scan of :mod:`eventide.operators.ordered`, so no single task
orders the whole log.

On top of the per-row watermark the operators classify rows: dropped because
their window had closed, late because the row itself is behind, or accepted
as an update within an allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_aggregate, sequence_bucket
from eventide.operators.windows import with_tumbling_window

DEFAULT_ROWS_PER_BUCKET = 1 << 17


def with_watermark(df: DataFrame, order_col: str, ts_col: str, bound_ms: int,
                   out_col: str = "wm_ms", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   keys: list[str] | None = None) -> DataFrame:
    """Add the watermark in force when each row arrived (global unless ``keys``)."""
    out = prefix_aggregate(df, list(keys or []), [order_col],
                           sequence_bucket(order_col, rows_per_bucket), F.col(ts_col),
                           "_wm_max", kind="max", inclusive=False)
    return (out.withColumn(out_col, F.col("_wm_max") - F.lit(bound_ms + 1))
            .drop("_wm_max"))


def with_min_watermark(df: DataFrame, order_col: str, ts_col: str, input_col: str,
                       inputs: list[str], bound_ms: int = 0, out_col: str = "wm_ms",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Watermark of a union: the smallest of the inputs' own watermarks, null
    until every input has had a row. Each input's watermark is a prefix
    maximum of its own rows evaluated at every arrival position."""
    out = df
    parts = []
    for i, name in enumerate(inputs):
        col = f"_wm_in{i}"
        out = prefix_aggregate(out, [], [order_col], sequence_bucket(order_col, rows_per_bucket),
                               F.when(F.col(input_col) == name, F.col(ts_col)), col,
                               kind="max", inclusive=False)
        parts.append(F.col(col))
    all_seen = parts[0].isNotNull()
    for p in parts[1:]:
        all_seen = all_seen & p.isNotNull()
    least = F.least(*parts) if len(parts) > 1 else parts[0]
    out = out.withColumn(out_col, F.when(all_seen, least - F.lit(bound_ms + 1)))
    return out.drop(*[f"_wm_in{i}" for i in range(len(inputs))])


def window_closed(window_end_col: str = "window_end_ms", wm_col: str = "wm_ms"):
    """True when a row's window had closed on arrival: ``end - 1 <= wm``."""
    return F.coalesce((F.col(window_end_col) - 1) <= F.col(wm_col), F.lit(False))


def row_late(ts_col: str = "ts_ms", wm_col: str = "wm_ms"):
    """True when the row itself is strictly behind the watermark."""
    return F.coalesce(F.col(ts_col) < F.col(wm_col), F.lit(False))


def accepted_window_counts(df: DataFrame, keys: list[str], order_col: str, ts_col: str,
                           size_ms: int, bound_ms: int, count_col: str = "line_count",
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Count rows per key and tumbling window, dropping rows whose window had
    closed when they arrived."""
    wm = with_watermark(df, order_col, ts_col, bound_ms, rows_per_bucket=rows_per_bucket)
    win = with_tumbling_window(wm, ts_col, size_ms)
    return (win.where(~window_closed())
            .groupBy(*keys, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias(count_col)))


def route_late_windows(df: DataFrame, keys: list[str], order_col: str, ts_col: str,
                       size_ms: int, bound_ms: int,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every row with ``route`` ``late`` (its window had closed) or ``counted``,
    and ``window_count``: counted rows of its key and window (null when late)."""
    wm = with_watermark(df, order_col, ts_col, bound_ms, rows_per_bucket=rows_per_bucket)
    win = with_tumbling_window(wm, ts_col, size_ms)
    routed = win.withColumn("route", F.when(window_closed(), F.lit("late")).otherwise(F.lit("counted")))
    w = Window.partitionBy(*keys, "window_start_ms")
    counted = F.count(F.when(F.col("route") == "counted", F.lit(1))).over(w)
    return routed.withColumn("window_count",
                             F.when(F.col("route") == "counted", counted).cast("bigint"))


def allowed_lateness_emissions(df: DataFrame, keys: list[str], order_col: str, ts_col: str,
                               size_ms: int, bound_ms: int, lateness_ms: int,
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
    """Window counts with allowed lateness, as the stream of emitted results.

    A row is on time when ``end - 1 > wm``, an update when
    ``end - 1 <= wm < end - 1 + lateness`` and dropped otherwise. A window's
    on-time rows are emitted once, when the watermark reaches ``end - 1`` (or
    at end of input); each update row then re-emits the count at once. The
    first emission of a window has kind ``first``, later ones ``update``.

    Returns ``(emissions, dropped)``: emissions carry keys, ``window_start_ms``,
    ``kind`` and ``line_count``; ``dropped`` holds the rows that counted nowhere.
    """
    wm = with_watermark(df, order_col, ts_col, bound_ms, rows_per_bucket=rows_per_bucket)
    win = with_tumbling_window(wm, ts_col, size_ms)
    closes = F.col("window_end_ms") - 1
    cls = (F.when(F.col("wm_ms").isNull() | (closes > F.col("wm_ms")), F.lit("on_time"))
           .when(F.col("wm_ms") < closes + F.lit(lateness_ms), F.lit("update"))
           .otherwise(F.lit("dropped")))
    tagged = win.withColumn("_class", cls)
    group = [*keys, "window_start_ms"]
    w_all = Window.partitionBy(*group)
    on_time = F.count(F.when(F.col("_class") == "on_time", F.lit(1))).over(w_all)
    w_upd = Window.partitionBy(*group, "_class").orderBy(order_col)
    with_counts = (tagged.where(F.col("_class") != "dropped")
                   .withColumn("_on_time", on_time)
                   .withColumn("_upd_rank", F.row_number().over(w_upd)))
    firsts = (with_counts.where(F.col("_class") == "on_time")
              .groupBy(*group).agg(F.first("_on_time").alias("line_count"))
              .withColumn("kind", F.lit("first")))
    updates = (with_counts.where(F.col("_class") == "update")
               .select(*group,
                       (F.col("_on_time") + F.col("_upd_rank")).alias("line_count"),
                       F.when((F.col("_on_time") == 0) & (F.col("_upd_rank") == 1), F.lit("first"))
                       .otherwise(F.lit("update")).alias("kind")))
    cols = [*group, "kind", F.col("line_count").cast("bigint").alias("line_count")]
    emissions = firsts.select(*cols).unionByName(updates.select(*cols))
    dropped = tagged.where(F.col("_class") == "dropped").drop("_class")
    return emissions, dropped


def early_firing_counts(df: DataFrame, keys: list[str], ts_col: str, size_ms: int,
                        tick_ms: int) -> DataFrame:
    """Partial counts of a tumbling window at every tick ``start + tick, ...,
    end``: rows of the window with time before the tick, emitted when above
    zero; the tick at the window end is final.

    Rows are first counted per (key, window, first tick they appear in), so
    the per-window work is over at most ``size / tick`` rows.
    """
    n_ticks = -(-size_ms // tick_ms)
    win = with_tumbling_window(df, ts_col, size_ms, end_col=None)
    first_tick = F.floor((F.col(ts_col) - F.col("window_start_ms")) / F.lit(tick_ms)) + 1
    per_tick = (win.withColumn("_j0", first_tick.cast("int"))
                .groupBy(*keys, "window_start_ms", "_j0").agg(F.count(F.lit(1)).alias("_c")))
    spread = per_tick.withColumn("_j", F.explode(F.sequence(F.col("_j0"), F.lit(n_ticks))))
    out = spread.groupBy(*keys, "window_start_ms", "_j").agg(F.sum("_c").alias("line_count"))
    tick = F.least(F.col("window_start_ms") + F.col("_j") * F.lit(tick_ms),
                   F.col("window_start_ms") + F.lit(size_ms))
    return out.select(*keys, "window_start_ms", tick.alias("tick_ms"),
                      F.col("line_count").cast("bigint"),
                      (F.col("_j") == n_ticks).alias("is_final"))
