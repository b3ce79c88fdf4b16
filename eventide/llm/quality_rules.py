"""Quality rules: fixed limits, then robust outlier detection on text statistics.

Every document gets five statistics (word length, symbols, capitals, repeated
lines, repeated phrases). Per language and source, a minimum-covariance-
determinant estimate finds the centre and spread of the densest three quarters
of the documents, so junk cannot widen the norm it is judged by. A document is
rejected when its Mahalanobis distance from that centre is far beyond what
normal variation gives. Only DataFrame functions run; text never leaves the
JVM and is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import SPACES, materialize, text_hash, text_or_empty, words

WINDOW = 5
FEATURES = ["x0", "x1", "x2", "x3", "x4"]
#: Spread below which a difference never counts, and the spread assumed before a group has shown its own, per statistic.
FLOOR = [0.04, 0.15, 0.15, 0.08, 0.05]
PRIOR = [0.06, 0.10, 0.20, 0.05, 0.03]
#: Documents that the assumed spread weighs as much as.
PRIOR_WEIGHT = 20.0
#: Share of a group that the estimate rests on, and what makes its covariance consistent for normal data in five dimensions.
CORE_SHARE, CONSISTENCY = 0.75, 1.41
#: Squared distance beyond which a document is an outlier: the chi-square quantile for 5 dimensions at 1 - 1e-6.
CUTOFF = 35.9
STEPS = 4


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows found at least twice; ``windows`` is sorted by (hash, position)."""
    repeated = F.filter(windows, lambda x, i: (
        (F.get(windows, i - 1)["hash"] == x["hash"]) | (F.get(windows, i + 1)["hash"] == x["hash"])))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered")),
        lambda a, x: F.struct(x.alias("last"), (a["covered"] + F.least(F.lit(WINDOW), x - a["last"])).alias("covered")),
        lambda a: a["covered"])


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts per document, beside the columns ``keep``."""
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = ["n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    # Each step keeps only what later ones need, as rows are copied between steps.
    df = docs.select(*keep, text_or_empty(F.col("text")).alias("_text")).select(*keep, text, lines.alias("_lines"))
    df = df.select(*keep, words(text).alias("_words"),
                   F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                   F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                   F.size("_lines").cast("long").alias("n_lines"),
                   (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    df = df.select(*keep, *counts, F.size("_words").cast("long").alias("n_words"),
                   F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                   F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    counts += ["n_words", "word_chars"]
    h = F.col("_h")
    starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
    df = df.select(*keep, *counts, F.transform(
        starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])).alias("_windows"))
    # Most documents repeat no phrase, and only the others pay for sorting their windows.
    df = df.select(*keep, *counts, F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))).alias("_sorted"))
    return df.select(*keep, *counts, F.coalesce(_repeated_words(F.col("_sorted")), F.lit(0)).cast("long").alias("n_repeat_words"))


def _features() -> list[Column]:
    """Transformed statistics. Fifty typical words are added to each text, so short ones are not outliers by chance."""
    n = F.col("n_words") + 50
    return [F.log((F.col("word_chars") + 250) / n),
            F.log1p(10 * F.col("n_symbols") / n),
            F.log1p(10 * (F.col("n_capitals") + 5) / n),
            F.col("n_dup_lines") / (F.col("n_lines") + 5),
            F.col("n_repeat_words") / n]


def _whitened(est: DataFrame) -> DataFrame:
    """From group covariances ``c_i_j`` to the inverse Cholesky factor ``w_i_j``, column by column."""
    d = len(FEATURES)
    total = lambda terms: reduce(lambda a, b: a + b, terms, F.lit(0.0))
    est = est.withColumns({f"c_{i}_{j}": (
        (F.col(f"c_{i}_{j}") * CONSISTENCY * F.col("n") + (PRIOR_WEIGHT * PRIOR[i] ** 2 if i == j else 0.0))
        / (F.col("n") + PRIOR_WEIGHT) + (FLOOR[i] ** 2 if i == j else 0.0)) for i in range(d) for j in range(i + 1)})
    for i in range(d):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - total(F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j))
            est = est.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(d):
        est = est.withColumns({f"w_{i}_{j}": (
            F.lit(1.0) if i == j else -total(F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)))
            / F.col(f"l_{i}_{i}") for j in range(i + 1)})
    return est.select("g_lang", "g_source", *[f"m_{i}" for i in range(d)],
                      *[f"w_{i}_{j}" for i in range(d) for j in range(i + 1)])


def _with_distance(stats: DataFrame, est: DataFrame) -> DataFrame:
    d2 = reduce(lambda a, b: a + b, (F.pow(reduce(lambda a, b: a + b, (
        F.col(f"w_{i}_{j}") * (F.col(FEATURES[j]) - F.col(f"m_{j}")) for j in range(i + 1))), F.lit(2.0))
        for i in range(len(FEATURES))))
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    return stats.join(est, same, "left").select(*stats.columns, d2.alias("distance2"))


def _estimates(stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per (lang, source).

    Starts from medians and repeats concentration steps: rank a group by
    distance, re-estimate from its nearest ``CORE_SHARE``. Each step lowers the
    determinant. Groups are reduced by mergeable aggregates, so one that holds
    most of the corpus is no burden to any task.
    """
    d, keys = len(FEATURES), [F.col("lang").alias("g_lang"), F.col("source").alias("g_source")]
    start = stats.groupBy(*keys).agg(
        F.lit(0).alias("n"), *[F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(FEATURES)],
        *[F.lit(0.0).alias(f"c_{i}_{j}") for i in range(d) for j in range(i + 1)])
    est = materialize(_whitened(start), "quality_estimates")
    for _ in range(STEPS):
        ranked = _with_distance(stats, est)
        core = ranked.groupBy(*keys).agg(F.percentile_approx("distance2", CORE_SHARE, 1000).alias("reach"))
        core = materialize(core, "quality_reach")
        same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
        inner = ranked.join(core, same).where(F.col("distance2") <= F.col("reach")).groupBy("g_lang", "g_source").agg(
            F.count("*").alias("n"), *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(FEATURES)],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i in range(d) for j in range(i + 1)])
        est = materialize(_whitened(inner), "quality_estimates")
    return est


def quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Returns one row per input row: doc_id, the counts, ``base_failed`` (too
    short or too repetitive), ``distance2`` (squared Mahalanobis distance),
    ``kept``, and what the verdict depends on: lang, source and text_hash. Rows
    may share a doc_id or have none; each is judged by itself. A null text counts as empty and fails the base rules. Null
    languages and sources form groups of their own; small groups lean on an
    assumed spread. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "lang", "source", "text", text_hash(F.col("text")).alias("text_hash"))
    stats = text_statistics(docs, ["doc_id", "lang", "source", "text_hash"])
    stats = stats.select("*", *[x.alias(name) for x, name in zip(_features(), FEATURES)])
    stats = materialize(stats, "quality_statistics")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return _with_distance(stats, _estimates(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "distance2", (~failed & (F.col("distance2") <= CUTOFF)).alias("kept"),
        "lang", "source", "text_hash")
