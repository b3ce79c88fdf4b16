"""Jobs over lines of a text file: scans, tokens, word counts and field splits.

Tokens split on single spaces with the drop-trailing-empties rule of
:mod:`eventide.functions.text`; words are equal only when their code points
are. Lengths count UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_leading, utf16_length
from eventide.operators.ordered import sequence_bucket
from eventide.operators.running import running_count
from eventide.sources.tables import read_table

LINES_PER_BUCKET = 1 << 14


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def tokens(df: DataFrame, sep: str = " ") -> DataFrame:
    """One row per token: ``line_no``, ``position`` (1-based), ``token``."""
    exploded = df.select("line_no", F.posexplode(split_keep_leading("value", sep)).alias("p", "token"))
    return exploded.select("line_no", (F.col("p") + 1).cast("int").alias("position"), "token")


def text_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines(spark, base_dir).select("line_no", "value")


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokens(lines(spark, base_dir))


def word_count_running(spark: SparkSession, base_dir: str,
                       lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    toks = tokens(lines(spark, base_dir)).withColumnRenamed("token", "word")
    out = running_count(toks, "word", ["line_no", "position"], sequence_bucket("line_no", lines_per_bucket))
    return out.select("line_no", "position", "word", "running_count")


def word_totals(df: DataFrame) -> DataFrame:
    return (tokens(df).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("word_count")))


def word_count_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_totals(lines(spark, base_dir))


def split_fields(spark: SparkSession, base_dir: str, sep: str = "#") -> DataFrame:
    f = split_keep_leading("value", sep)
    src = lines(spark, base_dir).where(F.col("value").isNotNull()).select("line_no", f.alias("f"))
    first = F.when(F.size("f") > 0, F.element_at("f", 1))
    return src.select("line_no", F.size("f").cast("int").alias("field_count"),
                      first.alias("first_field"), utf16_length(first).alias("first_length"))


def split_words(df: DataFrame, sep: str = "#", keep_empty: bool = False) -> DataFrame:
    """Lateral join of each line to its split fields with their lengths.

    ``keep_empty`` keeps lines with no field (and null lines) once, with null
    ``position``, ``word`` and ``length``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    out = df.select("line_no", F.col("value").alias("s"),
                    explode(split_keep_leading("value", sep)).alias("p", "word"))
    return out.select("line_no", "s", (F.col("p") + 1).cast("int").alias("position"), "word",
                      utf16_length("word").alias("length"))


def lateral_split_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_words(lines(spark, base_dir))


def lateral_left_split_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_words(lines(spark, base_dir), keep_empty=True)


# ------------------------------------------------------- reference SQL


def _split_sql(col: str, sep: str) -> str:
    return (f"(CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, '{sep}'), '{sep}') END)")


def _utf16_len_sql(col: str) -> str:
    return f"(length({col}) + length(regexp_replace({col}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


TEXT_FILE_SCAN_SQL = "SELECT line_no, value FROM text_lines"

TOKENS_SQL = f"""
SELECT line_no, CAST(unnest(generate_series(1, len(f))) AS INTEGER) AS position, unnest(f) AS token
FROM (SELECT line_no, {_split_sql('value', ' ')} AS f FROM text_lines WHERE value IS NOT NULL)
"""
TOKENIZE_LINES_SQL = TOKENS_SQL
WORD_COUNT_RUNNING_SQL = f"""
SELECT line_no, position, token AS word,
  count(*) OVER (PARTITION BY token ORDER BY line_no, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM ({TOKENS_SQL})
"""
WORD_COUNT_TOTALS_SQL = f"SELECT token AS word, count(*) AS word_count FROM ({TOKENS_SQL}) GROUP BY token"
SPLIT_FIELDS_SQL = f"""
SELECT line_no, CAST(len(f) AS INTEGER) AS field_count, f[1] AS first_field,
  CAST({_utf16_len_sql('f[1]')} AS INTEGER) AS first_length
FROM (SELECT line_no, {_split_sql('value', '#')} AS f FROM text_lines WHERE value IS NOT NULL)
"""
_FIELDS_SQL = f"""
SELECT line_no, s, CAST(unnest(generate_series(1, len(f))) AS INTEGER) AS position, unnest(f) AS word
FROM (SELECT line_no, value AS s, {_split_sql('value', '#')} AS f FROM text_lines WHERE value IS NOT NULL)
"""
LATERAL_SPLIT_JOIN_SQL = f"""
SELECT line_no, s, position, word, CAST({_utf16_len_sql('word')} AS INTEGER) AS length FROM ({_FIELDS_SQL})
"""
LATERAL_LEFT_SPLIT_JOIN_SQL = f"""
{LATERAL_SPLIT_JOIN_SQL}
UNION ALL
SELECT line_no, value, NULL::INTEGER, NULL::VARCHAR, NULL::INTEGER FROM text_lines
WHERE value IS NULL OR len({_split_sql('value', '#')}) = 0
"""
TABLE_UDF_SPLIT_SQL = f"SELECT s, word, length FROM ({LATERAL_SPLIT_JOIN_SQL})"
