"""File sinks: routed Parquet tables and text files.

A routed write sends every row to the output named by its ``route`` column
in one pass (``partitionBy``), which is how a batch job emits a main output
and side outputs without scanning its input once per output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
PARTS_CONF = "spark.sql.files.maxPartitionBytes"
#: Most bytes of files that a task reads within ``small_parts``.
PART_BYTES = 16 << 20


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_routes(spark: SparkSession, routes: int = 16) -> AbstractContextManager[None]:
    """Within it, a task keeps a file open for each of up to so many routes, instead of sorting all its rows by route."""
    return _setting(spark, WRITERS_CONF, routes)


def small_parts(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run within it read files in parts of ``PART_BYTES``. A task that deals out rows holds those of its part in memory.

    The rows of a Parquet row group stay together, so files need small ones, as ``write_routed`` makes them.
    """
    return _setting(spark, PARTS_CONF, PART_BYTES)


def write_routed(df: DataFrame, path: str, route_col: str = "route",
                 mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet partitioned by its route column, in row groups that ``small_parts`` can tell apart."""
    with open_routes(df.sparkSession):
        df.write.mode(mode).option("parquet.block.size", PART_BYTES // 2).partitionBy(route_col).parquet(path)
    return path


def read_route(spark: SparkSession, path: str, route: str, columns: list[str] | None = None,
               route_col: str = "route") -> DataFrame:
    """Read one route of a routed table; a route with no rows reads as empty."""
    df = spark.read.parquet(path).where(F.col(route_col) == route)
    return df.select(*columns) if columns else df.drop(route_col)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> str:
    """Write one text column, one line (or line group) per row."""
    df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()) \
        .write.mode(mode).text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a single ``value`` column."""
    return spark.read.text(path)


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
