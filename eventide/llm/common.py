"""What the corpus operators share: the word and line rules, table access and materialised steps."""

from __future__ import annotations

from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import job_folder

#: Characters between words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: Folders of the tables that this process has written.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, the
    plan stays short, a lost executor costs only its running tasks, and Spark
    knows the table's real size when it picks a join.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`materialize` returned and that nothing will read again."""
    if path := _written.pop(table, None):
        jvm, context = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc
        where = jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(context.hadoopConfiguration()).delete(where, True)


def with_group_sum(rows: DataFrame, group: str, value: str, spread_by: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over each ``group`` (null is one, too) as ``name``.

    Groups are summed in slices, and only the slices' sums meet per group, so
    one that holds most rows is no burden to any task. ``rows`` is read twice.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(slices)).cast("int"))
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).agg(F.sum(value).alias("_sum"))
    sums = sums.withColumn(name, F.sum("_sum").over(Window.partitionBy("_group")))
    same = rows[group].eqNullSafe(sums["_group"]) & (rows["_slice"] == sums["_part"])
    return rows.join(sums, same).drop("_group", "_part", "_slice", "_sum")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def text_hash(text: Column) -> Column:
    """Tells apart rows that share an identifier or have none. Null texts equal empty ones."""
    return F.xxhash64(text_or_empty(text))


def id_order(doc_id: str = "doc_id") -> Column:
    """Sorts rows by identifier, those without one last."""
    return F.coalesce(F.col(doc_id), F.lit((1 << 63) - 1))


def same_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: equal in all ``columns``, nulls included."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take the much faster built-in."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def words(text: Column) -> Column:
    """The words of a text: maximal runs of anything but :data:`SPACES`."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")
