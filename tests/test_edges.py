"""Values at the edges: far times, tiny and huge temperatures, null keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.plans.sensors import exact_sum


def test_sums_keep_all_digits(spark):
    for values in ([1e-9, 2e-9], [1e15, 1.0], [0.1, 0.2], [1e300, 1e300]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        total = df.agg(exact_sum("v")).first()[0]
        assert abs(total - sum(values)) <= 1e-15 * abs(sum(values))


def test_null_keys_are_a_group(spark):
    df = spark.createDataFrame([(None, 1.0), ("a", 100.0), ("a", 102.0), (None, 3.0)], "k string, v double")
    got = udfs.user_aggregate(df.repartition(3), "k", "v", udfs.AvgTemp(), "avg")
    assert {r.k: r.avg for r in got.collect()} == {None: 2.0, "a": 101.0}
