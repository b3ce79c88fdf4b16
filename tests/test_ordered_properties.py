"""The bucketed ordered scans and the halo give exactly what a plain window
over the whole key gives, for any bucket size: property tests over random
small inputs (made up for the test), including ties, nulls and empty keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_aggregate, time_bucket, with_halo
from eventide.operators.patterns import consecutive_matches, followed_within

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(k, t * 1000, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, ts long, seq long, v long")


@SETTINGS
@given(rows=ROWS, bucket_s=st.integers(1, 30), kind=st.sampled_from(["max", "min", "sum"]),
       inclusive=st.booleans())
def test_prefix_equals_plain_window(spark, rows, bucket_s, kind, inclusive):
    df = _frame(spark, rows)
    got = prefix_aggregate(df, ["k"], ["ts", "seq"], time_bucket("ts", bucket_s * 1000), F.col("v"),
                           "out", kind=kind, inclusive=inclusive)
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[kind]
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding,
                                                                 0 if inclusive else -1)
    want = df.withColumn("out", fn("v").over(w))
    norm = (lambda x: 0 if x is None else x) if kind == "sum" else (lambda x: x)
    a = sorted((r["seq"], norm(r["out"])) for r in got.collect())
    b = sorted((r["seq"], norm(r["out"])) for r in want.collect())
    assert a == b


@SETTINGS
@given(rows=ROWS, bucket_s=st.integers(5, 30))
def test_halo_patterns_equal_plain_lead(spark, rows, bucket_s):
    df = _frame(spark, rows).withColumn("ok", F.col("v").isNotNull() & (F.col("v") > -2))
    got = consecutive_matches(df, "k", "ts", "seq", F.col("ok"), 3, 5000, ["v"], bucket_ms=bucket_s * 1000)
    w = Window.partitionBy("k").orderBy("ts", "seq")
    plain = (df.withColumn("o2", F.lead("ok", 1).over(w)).withColumn("o3", F.lead("ok", 2).over(w))
             .withColumn("t3", F.lead("ts", 2).over(w))
             .where(F.col("ok") & F.col("o2") & F.col("o3") & (F.col("t3") - F.col("ts") < 5000)))
    assert sorted(r["first_seq"] for r in got.collect()) == sorted(r["seq"] for r in plain.collect())

    nxt = followed_within(df, "k", "ts", "seq", F.col("ok"), F.col("v") > 0, 5000, bucket_ms=bucket_s * 1000)
    ref = (df.withColumn("n_ts", F.lead("ts").over(w)).withColumn("n_v", F.lead("v").over(w))
           .where("ok"))
    want = []
    for r in ref.collect():
        in_time = r["n_ts"] is not None and r["n_ts"] - r["ts"] < 5000
        if in_time and r["n_v"] is not None and r["n_v"] > 0:
            want.append((r["seq"], "matched"))
        elif not in_time:
            want.append((r["seq"], "timeout"))
    assert sorted((r["seq"], r["status"]) for r in nxt.collect()) == sorted(want)


def test_halo_copies_only_the_bucket_start(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (1500,)], "ts long")
    got = sorted((r["ts"], r["_bucket"], r["_owned"]) for r in with_halo(df, "ts", 1000, 200).collect())
    assert got == [(0, -1, False), (0, 0, True), (999, 0, True), (1000, 0, False), (1000, 1, True),
                   (1500, 1, True)]
