"""The bucketed chain of re-armed timers equals a row-by-row model for any
bucket size, including buckets without rows, ties and long gaps (random
inputs made up for the test)."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators.chains import buffered_firings
from tests.test_timer_models import buffered_model

GAPS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([0, 1, 3, 7, 10, 11, 25, 60])),
                min_size=1, max_size=50)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(gaps=GAPS, bucket_s=st.sampled_from([10, 11, 13, 20, 45]))
def test_bucketed_chain_matches_model(spark, gaps, bucket_s):
    clock = {"a": 0, "b": 5}
    data = []
    for i, (k, gap) in enumerate(gaps):
        clock[k] += gap
        data.append((i, k, clock[k] * 1000))
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts_ms long")
    got = sorted(tuple(r) for r in buffered_firings(df, "sensor_id", "ts_ms", 10_000, bucket_s * 1000).collect())
    want = buffered_model(pd.DataFrame(data, columns=["seq", "sensor_id", "ts_ms"]))
    assert got == want


EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([0, 1, 2, 4, 5, 6, 30]),
                            st.sampled_from(["fail", "fail", "success", "FAIL"]),
                            st.integers(-2, 2)), min_size=1, max_size=50)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=EVENTS, bucket_s=st.sampled_from([5, 6, 7, 11, 30]))
def test_failure_and_rise_chains_match_models(spark, events, bucket_s):
    from eventide.operators.timers import failure_burst_alerts, rising_value_alerts
    from pyspark.sql import functions as F
    from tests.test_timer_models import burst_model, rise_model

    clock = {"a": 0, "b": 3}
    logins, readings = [], []
    level = {"a": 0.0, "b": 0.0}
    for i, (k, gap, kind, step) in enumerate(events):
        clock[k] += gap
        logins.append((i, k, kind, clock[k] * 1000))
        level[k] += step
        readings.append((i, k, clock[k] * 100, level[k]))
    ldf = spark.createDataFrame(logins, "seq long, user_id string, event_type string, ts_ms long")
    got = sorted(tuple(r) for r in failure_burst_alerts(
        ldf, "user_id", "ts_ms", "seq", F.col("event_type") == "success", 5000, 2, bucket_s * 1000).collect())
    assert got == burst_model(pd.DataFrame(logins, columns=["seq", "user_id", "event_type", "ts_ms"]))
    rdf = spark.createDataFrame(readings, "seq long, sensor_id string, ts_ms long, temperature double")
    got = sorted(tuple(r) for r in rising_value_alerts(
        rdf, "sensor_id", "ts_ms", "seq", "temperature", 1000, bucket_s * 200).collect())
    assert got == rise_model(pd.DataFrame(readings, columns=["seq", "sensor_id", "ts_ms", "temperature"]))
