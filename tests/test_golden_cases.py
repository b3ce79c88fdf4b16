"""Golden cases: small made-up inputs with known results, run through the
same job functions that serve the full tables. Times are in seconds unless
named ``_ms``; all rows here are invented for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import actions, logins, orders, sensors, text, user_functions
from eventide.sources.tables import SCHEMAS
from tests.helpers import rows

S = 1000


@pytest.fixture()
def base(spark):
    """A fresh folder to hold made-up tables, one Parquet folder each."""
    folder = tempfile.mkdtemp(prefix="eventide-golden-")

    def put(name, data):
        path = os.path.join(folder, f"{name}.parquet")
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(path)
        return folder

    put.folder = folder
    return put


def typed(base, values, sources=None):
    data = [(i, (sources[i] if sources else "console_a"), v) for i, v in enumerate(values)]
    return base("typed_lines", data)


# ----------------------------------------------------------------- text


def test_running_word_count(spark, base):
    d = base("text_lines", [(0, "hello world"), (1, "hello hello world")])
    got = rows(text.word_count_running(spark, d), ["line_no", "position"])
    assert [(r[2], r[3]) for r in got] == [("hello", 1), ("world", 1), ("hello", 2), ("hello", 3), ("world", 2)]


def test_running_word_count_across_buckets(spark, base):
    lines = [(i, "a b a") for i in range(40)]
    d = base("text_lines", lines)
    small = rows(text.word_count_running(spark, d, lines_per_bucket=3), ["line_no", "position"])
    big = rows(text.word_count_running(spark, d), ["line_no", "position"])
    assert small == big
    assert [r[3] for r in small[-3:]] == [79, 40, 80]


def test_split_and_lateral_joins(spark, base):
    d = base("text_lines", [(0, "a##b##"), (1, "#"), (2, ""), (3, None), (4, "hello#world")])
    fields = rows(text.split_fields(spark, d), ["line_no"])
    assert fields == [(0, 3, "a", 1), (1, 0, None, None), (2, 1, "", 0), (4, 2, "hello", 5)]
    inner = rows(text.lateral_split_join(spark, d), ["line_no", "position"])
    assert [(r[0], r[3], r[4]) for r in inner] == [(0, "a", 1), (0, "", 0), (0, "b", 1), (2, "", 0),
                                                   (4, "hello", 5), (4, "world", 5)]
    outer = text.lateral_left_split_join(spark, d)
    kept = rows(outer.where(F.col("word").isNull()))
    assert sorted(r[0] for r in kept) == [1, 3]
    udtf = rows(user_functions.table_udf_split(spark, d))
    assert udtf == sorted([(r[1], r[3], r[4]) for r in inner], key=repr)


def test_tokens_keep_case_and_inner_empties(spark, base):
    d = base("text_lines", [(0, "a  b  "), (1, "   "), (2, ""), (3, "Ab ab")])
    got = rows(text.tokenize_lines(spark, d), ["line_no", "position"])
    assert got == [(0, 1, "a"), (0, 2, ""), (0, 3, "b"), (2, 1, ""), (3, 1, "Ab"), (3, 2, "ab")]


# ----------------------------------------------------------------- joins


def test_interval_join_bounds(spark, base):
    d = base("user_actions", [(0, "user_1", 600 * S, "click"), (1, "user_1", 960 * S, "click"),
                              (2, "user_1", 300 * S, "browse"), (3, "user_1", 360 * S, "browse"),
                              (4, "user_1", None, "browse"), (5, "user_1", 500 * S, "Browse")])
    got = rows(actions.click_browse_interval_join(spark, d))
    assert [(r[3], r[4]) for r in got] == [(600 * S, 300 * S), (600 * S, 360 * S), (960 * S, 360 * S)]


def test_window_join_all_pairs(spark, base):
    data = []
    for k in ("a", "b"):
        for t in (1, 2):
            data.append((len(data), k, t * S, "click"))
        for t in (3, 4):
            data.append((len(data), k, t * S, "browse"))
    d = base("user_actions", data)
    got = rows(actions.action_window_join(spark, d))
    assert len(got) == 8 and {r[2] for r in got} == {"a", "b"}


def test_smoke_alert_uses_latest_level(spark, base):
    base("smoke_levels", [(0, "HIGH", 2 * S), (1, "LOW", 4 * S), (2, "high", 3 * S)])
    d = base("sensor_readings", [(0, "s", 1 * S, 25.0, 0), (1, "s", 2 * S, 25.0, 0),
                                 (2, "s", 3 * S, 20.0, 0), (3, "s", 4 * S, 25.0, 0)])
    got = rows(sensors.smoke_fire_alert(spark, d))
    assert [(r[0], r[2]) for r in got] == [(1, 2 * S)]
    assert got[0][4] == "WARN!!!!SensorReading{id='s', timestamp=2000, temperature=25.0}"


def test_smoke_alert_open_ended_high(spark, base):
    base("smoke_levels", [(0, "LOW", 1 * S), (1, "HIGH", 5 * S)])
    d = base("sensor_readings", [(0, "s", 3 * S, 30.0, 0), (1, "s", 5 * S, 30.0, 0),
                                 (2, "s", 90_000 * S, 30.0, 0)])
    assert [r[0] for r in rows(sensors.smoke_fire_alert(spark, d))] == [1, 2]


def test_gate_opens_until_first_timer(spark, base):
    base("gate_commands", [("s", 10 * S, 1 * S), ("s", 10 * S, 6 * S), ("s", 10 * S, 6 * S)])
    d = base("sensor_readings", [(i, "s", t * S, 1.0, 0) for i, t in enumerate([0, 2, 11, 12])])
    assert [r[2] for r in rows(sensors.gate_switched_readings(spark, d))] == [2 * S, 11 * S]
    assert [r[2] for r in rows(user_functions.keyed_process_udf(spark, d))] == [2 * S, 11 * S]


# ------------------------------------------------------------- patterns


def logins_table(base, events):
    return base("login_events", [(i, "user_1", f"0.0.0.{i}", e, t) for i, (e, t) in enumerate(events)])


def test_strict_and_relaxed_login_patterns(spark, base):
    d = logins_table(base, [("fail", 1 * S), ("fail", 2 * S), ("fail", 3 * S), ("fail", 4 * S)])
    assert len(rows(logins.login_fail_strict(spark, d))) == 2
    d = logins_table(base, [("fail", 1 * S), ("success", 2 * S), ("fail", 3 * S), ("fail", 4 * S)])
    assert rows(logins.login_fail_strict(spark, d)) == []
    relaxed = rows(logins.login_fail_relaxed(spark, d))
    assert [(r[1], r[4], r[5], r[6]) for r in relaxed] == [(0, "0.0.0.0", "0.0.0.2", "0.0.0.3")]
    d = logins_table(base, [("fail", 1000), ("fail", 1500), ("fail", 700000)])
    assert rows(logins.login_fail_strict(spark, d)) == []
    d = logins_table(base, [("fail", 1 * S), ("fail", 2 * S), ("fail", 6 * S)])
    assert rows(logins.login_fail_strict(spark, d)) == []


def test_pattern_across_bucket_edge(spark, base):
    hour = 3600 * S
    d = logins_table(base, [("fail", hour - 2 * S), ("fail", hour - 1 * S), ("fail", hour + 1 * S)])
    got = rows(logins.login_fail_strict(spark, d))
    assert [(r[1], r[3]) for r in got] == [(0, hour + 1 * S)]


def test_failure_timer(spark, base):
    d = logins_table(base, [("fail", 2 * S), ("fail", 3 * S), ("fail", 4 * S)])
    assert [(r[1], r[2]) for r in rows(logins.login_fail_timer(spark, d))] == [(7 * S, 3)]
    d = logins_table(base, [("fail", 2 * S), ("fail", 3 * S), ("success", 3500), ("fail", 4 * S)])
    assert rows(logins.login_fail_timer(spark, d)) == []
    d = logins_table(base, [("fail", 1 * S), ("success", 2 * S), ("fail", 4 * S), ("FAIL", 7 * S),
                            ("fail", 8 * S), (None, 8 * S)])
    assert [(r[1], r[2]) for r in rows(logins.login_fail_timer(spark, d))] == [(9 * S, 3)]


def test_order_pattern_and_timer(spark, base):
    ev = [(0, "order_1", "create", 1000), (1, "order_2", "create", 2000), (2, "order_2", "pay", 3000)]
    d = base("order_events", ev)
    pat = rows(orders.order_pay_pattern(spark, d))
    assert [(r[1], r[3], r[4]) for r in pat] == [("order_1", "timeout", None), ("order_2", "paid", 3000)]
    d = base("order_events", ev + [(3, "order_1", "pay", 11000)])
    pat = rows(orders.order_pay_pattern(spark, d))
    assert [(r[1], r[3]) for r in pat] == [("order_1", "timeout"), ("order_2", "paid")]
    timer = rows(orders.order_pay_timer(spark, d))
    assert [(r[0], r[1]) for r in timer] == [("order_1", "paid"), ("order_2", "paid")]
    d = base("order_events", [(0, "o", "pay", 1000), (1, "o", "create", 5000), (2, "p", "create", 0),
                              (3, "p", "pay", 20000), (4, "q", "create", 0)])
    assert [(r[0], r[1]) for r in rows(orders.order_pay_timer(spark, d))] == [
        ("o", "paid"), ("p", "paid_late"), ("q", "unpaid")]


# --------------------------------------------------------------- timers


def test_rise_alert(spark, base):
    vals = [(1.0, 0), (2.0, 100), (2.0, 500), (3.0, 1200), (1.0, 1500)]
    d = base("sensor_readings", [(i, "s", t, v, 0) for i, (v, t) in enumerate(vals)])
    assert [r[1] for r in rows(sensors.temperature_rise_alert(spark, d))] == [1100]


def test_buffered_timer(spark, base):
    d = base("sensor_readings", [(i, "s", t * S, 1.0, 0) for i, t in enumerate([1, 5, 12])])
    got = rows(sensors.buffered_timer_count(spark, d), ["fire_ts_ms"])
    assert got == [("s", 11 * S, 2, 2), ("s", 22 * S, 3, 1)]


# ----------------------------------------------------------- watermarks


# --------------------------------------------------- aggregates, ranking


def test_changelog_of_max(spark, base):
    d = base("sensor_readings", [(i, "sensor_1", i, v, 0) for i, v in enumerate([5.0, 3.0, 7.0])])
    got = rows(sensors.retract_changelog(spark, d, rows_per_bucket=2), ["change_no"])
    assert got == [(1, True, "sensor_1", 5.0), (2, False, "sensor_1", 5.0), (3, True, "sensor_1", 7.0)]


def test_high_low_and_sliding_min(spark, base):
    d = base("sensor_readings", [(0, "s", 1 * S, -3.0, 0), (1, "s", 2 * S, -1.0, 0)])
    assert rows(sensors.tumbling_high_low(spark, d)) == [("s", -1.0, -3.0, 0, 5 * S)]
    d = base("sensor_readings", [(0, "s", 6 * S, 4.0, 0), (1, "s", 10 * S, 2.0, 0)])
    assert rows(sensors.sliding_min_temp(spark, d)) == sorted(
        [("s", 0, 10 * S, 4.0), ("s", 5 * S, 15 * S, 2.0), ("s", 10 * S, 20 * S, 2.0)], key=repr)


def test_top2_repeats_value(spark, base):
    d = base("sensor_readings", [(0, "s", 0, 9.0, 0), (1, "s", 1, 9.0, 0), (2, "s", 2, 1.0, 0),
                                 (3, "t", 0, -5.0, 0), (4, "u", 0, None, 0)])
    want = [("s", 1, 9.0), ("s", 2, 9.0), ("t", 1, -5.0)]
    assert rows(sensors.top2_temperatures(spark, d)) == want
    assert rows(user_functions.table_aggregate_top2(spark, d)) == want


def test_flat_map_repeat(spark, base):
    d = base("smoke_levels", [(0, "HIGH", 0), (1, "LOW", 0), (2, "high", 0), (3, None, 0)])
    assert rows(sensors.flat_map_repeat(spark, d)) == [(0, "HIGH"), (0, "HIGH"), (1, "LOW")]


def test_running_max_prefers_newer_tie(spark, base):
    d = base("sensor_readings", [(0, "s", 1, 5.0, 0), (1, "s", 2, 5.0, 0), (2, "s", 3, 4.0, 0)])
    got = rows(sensors.running_max_reading(spark, d, bucket_ms=2), ["seq"])
    assert [(r[2], r[3], r[4]) for r in got] == [(5.0, 0, 1), (5.0, 1, 2), (5.0, 1, 2)]


# ------------------------------------------------------- user functions


def test_lifecycle_runs_once_per_task(spark):
    calls = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(i,) for i in range(1, 7)], "x long").repartition(3)
    from eventide.functions.udfs import lifecycle_map

    def setup():
        calls.add(1)
        return 1

    out = lifecycle_map(df, lambda inc, pdf: pdf.assign(x=pdf["x"] + inc), "x long", setup,
                        lambda r: calls.add(1))
    assert sorted(r[0] for r in out.collect()) == [2, 3, 4, 5, 6, 7]
    assert calls.value == 2 * df.rdd.getNumPartitions()


def test_hashcode_udf_in_sql(spark, base):
    d = base("sensor_readings", [(0, "sensor_1", 0, 1.0, 0), (1, "sensor_10", 0, 1.0, 0)])
    got = rows(user_functions.scalar_udf_hash(spark, d))
    assert got == [("sensor_1", 470860948), ("sensor_10", 1711788988)]


def test_avg_udf_matches_mean(spark, base):
    d = base("sensor_readings", [(0, "s", 0, 1.0, 0), (1, "s", 7_200_000, 2.5, 0), (2, "t", 0, None, 0)])
    assert rows(user_functions.aggregate_udf_avg(spark, d)) == [("s", 1.75), ("t", None)]
