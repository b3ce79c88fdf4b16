"""Stateful streams against plain models: the same rows for any cut of the input and after restarts."""

from __future__ import annotations

import collections
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import sensors, streams
from eventide.plans.user_functions import GateSwitch
from eventide.streaming import live_patterns, live_windows, stateful
from eventide.streaming.keyed import keyed_process_stream
from eventide.sources.tables import stream_table
from eventide.sources.topics import topic_as_log
from tests.helpers import rows
from tests.test_timer_models import rise_model
from tests.test_streams import _check, _feed, _run_in_two_goes, _split


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("parts", [1, 4])
def test_top2_changes(spark, sf001, parts):
    tops, want = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(_table(sf001, "sensor_readings"), key=lambda r: r["seq"]):
        if r["temperature"] is not None:
            old = tops[r["sensor_id"]]
            new = tops[r["sensor_id"]] = sorted([*old, r["temperature"]], reverse=True)[:2]
            for i in range(len(new)):
                if i >= len(old) or old[i] != new[i]:
                    want[r["sensor_id"]] += [(False, i + 1, old[i])] if i < len(old) else []
                    want[r["sensor_id"]].append((True, i + 1, new[i]))
    got = _run_in_two_goes(lambda f, r: stateful.top2_changes(spark, f, r, max_files_per_trigger=1), sf001,
                           "sensor_readings", "seq", parts, parts // 2 or 1)
    assert rows(got) == sorted(((s, i, *c) for s, log in want.items() for i, c in enumerate(log, 1)), key=repr)
    table = {}
    for r in got.orderBy("sensor_id", "change_no").collect():
        table.pop((r["sensor_id"], r["rank"]), None)
        table |= {(r["sensor_id"], r["rank"]): r["temperature"]} if r["is_add"] else {}
    final = sensors.top2_temperatures(spark, sf001).collect()
    assert table == {(r["sensor_id"], r["rank"]): r["temperature"] for r in final}


def order_log(events, deadline=10_000):
    """Statuses by the plain rule: every order is looked at after every step."""
    orders, log, newest = {}, [], None
    waiting = {}

    def look(order, event_ms):
        c, p, status, n = orders[order]
        now = (("paid" if c is None or p <= c + deadline else "paid_late") if p is not None
               else "unpaid" if event_ms >= c + deadline else None)
        if now and now != status:
            orders[order] = (c, p, now, n + 1)
            log.append((order, n + 1, now, c, p))
        waiting.pop(order, None)
        if p is None and orders[order][2] is None:
            waiting[order] = c + deadline

    for r in sorted(events, key=lambda r: r["seq"]):
        if r["event_type"] is None:
            continue
        if newest is None or r["ts_ms"] > newest:
            newest = r["ts_ms"]
            for order in [o for o, due in waiting.items() if due <= newest - 1]:
                look(order, newest - 1)
        c, p, status, n = orders.get(r["order_id"], (None, None, None, 0))
        least = lambda old: r["ts_ms"] if old is None else min(old, r["ts_ms"])
        orders[r["order_id"]] = (least(c), p, status, n) if r["event_type"] == "create" else (c, least(p), status, n)
        look(r["order_id"], newest - 1)
    for order in list(waiting):
        look(order, 1 << 60)
    return log


@pytest.mark.parametrize("parts", [1, 5])
def test_order_emissions(spark, data_root, parts):
    for folder in ("sf0.01", "odd") if parts > 1 else ("sf0.01",):
        base = os.path.join(data_root, folder)
        got = _run_in_two_goes(lambda f, r: stateful.order_emissions(spark, f, r, max_files_per_trigger=1), base,
                               "order_events", "seq", parts, parts // 2 or 1)
        assert rows(got) == sorted(order_log(_table(base, "order_events")), key=repr)


def test_order_emissions_call_no_python_for_an_order(spark, sf001, monkeypatch):
    monkeypatch.setattr(stateful, "run_processor", None)
    out = stateful.order_emissions(spark, os.path.join(sf001, "order_events.parque[t]"), tempfile.mkdtemp(prefix="eventide-job-"))
    assert rows(out) == sorted(order_log(_table(sf001, "order_events")), key=repr)


def _gate(spark, cmds, reads, root, **kwargs):
    return keyed_process_stream(
        spark, {"commands": (cmds, "gate_commands"), "readings": (reads, "sensor_readings")}, root, "sensor_id", "ts_ms", "seq",
        GateSwitch, "seq bigint, sensor_id string, ts_ms bigint, temperature double", max_files_per_trigger=1, **kwargs)


def test_keyed_process_stream_equals_the_batch_form_across_restarts(spark, sf001):
    cmds = tempfile.mkdtemp(prefix="eventide-feed-")
    pq.write_table(pq.read_table(os.path.join(sf001, "gate_commands.parquet")), os.path.join(cmds, "0000.parquet"))
    out = _run_in_two_goes(lambda f, r: _gate(spark, cmds, f, r, bound_ms=3_600_000), sf001, "sensor_readings", "seq", 3, 1)
    _check(out, sf001, sensors.GATE_SWITCHED_READINGS_SQL)


def test_a_silent_input_holds_results_back(spark):
    # Made-up feeds: the gate of s opens at 1 s for 10 s.
    cmds, reads, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(3))
    command = lambda ts, ms: pa.table({"sensor_id": ["s"], "duration_ms": [ms], "ts_ms": [ts]})
    reading = lambda *ts: pa.table({"seq": list(ts), "sensor_id": ["s"] * len(ts), "ts_ms": list(ts), "temperature": [1.0] * len(ts),
                                    "received_ms": list(ts)})
    seen = lambda: sorted(r["ts_ms"] for r in _gate(spark, cmds, reads, root, at_end=False).collect())
    _feed(cmds, [command(500, None).slice(0, 0)], 0)
    _feed(reads, [reading(2000, 12_000, 50_000)], 0)
    assert seen() == []  # no command yet, and none is known to be missing
    _feed(cmds, [command(1000, 10_000)], 1)
    assert seen() == []  # commands have come no further than 1 s
    _feed(cmds, [command(40_000, 10_000)], 2)
    _feed(reads, [reading(60_000)], 2)  # after a restart, every input has to speak again
    assert seen() == [2000]


@pytest.mark.parametrize("folder,parts", [("sf0.01", 1), ("sf0.01", 4), ("odd", 3)])
def test_sensor_outages(spark, data_root, folder, parts):
    base = os.path.join(data_root, folder)
    out = _run_in_two_goes(lambda f, r: stateful.sensor_outages(spark, f, r, max_files_per_trigger=1), base,
                           "sensor_readings", "seq", parts, parts // 2 or 1)
    _check(out, base, streams.SENSOR_OUTAGES_STREAM_SQL)


def test_outages_are_reported_while_they_last_and_corrected(spark):
    # Made-up readings; times in minutes.
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))
    batch = lambda *rows: pa.table({"seq": [r[0] for r in rows], "sensor_id": [r[1] for r in rows], "ts_ms": [r[2] * 60_000 for r in rows],
                                    "temperature": pa.array([None] * len(rows), pa.float64()), "received_ms": [r[0] for r in rows]})
    seen = lambda: sorted(((r[0], *(t and t // 60_000 for t in r[1:])) for r in stateful.sensor_outages(spark, feed, root).collect()), key=str)
    for i, (rows_, want) in enumerate([
            ([(1, "A", 0), (2, "A", 5), (3, "B", 14)], []),
            ([(4, "B", 20)], [("A", 5, None)]),
            ([(5, "A", 30), (6, "B", 30), (7, "B", 41)], [("A", 30, None), ("A", 5, 30), ("B", 30, 41)]),
            ([(8, "A", 18), (9, "B", 35)], [("A", 18, 30), ("A", 30, None), ("A", 5, 18)])]):
        _feed(feed, [batch(*rows_)], i)
        assert seen() == want


def test_abandoned_carts_are_corrected_by_late_purchases(spark):
    # Made-up lines of a topic with two partitions; times in hours.
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))

    def seen():
        log = stream_table(spark, feed, "behavior_log", 1)
        topic = log.select(F.col("value"), F.col("arrival_ms").cast("int").alias("partition"), F.col("offset_id").alias("offset"),
                           F.timestamp_millis(F.lit(0)).alias("timestamp"))
        out = stateful.abandoned_carts(topic_as_log(topic), root, 2)
        reported = spark.read.parquet(os.path.join(root, "out")).where("status = 'abandoned'").count()
        return sorted((r["user_id"], r["item_id"], r["cart_ts_ms"] // 3_600_000, r["buy_ts_ms"] and r["buy_ts_ms"] // 3_600_000)
                      for r in out.collect()), reported

    steps = [([(1, 0, "a,x,c,cart", 1), (2, 0, "a,x,c,pv", 90), (3, 0, "b,x,c,cart", 2), (4, 0, "b,x,c,buy", 26)],
              [("a", "x", 1, None), ("b", "x", 2, 26)], 0),  # the other partition is silent
             ([(5, 1, "c,x,c,pv", 80), (6, 1, "a,x,c,cart", 1)], [("a", "x", 1, None), ("b", "x", 2, 26)], 1),
             ([(7, 0, "a,x,c,buy", 25), (8, 1, "b,x,c,buy", 3), (9, 1, "d,x,c,buy", 3)], [("a", "x", 1, 25), ("b", "x", 2, 3)], 1)]
    for i, (lines, want, reported) in enumerate(steps):
        _feed(feed, [pa.table({"offset_id": [r[0] for r in lines], "value": [f"{r[2]},{r[3] * 3600}" for r in lines],
                               "arrival_ms": [r[1] for r in lines]})], i)
        assert seen() == (want, reported)


def test_abandoned_carts_call_no_python_for_a_cart(spark, monkeypatch):
    # Made-up lines; times in hours. The cart of 30 finds the purchase of 40, that of 1 comes too early for it.
    monkeypatch.setattr(stateful, "run_processor", None)
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))
    lines = [f"a,x,c,{kind},{hour * 3600}" for kind, hour in (("cart", 1), ("cart", 30), ("buy", 40), ("buy", 41), ("pv", 99))]
    _feed(feed, [pa.table({"offset_id": range(5), "value": lines, "arrival_ms": [0] * 5})], 0)
    log = stream_table(spark, feed, "behavior_log").withColumn("partition", F.lit(0))
    assert rows(stateful.abandoned_carts(log, root, 1)) == [("a", "x", 108_000_000, "bought", 144_000_000),
                                                            ("a", "x", 3_600_000, "abandoned", None)]


def _typed(lines, start=1):
    return pa.table({"line_no": list(range(start, start + len(lines))), "source": ["console_a"] * len(lines), "value": lines})


@pytest.mark.parametrize("folder,parts", [("sf0.01", 1), ("sf0.01", 5), ("odd", 4)])
def test_live_window_counts(spark, data_root, folder, parts):
    base = os.path.join(data_root, folder)
    out = _run_in_two_goes(lambda f, r: live_windows.live_window_counts(spark, f, r, max_files_per_trigger=1)[0], base,
                           "typed_lines", "line_no", parts, parts // 2 or 1)
    _check(out, base, streams.LIVE_WINDOW_COUNTS_SQL)


def live_log(lines):
    """Emissions and dropped lines by the plain rule: every window is looked at after every line."""
    counts, partials, closed, log, dropped, time = {}, {}, set(), [], collections.Counter(), None
    for key, ts in lines:
        window = (key, ts // 5 * 5)
        if time is not None and time >= window[1] + 10:
            dropped[key] += 1
            continue
        counts[window] = counts.get(window, 0) + 1
        if time is not None and time >= window[1] + 5:
            log.append((*window, "update" if window in closed else "first", counts[window]))
            closed.add(window)
        now = ts - 5 if time is None else max(time, ts - 5)
        for w, n in counts.items():
            passed = [t for t in range(w[1] + 1, w[1] + 5) if (time is None or time < t) and t <= now]
            if passed and now < w[1] + 5 and partials.get(w) != n:
                partials[w] = n
                log.append((*w, "partial", n))
            if now >= w[1] + 5 and w not in closed:
                closed.add(w)
                log.append((*w, "first", n))
        time = now
    log += [(*w, "first", n) for w, n in counts.items() if w not in closed]
    return sorted(log), dropped


@pytest.mark.parametrize("cut", [None, 20])
def test_live_window_counts_equal_the_plain_rule(spark, cut):
    # Made-up lines: dense times with some disorder, a long silence, a time before 1970 and one far ahead.
    rng = random.Random(7)
    lines = [("abc"[rng.randrange(3)], 100 + i // 4 - rng.choice([0, 0, 0, 1, 4, 9, 14, 30])) for i in range(120)]
    lines = [("a", -7), ("a", -6), *lines, ("b", 5000), ("c", 4999), ("b", 5001), ("a", 90_000_000_000), ("a", 3)]
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))
    step = cut or len(lines)
    _feed(feed, [_typed([f"{k} {t}" for k, t in lines[i:i + step]], i + 1) for i in range(0, len(lines), step)], 0)
    emitted, dropped = live_windows.live_window_counts(spark, feed, root, max_files_per_trigger=1)
    want, lost = live_log(lines)
    assert sorted((r[0], r[1] // 1000, r[2], r[3]) for r in emitted.collect()) == want
    assert {r[0]: r[1] for r in dropped.collect()} == lost
    assert {kind for _, _, kind, _ in want} == {"partial", "first", "update"} and lost


def test_live_window_counts_while_the_stream_runs(spark):
    # Made-up lines of one key, a few at a time.
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))
    log = []
    for i, times in enumerate([(1, 2), (7, 8), (11,)]):
        _feed(feed, [_typed([f"a {t}" for t in times], 10 * i)], i)
        log.append(sorted(tuple(r)[1:] for r in live_windows.live_window_counts(spark, feed, root)[0].collect()))
    assert log == [[(0, "first", 2)], [(0, "first", 2), (0, "partial", 2), (5000, "first", 2)],
                   [(0, "first", 2), (0, "partial", 2), (5000, "first", 2), (5000, "partial", 2), (10_000, "first", 1)]]


@pytest.mark.parametrize("folder,parts", [("sf0.01", 5), ("odd", 3)])
def test_create_then_pay_stream(spark, data_root, folder, parts):
    base = os.path.join(data_root, folder)
    out = _run_in_two_goes(lambda f, r: live_patterns.create_then_pay_stream(spark, f, r, max_files_per_trigger=1), base,
                           "order_events", "seq", parts, parts // 2 or 1)
    _check(out, base, streams.ORDER_PAY_PATTERN_STREAM_SQL)


def test_create_then_pay_waits_for_late_events_only_so_long(spark):
    # Made-up events; times in seconds, with a bound of 20.
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))
    log = []
    for i, events in enumerate([[("x", "create", 100), ("y", "create", 100), ("z", "create", 101), ("z", "pay", 111), ("w", "pay", 125)],
                                [("x", "pay", 105), ("y", "refund", 106), ("w", "pay", 140)],
                                [("x", "refund", 101), ("w", "create", 139)]]):
        _feed(feed, [pa.table({"seq": [10 * i + j for j in range(len(events))], "order_id": [e[0] for e in events],
                               "event_type": [e[1] for e in events], "ts_ms": [e[2] * 1000 for e in events]})], i)
        out = live_patterns.create_then_pay_stream(spark, feed, root, bound_ms=20_000)
        log.append(sorted((r["order_id"], r["status"], r["pay_ts_ms"]) for r in out.collect()))
    assert log == [[("x", "timeout", None), ("y", "timeout", None), ("z", "timeout", None)],
                   [("x", "paid", 105_000), ("z", "timeout", None)],
                   [("w", "paid", 140_000), ("x", "paid", 105_000), ("z", "timeout", None)]]
    assert spark.read.parquet(os.path.join(root, "out")).count() == 2  # x and z are settled, w still waits


@pytest.mark.parametrize("folder,parts,bound_ms", [("sf0.01", 4, 3_600_000), ("odd", 3, 20_000)])
def test_rise_alerts_stream(spark, data_root, folder, parts, bound_ms):
    base = os.path.join(data_root, folder)
    out = _run_in_two_goes(lambda f, r: live_patterns.rise_alerts_stream(spark, f, r, bound_ms=bound_ms, max_files_per_trigger=1), base,
                           "sensor_readings", "seq", parts, parts // 2)
    readings = pq.read_table(os.path.join(base, "sensor_readings.parquet")).to_pandas().dropna(subset="temperature").sort_values("seq")
    in_time = readings[~(readings["ts_ms"] < readings["ts_ms"].cummax().shift() - bound_ms)]
    assert sorted(tuple(r) for r in out.collect()) == rise_model(in_time)
