"""The re-armed timers against plain sequential models of their rules, run
row by row over whole tables (the full sf0.01 and odd copies)."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from eventide.plans import logins, sensors

DELAYS = {"rise": 1000, "buffered": 10_000, "burst": 5000}


def _ordered(df: pd.DataFrame, key: str) -> dict:
    df = df.sort_values([key, "ts_ms", "seq"], kind="stable")
    return {k: g for k, g in df.groupby(key, sort=False)}


def rise_model(readings: pd.DataFrame) -> list[tuple]:
    out = []
    rows = readings[readings["temperature"].notna()]
    for key, g in _ordered(rows, "sensor_id").items():
        prev, armed = None, None
        for ts, v in zip(g["ts_ms"], g["temperature"]):
            if armed is not None and armed < ts:
                out.append((key, armed))
                armed = None
            if prev is not None and v > prev and armed is None:
                armed = ts + DELAYS["rise"]
            elif prev is not None and v < prev:
                armed = None
            prev = v
        if armed is not None:
            out.append((key, armed))
    return sorted(out)


def buffered_model(readings: pd.DataFrame) -> list[tuple]:
    out = []
    for key, g in _ordered(readings, "sensor_id").items():
        armed, total, last_total = None, 0, 0
        for ts in g["ts_ms"]:
            if armed is not None and armed < ts:
                out.append((key, armed, total, total - last_total))
                last_total, armed = total, None
            total += 1
            if armed is None:
                armed = ts + DELAYS["buffered"]
        if armed is not None:
            out.append((key, armed, total, total - last_total))
    return sorted(out)


def burst_model(events: pd.DataFrame) -> list[tuple]:
    out = []
    rows = events[events["event_type"].notna()]
    for key, g in _ordered(rows, "user_id").items():
        armed, count = None, 0
        for ts, kind in zip(g["ts_ms"], g["event_type"]):
            if armed is not None and armed < ts:
                if count > 2:
                    out.append((key, armed, count))
                armed, count = None, 0
            if kind == "success":
                armed, count = None, 0
            else:
                count += 1
                if armed is None:
                    armed = ts + DELAYS["burst"]
        if armed is not None and count > 2:
            out.append((key, armed, count))
    return sorted(out)


@pytest.fixture(params=["sf0.01", "odd"])
def table_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _collect(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_rise_alert_matches_model(spark, table_dir):
    readings = pd.read_parquet(os.path.join(table_dir, "sensor_readings.parquet"))
    assert _collect(sensors.temperature_rise_alert(spark, table_dir)) == rise_model(readings)


def test_buffered_timer_matches_model(spark, table_dir):
    readings = pd.read_parquet(os.path.join(table_dir, "sensor_readings.parquet"))
    assert _collect(sensors.buffered_timer_count(spark, table_dir)) == buffered_model(readings)


def test_failure_timer_matches_model(spark, table_dir):
    events = pd.read_parquet(os.path.join(table_dir, "login_events.parquet"))
    assert _collect(logins.login_fail_timer(spark, table_dir)) == burst_model(events)
