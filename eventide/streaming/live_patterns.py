"""Patterns over each key's rows in order of time, found while the stream runs.

Rows come out of order. Each waits in its key's state until none can arrive any
more that would come before it or within its time; then a timer settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.plans.orders import DEADLINE_MS, create_then_pay
from eventide.sources.tables import stream_table
from eventide.streaming.stateful import run_processor, settling_stream, stored_state

ALERTS = "sensor_id string, alert_ts_ms bigint"
FOUND = "create_seq bigint, order_id string, create_ts_ms bigint, status string, pay_ts_ms bigint"


class CreateThenPay(StatefulProcessor):
    """An order's events that are not settled yet."""

    def __init__(self, within_ms: int):
        self.within_ms = within_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", "ts_ms long, seq long, event_type string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [event for part in rows for event in zip(part["ts_ms"].tolist(), part["seq"].tolist(), part["event_type"])]
        self.events.appendList(new)
        for ts in {event[0] for event in new}:
            self.handle.registerTimer(ts + self.within_ms - 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        settled = expiredTimerInfo.getExpiryTimeInMs() - self.within_ms + 1
        events = sorted((tuple(e) for e in self.events.get()), key=lambda e: e[:2]) if self.events.exists() else []
        found = []
        for (ts, seq, kind), following in zip(events, [*events[1:], None]):
            if kind != "create" or ts > settled:
                continue
            if following is None or following[0] - ts >= self.within_ms:
                found.append((seq, key[0], ts, "timeout", None))
            elif following[2] == "pay":
                found.append((seq, key[0], ts, "paid", following[0]))
        waiting = [e for e in events if e[0] > settled]
        if waiting:
            self.events.put(waiting)
        else:
            self.events.clear()
        if found:
            yield pd.DataFrame(found, columns=["create_seq", "order_id", "create_ts_ms", "status", "pay_ts_ms"]).astype({"pay_ts_ms": "Int64"})

    def close(self) -> None:
        pass


def create_then_pay_stream(spark: SparkSession, source: str, root: str, within_ms: int = DEADLINE_MS, bound_ms: int = 3_600_000,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each ``create`` whose order's next event is a ``pay`` in time, and those with no next event in time.

    Results wait for events up to ``bound_ms`` behind the newest; those further behind
    are left out. What still waits when the input ends is settled with what is known.
    """
    events = stream_table(spark, source, "order_events", max_files_per_trigger)
    timed = settling_stream(events, root, "seq", "ts_ms", bound_ms)
    found = run_processor(timed, "order_id", CreateThenPay(within_ms), FOUND, root, "EventTime")
    waiting = stored_state(spark, root, "events").select("key.order_id", "list_element.*")
    return found.unionByName(create_then_pay(waiting, within_ms))


# ------------------------------------------------------------ rise alerts


def _watch(rows: list[tuple], value: float | None, deadline: int | None, delay_ms: int) -> tuple[list[int], float | None, int | None]:
    """Alerts due before the last of the ordered ``rows``, the last value, and the deadline of an alert still to come."""
    alerts = []
    for ts, _, now in rows:
        if deadline is not None and deadline < ts:
            alerts.append(deadline)
            deadline = None
        if value is not None and now < value:
            deadline = None
        elif value is not None and now > value and deadline is None:
            deadline = ts + delay_ms
        value = now
    return alerts, value, deadline


class RiseAlerts(StatefulProcessor):
    """A sensor's last settled temperature, the alert it may be heading for, and readings not settled yet."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "ts_ms long, seq long, temperature double")
        self.alarm = handle.getValueState("alarm", "temperature double, deadline long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [r for part in rows for r in zip(part["ts_ms"].tolist(), part["seq"].tolist(), part["temperature"].tolist())]
        self.waiting.appendList(new)
        self.handle.registerTimer(max(r[0] for r in new) + self.delay_ms)  # no alert of these rows is due later
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        settled = expiredTimerInfo.getExpiryTimeInMs()
        rows = sorted(tuple(r) for r in self.waiting.get()) if self.waiting.exists() else []
        value, deadline = self.alarm.get() if self.alarm.exists() else (None, None)
        alerts, value, deadline = _watch([r for r in rows if r[0] <= settled], value, deadline, self.delay_ms)
        if deadline is not None and deadline <= settled:
            alerts.append(deadline)
            deadline = None
        later = [r for r in rows if r[0] > settled]
        if later:
            self.waiting.put(later)
        else:
            self.waiting.clear()
        if value is not None:
            self.alarm.update((value, deadline))
        if alerts:
            yield pd.DataFrame({"sensor_id": key[0], "alert_ts_ms": alerts})

    def close(self) -> None:
        pass


def rise_alerts_stream(spark: SparkSession, source: str, root: str, delay_ms: int = 1000, bound_ms: int = 3_600_000,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts of sensors whose temperature did not fall for ``delay_ms`` after a rise.

    Alerts wait for readings up to ``bound_ms`` behind the newest; those further behind
    are left out. When the input ends, alerts still to come are given as well.
    """
    readings = stream_table(spark, source, "sensor_readings", max_files_per_trigger).where("temperature IS NOT NULL")
    timed = settling_stream(readings.select("seq", "sensor_id", "ts_ms", "temperature"), root, "seq", "ts_ms", bound_ms)
    alerts = run_processor(timed, "sensor_id", RiseAlerts(delay_ms), ALERTS, root, "EventTime")

    def finish(key: tuple, waiting: pd.DataFrame, alarm: pd.DataFrame) -> pd.DataFrame:
        value, deadline = alarm[["temperature", "deadline"]].iloc[0] if len(alarm) else (None, None)
        rows = sorted(waiting[["ts_ms", "seq", "temperature"]].itertuples(index=False, name=None))
        due, _, last = _watch(rows, value, None if pd.isna(deadline) else int(deadline), delay_ms)
        due += [] if last is None else [last]
        return pd.DataFrame([(key[0], ts) for ts in due], columns=["sensor_id", "alert_ts_ms"])

    waiting = stored_state(spark, root, "waiting").select("key.sensor_id", "list_element.*").groupBy("sensor_id")
    alarm = stored_state(spark, root, "alarm").select("key.sensor_id", "value.*").groupBy("sensor_id")
    return alerts.unionByName(waiting.cogroup(alarm).applyInPandas(finish, ALERTS))
