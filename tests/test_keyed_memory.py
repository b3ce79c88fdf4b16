"""A key's waiting rows are read a part at a time, however many there are."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pandas as pd

from eventide.functions.udfs import KeyedProcessFunction
from eventide.streaming import keyed


class _State(dict):
    """State of one key in memory, which notes how many rows were read."""

    read = 0
    exists, updateValue, removeKey = dict.__len__, dict.__setitem__, dict.pop

    def getValue(self, at):
        self.read += len(self[at][0])
        return self[at]

    def get(self):
        return self["all"]

    def put(self, values):
        self["all"] = values

    update = put

    def appendList(self, values):
        self["all"] = [*self.setdefault("all", []), *values]


class _Echo(KeyedProcessFunction):
    def process(self, ctx, input_name, row):
        ctx.emit(ctx.now, row)


def test_due_rows_of_a_key_are_merged_in_parts(monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_OUTPUT", 50)
    states, timers = {}, []
    state = lambda name, *schema: states.setdefault(name, _State())
    job = keyed._Processor(_Echo, ["ts", "row"])
    job.init(SimpleNamespace(getValueState=state, getListState=state, getMapState=state, registerTimer=timers.append))
    times = random.Random(1).sample(range(10_000), 6000)
    batch = lambda part: pd.DataFrame({"ts": part, "priority": 0, "seq": part, "input": "a", "row": [str(t) for t in part]})
    list(job.handleInputRows(("k",), iter([batch(times[:2000]), batch(times[2000:4000])]), None))
    list(job.handleInputRows(("k",), iter([batch(times[4000:])]), None))
    assert min(timers) == min(times)

    def fire(watermark):
        got, ahead = [], 0
        before = states["waiting"].read
        for out in job.handleExpiredTimer(("k",), SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark), None):
            got += out["ts"].tolist()
            ahead = max(ahead, states["waiting"].read - before - len(got))
        return got, ahead

    for low, high in ((-1, 7000), (7000, 10_000)):
        got, ahead = fire(high)
        assert got == sorted(t for t in times if low < t <= high)
        assert ahead <= 3 * keyed.ROWS_PER_PART
    assert not states["waiting"]
