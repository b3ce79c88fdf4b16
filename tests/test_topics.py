"""Topic records in Kafka's layout become click-log rows that the parser
takes unchanged, and topics of several partitions give one result however the
partitions interleave (records made up for the test)."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pytest
from eventide.sources.topics import topic_as_log
from eventide.streaming import jobs
from tests.test_streams import _feed

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int")


MINUTE = 60_000
RECORDS = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])


def views(partition, count, seed):
    """Page views whose times mostly rise, some by hours behind."""
    pick, at = random.Random(seed), 0
    out = []
    for offset in range(count):
        at += pick.randint(0, 4)
        minute = at - (pick.randint(60, 200) if pick.random() < 0.1 else pick.randint(0, 3))
        out.append((partition, offset, pick.choice("abcd"), max(0, minute)))
    return out


def counted(partitions):
    """Views per item and window, left out where their own partition had passed the window."""
    counts = collections.Counter()
    for rows in partitions:
        newest = None
        for _, _, item, minute in rows:
            for start in range(minute // 5 * 5 - 55, minute // 5 * 5 + 1, 5):
                if newest is None or start + 60 > newest:
                    counts[start * MINUTE, item] += 1
            newest = minute if newest is None else max(newest, minute)
    return counts


@pytest.mark.parametrize("cuts", [[(0, 400)], [(0, 100), (100, 110), (110, 400)]])
def test_topic_of_two_partitions(spark, cuts):
    partitions = [views(0, 400, 1), views(1, 400, 2)]
    feed, root = (tempfile.mkdtemp(prefix="eventide-feed-") for _ in range(2))
    schema = spark.createDataFrame([], KAFKA_SCHEMA).schema
    run = lambda: jobs.hot_items_stream(spark, None, root, n=9, partitions=2, log_stream=topic_as_log(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)))
    for i, (low, high) in enumerate(cuts):
        # The second partition runs ahead or lags, and is silent at times.
        rows = [*partitions[0][low:high], *(partitions[1][2 * low:2 * high] if high < 400 else partitions[1][2 * low if low else 0:])]
        batch = [(None, f"u,{item},c,pv,{minute * 60}".encode(), "t", p, o, dt.datetime(2023, 11, 20, tzinfo=dt.timezone.utc), 0)
                 for p, o, item, minute in rows]
        _feed(feed, [pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), RECORDS)], schema=RECORDS)], i)
        result = run()
    assert {(r["window_start_ms"], r["item_id"]): r["view_count"] for r in result.collect()} == counted(partitions)
    assert result.count() == len(counted(partitions)) and os.path.isdir(root)
