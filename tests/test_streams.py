"""Streams give the same final result however the input is cut into
batches, and after a stop and a restart from the checkpoint.

A table is split by its arrival column into files; the job reads one file
per batch, stops after the first part of the files, and resumes when the
rest arrive. The result must equal the reference SQL over the whole table.
"""

from __future__ import annotations

import os
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from eventide.plans import orders, sensors, streams, text
from eventide.streaming import jobs, ordered_streams
from eventide.streaming.runner import EVERY_CONF
from tests.helpers import duck, same_rows


def _split(sf_dir: str, table: str, seq_col: str, parts: int) -> list:
    t = pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).sort_by(seq_col)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _feed(folder: str, pieces: list, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces, start):
        path = os.path.join(folder, f"{i:04d}.parquet")
        pq.write_table(piece, path)
        # Files are read in the order in which they were last changed.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_in_two_goes(run, sf_dir, table, seq_col, parts=4, first=2):
    """Run a job over the first ``first`` files, again with nothing new, then again
    after the rest arrive, from the same checkpoint; return the final output."""
    pieces = _split(sf_dir, table, seq_col, parts)
    feed = tempfile.mkdtemp(prefix="eventide-feed-")
    root = tempfile.mkdtemp(prefix="eventide-job-")
    _feed(feed, pieces[:first], 0)
    run(feed, root)
    run(feed, root)
    _feed(feed, pieces[first:], first)
    return run(feed, root)


def _check(out, sf_dir, sql):
    ok, msg = same_rows(out.toPandas(), duck(sf_dir, sql))
    assert ok, msg


def test_copy_stream_exactly_once(spark, sf001):
    out = _run_in_two_goes(lambda f, r: jobs.copy_stream(spark, f, r, max_files_per_trigger=1),
                           sf001, "sensor_readings", "seq")
    _check(out, sf001, streams.SENSOR_STREAM_CHECKPOINTED_SQL)


def test_hot_items_stream_any_cut(spark, sf001):
    out = _run_in_two_goes(lambda f, r: jobs.hot_items_stream(spark, f, r, max_files_per_trigger=1),
                           sf001, "behavior_log", "offset_id", parts=5, first=2)
    _check(out, sf001, streams.HOT_ITEMS_STREAM_TOP3_SQL)


def test_window_stats_stream_any_cut(spark, sf001):
    out = _run_in_two_goes(lambda f, r: jobs.sensor_window_stats(spark, f, r, max_files_per_trigger=1),
                           sf001, "sensor_readings", "seq", parts=4, first=1)
    _check(out, sf001, streams.SENSOR_WINDOW_STATS_STREAM_SQL)


def test_word_count_stream(spark, sf001):
    out = _run_in_two_goes(lambda f, r: jobs.word_count_stream(spark, f, r, max_files_per_trigger=1),
                           sf001, "text_lines", "line_no", parts=3, first=1)
    _check(out, sf001, text.WORD_COUNT_TOTALS_SQL)


def test_order_status_stream(spark, sf001):
    out = _run_in_two_goes(lambda f, r: jobs.order_status_stream(spark, f, r, max_files_per_trigger=1),
                           sf001, "order_events", "seq", parts=3, first=1)
    _check(out, sf001, orders.ORDER_PAY_TIMER_SQL)


def test_interval_join_stream_any_cut(spark, sf001):
    out = _run_in_two_goes(
        lambda f, r: ordered_streams.interval_join_stream(spark, f, r, max_files_per_trigger=1),
        sf001, "user_actions", "seq", parts=4, first=2)
    _check(out, sf001, streams.INTERVAL_JOIN_STREAM_SQL)


def test_login_stream_any_cut(spark, sf001):
    out = _run_in_two_goes(
        lambda f, r: ordered_streams.login_fail_stream(spark, f, r, max_files_per_trigger=1),
        sf001, "login_events", "seq", parts=4, first=2)
    _check(out, sf001, streams.LOGIN_FAIL_STREAM_SQL)


@pytest.mark.parametrize("parts", [1, 3])
def test_smoke_stream(spark, sf001, parts):
    reads = tempfile.mkdtemp(prefix="eventide-feed-")
    smoke = tempfile.mkdtemp(prefix="eventide-feed-")
    _feed(reads, _split(sf001, "sensor_readings", "seq", parts), 0)
    _feed(smoke, _split(sf001, "smoke_levels", "seq", 1), 0)
    root = tempfile.mkdtemp(prefix="eventide-job-")
    out = ordered_streams.smoke_alert_stream(spark, reads, smoke, root, max_files_per_trigger=1)
    # With every smoke row already in the first batch, each reading sees all
    # earlier smoke rows: the result is the batch alert set.
    _check(out, sf001, sensors.SMOKE_FIRE_ALERT_SQL)


def test_order_stream_emits_unpaid_then_correction(spark):
    # Made-up orders over three batches: "o" is created at 1 s, the clock passes
    # its deadline in batch 2, and its payment arrives in batch 3.
    import pandas as pd
    import pyarrow as pa

    from eventide.streaming.runner import BatchVersions

    batches = [[(0, "o", "create", 1000), (1, "q", "create", 2000)],
               [(2, "q", "pay", 3000), (3, "r", "create", 20_000)],
               [(4, "o", "pay", 25_000)]]
    feed = tempfile.mkdtemp(prefix="eventide-feed-")
    root = tempfile.mkdtemp(prefix="eventide-job-")
    for i, rows in enumerate(batches):
        t = pa.Table.from_pandas(pd.DataFrame(rows, columns=["seq", "order_id", "event_type", "ts_ms"]),
                                 preserve_index=False)
        pq.write_table(t, os.path.join(feed, f"{i:04d}.parquet"))
    final = jobs.order_status_stream(spark, feed, root, max_files_per_trigger=1)
    log = BatchVersions(spark, os.path.join(root, "state")).read_all(
        "status", "order_id string, status string, create_ts_ms bigint, pay_ts_ms bigint, _batch bigint")
    o = [(r["_batch"], r["status"]) for r in log.where("order_id = 'o'").orderBy("_batch").collect()]
    assert o == [(1, "unpaid"), (2, "paid_late")]
    assert {r["order_id"]: r["status"] for r in final.collect()} == {"o": "paid_late", "q": "paid", "r": "unpaid"}


def test_files_out_of_order_are_refused(spark, sf001):
    pieces = _split(sf001, "user_actions", "seq", 3)
    feed, root = tempfile.mkdtemp(prefix="eventide-feed-"), tempfile.mkdtemp(prefix="eventide-job-")
    _feed(feed, [pieces[0], pieces[2]], 0)
    ordered_streams.interval_join_stream(spark, feed, root, max_files_per_trigger=1)
    _feed(feed, [pieces[1]], 2)
    with pytest.raises(Exception, match="must be read in the order of seq"):
        ordered_streams.interval_join_stream(spark, feed, root, max_files_per_trigger=1)


@pytest.mark.parametrize("run,table,seq_col,sql", [
    (jobs.sensor_stores_stream, "sensor_readings", "seq", streams.SENSOR_STORES_STREAM_SQL),
    (jobs.hourly_visitors_stream, "behavior_log", "offset_id", streams.HOURLY_VISITORS_STREAM_SQL),
    (jobs.text_scan_stream, "text_lines", "line_no", streams.TEXT_FILE_SCAN_STREAM_SQL),
    (lambda *a, **k: jobs.sensor_window_stats(*a, **k, late=True), "sensor_readings", "seq",
     streams.SENSOR_WINDOW_LATE_ROWS_SQL)], ids=["stores", "visitors", "text", "late rows"])
def test_stream_any_cut(spark, sf001, run, table, seq_col, sql):
    out = _run_in_two_goes(lambda f, r: run(spark, f, r, max_files_per_trigger=1), sf001, table, seq_col)
    _check(out, sf001, sql)


def test_stream_runs_until_stopped(spark, sf001):
    """Files that arrive while the job runs are taken in; it ends when its query is stopped."""
    pieces = _split(sf001, "text_lines", "line_no", 2)
    feed, root = tempfile.mkdtemp(prefix="eventide-feed-"), tempfile.mkdtemp(prefix="eventide-job-")
    _feed(feed, pieces[:1], 0)

    def wait_for_batch(n):
        end = time.time() + 60
        while not os.path.exists(os.path.join(root, "checkpoint", "commits", str(n))):
            assert time.time() < end
            time.sleep(0.2)

    spark.conf.set(EVERY_CONF, "1 second")
    try:
        with ThreadPoolExecutor(1) as pool:
            job = pool.submit(jobs.text_scan_stream, spark, feed, root)
            try:
                wait_for_batch(0)
                _feed(feed, pieces[1:], 1)
                wait_for_batch(1)
                assert not job.done()
            finally:
                for query in spark.streams.active:
                    query.stop()
            _check(job.result(60), sf001, streams.TEXT_FILE_SCAN_STREAM_SQL)
    finally:
        spark.conf.unset(EVERY_CONF)


def test_window_averages_do_not_depend_on_the_cut(spark, sf001):
    run = lambda parts: sorted(map(tuple, _run_in_two_goes(
        lambda f, r: jobs.sensor_window_stats(spark, f, r, max_files_per_trigger=1), sf001, "sensor_readings", "seq", parts, 1).collect()))
    assert run(1) == run(4)
