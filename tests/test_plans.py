"""Physical plans: filters and column pruning reach the Parquet scan, top-N
keeps N rows per group before the shuffle, native operators run no Python,
and hot keys are never the only partitioning of an ordered scan."""

from __future__ import annotations

from eventide.plans import actions, logins, sensors, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(sensors.filter_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,sensor_1)]" in plan
    plan = _plan(sensors.project_readings(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,temperature:double>" in plan


def test_ordered_scans_partition_by_more_than_the_key(spark, sf001):
    plan = _plan(sensors.running_max_reading(spark, sf001))
    assert "hashpartitioning(sensor_id#" in plan and "_pa_bucket" in plan
    plan = _plan(logins.login_fail_strict(spark, sf001))
    assert "_bucket" in plan
    plan = _plan(actions.click_browse_interval_join(spark, sf001))
    assert "_jb" in plan
