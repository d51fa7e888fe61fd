"""Physical plans: filters reach the scan, no Python runs on the data path,
the readings are shuffled once per job, and results do not depend on the
number of shuffle partitions."""

from __future__ import annotations

import pytest

from lotlens.plans import jobs

from tests.conftest import sample
from tests.helpers import bag, rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_filter_is_pushed_to_the_scan(spark):
    text = plan_text(jobs.yield_in_range(spark, sample("sf0.001")))
    assert "PushedFilters: [IsNotNull(measure_time), GreaterThanOrEqual(measure_time," in text
    # The plan text cuts long filter lists; the upper bound follows.
    assert "LessThan(measure_tim" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.unreliable_sensors(spark, sample("sf0.001")))
    assert "ReadSchema: struct<id:bigint,lot_id:bigint,sensor_id:int,value:double>" in text
    assert "loaded_at" not in text


@pytest.mark.parametrize(
    "name",
    ["sensor_stats", "pass_fail_gap", "step_health", "dirtiest_lots", "top_cv_per_step", "monthly_step_null_rate"],
)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sample("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_lot_lookup_broadcasts_the_chosen_lot(spark):
    df = jobs.lot_readings(spark, sample("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "LeftSemi" in final


def test_readings_exchange_is_reused(spark):
    df = jobs.sensor_stats(spark, sample("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [
        line
        for line in final.splitlines()
        if "Exchange hashpartitioning(lot_id" in line and ", id#" in line and "ReusedExchange" not in line
    ]
    assert len(shuffles) == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize("name", ["sensor_stats", "daily_yield", "worst_sensor_per_step", "yield_by_lot_null_band"])
def test_results_do_not_depend_on_partitioning(spark, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(job(spark, sample("odd")))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(job(spark, sample("odd")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert bag(a) == bag(b)


def test_outlier_limits_without_broadcast_give_the_same_rows(spark, monkeypatch):
    # Above the row bound the limits are not marked for broadcast; with
    # Spark's own broadcasting off too, the join runs as a sort-merge join.
    from lotlens.operators import joins

    folder = sample("odd")
    broadcast = rows_of(jobs.sensor_out_of_control(spark, folder))
    monkeypatch.setattr(joins, "BROADCAST_DIMENSION_ROWS", 0)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.sensor_out_of_control(spark, folder)
        shuffled = rows_of(df)
        text = plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    assert shuffled == broadcast
