"""Sensor timelines, against SQL and on small timelines made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from lotlens.operators import timelines
from lotlens.plans import jobs
from lotlens.sources.tables import SENSOR_READINGS_SCHEMA, readings_once

from tests.conftest import duck_for, sample


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_level_shifts_match_reference_sql(spark, folder):
    # The means are not rounded, so they can differ in the last bits.
    got = sorted(tuple(r) for r in jobs.sensor_level_shifts(spark, sample(folder)).collect())
    expected = sorted(duck_for(sample(folder)).sql(timelines.SENSOR_LEVEL_SHIFTS_SQL).fetchall())
    assert [r[:6] + r[8:] for r in got] == [r[:6] + r[8:] for r in expected]
    for mine, other in zip(got, expected):
        assert mine[6:8] == pytest.approx(other[6:8], rel=1e-9)


def _sensor(spark, values, per_day=4):
    """One sensor's timeline, some readings a day."""
    start = dt.datetime(2024, 1, 1)
    rows = [
        (i, i, 1, v, start + dt.timedelta(days=i // per_day, minutes=i % per_day), start) for i, v in enumerate(values)
    ]
    sensors = spark.createDataFrame([(1, "S001", "CVD")], "sensor_id int, sensor_code string, process_step string")
    return sensors, spark.createDataFrame(rows, SENSOR_READINGS_SCHEMA)


def test_dead_periods_go_on_over_days(spark):
    # Ten missing, nine equal, one other, ten equal zeros of both signs, a day that ends as it starts.
    values = [None] * 10 + [5.0] * 9 + [6.0] + [0.0, -0.0] * 5 + [7.0, 8.0, 7.0] + [7.0] * 8
    rows = timelines.sensor_dead_periods(*_sensor(spark, values)).collect()
    assert sorted((r.first_reading_id, r.n_readings, r.frozen_value) for r in rows) == [(0, 10, None), (20, 10, 0.0)]
    rows = timelines.sensor_dead_periods(*_sensor(spark, values), min_readings=9).collect()
    assert sorted(r.first_reading_id for r in rows) == [0, 10, 20, 32]


def test_level_shift_is_where_the_level_changes(spark):
    (row,) = timelines.sensor_level_shifts(*_sensor(spark, [1.0] * 11 + [None, float("inf")] + [3.0] * 9)).collect()
    assert (row.shift_time, row.n_before, row.n_after) == (dt.datetime(2024, 1, 4, 0, 1), 11, 9)
    assert (row.mean_before, row.mean_after, row.explained) == (pytest.approx(1.0), pytest.approx(3.0), 1.0)
    assert timelines.sensor_level_shifts(*_sensor(spark, [2.0] * 9)).isEmpty()


def test_level_shifts_shuffle_the_readings_twice(spark, scratch):
    sensors, readings = _sensor(spark, [1.0] * 11 + [3.0] * 9)
    readings.write.parquet(f"{scratch}/readings")
    shifts = timelines.sensor_level_shifts(sensors, readings_once(spark.read.parquet(f"{scratch}/readings")))
    shifts.collect()
    plan = shifts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Once to remove copies, once by sensor and day; the days' sums are joined the same way.
    assert len(re.findall(r"- Exchange hashpartitioning\(lot_id", plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(sensor_id#\d+, day#\d+, \d+\), REPARTITION_BY_COL", plan)) == 2
