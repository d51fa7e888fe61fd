"""The eight-lot, four-sensor golden load and every analysis over it.

The CSV below is made up for the test. Expected values are worked out by
hand from the definitions: lots are numbered in file order, each sensor
falls in its own process step, and missing cells (empty or NaN) are NULL.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotlens.operators import quality, sensors as sensor_ops, trace, yields
from lotlens.plans import star
from lotlens.sources.wide import read_wide_csv

GOLDEN_CSV = """Time,0,1,2,3,Pass/Fail
2008-06-29 08:00:00,10,1,,-1,-1
2008-06-30 09:00:00,12,,,1,-1
2008-06-30 23:59:59,14,,,-1,-1
2008-07-01 00:00:00,30,,,1,1
2008-07-01 12:00:00,10,3,,-1,-1
2008-07-05 10:00:00,34,,NaN,1,1
2008-08-01 00:00:00,12,2,5,-1,-1
2008-09-01 00:00:00,14,2,,1,-1
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    path = os.path.join(folder, "secom.csv")
    with open(path, "w") as f:
        f.write(GOLDEN_CSV)
    root = os.path.join(folder, "star")
    wide = read_wide_csv(spark, path, time_col="Time", label_col="Pass/Fail")
    readings = star.load_wide_to_star(spark, wide, root, load_time="2025-01-01 00:00:00")
    return {
        "sensors": star.read_star(spark, root, star.SENSORS),
        "lots": star.read_star(spark, root, star.LOTS),
        "readings": readings,
    }


def col(df, name):
    return [r[name] for r in df.collect()]


def test_load_counts(golden):
    r = golden["readings"]
    assert r.count() == 32
    assert r.where(F.col("value").isNull()).count() == 11
    assert sorted(col(golden["lots"], "lot_code")) == [f"LOT0000{i}" for i in range(1, 9)]
    assert col(golden["sensors"].orderBy("sensor_id"), "process_step") == [
        "Photolithography",
        "Etching",
        "CVD",
        "PVD",
    ]


def test_summary(golden):
    row = trace.dataset_summary(golden["sensors"], golden["lots"], golden["readings"]).collect()[0]
    assert tuple(row) == (4, 8, 32, dt.date(2008, 6, 29), dt.date(2008, 9, 1))


def test_yields(golden):
    lots = golden["lots"]
    assert tuple(yields.overall_yield(lots).collect()[0]) == (8, 6, 2, 75.0)
    aug = yields.yield_in_range(lots, "2008-08-01 00:00:00", "2008-09-01 00:00:00").collect()[0]
    assert tuple(aug) == (1, 1, 100.0)
    empty = yields.yield_in_range(lots, "2009-01-01 00:00:00", "2009-02-01 00:00:00").collect()[0]
    assert tuple(empty) == (0, None, None)
    assert col(yields.daily_yield(lots), "yield_pct") == [100.0, 100.0, 50.0, 0.0, 100.0, 100.0]
    change = yields.monthly_yield_change(lots)
    assert col(change, "yield_pct") == [100.0, 33.33, 100.0, 100.0]
    assert col(change, "yield_change") == [None, -66.67, 66.67, 0.0]
    bw = yields.best_worst_month(lots).collect()[0]
    assert (bw["worst_month"], bw["best_month"]) == ("2008-07", "2008-06")
    half = yields.half_year_yield(lots).collect()
    assert [tuple(r) for r in half] == [("H1 2008", 3, 100.0, None), ("H2 2008", 5, 60.0, -40.0)]
    assert col(yields.rolling_yield(lots), "rolling_3d") == [100.0, 100.0, 83.33, 50.0, 50.0, 66.67]
    ex = yields.yield_excursions(lots).collect()
    assert [(r["event_date"], r["drop_pct"]) for r in ex] == [
        (dt.date(2008, 7, 1), -16.67),
        (dt.date(2008, 7, 5), -33.33),
    ]


def test_sensor_stats(golden):
    s = sensor_ops.sensor_stats(golden["sensors"], golden["readings"], golden["lots"])
    assert [tuple(r) for r in s.collect()] == [
        ("S001", "Photolithography", 8, 0, 12.0, 32.0, 9.4415),
        ("S002", "Etching", 4, 4, 2.0, None, 0.8165),
        ("S003", "CVD", 1, 7, 5.0, None, None),
        ("S004", "PVD", 8, 0, -0.3333, 1.0, 1.069),
    ]
    deltas = sensor_ops.top_sensor_deltas(golden["sensors"], golden["readings"], golden["lots"])
    assert [tuple(r) for r in deltas.collect()] == [("S001", "Photolithography", 20.0), ("S004", "PVD", 1.3333)]
    gap = sensor_ops.pass_fail_gap(golden["sensors"], golden["readings"], golden["lots"])
    assert col(gap, "sensor_code") == ["S001", "S004", "S002", "S003"]
    assert col(gap, "abs_diff") == [20.0, 1.3333, None, None]
    cv = sensor_ops.top_cv_per_step(golden["sensors"], golden["readings"])
    assert [(r["sensor_code"], r["cv"]) for r in cv.orderBy("sensor_code").collect()] == [
        ("S001", 0.5554),
        ("S002", 0.4082),
    ]


def test_missing_data(golden):
    s, r, lots = golden["sensors"], golden["readings"], golden["lots"]
    assert [tuple(x) for x in quality.unreliable_sensors(s, r).collect()] == [("S003", "CVD", 87.5)]
    assert col(quality.worst_sensors(s, r), "sensor_code") == ["S003", "S002", "S001", "S004"]
    share = {x["process_step"]: (x["bad_sensors"], x["total_sensors"]) for x in quality.bad_sensor_share(s, r).collect()}
    assert share == {"CVD": (1, 1), "Photolithography": (0, 1), "Etching": (0, 1), "PVD": (0, 1)}
    dirty = quality.dirtiest_lots(r, lots, k=3).collect()
    assert [(x["lot_code"], x["null_count"], x["null_pct"]) for x in dirty] == [
        ("LOT00002", 2, 50.0),
        ("LOT00003", 2, 50.0),
        ("LOT00004", 2, 50.0),
    ]


def test_lot_trace(golden):
    got = trace.lot_readings(golden["lots"], golden["readings"], golden["sensors"], "LOT00006")
    assert col(got, "value") == [34.0, None, None, 1.0]
    assert trace.lot_info(golden["lots"], "NOPE").count() == 0
    one = trace.lot_readings(golden["lots"], golden["readings"], golden["sensors"], "LOT00006", "PVD")
    assert col(one, "sensor_code") == ["S004"]
