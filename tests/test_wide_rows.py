"""Lots as rows of equal width, pairs of sensors, the latest reading and the refresh
from feeds. Readings here are made up for the tests."""

from __future__ import annotations

import glob
import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from lotlens.operators.cells import latest_readings
from lotlens.operators.joins import join_lots
from lotlens.operators.wide_rows import sensor_pair_correlation, wide_lots
from lotlens.plans import feeds, star
from lotlens.sources import tables as t
from lotlens.sources import versioned as store
from lotlens.sources.wide import read_wide_csv

from tests.conftest import sample

DAY = datetime(2024, 3, 1)


def reading_rows(cells):
    """Readings for ``{(lot, sensor): value}``."""
    return [(n, lot, sensor, value, DAY, DAY) for n, ((lot, sensor), value) in enumerate(cells.items(), 1)]


def test_latest_reading_without_sorting(spark):
    late = DAY + timedelta(microseconds=1)
    rows = [(-5, 1, 1, 1.0, DAY, late), (9 * 10**18, 1, 1, 2.0, DAY, DAY), (-6, 1, 1, 3.0, DAY, late), (7, 1, 2, None, DAY, late), (6, 1, 2, 4.0, DAY, late)]
    df = latest_readings(spark.createDataFrame(rows, t.SENSOR_READINGS_SCHEMA), "id", "value", "measure_time")
    assert sorted((r.sensor_id, r.id, r.value) for r in df.collect()) == [(1, -5, 1.0), (2, 7, None)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan


def test_busy_lots_join_like_others(spark):
    readings = spark.range(5000).select((F.col("id") % 7 * (F.col("id") % 3)).alias("lot_id"), "id").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) lot_id, -1L id"))
    lots = spark.createDataFrame([(n, f"L{n}") for n in range(0, 13, 2)], "lot_id long, code string")
    for how in ("inner", "left", "left_semi"):
        expected = sorted(map(str, readings.join(lots, "lot_id", how).collect()))
        assert sorted(map(str, join_lots(readings, lots, 300, how).collect())) == expected


def test_exported_csv_gives_back_the_loaded_cells(spark, scratch):
    wide = t.wide_measurements(spark, sample("sf0.001"))
    star.load_wide_to_star(spark, wide, f"{scratch}/star")
    sensors, lots, readings = (star.read_star(spark, f"{scratch}/star", n) for n in (star.SENSORS, star.LOTS, star.READINGS))
    rows = star.publish_wide_table(spark, sensors, lots, readings.withColumn("loaded_at", F.col("measure_time")), f"{scratch}/wide")
    cells = [[None if v is None or math.isnan(v) else v for v in r[1:-1]] for r in wide.collect()]
    assert [r.sensor_values for r in rows.orderBy("lot_id").collect()] == cells
    (path,) = store.latest_manifest(spark, f"{scratch}/wide").tables[star.WIDE_CSV]
    back = read_wide_csv(spark, path, "Time", "Pass/Fail").orderBy("__file_position__").collect()
    assert [list(r[2:-1]) for r in back] == cells
    assert [(r.time_text, r.pass_fail) for r in back] == [(r.time_text, r.pass_fail) for r in wide.collect()]


def test_wide_lots_without_readings_or_sensors(spark):
    sensors = spark.createDataFrame([(3,), (1,), (8,)], "sensor_id int")
    lots = spark.createDataFrame([(1,), (2,), (3,)], "lot_id long")
    readings = spark.createDataFrame(reading_rows({(1, 8): 5.0, (1, 4): 1.0, (2, 1): math.nan, (2, 3): math.inf, (9, 1): 1.0}), t.SENSOR_READINGS_SCHEMA)
    got = {r.lot_id: r.sensor_values for r in wide_lots(sensors, lots, readings).collect()}
    assert got == {1: [None, None, 5.0], 2: [None, math.inf, None], 3: [None] * 3}
    assert {tuple(r.sensor_values) for r in wide_lots(sensors.limit(0), lots, readings).collect()} == {()}


def test_pair_correlation_over_common_lots(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(60, 9)) * [1, 1e-3, 1e6, 1, 1, 1, 1, 1, 1] + [0, 5, 1e7, 0, 0, 0, 3, 0, 0]
    x[:, 3] = 2 * x[:, 0] + 1
    x[:, 4] = 0.1 + 0.2  # constant
    x[2:, 5] = np.nan  # two lots only
    x[:30, 6] = 7.3  # constant where the next sensor has values
    x[30:, 7] = np.inf
    x[draw.random(x.shape) < 0.2] = np.nan
    cells = {(lot, sensor + 1): float(v) for (lot, sensor), v in np.ndenumerate(x)}
    expected = {}
    for a in range(9):
        for b in range(a + 1, 9):
            common = np.isfinite(x[:, a]) & np.isfinite(x[:, b])
            p, q = x[common, a], x[common, b]
            if common.any():
                value = np.corrcoef(p, q)[0, 1] if len(set(p)) > 1 and len(set(q)) > 1 else None
                expected[a + 1, b + 1] = (int(common.sum()), value)
    sensors = spark.range(1, 12).selectExpr("cast(id as int) sensor_id")
    lots = spark.range(60).selectExpr("id lot_id")
    got = sensor_pair_correlation(sensors, lots, spark.createDataFrame(reading_rows(cells), t.SENSOR_READINGS_SCHEMA)).collect()
    assert {(r.sensor_a, r.sensor_b): r.n_lots for r in got} == {k: n for k, (n, _) in expected.items()}
    for r in got:
        value = expected[r.sensor_a, r.sensor_b][1]
        assert r.correlation == (None if value is None else pytest.approx(value, abs=1e-4)), r


def test_refresh_accounts_for_every_row_and_publishes_all_at_once(spark, scratch):
    folder = sample("odd")
    sensors, lots, readings = t.sensor_master(spark, folder), t.lot_register(spark, folder), t.sensor_readings(spark, folder)
    counts = feeds.refresh_star(spark, sensors, lots, readings, scratch).groupBy("table_name").agg(F.sum("n_rows")).collect()
    assert dict(map(tuple, counts)) == {"sensors": sensors.count(), "lots": lots.count(), "sensor_data": readings.count()}
    manifest = store.latest_manifest(spark, scratch)
    assert manifest.version == 1 and {*manifest.tables} == {"sensors", "lots", "readings", *feeds.HELD_BACK.values(), feeds.DAILY_YIELD, feeds.SENSOR_STATS}
    held = store.read_published(spark, scratch, "held_back_readings")
    loaded = star.read_star(spark, scratch, star.READINGS)
    assert held.agg(F.sum("n_rows")).first()[0] + loaded.count() == readings.count()
    # Every row of the feed is stored in one month folder, once.
    by_month = glob.glob(f"{scratch}/segments/**/month=*/*.parquet", recursive=True)
    assert sum(parquet.read_metadata(path).num_rows for path in by_month) == readings.count()
    assert loaded.columns == readings.columns and loaded.where("isnan(value)").count() == 0
    assert store.read_published(spark, scratch, feeds.DAILY_YIELD).count() == loaded.sparkSession.read.parquet(*manifest.tables["lots"]).select(F.to_date("measure_time")).distinct().count()


def test_a_lot_without_verdict_waits_in_the_held_back_rows(spark, scratch):
    sensors = spark.createDataFrame([(1, "S001", "one", "CVD", None, None), (2, "S002", "x" * 101, "CVD", None, None)], t.SENSOR_MASTER_SCHEMA)
    lots = spark.createDataFrame([(1, "A", DAY, -1, DAY), (2, "B", DAY, None, DAY), (3, "C", DAY, 1, DAY), (4, "C", DAY, 1, DAY)], t.LOT_REGISTER_SCHEMA)
    cells = {(1, 1): 1.0, (1, 2): 2.0, (2, 1): 3.0, (4, 1): 4.0}
    readings = spark.createDataFrame(reading_rows(cells) * 2, t.SENSOR_READINGS_SCHEMA)
    got = {(r.table_name, r.outcome): r.n_rows for r in feeds.refresh_star(spark, sensors, lots, readings, scratch).collect()}
    assert {k: n for k, n in got.items() if n} == {
        ("sensors", "rejected"): 1, ("sensors", "loaded"): 1, ("lots", "rejected"): 3, ("lots", "loaded"): 1,
        ("sensor_data", "repeated"): 4, ("sensor_data", "no_lot"): 2, ("sensor_data", "no_sensor"): 1, ("sensor_data", "loaded"): 1,
    }
    assert len(got) == 10


def test_a_refresh_without_loadable_readings_publishes_an_empty_table(spark, scratch):
    sensors = spark.createDataFrame([(1, "S001", "one", "CVD", None, None)], t.SENSOR_MASTER_SCHEMA)
    lots = spark.createDataFrame([(1, "A", DAY, -1, DAY)], t.LOT_REGISTER_SCHEMA)
    readings = spark.createDataFrame(reading_rows({(2, 1): 1.0}) * 3, t.SENSOR_READINGS_SCHEMA)
    got = {r.outcome: r.n_rows for r in feeds.refresh_star(spark, sensors, lots, readings, scratch).collect() if r.table_name == "sensor_data"}
    assert got == {"repeated": 2, "no_lot": 1, "no_sensor": 0, "superseded": 0, "loaded": 0}
    assert star.read_star(spark, scratch, star.READINGS).count() == 0
    held = store.read_published(spark, scratch, "held_back_readings").collect()
    assert sorted((r.outcome, r.id, r.n_rows) for r in held) == [("no_lot", 1, 1), ("repeated", 1, 2)]
