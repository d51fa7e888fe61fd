"""Readings change a month at a time, and loads are checked in one pass. The rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotlens.operators.validate import validate_numbered
from lotlens.plans import star, tables
from lotlens.sources import versioned
from lotlens.sources.tables import SENSOR_READINGS_SCHEMA


def _readings(spark, *rows):
    """Readings from (id, lot, sensor, value, month, day of arrival)."""
    data = [
        (i, lot, sensor, value, month and dt.datetime(2024, month, 1), dt.datetime(2024, 12, day))
        for i, lot, sensor, value, month, day in rows
    ]
    return spark.createDataFrame(data, SENSOR_READINGS_SCHEMA)


def _star(spark, root, readings):
    sensors = spark.createDataFrame([(1, "S001"), (2, "S002")], "sensor_id int, sensor_code string")
    lots = spark.createDataFrame([(n, f"LOT{n}") for n in (1, 2, 3)], "lot_id long, lot_code string")
    star.publish_star(spark, root, sensors, lots, readings)


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_deleting_a_lot_leaves_other_months_as_written(spark, scratch):
    rows = [(1, 1, 1, 1.0, 1, 1), (2, 2, 1, 2.0, 2, 1), (3, 3, 1, 3.0, 2, 1), (4, 3, 2, 4.0, 3, 1), (5, 9, 2, 5.0, None, 1)]
    _star(spark, scratch, _readings(spark, *rows))
    (written,) = versioned.latest_manifest(spark, scratch).tables[star.READINGS]
    assert _ids(star.cascade_delete(spark, scratch, lot_ids=[2, 77])) == [1, 3, 4, 5]
    after = versioned.latest_manifest(spark, scratch).tables
    kept = [p for p in after[star.READINGS] if p.startswith(written)]
    assert sorted(p.rpartition("=")[2] for p in kept) == ["2024-01", "2024-03", "__HIVE_DEFAULT_PARTITION__"]
    assert len(after[star.READINGS]) == 4
    assert star.read_star(spark, scratch, star.LOTS).count() == 2
    # Sensors were listed again, and a second delete works on single month folders.
    assert _ids(star.cascade_delete(spark, scratch, sensor_ids=[2])) == [1, 3]
    assert star.read_star(spark, scratch, star.SENSORS).count() == 1
    assert _ids(star.cascade_delete(spark, scratch, lot_ids=[5])) == [1, 3]
    nothing = star.cascade_delete(spark, scratch, lot_ids=[1, 3])
    assert nothing.count() == 0 and nothing.columns == SENSOR_READINGS_SCHEMA.names


def test_a_merge_rewrites_only_months_it_touches(spark, scratch):
    tables.merge_readings(spark, _readings(spark, (1, 1, 1, 1.0, 1, 1), (2, 2, 1, 2.0, 2, 1), (3, 3, 1, 3.0, 3, 1)), scratch)
    (first,) = versioned.latest_manifest(spark, scratch).tables[star.READINGS]
    # Lot 1 is measured again in April: its January reading goes. Lot 2's is too old to count.
    merged = tables.merge_readings(spark, _readings(spark, (4, 1, 1, float("nan"), 4, 2), (5, 2, 1, 9.0, 4, 1)), scratch)
    assert sorted((r.lot_id, r.id, r.value) for r in merged.collect()) == [(1, 4, None), (2, 5, 9.0), (3, 3, 3.0)]
    folders = versioned.latest_manifest(spark, scratch).tables[star.READINGS]
    assert [p for p in folders if p.startswith(first)] == [f"{first}/month=2024-03"]


def test_merged_readings_are_not_shuffled_again_for_their_layout(spark, scratch, monkeypatch):
    plans, layout = [], star.readings_layout

    def observed(*args):
        rows = layout(*args)
        plans.append(rows._jdf.queryExecution().toString())
        return rows

    monkeypatch.setattr(star, "readings_layout", observed)
    assert _ids(tables.merge_readings(spark, _readings(spark, (1, 1, 1, 1.0, 1, 1), (2, 1, 1, 2.0, 1, 2)), scratch)) == [2]
    assert len(plans) == 1 and "rangepartitioning" not in plans[0]


def test_an_empty_merge_and_an_empty_star(spark, scratch):
    nothing = _readings(spark, (1, 1, 1, 1.0, 1, 1)).limit(0)
    assert tables.merge_readings(spark, nothing, scratch).count() == 0
    assert _ids(tables.merge_readings(spark, _readings(spark, (1, 1, 1, 1.0, 1, 1)), scratch)) == [1]
    assert _ids(tables.merge_readings(spark, nothing, scratch)) == [1]


N_SENSORS = 130


@pytest.fixture(scope="module")
def load(spark):
    """A right load of lots 5 to 7 with 130 sensors each."""
    time = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("measure_time")
    text = F.lit("x")
    sensors = spark.range(1, N_SENSORS + 1).select(
        F.col("id").cast("int").alias("sensor_id"), F.col("id").cast("string").alias("sensor_code"),
        text.alias("sensor_name"), text.alias("process_step"), text.alias("unit"),
    )
    lots = spark.range(5, 8).select(F.col("id").alias("lot_id"), F.col("id").cast("string").alias("lot_code"), time, F.lit(1).alias("pass_fail"))
    readings = lots.select("lot_id").crossJoin(sensors.select("sensor_id")).select(
        ((F.col("lot_id") - 1) * N_SENSORS + F.col("sensor_id")).alias("id"), "lot_id", "sensor_id", F.lit(1.0).alias("value"), time
    )
    return sensors, lots, readings


def _broken(sensors, lots, readings):
    report = validate_numbered(sensors, lots, readings, N_SENSORS, 5, 7).collect()
    return {(r.table_name, r.rule): r.violations for r in report if r.violations}


def test_one_pass_finds_each_fault(load):
    sensors, lots, readings = load
    assert _broken(*load) == {}
    one = readings.where("lot_id = 6 and sensor_id = 65")
    assert _broken(sensors, lots, readings.unionByName(one)) == {("sensor_data", "pair_unique"): 1}
    wrong = readings.withColumn("id", F.when(F.col("id") == 700, 701).otherwise(F.col("id")))
    assert _broken(sensors, lots, wrong) == {("sensor_data", "id_of_pair"): 1}
    elsewhere = one.withColumn("lot_id", F.lit(8).cast("long")).withColumn("id", F.lit(7 * N_SENSORS + 65).cast("long"))
    assert _broken(sensors, lots, readings.unionByName(elsewhere)) == {("sensor_data", "fk_lot"): 1}
    assert _broken(sensors.where("sensor_id <> 3"), lots, readings) == {("sensors", "numbered"): 1}
    untimed = readings.withColumn("measure_time", F.when(F.col("id") != 700, F.col("measure_time")))
    assert _broken(sensors, lots, untimed) == {("sensor_data", "not_null"): 1}


def test_load_checks_shuffle_no_readings(load, spark):
    """Readings meet an exchange only after they are packed by lot, 64 at a time."""
    sensors, lots, readings = load
    plan = validate_numbered(sensors, lots, readings, N_SENSORS, 5, 7)._jdf.queryExecution().executedPlan().toString()
    by_lot = [line for line in plan.splitlines() if "hashpartitioning(lot_id" in line and "_groupingexpression" in line]
    assert len(by_lot) == 1
    assert "hashpartitioning(id#" not in plan and "SortAggregate" not in plan
