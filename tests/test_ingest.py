"""Load steps on rows built here, including odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotlens.operators import ingest
from lotlens.operators.validate import validate_constraints
from lotlens.plans import star
from lotlens.sources import versioned
from lotlens.sources.wide import MISSING, POSITION, read_wide_csv, with_file_position, with_packed_sensors

from tests.conftest import sample


def _write_csv(folder, name, rows, n_sensors=3):
    header = "Time," + ",".join(str(i) for i in range(n_sensors)) + ",Pass/Fail"
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(r + "\n")
    return path


def test_numbering_is_independent_of_splits(spark, scratch):
    rows_a = [f"2024-01-{1 + i % 28:02d} 00:00:00,{i},{i * 2},,-1" for i in range(400)]
    rows_b = [f"2024-02-{1 + i % 28:02d} 00:00:00,{1000 + i},,NaN,1" for i in range(300)]
    _write_csv(scratch, "a.csv", rows_a)
    _write_csv(scratch, "b.csv", rows_b)
    seen = []
    for max_bytes in ["1024", "4096", "134217728"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        df = read_wide_csv(spark, scratch, time_col="Time", label_col="Pass/Fail")
        got = {r[POSITION]: r["0"] for r in df.select(POSITION, "0").collect()}
        seen.append(got)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = {i + 1: float(i) for i in range(400)} | {401 + i: float(1000 + i) for i in range(300)}
    for got in seen:
        assert got == expected


def test_missing_forms_and_rejected_lines(spark, scratch):
    # Cells and broken lines made up for the test.
    day = "2024-01-01 00:00:00"
    _write_csv(scratch, "good.csv", [f"{day},{m},-1.5e3,.5,-1" for m in ("", *MISSING)])
    rows = with_packed_sensors(read_wide_csv(spark, scratch, "Time", "Pass/Fail")).orderBy("row_pos").collect()
    assert [tuple(r) for r in rows] == [(n, day, -1, [None, -1500.0, 0.5]) for n in range(1, len(MISSING) + 2)]
    for n, line in enumerate([f"{day},x,1,2,-1", f"{day},1d,1,2,-1", f"{day},1,2,3,bad", f"{day},1,2,-1", f"{day},1,2,3,-1,4"]):
        folder = os.path.join(scratch, f"bad{n}")
        os.makedirs(folder)
        _write_csv(folder, "bad.csv", [line])
        with pytest.raises(Exception, match="(?i)not a number|malformed|parse"):
            with_packed_sensors(read_wide_csv(spark, folder, "Time", "Pass/Fail")).collect()


def test_parquet_numbering_follows_file_rows(spark):
    path = os.path.join(sample("sf0.01"), "wide_measurements.parquet")
    numbered = with_file_position(spark.read.parquet(path)).select("row_pos", "time_text")
    import duckdb

    exp = duckdb.connect().sql(
        f"SELECT file_row_number + 1, time_text FROM read_parquet('{path}', file_row_number = true)"
    ).fetchall()
    assert sorted(tuple(r) for r in numbered.collect()) == sorted(exp)


def test_codes_widen(spark):
    s = ingest.build_sensors(spark, 1000).orderBy("sensor_id").collect()
    assert s[0]["sensor_code"] == "S001" and s[-1]["sensor_code"] == "S1000"
    assert s[12]["process_step"] == "Photolithography" and s[8]["unit"] == "Celsius"
    assert s[-1]["sensor_name"] == "Sensor 1000"


def test_nan_to_null_keeps_other_values(spark):
    df = spark.createDataFrame(
        [(1, float("nan")), (2, None), (3, float("inf")), (4, float("-inf")), (5, -0.0), (6, 1.5)],
        "id long, value double",
    )
    got = {r["id"]: r["value"] for r in ingest.nan_to_null(df).collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == float("inf") and got[4] == float("-inf") and got[6] == 1.5
    assert str(got[5]) == "-0.0"


def test_resolve_keys_fails_on_unknown_code(spark):
    lots = spark.createDataFrame([(10, "L1"), (11, "L2")], "lot_id long, lot_code string")
    sensors = spark.createDataFrame([(1, "S001")], "sensor_id int, sensor_code string")
    good = spark.createDataFrame([(1, "L1", "S001", 2.0), (2, "L2", "S001", None)], "id long, lot_code string, sensor_code string, value double")
    assert sorted(tuple(r) for r in ingest.resolve_keys(good, lots, sensors).collect()) == [
        (1, 10, 1, 2.0),
        (2, 11, 1, None),
    ]
    bad = spark.createDataFrame([(3, "l1", "S001", 1.0)], "id long, lot_code string, sensor_code string, value double")
    with pytest.raises(Exception, match="unknown lot code"):
        ingest.resolve_keys(bad, lots, sensors).collect()


def test_validation_reports_each_rule(spark):
    sensors = spark.createDataFrame(
        [(1, "S001", "n", "Etching", "u"), (1, "S0010000000000000000X", "n", "CVD", None)],
        "sensor_id int, sensor_code string, sensor_name string, process_step string, unit string",
    )
    lots = spark.createDataFrame(
        [(1, "LOT1", "2024-01-01 00:00:00", 0), (2, "LOT2", None, -1), (2, "LOT2", "2024-01-02 00:00:00", 1)],
        "lot_id long, lot_code string, measure_time string, pass_fail smallint",
    ).withColumn("measure_time", F.col("measure_time").cast("timestamp_ntz"))
    readings = spark.createDataFrame(
        [(1, 1, 1, 1.0), (2, 1, 1, None), (3, 99, 1, 2.0), (4, 2, 7, 3.0)],
        "id long, lot_id long, sensor_id int, value double",
    ).withColumn("measure_time", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    report = {(r[0], r[1]): r[2] for r in validate_constraints(sensors, lots, readings).collect()}
    assert report[("sensors", "pk_unique")] == 2
    assert report[("sensors", "length")] == 1
    assert report[("lots", "pk_unique")] == 2
    assert report[("lots", "not_null")] == 1
    assert report[("lots", "label_domain")] == 1
    assert report[("sensor_data", "pair_unique")] == 2
    assert report[("sensor_data", "fk_lot")] == 1
    assert report[("sensor_data", "fk_sensor")] == 1
    assert report[("sensor_data", "pk_unique")] == 0
    assert len(report) == 14


def test_bad_load_publishes_nothing(spark, scratch):
    good = _write_csv(scratch, "good.csv", ["2024-01-01 00:00:00,1,2,3,-1", "2024-01-02 00:00:00,1,,3,1"])
    root = os.path.join(scratch, "star")
    star.load_wide_to_star(spark, read_wide_csv(spark, good, "Time", "Pass/Fail"), root)
    before = versioned.latest_manifest(spark, root).version
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    _write_csv(bad_dir, "bad.csv", ["2024-01-03 00:00:00,1,2,3,0", "not a time,1,2,3,-1"])
    with pytest.raises(star.LoadRejected):
        star.load_wide_to_star(spark, read_wide_csv(spark, bad_dir, "Time", "Pass/Fail"), root)
    assert versioned.latest_manifest(spark, root).version == before
    assert star.read_star(spark, root, star.LOTS).count() == 2


def test_append_continues_numbering_and_rejects_width(spark, scratch):
    first = os.path.join(scratch, "first")
    second = os.path.join(scratch, "second")
    wrong = os.path.join(scratch, "wrong")
    for d in (first, second, wrong):
        os.makedirs(d)
    _write_csv(first, "f.csv", ["2024-01-01 00:00:00,1,2,3,-1", "2024-01-01 00:00:00,1,2,3,-1"])
    _write_csv(second, "s.csv", ["2024-02-01 00:00:00,4,,6,1"])
    _write_csv(wrong, "w.csv", ["2024-03-01 00:00:00,4,5,1"], n_sensors=2)
    root = os.path.join(scratch, "star")
    star.load_wide_to_star(spark, read_wide_csv(spark, first, "Time", "Pass/Fail"), root)
    readings = star.append_wide_to_star(spark, read_wide_csv(spark, second, "Time", "Pass/Fail"), root)
    got = sorted((r["id"], r["lot_id"], r["sensor_id"], r["value"]) for r in readings.collect())
    assert got[-3:] == [(7, 3, 1, 4.0), (8, 3, 2, None), (9, 3, 3, 6.0)]
    assert len(got) == 9
    with pytest.raises(star.LoadRejected):
        star.append_wide_to_star(spark, read_wide_csv(spark, wrong, "Time", "Pass/Fail"), root)
    codes = sorted(r["lot_code"] for r in star.read_star(spark, root, star.LOTS).collect())
    assert codes == ["LOT00001", "LOT00002", "LOT00003"]
