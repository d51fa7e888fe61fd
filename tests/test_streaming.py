"""Streaming jobs on small feeds built here: resent copies, late rows and a
stop between two runs. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from lotlens.plans import star
from lotlens.sources import tables as t
from lotlens.sources import versioned
from lotlens.streaming import lots as lot_streams
from lotlens.streaming import readings as reading_streams
from lotlens.streaming import wide_files

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def _land(spark, rows, schema, folder, index):
    """Writes one feed file into the landing folder, later than the previous one."""
    staging = os.path.join(folder, f"_staging_{index}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet")][0]
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    dest = os.path.join(landing, f"{index:04d}.parquet")
    os.rename(os.path.join(staging, part), dest)
    stamp = time.time() - 1000 + index
    os.utime(dest, (stamp, stamp))


def _reading(i, lot, sensor, value, hours_late=0.0, minute=0):
    measure = T0 + dt.timedelta(minutes=lot)
    loaded = measure + dt.timedelta(hours=1 + hours_late, minutes=minute)
    return (i, lot, sensor, value, measure, loaded)


def test_ingest_is_exactly_once_across_a_restart(spark, scratch):
    schema = t.SENSOR_READINGS_SCHEMA
    first = [_reading(1, 10, 1, 1.0), _reading(2, 10, 2, float("nan")), _reading(2, 10, 2, float("nan"))]
    second = [_reading(2, 10, 2, float("nan")), _reading(3, 11, 1, None, minute=5), _reading(4, 12, 1, 7.0, hours_late=24 * 9, minute=6)]
    # Row 4 arrives nine days after it was measured; row 2 is resent in both files.
    second[0] = first[1]
    _land(spark, first, schema, scratch, 0)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    reading_streams.ingest_readings(spark, os.path.join(scratch, "landing"), out, ck, 1)
    _land(spark, second, schema, scratch, 1)
    reading_streams.ingest_readings(spark, os.path.join(scratch, "landing"), out, ck, 1)
    reading_streams.ingest_readings(spark, os.path.join(scratch, "landing"), out, ck, 1)
    got = sorted((r["id"], r["value"]) for r in reading_streams.read_ingested(spark, out).collect())
    assert got == [(1, 1.0), (2, None), (3, None), (4, 7.0)]


def test_new_readings_are_not_shuffled_again_for_their_layout(spark, scratch, monkeypatch):
    plans, layout = [], star.readings_layout

    def observed(*args):
        rows = layout(*args)
        plans.append(rows._jdf.queryExecution().toString())
        return rows

    monkeypatch.setattr(star, "readings_layout", observed)
    _land(spark, [_reading(1, 10, 1, 1.0), _reading(2, 10, 2, 2.0)], t.SENSOR_READINGS_SCHEMA, scratch, 0)
    out = os.path.join(scratch, "out")
    reading_streams.ingest_readings(spark, os.path.join(scratch, "landing"), out, os.path.join(scratch, "ck"))
    assert reading_streams.read_ingested(spark, out).count() == 2
    assert len(plans) == 1 and "rangepartitioning" not in plans[0]


def test_a_batch_is_not_hashed_before_its_shuffle(spark, scratch, monkeypatch):
    plans, layout = [], star.readings_layout

    def observed(*args):
        rows = layout(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(star, "readings_layout", observed)
    for index in range(2):
        _land(spark, [_reading(n, 10, n, 1.0) for n in (1, 1, 2 + index)], t.SENSOR_READINGS_SCHEMA, scratch, index)
    out = os.path.join(scratch, "out")
    reading_streams.ingest_readings(spark, os.path.join(scratch, "landing"), out, os.path.join(scratch, "ck"), 1)
    assert sorted(r.id for r in reading_streams.read_ingested(spark, out).collect()) == [1, 2, 3]
    assert len(plans) == 2 and not any("HashAggregate" in plan for plan in plans)


def test_daily_yield_updates_a_day_when_a_late_lot_arrives(spark, scratch):
    schema = t.LOT_REGISTER_SCHEMA
    day = dt.datetime(2024, 5, 1, 9, 0, 0)
    first = [
        (1, "A1", day, -1, day + dt.timedelta(hours=1)),
        (2, "A2", day, 1, day + dt.timedelta(hours=2)),
        (2, "A2", day, 1, day + dt.timedelta(hours=2)),
    ]
    # Lot 3 belongs to the same day but is registered three weeks later.
    second = [(3, "A3", day, -1, day + dt.timedelta(days=21)), (4, "A4", day + dt.timedelta(days=21), None, day + dt.timedelta(days=21, hours=1))]
    _land(spark, first, schema, scratch, 0)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    lot_streams.track_daily_yield(spark, os.path.join(scratch, "landing"), out, ck, 1)
    after_first = {r["measure_date"]: tuple(r)[1:] for r in lot_streams.read_daily_yield(spark, out).collect()}
    assert after_first == {dt.date(2024, 5, 1): (2, 1, 1, 50.0)}
    _land(spark, second, schema, scratch, 1)
    lot_streams.track_daily_yield(spark, os.path.join(scratch, "landing"), out, ck, 1)
    final = {r["measure_date"]: tuple(r)[1:] for r in lot_streams.read_daily_yield(spark, out).collect()}
    assert final == {dt.date(2024, 5, 1): (3, 2, 1, 66.67), dt.date(2024, 5, 22): (1, 0, 0, 0.0)}


def test_sensor_null_counts_count_resent_ids_once(spark, scratch):
    schema = t.SENSOR_READINGS_SCHEMA
    sensors = spark.createDataFrame([(1, "S001", "Etching"), (2, "S002", "CVD")], "sensor_id int, sensor_code string, process_step string")
    rows = [_reading(1, 10, 1, 1.0), _reading(2, 10, 1, None), _reading(2, 10, 1, None), _reading(3, 10, 9001, None), _reading(5, 11, 2, float("nan"))]
    _land(spark, rows[:3], schema, scratch, 0)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    reading_streams.track_sensor_null_counts(spark, os.path.join(scratch, "landing"), sensors, out, ck, 1)
    _land(spark, rows[2:], schema, scratch, 1)
    reading_streams.track_sensor_null_counts(spark, os.path.join(scratch, "landing"), sensors, out, ck, 1)
    got = sorted(tuple(r) for r in reading_streams.read_sensor_null_counts(spark, out).collect())
    assert got == [("S001", "Etching", 2, 1, 50.0), ("S002", "CVD", 1, 1, 100.0)]


def test_a_replayed_batch_of_several_files_loads_each_once(spark, scratch):
    fields = "time_text string, s001 double, s002 double, pass_fail int"
    for index in range(3):
        _land(spark, [(f"2024-05-0{index + 1} 08:00:00", float(index), None, -1)] * (index + 1), fields, scratch, index)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "star")
    wide_files.append_landed_files(spark, landing, root, os.path.join(scratch, "ck1"), 2)
    # Without its checkpoint the stream hands over every file again.
    wide_files.append_landed_files(spark, landing, root, os.path.join(scratch, "ck2"), 3)
    lots = star.read_star(spark, root, star.LOTS).groupBy(F.dayofmonth("measure_time")).count().collect()
    assert sorted(map(tuple, lots)) == [(1, 1), (2, 2), (3, 3)]


def test_excursions_are_published_with_the_counts_they_follow_from(spark, scratch):
    day = dt.datetime(2024, 5, 1, 9, 0, 0)
    for index in range(2):
        lots = [(10 * index + n, f"L{index}{n}", day + dt.timedelta(days=index), -1, day) for n in range(3)]
        _land(spark, lots, t.LOT_REGISTER_SCHEMA, scratch, index)
    out = os.path.join(scratch, "out")
    lot_streams.track_daily_yield(spark, os.path.join(scratch, "landing"), out, os.path.join(scratch, "ck"), 1, excursions=True)
    versions = versioned.manifests(spark, out).collect()
    assert len(versions) == 2 and all({*v.tables} == {lot_streams.DAILY_COUNTS, lot_streams.EXCURSIONS} for v in versions)
