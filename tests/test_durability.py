"""Exports that read back unchanged, publication after a stopped attempt, streams
with very late copies, and the hold-out split on several partitions."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from lotlens.functions.numeric import r4
from lotlens.sources import csv_files, versioned
from lotlens.sources.tables import SENSOR_READINGS_SCHEMA
from lotlens.sources.wide import sensor_columns, split_labels
from lotlens.streaming import readings as streams


def test_csv_export_reads_back_unchanged(spark, scratch):
    schema = "n int, s string, t timestamp_ntz, d double"
    time = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    texts = [" a ", "", None, 'say "hi", all', "two\nlines", "\ttab"]
    rows = [(n, s, time, -0.0) for n, s in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    csv_files.export_csv(spark, df, scratch)
    got = [tuple(r) for r in csv_files.read_exported_csv(spark, scratch, df.schema).orderBy("n").collect()]
    assert got == rows
    assert all(math.copysign(1, r[3]) == -1 for r in got)


def test_publication_after_a_stopped_attempt(spark, scratch):
    os.makedirs(f"{scratch}/_manifests/version=1/_temporary/0")
    versioned.publish(spark, scratch, {"a": ["x"]})
    versioned.publish(spark, scratch, {"a": ["y"]})
    assert versioned.latest_manifest(spark, scratch).tables == {"a": ["y"]}


def test_stream_keeps_late_rows_once(spark, scratch):
    day = dt.datetime(2024, 1, 1)

    def land(name, *rows):
        data = [(i, 1, 1, 1.0, day, day + dt.timedelta(days=d)) for i, d in rows]
        spark.createDataFrame(data, SENSOR_READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    # Made-up arrivals: id 1 is resent after weeks, id 3 is loaded out of order.
    for rows in ([(1, 0), (2, 20)], [(3, 1), (1, 0)], [(1, 40), (4, 41)]):
        land("in", *rows)
        streams.ingest_readings(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state")
    assert sorted(r.id for r in streams.read_ingested(spark, f"{scratch}/out").collect()) == [1, 2, 3, 4]


def test_rounding_sees_all_places(spark):
    assert spark.range(1).select(r4(F.lit(0.00224999798))).first()[0] == 0.0022


def test_any_sensor_name(spark, scratch):
    spark.createDataFrame([("2024-01-01 00:00:00", 1.5, -1)], "time_text string, row_pos double, pass_fail int").write.parquet(f"{scratch}/w")
    wide = spark.read.parquet(f"{scratch}/w")
    assert sensor_columns(wide) == ["row_pos"]
    row = split_labels(wide).first()
    assert (row.row_pos, row.sensor_values) == (1, [1.5])
