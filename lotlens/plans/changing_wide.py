"""Wide exports whose sensor columns change from file to file.

Tools are added, retired and moved, so a file may bring new columns, lack old ones or
order them anew. Columns are known by their name: each name is a sensor of the star for
good, a new one gets the next ``sensor_id``. Lots of earlier files stay as written,
because a reading exists only for columns that its file has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import ingest
from lotlens.operators.joins import broadcast_if_bounded
from lotlens.plans.star import LOTS, READINGS, SENSORS, check_load, read_star, write_segment
from lotlens.sources import versioned as store
from lotlens.sources.wide import sensor_columns, split_labels


def append_by_name(spark: SparkSession, wide: DataFrame, root: str, load_time=None) -> DataFrame:
    """Appends a wide export (a file scan) to the star under ``root``, which this function
    began, and returns ``named_readings``.

    Its new sensors, lots and readings are published as one version. Raises
    ``LoadRejected`` and publishes nothing if a check fails. A reading is known by its lot
    and sensor; it has no id of its own, as the number of sensors isn't fixed.
    """
    m = store.latest_manifest(spark, root)
    before = m.tables if m else {SENSORS: [], LOTS: [], READINGS: []}
    first = int(m.properties["max_lot_id"]) + 1 if m else 1
    # One row per sensor.
    ids = {r.source_column: r.sensor_id for r in read_star(spark, root, SENSORS).collect()} if m else {}
    columns = sensor_columns(wide)
    n_before = len(ids)
    for column in columns:
        ids.setdefault(column, len(ids) + 1)

    parsed = split_labels(wide)
    lots = ingest.with_derived_columns(ingest.lots_from_parsed(parsed, first), load_time)
    sensor_of_place = F.array(*[F.lit(ids[c]) for c in columns]).cast("array<int>")
    readings = ingest.nan_to_null(ingest.readings_from_parsed(parsed, len(columns), first)).select(
        "lot_id", F.get(sensor_of_place, F.col("sensor_id") - 1).alias("sensor_id"), "value", "measure_time"
    )
    new = {LOTS: lots, READINGS: readings}
    if len(ids) > n_before or m is None:
        names = spark.createDataFrame([(i, c) for c, i in ids.items() if i > n_before], "sensor_id int, source_column string")
        new[SENSORS] = ingest.sensors_with_load_time(ingest.build_sensors(spark, len(ids)), load_time).join(names, "sensor_id")
    paths = write_segment(store.new_segment(root), new, shuffle_readings=False)
    tables = {name: before[name] + paths.get(name, []) for name in (SENSORS, LOTS, READINGS)}
    last = check_load(
        store.read_folders(spark, tables[SENSORS]), spark.read.parquet(*paths[LOTS]), spark.read.parquet(*paths[READINGS]), len(ids), first
    )
    store.publish(spark, root, tables, {"n_sensors": len(ids), "max_lot_id": last})
    return named_readings(spark, root)


def named_readings(spark: SparkSession, root: str) -> DataFrame:
    """``lot_id, sensor_id, source_column, value, measure_time`` of every reading."""
    sensors = read_star(spark, root, SENSORS).select("sensor_id", "source_column")
    return read_star(spark, root, READINGS).join(broadcast_if_bounded(sensors, sensors), "sensor_id").select(
        "lot_id", "sensor_id", "source_column", "value", "measure_time"
    )
