"""Jobs that write the readings fact: month layout, quarantine and merges.

All of them publish through ``lotlens.sources.versioned``, so a rewrite or a
merge becomes visible at once, as a new version, and replaces the previous
one for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions import month_label, nan_to_null_col
from lotlens.operators.joins import broadcast_if_bounded
from lotlens.operators.validate import quarantine_readings
from lotlens.plans import months
from lotlens.plans.star import READINGS, read_star, write_segment
from lotlens.sources import versioned as store

QUARANTINE = "quarantine"


def write_readings_by_month(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Publishes ``readings`` partitioned by ``yyyy-MM`` month, each file
    ordered by ``lot_id``; returns the table read back, ``month`` included."""
    paths = write_segment(store.new_segment(root), {READINGS: readings})
    store.publish(spark, root, paths)
    return read_star(spark, root, READINGS, with_month=True)


def publish_quarantine(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    lots: DataFrame,
    root: str,
) -> DataFrame:
    """Writes valid readings to ``readings`` and held-back ones, with their
    reason, to ``quarantine``, as one version. Returns every distinct reading
    with ``quarantined`` and ``reason``, read back from the two tables."""
    checked = quarantine_readings(readings, sensors, lots).withColumn(
        "kind", F.when(F.col("quarantined"), F.lit(QUARANTINE)).otherwise(F.lit(READINGS))
    )
    segment = store.new_segment(root)
    ordered = checked.drop("quarantined").sortWithinPartitions("kind", "lot_id", "id")
    ordered.write.mode("errorifexists").partitionBy("kind").parquet(f"{segment}/checked")
    kinds = {
        r["kind"]
        for r in spark.read.parquet(f"{segment}/checked").select("kind").distinct().collect()
    }
    paths = {}
    for kind in (READINGS, QUARANTINE):
        path = f"{segment}/checked/kind={kind}"
        if kind not in kinds:
            path = f"{segment}/empty_{kind}"
            spark.createDataFrame([], checked.drop("quarantined", "kind").schema).write.parquet(path)
        paths[kind] = [path]
    store.publish(spark, root, paths)
    cols = ["id", "lot_id", "sensor_id", "value"]
    ok = store.read_published(spark, root, READINGS).select(
        *cols, F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reason")
    )
    bad = store.read_published(spark, root, QUARANTINE).select(
        *cols, F.lit(True).alias("quarantined"), "reason"
    )
    return ok.unionByName(bad)


def latest_per_pair(readings: DataFrame) -> DataFrame:
    """One reading per ``(lot_id, sensor_id)``: the latest ``loaded_at``, ties
    to the larger id. Readings are dealt out by pair first: nearly every one is the
    only one of its pair, so nothing is gained by picking before the shuffle."""
    latest_first = Window.partitionBy("lot_id", "sensor_id").orderBy(F.desc("loaded_at"), F.desc("id"))
    placed = readings.repartition("lot_id", "sensor_id").withColumn("_row", F.row_number().over(latest_first))
    return placed.where(F.col("_row") == 1).select("lot_id", "sensor_id", "id", "value", "measure_time", "loaded_at")


def _stored_again(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose lot and sensor have a reading in ``batch``. Lots are compared
    first, and only the readings of those on both sides are compared by sensor."""
    lots = batch.select(F.col("lot_id").alias("_lot")).distinct()
    shared = lots.join(stored.select("lot_id").distinct(), F.col("_lot").eqNullSafe(F.col("lot_id")), "left_semi")
    shared = broadcast_if_bounded(shared, shared)

    def of_shared(rows: DataFrame) -> DataFrame:
        return rows.join(shared, F.col("lot_id").eqNullSafe(F.col("_lot")), "left_semi")

    pairs = of_shared(batch).select(F.col("lot_id").alias("_lot"), F.col("sensor_id").alias("_sensor")).distinct()
    same = F.col("lot_id").eqNullSafe(F.col("_lot")) & F.col("sensor_id").eqNullSafe(F.col("_sensor"))
    return of_shared(stored).join(pairs, same, "left_semi")


def merge_readings(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merges a batch of readings into the target under ``root``.

    For each ``(lot_id, sensor_id)`` the target keeps the reading with the
    latest ``loaded_at`` (ties to the larger id): a newer arrival replaces the
    stored row, an older one is ignored. NaN is stored as NULL; orphans are
    kept. Each merge is a new version, and the result does not depend on how the
    input was cut into batches.

    Rewritten are only the months that the batch brings readings for and those
    that hold a reading of the same lot and sensor. So every month lies in one folder,
    however many batches were merged. The batch and these months are shuffled once.
    """
    rows = batch.withColumn("value", nan_to_null_col(F.col("value")))
    m = store.latest_manifest(spark, root)
    untouched: list[str] = []
    if m is not None:
        stored = months.stored_rows(spark, m.tables[READINGS])
        holding = months.folders(root, _stored_again(stored, batch))
        brought = {r.month for r in batch.select(month_label(F.col("measure_time")).alias("month")).distinct().collect()}
        places = months.folders(root, stored)
        touched = sorted(path for path, month in places.items() if month in brought or path in holding)
        untouched = sorted(set(places) - set(touched))
        if touched:
            rows = months.stored_rows(spark, touched).select(*rows.columns).unionByName(rows)
    paths = write_segment(store.new_segment(root), {READINGS: latest_per_pair(rows)}, shuffle_readings=False)
    store.publish(spark, root, {READINGS: untouched + paths[READINGS]})
    return read_star(spark, root, READINGS)


# Reference SQL (DuckDB) over the raw tables, for the tests.

_DISTINCT_READINGS = """SELECT DISTINCT id, lot_id, sensor_id,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, measure_time, loaded_at
FROM sensor_readings"""

DISTINCT_READINGS_SQL = _DISTINCT_READINGS

WRITE_READINGS_BY_MONTH_SQL = f"""
SELECT *, strftime(measure_time, '%Y-%m') AS month FROM ({_DISTINCT_READINGS})
"""

LATEST_PER_PAIR_SQL = f"""
WITH r AS ({_DISTINCT_READINGS}),
k AS (SELECT *, row_number() OVER (PARTITION BY lot_id, sensor_id ORDER BY loaded_at DESC, id DESC) AS rn FROM r)
SELECT lot_id, sensor_id, id, value, measure_time, loaded_at FROM k WHERE rn = 1
"""
