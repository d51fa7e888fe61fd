"""The readings feed as a stream: exactly-once ingest and per-sensor
missing-reading counts.

The stored table itself tells which readings are known: each micro-batch looks its ids
up in the months it brings readings for. So the streams keep no state, however long they
run, and a copy is recognised however late it is resent. A batch that is repeated after a
stop finds its readings stored and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions import month_label, nan_to_null_col, pct
from lotlens.plans import months
from lotlens.plans.star import READINGS, read_star, write_segment
from lotlens.sources import versioned
from lotlens.sources.tables import SENSOR_READINGS_SCHEMA
from lotlens.streaming.common import missing, read_result, read_stream, run

NULL_COUNTS = "sensor_null_counts"


def _unseen(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """One row for each reading id of ``batch`` that the table under ``root`` lacks. The
    batch is shuffled once, by id, and meets the stored ids there."""
    copies = Window.partitionBy("id").orderBy("id")
    placed = batch.repartition("id").withColumn("_copy", F.row_number().over(copies))
    once = placed.where(F.col("_copy") == 1).drop("_copy").withColumn("value", nan_to_null_col(F.col("value")))
    m = versioned.latest_manifest(spark, root)
    if m is None:
        return once
    # Copies of a reading share its measure_time and so its month.
    brought = [r.month for r in batch.select(month_label(F.col("measure_time")).alias("month")).distinct().collect()]
    month = F.coalesce(F.col("month"), F.lit(months.NO_MONTH))
    stored = months.stored_rows(spark, m.tables[READINGS]).where(month.isin([b or months.NO_MONTH for b in brought]))
    return once.join(stored.select("id"), "id", "left_anti")


def _append_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None,
    derive: Callable[[DataFrame, str], dict[str, list[str]]] | None = None,
) -> None:
    """Appends new readings to ``target``, batch by batch. ``derive`` takes them and the
    segment and writes tables that are published with them, as one version."""

    def append(batch: DataFrame, batch_id: int) -> None:
        m = versioned.latest_manifest(spark, target)
        segment = versioned.new_segment(target)
        # Finding copies deals the readings out already; each task writes its own by month.
        paths = write_segment(segment, {READINGS: _unseen(spark, batch, target)}, shuffle_readings=False)
        new = spark.read.parquet(*paths[READINGS])
        if m is not None and new.isEmpty():
            return
        tables = {READINGS: (m.tables[READINGS] if m else []) + paths[READINGS]}
        versioned.publish(spark, target, tables | (derive(new, segment) if derive else {}))

    query = (
        read_stream(spark, source, SENSOR_READINGS_SCHEMA, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    run(query)


def ingest_readings(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Appends each reading id of the feed to ``target`` exactly once.

    Resent copies are dropped across batches and restarts; rows are kept however late
    they arrive. NaN is stored as NULL. Each batch is one version, so readers see only
    whole batches. Runs until the folder is drained.
    """
    _append_stream(spark, source, target, checkpoint, max_files_per_trigger)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested readings (only committed batches)."""
    if versioned.latest_manifest(spark, target) is None:
        return spark.createDataFrame([], SENSOR_READINGS_SCHEMA)
    return read_star(spark, target, READINGS).select(*SENSOR_READINGS_SCHEMA.names)


def track_sensor_null_counts(
    spark: SparkSession,
    source: str,
    sensors: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingests the feed into ``target`` like ``ingest_readings`` and keeps per-sensor
    reading and missing counts current, in the same version as the readings counted.

    Readings of sensors absent from ``sensors`` (a static table) are not counted.
    """
    known = sensors.select("sensor_id", "sensor_code", "process_step")

    def count(new: DataFrame, segment: str) -> dict[str, list[str]]:
        counts = new.groupBy("sensor_id").agg(
            F.count(F.lit(1)).alias("n_readings"), F.count_if(missing()).alias("n_missing")
        ).join(known, "sensor_id")
        if versioned.latest_manifest(spark, target) is not None:
            counts = counts.unionByName(read_result(spark, target, NULL_COUNTS))
        path = f"{segment}/{NULL_COUNTS}"
        keys = ("sensor_id", "sensor_code", "process_step")
        counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n_readings", "n_missing")]).write.parquet(path)
        return {NULL_COUNTS: [path]}

    _append_stream(spark, source, target, checkpoint, max_files_per_trigger, count)


def read_sensor_null_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_result(spark, target, NULL_COUNTS).select(
        "sensor_code",
        "process_step",
        "n_readings",
        "n_missing",
        pct(F.col("n_missing"), F.col("n_readings")).alias("null_pct"),
    )


# Reference SQL (DuckDB): the final tables after the whole feed.

INGESTED_READINGS_SQL = """
SELECT DISTINCT id, lot_id, sensor_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       measure_time, loaded_at
FROM sensor_readings
"""

SENSOR_NULL_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT id, sensor_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM sensor_readings),
c AS (SELECT s.sensor_code, s.process_step, count(*) AS n, count(*) FILTER (WHERE r.value IS NULL) AS m
      FROM r JOIN sensor_master s USING (sensor_id) GROUP BY 1, 2)
SELECT sensor_code, process_step, n AS n_readings, m AS n_missing,
       CAST((20000 * m + n) // (2 * n) AS DOUBLE) / 100 AS null_pct
FROM c
"""
