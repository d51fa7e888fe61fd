"""Shared aggregates over the readings.

Nearly every sensor or lot question is answered from two compact tables
derived once from the deduplicated readings:

* ``lot_sensor_cells``: one row per ``(lot_id, sensor_id)`` with row, missing
  and value counts and the value sum. It is aggregated partially before its
  exchange, so the monitor lot's many rounds fold into one row per sensor and
  task before they are shuffled, and long before anything is joined on
  ``lot_id``.
* ``sensor_missing``: one row per ``sensor_id`` with row and missing counts.

Joins with the lot register happen on the cells, never on raw readings, so no
lot ever carries more than one row per sensor into a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions import arrival_order, pct_hundredths


def _value() -> Column:
    return F.col("value")


def latest_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """``lot_id, sensor_id`` and ``columns`` of the reading that arrived last, ties going
    to the larger id; copies need not be removed. Readings are dealt out by pair before
    they are hashed: nearly every one is the only one of its pair, so hashing them where
    they are read would fill a task's memory and save nothing."""
    dealt = readings.repartition("lot_id", "sensor_id")
    ordered = dealt.withColumn("_order", arrival_order(F.col("loaded_at"), F.col("id")))
    return ordered.groupBy("lot_id", "sensor_id").agg(*[F.max_by(c, "_order").alias(c) for c in columns])


def lot_sensor_cells(readings: DataFrame) -> DataFrame:
    """``lot_id, sensor_id, n_rows, n_missing, n_values, sum_value``."""
    return readings.groupBy("lot_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_value().isNull()).alias("n_missing"),
        F.count(_value()).alias("n_values"),
        F.sum(_value()).alias("sum_value"),
    )


def sensor_missing(readings: DataFrame) -> DataFrame:
    """``sensor_id, n_rows, n_missing`` over all readings of each sensor."""
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_value().isNull()).alias("n_missing"),
    )


def sensor_null_rates(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Sensors of the dimension that have readings, with their missing share.

    ``null_h`` is the rounded percentage in hundredths; ``null_ratio`` the
    unrounded percentage as a double. Readings of unknown sensors drop out in
    the inner join; the dimension side is small and bounded by the sensor
    count, the other side is already one row per sensor.
    """
    counts = sensor_missing(readings)
    return (
        sensors.select("sensor_id", "sensor_code", "process_step")
        .join(counts, "sensor_id", "inner")
        .withColumn("null_h", pct_hundredths(F.col("n_missing"), F.col("n_rows")))
        .withColumn("null_ratio", F.lit(100.0) * F.col("n_missing") / F.col("n_rows"))
    )


def verdict_means(cells: DataFrame, lots: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per sensor (and extra ``keys``): mean value on passing and failing lots.

    ``cells`` must carry ``lot_id``, ``sensor_id``, ``n_values``,
    ``sum_value`` and the extra keys; ``lots`` one row per ``lot_id``. Only
    cells whose lot is registered count. The result has ``mean_pass``,
    ``mean_fail`` (NULL without values) and ``n_cells``.
    """
    keys = list(keys or [])
    verdict = lots.select("lot_id", "pass_fail")
    joined = cells.join(verdict, "lot_id", "inner")
    is_pass = F.col("pass_fail") == -1
    is_fail = F.col("pass_fail") == 1
    return joined.groupBy(*keys, "sensor_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.try_divide(
            F.sum(F.when(is_pass, F.col("sum_value"))),
            F.sum(F.when(is_pass, F.col("n_values"))),
        ).alias("mean_pass"),
        F.try_divide(
            F.sum(F.when(is_fail, F.col("sum_value"))),
            F.sum(F.when(is_fail, F.col("n_values"))),
        ).alias("mean_fail"),
    )
