"""The star as SQL: tables and views for ad hoc queries.

``register_views`` makes ``sensors``, ``lots`` and ``sensor_data`` and the
views ``v_lot_full``, ``v_yield_by_day`` and ``v_sensor_stats`` available to
``spark.sql``. The views are the library's operators, so SQL and DataFrame
users get the same numbers. Registering again replaces the names. Query
values are bound as parameters (``spark.sql(text, args=...)``), never
spliced into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import sensors as sensor_ops
from lotlens.operators import yields

VIEW_NAMES = ("sensors", "lots", "sensor_data", "v_lot_full", "v_yield_by_day", "v_sensor_stats")


def register_views(
    spark: SparkSession, sensors: DataFrame, lots: DataFrame, readings: DataFrame
) -> list[str]:
    """Registers the three tables and three views; returns their names."""
    sensors.createOrReplaceTempView("sensors")
    lots.createOrReplaceTempView("lots")
    readings.createOrReplaceTempView("sensor_data")
    yields.lot_status(lots).createOrReplaceTempView("v_lot_full")
    yields.daily_yield(lots).createOrReplaceTempView("v_yield_by_day")
    sensor_ops.sensor_stats(sensors, readings, lots).createOrReplaceTempView("v_sensor_stats")
    return list(VIEW_NAMES)


LOT_READINGS_QUERY = """
SELECT s.sensor_code, s.process_step, d.measure_time, d.value
FROM sensor_data d
JOIN lots l ON l.lot_id = d.lot_id
JOIN sensors s ON s.sensor_id = d.sensor_id
WHERE l.lot_code = :lot_code AND (:step IS NULL OR s.process_step = :step)
ORDER BY s.sensor_code, d.measure_time
"""


def lot_readings_sql(spark: SparkSession, lot_code: str, step: str | None = None) -> DataFrame:
    """The lot tracer as parameterised SQL over the registered names."""
    return spark.sql(LOT_READINGS_QUERY, args={"lot_code": lot_code, "step": step})
