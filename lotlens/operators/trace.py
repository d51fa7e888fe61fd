"""Dataset summary and single-lot tracing, as used by the dashboard pickers.

Lot lookups filter the lot register on the code first; the readings are then
restricted to the matching ``lot_id`` values by a semi-join before they are
deduplicated, so a lookup never shuffles the whole readings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions import calendar_date, nan_to_null_col


def dataset_summary(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> DataFrame:
    """One row: table sizes and the calendar span of the lots.

    ``n_readings`` counts every reading once, missing ones and those of
    unknown lots or sensors included.
    """
    s = sensors.agg(F.count(F.lit(1)).alias("n_sensors"))
    l_ = lots.agg(
        F.count(F.lit(1)).alias("n_lots"),
        F.min(calendar_date(F.col("measure_time"))).alias("start_date"),
        F.max(calendar_date(F.col("measure_time"))).alias("end_date"),
    )
    r = readings.agg(F.count(F.lit(1)).alias("n_readings"))
    return s.crossJoin(l_).crossJoin(r).select(
        "n_sensors", "n_lots", "n_readings", "start_date", "end_date"
    )


def list_lots(lots: DataFrame) -> DataFrame:
    """Every lot with its verdict, in lot code order (string order)."""
    return lots.select(
        "lot_code",
        "measure_time",
        "pass_fail",
        (F.col("pass_fail") == -1).alias("is_pass"),
    ).orderBy("lot_code")


def list_steps(sensors: DataFrame) -> DataFrame:
    """The distinct process steps, sorted."""
    return sensors.select("process_step").distinct().orderBy("process_step")


def lot_info(lots: DataFrame, lot_code: str) -> DataFrame:
    """One lot's measure time and ``PASS``/``FAIL`` label; no rows if unknown."""
    return lots.where(F.col("lot_code") == F.lit(lot_code)).select(
        "lot_code",
        "measure_time",
        F.when(F.col("pass_fail") == -1, "PASS").otherwise("FAIL").alias("status_label"),
    )


def lot_readings(
    lots: DataFrame,
    raw_readings: DataFrame,
    sensors: DataFrame,
    lot_code: str,
    step: str | None = None,
) -> DataFrame:
    """One lot's readings (optionally of one step) in sensor code order.

    ``raw_readings`` may still hold resent copies; only the chosen lot's rows
    are deduplicated. Missing values are kept, NaN shown as NULL.
    """
    # A code stands for one lot, so the broadcast is a row.
    chosen = lots.where(F.col("lot_code") == F.lit(lot_code)).select("lot_id").distinct()
    dims = sensors.select("sensor_id", "sensor_code", "process_step")
    if step is not None:
        dims = dims.where(F.col("process_step") == F.lit(step))
    rows = (
        raw_readings.join(F.broadcast(chosen), "lot_id", "left_semi")
        .dropDuplicates(["id"])
        .join(dims, "sensor_id", "inner")
    )
    return rows.select(
        "sensor_code",
        "process_step",
        "measure_time",
        nan_to_null_col(F.col("value")).alias("value"),
    ).orderBy("sensor_code", "measure_time")


_READINGS_CTE = """r AS (SELECT DISTINCT id, lot_id, sensor_id,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, measure_time
     FROM sensor_readings)"""

DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM sensor_master) AS n_sensors,
       (SELECT count(DISTINCT lot_id) FROM lot_register) AS n_lots,
       (SELECT count(DISTINCT id) FROM sensor_readings) AS n_readings,
       (SELECT min(CAST(measure_time AS DATE)) FROM lot_register) AS start_date,
       (SELECT max(CAST(measure_time AS DATE)) FROM lot_register) AS end_date
"""

LIST_LOTS_SQL = """
SELECT DISTINCT lot_code, measure_time, pass_fail, pass_fail = -1 AS is_pass
FROM lot_register ORDER BY lot_code
"""

LIST_STEPS_SQL = "SELECT DISTINCT process_step FROM sensor_master ORDER BY process_step"

LOT_INFO_PAIR_SQL = """
SELECT DISTINCT lot_code, measure_time,
       CASE WHEN pass_fail = -1 THEN 'PASS' ELSE 'FAIL' END AS status_label
FROM lot_register
WHERE lot_code IN ('MON-000001', (SELECT min(lot_code) FROM lot_register WHERE lot_code <> 'MON-000001'))
"""

LOT_READINGS_PAIR_SQL = f"""
WITH {_READINGS_CTE}
SELECT s.sensor_code, s.process_step, r.measure_time, r.value
FROM r JOIN (SELECT DISTINCT lot_id, lot_code FROM lot_register) l USING (lot_id)
JOIN sensor_master s USING (sensor_id)
WHERE l.lot_code = 'MON-000001' OR (s.process_step = 'Etching'
  AND l.lot_code = (SELECT min(lot_code) FROM lot_register WHERE lot_code <> 'MON-000001'))
ORDER BY s.sensor_code, r.measure_time
"""
