"""What sets failing lots apart, sensor by sensor.

These jobs need one value per lot and sensor: that of the reading that arrived
last. It is picked by an aggregate, so resent copies and the many rounds of a
monitor lot shrink before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import pct, r4
from lotlens.operators.cells import latest_readings, sensor_null_rates
from lotlens.sources.tables import readings_once

#: Shares of a sensor's distinct values at which its ranking is cut into slices.
_CUTS = [n / 100 for n in range(1, 100)]


def lot_values(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> DataFrame:
    """``lot_id, sensor_id, value, pass_fail`` for registered lots and sensors.

    Of several readings the one with the latest ``loaded_at`` counts, ties going
    to the larger id. If that one is NULL, NaN or infinite, the lot has no value
    of the sensor. ``readings`` may hold resent copies.
    """
    return (
        latest_readings(readings, "value").where(F.abs("value") < float("inf"))
        .join(lots.select("lot_id", "pass_fail"), "lot_id")
        .join(sensors.select("sensor_id"), "sensor_id", "left_semi")
    )


def failing_lot_suspects(
    sensors: DataFrame, lots: DataFrame, readings: DataFrame, k: int = 10, threshold: float = 50
) -> DataFrame:
    """For every failing lot, the ``k`` sensors that stray furthest from their
    mean on passing lots, counted in sample standard deviations.

    Left out are sensors whose missing share is above ``threshold`` percent and
    those without two different values on passing lots.
    """
    values = lot_values(sensors, lots, readings)
    unreliable = sensor_null_rates(sensors, readings_once(readings)).where(F.col("null_h") > round(threshold * 100))
    normal = (
        values.where("pass_fail = -1").groupBy("sensor_id")
        .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("deviation"), F.min("value").alias("low"), F.max("value").alias("high"))
        .where("low < high")
        .join(unreliable, "sensor_id", "left_anti")
        .join(sensors.select("sensor_id", "sensor_code", "process_step"), "sensor_id")
    )
    # One row per sensor in a lot's window.
    furthest = Window.partitionBy("lot_id").orderBy(F.abs("deviation").desc(), "sensor_id")
    return (
        values.where("pass_fail = 1").join(normal, "sensor_id")
        .withColumn("deviation", r4((F.col("value") - F.col("mean")) / F.col("deviation")))
        .withColumn("suspect_rank", F.row_number().over(furthest))
        .where(F.col("suspect_rank") <= k)
        .join(lots.select("lot_id", "lot_code"), "lot_id")
        .select("lot_id", "lot_code", "suspect_rank", "sensor_code", "process_step", "value", "deviation")
    )


def sensor_operating_window(sensors: DataFrame, lots: DataFrame, readings: DataFrame, bands: int = 10) -> DataFrame:
    """Yield in each of ``bands`` equal shares of a sensor's values, from low to high.

    A lot's band follows from the share of lots with a smaller value, so equal
    values share a band. To rank a sensor's lots in many tasks, its distinct values
    are cut into slices; a value's rank is the size of the slices below plus its
    rank within its own. The cuts are approximate, the ranks exact.
    """
    distinct = lot_values(sensors, lots, readings).groupBy("sensor_id", "value").agg(
        F.count("*").alias("lots"), F.count_if(F.col("pass_fail") == -1).alias("pass_lots"), F.count_if(F.col("pass_fail") == 1).alias("fail_lots")
    )
    cuts = distinct.groupBy("sensor_id").agg(F.percentile_approx("value", _CUTS, 1000).alias("cuts"))
    # Stored, because another run could cut elsewhere.
    sliced = (
        distinct.join(cuts, "sensor_id")
        .withColumn("slice", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
        .checkpoint()
    )
    by_slice = Window.partitionBy("sensor_id").orderBy("slice")
    slices = sliced.groupBy("sensor_id", "slice").agg(F.sum("lots").alias("in_slice")).select(
        "sensor_id", "slice",
        (F.sum("in_slice").over(by_slice) - F.col("in_slice")).alias("before"),
        F.sum("in_slice").over(Window.partitionBy("sensor_id")).alias("all_lots"),
    )
    within = F.sum("lots").over(Window.partitionBy("sensor_id", "slice").orderBy("value")) - F.col("lots")
    return (
        sliced.withColumn("within", within).join(slices, ["sensor_id", "slice"])
        .withColumn("band", F.expr(f"int({int(bands)} * (before + within) div all_lots)"))
        .groupBy("sensor_id", "band")
        .agg(
            F.min("value").alias("low_value"), F.max("value").alias("high_value"),
            F.sum("lots").alias("lots"), F.sum("pass_lots").alias("pass_lots"), F.sum("fail_lots").alias("fail_lots"),
        )
        .join(sensors.select("sensor_id", "sensor_code"), "sensor_id")
        .select("sensor_id", "sensor_code", "band", "low_value", "high_value", "lots", "pass_lots", "fail_lots", pct(F.col("pass_lots"), F.col("lots")).alias("yield_pct"))
    )


# Reference SQL (DuckDB) over the raw tables, for the tests.

_VALUES_CTE = """l AS (SELECT DISTINCT lot_id, lot_code, pass_fail FROM lot_register),
c AS (SELECT lot_id, sensor_id, value FROM sensor_readings
      QUALIFY row_number() OVER (PARTITION BY lot_id, sensor_id ORDER BY loaded_at DESC, id DESC) = 1),
v AS (SELECT * FROM c JOIN l USING (lot_id) JOIN sensor_master USING (sensor_id) WHERE isfinite(value))"""

FAILING_LOT_SUSPECTS_SQL = f"""
WITH {_VALUES_CTE},
bad AS (SELECT sensor_id FROM (SELECT DISTINCT id, sensor_id, value FROM sensor_readings) GROUP BY sensor_id
        HAVING round(100 * CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS DECIMAL(18, 0)) / count(*), 2) > 50),
p AS (SELECT sensor_id, avg(value) AS mean, stddev_samp(value) AS sd FROM v WHERE pass_fail = -1
      GROUP BY sensor_id HAVING min(value) < max(value)),
d AS (SELECT v.*, CAST(round(CAST((value - mean) / sd AS DECIMAL(38, 10)), 4) AS DOUBLE) AS deviation
      FROM v JOIN p USING (sensor_id) WHERE pass_fail = 1 AND sensor_id NOT IN (SELECT sensor_id FROM bad)),
k AS (SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY abs(deviation) DESC, sensor_id) AS suspect_rank FROM d)
SELECT lot_id, lot_code, CAST(suspect_rank AS INTEGER) AS suspect_rank, sensor_code, process_step, value, deviation
FROM k WHERE suspect_rank <= 10
"""

# Grouping by value turns -0.0 into 0.0, so the statement does, too.
SENSOR_OPERATING_WINDOW_SQL = f"""
WITH {_VALUES_CTE},
b AS (SELECT * REPLACE (CASE WHEN value = 0 THEN 0 ELSE value END AS value), CAST(10 * (rank() OVER (PARTITION BY sensor_id ORDER BY value) - 1)
                // count(*) OVER (PARTITION BY sensor_id) AS INTEGER) AS band FROM v),
g AS (SELECT sensor_id, sensor_code, band, min(value) AS low_value, max(value) AS high_value, count(*) AS lots,
             count(*) FILTER (WHERE pass_fail = -1) AS pass_lots, count(*) FILTER (WHERE pass_fail = 1) AS fail_lots
      FROM b GROUP BY ALL)
SELECT *, CAST((20000 * pass_lots + lots) // (2 * lots) AS DOUBLE) / 100 AS yield_pct FROM g
"""
