"""Missing-data quality: which sensors and lots miss too many readings.

A missing reading is a row whose value is NULL (NaN is turned into NULL when
the readings are made canonical). Rates divide missing rows by all rows, so
the rows are never dropped. Thresholds differ on purpose: ``unreliable``
compares the *rounded* rate, ``step_health`` the unrounded one and
``bad_sensor_share`` the counts, all strictly; each compares exact integers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import (
    hundredths_to_double,
    month_label,
    pct,
    pct_hundredths,
)
from lotlens.operators.cells import sensor_null_rates

def _value() -> Column:
    return F.col("value")


def _null_pct() -> Column:
    return hundredths_to_double(F.col("null_h")).alias("null_pct")


def unreliable_sensors(
    sensors: DataFrame, readings: DataFrame, threshold: float = 50
) -> DataFrame:
    """Sensors whose rounded missing share is above ``threshold``, worst first."""
    limit_h = int(round(threshold * 100))
    return (
        sensor_null_rates(sensors, readings)
        .where(F.col("null_h") > limit_h)
        .orderBy(F.desc("null_h"), F.asc("sensor_code"))
        .select("sensor_code", "process_step", _null_pct())
    )


def worst_sensors(sensors: DataFrame, readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensors with the highest rounded missing share."""
    return (
        sensor_null_rates(sensors, readings)
        .orderBy(F.desc("null_h"), F.asc("sensor_code"))
        .limit(k)
        .select("sensor_code", "process_step", _null_pct())
    )


def worst_sensor_per_step(sensors: DataFrame, readings: DataFrame, k: int = 1) -> DataFrame:
    """Per step, the ``k`` sensors with the highest rounded missing share."""
    w = Window.partitionBy("process_step").orderBy(F.desc("null_h"), F.asc("sensor_code"))
    return (
        sensor_null_rates(sensors, readings)
        .withColumn("rank_in_step", F.row_number().over(w))
        .where(F.col("rank_in_step") <= k)
        .orderBy(F.desc("null_h"), F.asc("process_step"), F.asc("rank_in_step"))
        .select("process_step", "sensor_code", _null_pct(), "rank_in_step")
    )


def step_health(sensors: DataFrame, readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per step: mean of its sensors' unrounded missing shares and how many
    sensors are above ``threshold`` (unrounded, strictly)."""
    t = Fraction(threshold).limit_denominator(10**6)
    above = F.col("n_missing") * (100 * t.denominator) > F.col("n_rows") * t.numerator
    return (
        sensor_null_rates(sensors, readings)
        .groupBy("process_step")
        .agg(
            F.avg("null_ratio").alias("avg_ratio"),
            F.count_if(above).alias("unreliable_sensors"),
            F.count(F.lit(1)).alias("total_sensors"),
        )
        .select(
            "process_step",
            F.round(F.col("avg_ratio").try_cast("decimal(38,10)"), 2)
            .cast("double")
            .alias("avg_null_pct"),
            "unreliable_sensors",
            "total_sensors",
        )
        .orderBy(F.desc("avg_null_pct"), F.asc("process_step"))
    )


def bad_sensor_share(sensors: DataFrame, readings: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Per step of the dimension: sensors missing more than ``ratio`` of their
    readings (on counts, strictly), out of all its sensors.

    Steps with no bad sensor, and sensors without readings, still count.
    """
    r = Fraction(ratio).limit_denominator(10**6)
    rates = sensor_null_rates(sensors, readings)
    bad = rates.where(
        F.col("n_missing") * r.denominator > F.col("n_rows") * r.numerator
    ).select("sensor_id", F.lit(True).alias("is_bad"))
    return (
        sensors.select("sensor_id", "process_step")
        .join(bad, "sensor_id", "left")
        .groupBy("process_step")
        .agg(
            F.count_if(F.col("is_bad").isNotNull()).alias("bad_sensors"),
            F.count(F.lit(1)).alias("total_sensors"),
        )
        .withColumn("bad_h", pct_hundredths(F.col("bad_sensors"), F.col("total_sensors")))
        .orderBy(F.desc("bad_h"), F.asc("process_step"))
        .select(
            "process_step",
            "bad_sensors",
            "total_sensors",
            hundredths_to_double(F.col("bad_h")).alias("bad_ratio_pct"),
        )
    )


def lot_missing(readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Registered lots with readings: ``lot_id, n_rows, n_missing`` plus the
    lot's columns. The aggregate runs before the join, so the monitor lot
    reaches it as a single row."""
    counts = readings.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(_value().isNull()).alias("n_missing")
    )
    return lots.join(counts, "lot_id", "inner")


def dirtiest_lots(readings: DataFrame, lots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lots with the highest rounded missing share."""
    return (
        lot_missing(readings, lots)
        .withColumn("null_h", pct_hundredths(F.col("n_missing"), F.col("n_rows")))
        .orderBy(F.desc("null_h"), F.asc("lot_code"))
        .limit(k)
        .select(
            "lot_code",
            "measure_time",
            "pass_fail",
            F.col("n_missing").alias("null_count"),
            _null_pct(),
        )
    )


def yield_by_lot_null_band(readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Yield of lots banded by their missing share (0, 10, ..., 90; 100 goes
    to 90), to see whether dirty lots fail more."""
    m = lot_missing(readings, lots)
    tenths = ((F.col("n_missing") * 10) - F.pmod(F.col("n_missing") * 10, F.col("n_rows"))) / F.col(
        "n_rows"
    )
    band = F.least(tenths.cast("int") * 10, F.lit(90)).cast("int")
    return (
        m.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.count_if(F.col("pass_fail") == -1).alias("pass_lots"),
            F.count_if(F.col("pass_fail") == 1).alias("fail_lots"),
        )
        .withColumn("yield_pct", pct(F.col("pass_lots"), F.col("lots")))
        .orderBy("band")
    )


def lot_step_null_counts(
    sensors: DataFrame, readings: DataFrame, lots: DataFrame
) -> DataFrame:
    """Per lot and process step: readings and missing readings, flagging
    steps whose readings are all missing (a tool outage)."""
    step_of = sensors.select("sensor_id", "process_step")
    counts = (
        readings.join(step_of, "sensor_id", "inner")
        .groupBy("lot_id", "process_step")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(_value().isNull()).alias("n_missing"),
        )
    )
    return (
        lots.select("lot_id", "lot_code")
        .join(counts, "lot_id", "inner")
        .select(
            "lot_code",
            "process_step",
            "n_readings",
            "n_missing",
            (F.col("n_missing") == F.col("n_readings")).alias("all_missing"),
        )
    )


def monthly_step_null_rate(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Missing share per calendar month of the reading and process step."""
    step_of = sensors.select("sensor_id", "process_step")
    per_sensor_month = readings.groupBy(
        "sensor_id", month_label(F.col("measure_time")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(_value().isNull()).alias("n_missing"),
    )
    return (
        per_sensor_month.join(step_of, "sensor_id", "inner")
        .groupBy("month", "process_step")
        .agg(F.sum("n_readings").alias("n_readings"), F.sum("n_missing").alias("n_missing"))
        .withColumn("null_pct", pct(F.col("n_missing"), F.col("n_readings")))
        .orderBy("month", "process_step")
    )


# Reference SQL (DuckDB) over the raw tables, for the tests.

_READINGS_CTE = """r AS (SELECT DISTINCT id, lot_id, sensor_id,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, measure_time
     FROM sensor_readings)"""
_LOTS_CTE = "lots AS (SELECT DISTINCT lot_id, lot_code, measure_time, pass_fail FROM lot_register)"
_RATES_CTE = f"""{_READINGS_CTE},
c AS (SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS m FROM r GROUP BY 1),
rt AS (SELECT s.sensor_id, s.sensor_code, s.process_step, c.n, c.m,
              (20000 * c.m + c.n) // (2 * c.n) AS nh, 100.0 * c.m / c.n AS ratio
       FROM sensor_master s JOIN c USING (sensor_id))"""

UNRELIABLE_SENSORS_SQL = f"""
WITH {_RATES_CTE}
SELECT sensor_code, process_step, CAST(nh AS DOUBLE) / 100 AS null_pct FROM rt
WHERE nh > 5000 ORDER BY nh DESC, sensor_code
"""

WORST_SENSORS_SQL = f"""
WITH {_RATES_CTE}
SELECT sensor_code, process_step, CAST(nh AS DOUBLE) / 100 AS null_pct FROM rt
ORDER BY nh DESC, sensor_code LIMIT 10
"""

WORST_SENSOR_PER_STEP_SQL = f"""
WITH {_RATES_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY process_step ORDER BY nh DESC, sensor_code) AS rk FROM rt)
SELECT process_step, sensor_code, CAST(nh AS DOUBLE) / 100 AS null_pct, CAST(rk AS INTEGER) AS rank_in_step
FROM k WHERE rk <= 1 ORDER BY nh DESC, process_step
"""

STEP_HEALTH_SQL = f"""
WITH {_RATES_CTE}
SELECT process_step,
       CAST(round(CAST(avg(CAST(ratio AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_null_pct,
       count(*) FILTER (WHERE 2 * m > n) AS unreliable_sensors, count(*) AS total_sensors
FROM rt GROUP BY 1 ORDER BY avg_null_pct DESC, process_step
"""

BAD_SENSOR_SHARE_SQL = f"""
WITH {_RATES_CTE},
b AS (SELECT s.process_step, count(*) FILTER (WHERE 5 * rt.m > 4 * rt.n) AS bad_sensors, count(*) AS total_sensors
      FROM sensor_master s LEFT JOIN rt USING (sensor_id) GROUP BY 1)
SELECT process_step, bad_sensors, total_sensors,
       CAST((20000 * bad_sensors + total_sensors) // (2 * total_sensors) AS DOUBLE) / 100 AS bad_ratio_pct
FROM b ORDER BY bad_ratio_pct DESC, process_step
"""

_LOT_MISSING_CTE = f"""{_READINGS_CTE}, {_LOTS_CTE},
lm AS (SELECT l.lot_id, l.lot_code, l.measure_time, l.pass_fail, count(*) AS n,
              count(*) FILTER (WHERE r.value IS NULL) AS m
       FROM lots l JOIN r USING (lot_id) GROUP BY 1, 2, 3, 4)"""

DIRTIEST_LOTS_SQL = f"""
WITH {_LOT_MISSING_CTE}
SELECT lot_code, measure_time, pass_fail, m AS null_count,
       CAST((20000 * m + n) // (2 * n) AS DOUBLE) / 100 AS null_pct
FROM lm ORDER BY (20000 * m + n) // (2 * n) DESC, lot_code LIMIT 10
"""

YIELD_BY_LOT_NULL_BAND_SQL = f"""
WITH {_LOT_MISSING_CTE},
b AS (SELECT CAST(least(10 * ((10 * m) // n), 90) AS INTEGER) AS band, pass_fail FROM lm)
SELECT band, count(*) AS lots, count(*) FILTER (WHERE pass_fail = -1) AS pass_lots,
       count(*) FILTER (WHERE pass_fail = 1) AS fail_lots,
       CAST((20000 * count(*) FILTER (WHERE pass_fail = -1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS yield_pct
FROM b GROUP BY band ORDER BY band
"""

LOT_STEP_NULL_COUNTS_SQL = f"""
WITH {_READINGS_CTE}, {_LOTS_CTE}
SELECT l.lot_code, s.process_step, count(*) AS n_readings,
       count(*) FILTER (WHERE r.value IS NULL) AS n_missing,
       count(*) FILTER (WHERE r.value IS NULL) = count(*) AS all_missing
FROM r JOIN lots l USING (lot_id) JOIN sensor_master s USING (sensor_id)
GROUP BY 1, 2
"""

MONTHLY_STEP_NULL_RATE_SQL = f"""
WITH {_READINGS_CTE},
a AS (SELECT strftime(r.measure_time, '%Y-%m') AS month, s.process_step, count(*) AS n,
             count(*) FILTER (WHERE r.value IS NULL) AS m
      FROM r JOIN sensor_master s USING (sensor_id) GROUP BY 1, 2)
SELECT month, process_step, n AS n_readings, m AS n_missing,
       CAST((20000 * m + n) // (2 * n) AS DOUBLE) / 100 AS null_pct
FROM a ORDER BY 1, 2
"""
