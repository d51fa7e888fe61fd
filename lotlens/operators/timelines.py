"""What a sensor did over time: stretches without news, and the moment its level changed.

A sensor can own a large share of all readings, so its timeline is never put in order in
one task. It is cut into days; each day is worked through on its own, and what is left of
a day, a few rows, is then put together in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.operators.joins import broadcast_if_bounded

_SENSOR = ("sensor_id", "sensor_code", "process_step")


def _day() -> Column:
    return F.to_date("measure_time").alias("day")


def sensor_dead_periods(sensors: DataFrame, readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings of a sensor that are all
    missing or all the same value, in order of ``measure_time``, ties by ``id``.

    ``readings`` holds each reading once, with NaN as NULL. ``frozen_value`` is the
    repeated value, NULL for missing readings; 0.0 equals -0.0.
    """
    in_day = Window.partitionBy("sensor_id", "day").orderBy("measure_time", "id")

    def changes(window):
        """Whether a row is its window's first or differs from the one before."""
        return F.lag("sensor_id").over(window).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(window))

    runs = (
        readings.select("sensor_id", "id", "measure_time", (F.col("value") + 0.0).alias("value"), _day())
        .join(sensors.select("sensor_id"), "sensor_id", "left_semi")
        .withColumn("starts", changes(in_day))
        .withColumn("run", F.count_if("starts").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sensor_id", "day", "run")
        .agg(
            F.max(F.when(F.col("starts"), F.col("id"))).alias("first_id"), F.min("measure_time").alias("start"),
            F.max("measure_time").alias("end"), F.count("*").alias("n"), F.max("value").alias("value"),
        )
        .withColumn("last_run", F.max("run").over(Window.partitionBy("sensor_id", "day")))
    )
    # A day's first and last run may go on in the days around it; the others are whole.
    over_days = Window.partitionBy("sensor_id").orderBy("day", "run")
    return (
        runs.where((F.col("run") == 1) | (F.col("run") == F.col("last_run")) | (F.col("n") >= min_readings))
        .withColumn("starts", (F.col("run") > 1) | changes(over_days))
        .withColumn("stretch", F.count_if("starts").over(over_days.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sensor_id", "stretch")
        .agg(
            F.max(F.when(F.col("starts"), F.col("first_id"))).alias("first_reading_id"), F.min("start").alias("start_time"),
            F.max("end").alias("end_time"), F.sum("n").alias("n_readings"), F.max("value").alias("frozen_value"),
        )
        .where(F.col("n_readings") >= min_readings)
        .join(sensors.select(*_SENSOR), "sensor_id")
        .select(*_SENSOR, "first_reading_id", "start_time", "end_time", "n_readings", "frozen_value")
    )


def sensor_level_shifts(sensors: DataFrame, readings: DataFrame, least_percent: int = 5) -> DataFrame:
    """The moment that best splits each sensor's values into two levels.

    ``explained`` is the share of the values' squared deviations that the two means
    before and from ``shift_time`` on take away, to 6 places; ties go to the earliest
    moment. Each side has at least ``least_percent`` of the values. Sensors without two
    different values or such a moment have no row. ``readings`` holds each reading once;
    missing and infinite values are left out.
    """
    values = readings.where(F.abs("value") < float("inf")).select("sensor_id", "measure_time", "value")
    # Values of a single moment can't be split. Asking for the moments here also lets Spark
    # remove copies once for both passes, as both need the same columns.
    means = (
        values.groupBy("sensor_id").agg(
            F.avg("value").alias("mean"), F.min("value").alias("low"), F.max("value").alias("high"),
            F.min("measure_time").alias("first"), F.max("measure_time").alias("last"),
        )
        .where("low < high AND first < last").join(sensors.select(*_SENSOR), "sensor_id")
    )
    # Deviations x are taken from the mean, so that their squares keep their precision.
    # The values are dealt out by sensor and day once, for the days' sums and the splits. A
    # day that is never NULL keeps Spark from filtering, and so shuffling, each use apart.
    day = F.coalesce(_day(), F.lit("0001-01-01").cast("date"))
    moments = (
        values.withColumn("day", day).repartition("sensor_id", "day")
        .join(broadcast_if_bounded(means.select("sensor_id", "mean"), sensors), "sensor_id").withColumn("x", F.col("value") - F.col("mean"))
        .groupBy("sensor_id", "day", "measure_time").agg(F.count("*").alias("n"), F.sum("value").alias("v"), F.sum("x").alias("x"), F.sum(F.col("x") * F.col("x")).alias("xx"))
    )
    earlier = Window.partitionBy("sensor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("sensor_id")
    # One row per sensor and day goes to where the day's values are.
    days = moments.groupBy("sensor_id", "day").agg(*[F.sum(c).alias(c) for c in ("n", "v", "x", "xx")]).select(
        "sensor_id", "day",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "v", "x")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "v", "x", "xx")],
    ).repartition("sensor_id", "day")
    in_day = Window.partitionBy("sensor_id", "day").orderBy("measure_time").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(in_day), F.lit(0)).alias(f"{c}_today") for c in ("n", "v", "x")]
    splits = moments.select("sensor_id", "day", "measure_time", *sums).join(days, ["sensor_id", "day"])
    n, v, x = (F.col(f"{c}_earlier") + F.col(f"{c}_today") for c in ("n", "v", "x"))
    n_after, x_after, common = F.col("n_all") - n, F.col("x_all") - x, F.col("x_all") * F.col("x_all") / F.col("n_all")
    explained = (x * x / n + x_after * x_after / n_after - common) / (F.col("xx_all") - common)
    # Later moments have smaller numbers, so the largest entry is the earliest of the best.
    until = F.timestamp_diff("MICROSECOND", F.col("measure_time"), F.lit("1970-01-01").cast("timestamp_ntz"))
    best = F.struct(
        F.round(explained.cast("decimal(38,12)"), 6).cast("double").alias("explained"), until.alias("until"),
        "measure_time", n.alias("n_before"), n_after.alias("n_after"), (v / n).alias("mean_before"), ((F.col("v_all") - v) / n_after).alias("mean_after"),
    )
    enough = (n > 0) & (100 * n >= least_percent * F.col("n_all")) & (100 * n_after >= least_percent * F.col("n_all"))
    return (
        splits.where(enough).groupBy("sensor_id", "day").agg(F.max(best).alias("best"))
        .groupBy("sensor_id").agg(F.max("best").alias("best"))
        .join(means, "sensor_id")
        .select(
            *_SENSOR, F.col("best.measure_time").alias("shift_time"), "best.n_before", "best.n_after",
            "best.mean_before", "best.mean_after", "best.explained",
        )
    )


# Reference SQL (DuckDB) over the raw tables, for the tests.

_READINGS = """r AS (SELECT DISTINCT id, sensor_id, measure_time,
                  CASE WHEN isnan(value) THEN NULL WHEN value = 0 THEN 0 ELSE value END AS value
           FROM sensor_readings SEMI JOIN sensor_master USING (sensor_id))"""

SENSOR_DEAD_PERIODS_SQL = f"""
WITH {_READINGS},
s AS (SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY measure_time, id)),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY sensor_id ORDER BY measure_time, id) AS stretch FROM s)
SELECT sensor_id, sensor_code, process_step, max(id) FILTER (WHERE starts) AS first_reading_id, min(measure_time) AS start_time,
       max(measure_time) AS end_time, count(*) AS n_readings, max(value) AS frozen_value
FROM g JOIN sensor_master USING (sensor_id) GROUP BY sensor_id, sensor_code, process_step, stretch HAVING count(*) >= 10
"""

SENSOR_LEVEL_SHIFTS_SQL = f"""
WITH {_READINGS},
v AS (SELECT * FROM r WHERE isfinite(value)),
t AS (SELECT sensor_id, count(*) AS n, sum(value) AS total, avg(value) AS mean, var_pop(value) * count(*) AS spread
      FROM v GROUP BY sensor_id HAVING min(value) < max(value)),
m AS (SELECT sensor_id, measure_time, count(*) AS k, sum(value) AS s, sum(value - mean) AS x FROM v JOIN t USING (sensor_id) GROUP BY ALL),
b AS (SELECT sensor_id, measure_time, sum(k) OVER w AS k, sum(s) OVER w AS s, sum(x) OVER w AS x FROM m
      WINDOW w AS (PARTITION BY sensor_id ORDER BY measure_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (SELECT *, round(CAST((x * x / k + x * x / (n - k)) / spread AS DECIMAL(38, 12)), 6)::DOUBLE AS explained
      FROM b JOIN t USING (sensor_id) WHERE k > 0 AND 20 * k >= n AND 20 * (n - k) >= n)
SELECT sensor_id, sensor_code, process_step, measure_time AS shift_time, CAST(k AS BIGINT) AS n_before, CAST(n - k AS BIGINT) AS n_after,
       s / k AS mean_before, (total - s) / (n - k) AS mean_after, explained
FROM e JOIN sensor_master USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY explained DESC, measure_time) = 1
"""
