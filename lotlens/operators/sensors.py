"""Sensor statistics: which sensors vary, and which separate good lots from bad.

All gaps between passing and failing lots come from ``verdict_means`` over the
``(lot, sensor)`` cells, so the readings are joined to the lot register only
after each lot has been folded to one row per sensor. Rankings break ties on
``sensor_code`` so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import calendar_date, hundredths_to_double, month_label, pct_hundredths, r4
from lotlens.operators.cells import lot_sensor_cells, sensor_null_rates, verdict_means
from lotlens.operators.joins import broadcast_if_bounded, join_lots
from lotlens.operators.yields import excursion_days_h

def _value() -> Column:
    return F.col("value")


def _r4_dec(x: Column) -> Column:
    """Round half up to 4 places, kept as a decimal for exact differences."""
    return F.round(x.try_cast("decimal(38,10)"), 4)


def sensors_per_step(sensors: DataFrame) -> DataFrame:
    """Sensors per process step, largest first, then by step."""
    return (
        sensors.groupBy("process_step")
        .agg(F.count(F.lit(1)).alias("sensor_count"))
        .orderBy(F.desc("sensor_count"), F.asc("process_step"))
    )


def _sensor_stats_raw(sensors: DataFrame, readings: DataFrame, lots: DataFrame) -> DataFrame:
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count(_value()).alias("n_readings"),
        F.count_if(_value().isNull()).alias("n_nulls"),
        F.stddev_samp(_value()).alias("std_all"),
    )
    means = verdict_means(lot_sensor_cells(readings), lots)
    return (
        sensors.select("sensor_id", "sensor_code", "process_step")
        .join(per_sensor, "sensor_id", "left")
        .join(means.select("sensor_id", "mean_pass", "mean_fail"), "sensor_id", "left")
        .select(
            "sensor_id",
            "sensor_code",
            "process_step",
            F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
            # A sensor with no readings keeps the outer join's padded row,
            # which counts as one missing reading.
            F.coalesce("n_nulls", F.lit(1)).cast("long").alias("n_nulls"),
            "mean_pass",
            "mean_fail",
            "std_all",
        )
    )


def sensor_stats(sensors: DataFrame, readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Per sensor of the dimension: counts, pass and fail means, overall spread.

    Readings of unregistered lots or pending verdicts count in the counts and
    the spread but in neither mean.
    """
    return (
        _sensor_stats_raw(sensors, readings, lots)
        .select(
            "sensor_code",
            "process_step",
            "n_readings",
            "n_nulls",
            r4(F.col("mean_pass")).alias("avg_pass"),
            r4(F.col("mean_fail")).alias("avg_fail"),
            r4(F.col("std_all")).alias("std_all"),
        )
        .orderBy("sensor_code")
    )


def top_sensor_deltas(
    sensors: DataFrame, readings: DataFrame, lots: DataFrame, k: int = 10
) -> DataFrame:
    """Largest gaps between the *rounded* pass and fail means of sensor_stats."""
    s = _sensor_stats_raw(sensors, readings, lots)
    delta = F.abs(_r4_dec(F.col("mean_pass")) - _r4_dec(F.col("mean_fail")))
    return (
        s.where(F.col("mean_pass").isNotNull() & F.col("mean_fail").isNotNull())
        .select("sensor_code", "process_step", delta.cast("double").alias("delta"))
        .where(F.col("delta").isNotNull())
        .orderBy(F.desc("delta"), F.asc("sensor_code"))
        .limit(k)
    )


def _gaps(sensors: DataFrame, readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Per sensor with readings on registered lots: unrounded means and the
    rounded gap ``abs_diff`` (NULL when either mean is missing)."""
    means = verdict_means(lot_sensor_cells(readings), lots)
    return (
        sensors.select("sensor_id", "sensor_code", "process_step")
        .join(means, "sensor_id", "inner")
        .select(
            "sensor_id",
            "sensor_code",
            "process_step",
            "mean_pass",
            "mean_fail",
            r4(F.abs(F.col("mean_pass") - F.col("mean_fail"))).alias("abs_diff"),
        )
    )


def _shown(df: DataFrame) -> list[Column]:
    return [
        r4(F.col("mean_pass")).alias("avg_pass"),
        r4(F.col("mean_fail")).alias("avg_fail"),
        F.col("abs_diff"),
    ]


def pass_fail_gap(
    sensors: DataFrame, readings: DataFrame, lots: DataFrame, k: int = 10
) -> DataFrame:
    """Top ``k`` sensors by the gap between their pass and fail means.

    Sensors lacking a mean stay in, ranked last.
    """
    g = _gaps(sensors, readings, lots)
    return (
        g.orderBy(F.desc_nulls_last("abs_diff"), F.asc("sensor_code"))
        .limit(k)
        .select("sensor_code", "process_step", *_shown(g))
    )


def reliable_sensor_gaps(
    sensors: DataFrame,
    readings: DataFrame,
    lots: DataFrame,
    k: int = 10,
    threshold: float = 50,
) -> DataFrame:
    """The pass/fail gap ranking over sensors whose rounded missing share is
    at most ``threshold`` percent."""
    rates = sensor_null_rates(sensors, readings).select("sensor_id", "null_h")
    g = _gaps(sensors, readings, lots).join(rates, "sensor_id", "inner")
    limit_h = int(round(threshold * 100))
    return (
        g.where(F.col("null_h") <= limit_h)
        .orderBy(F.desc_nulls_last("abs_diff"), F.asc("sensor_code"))
        .limit(k)
        .select(
            "sensor_code",
            "process_step",
            (F.col("null_h").cast("double") / 100.0).alias("null_pct"),
            *_shown(g),
        )
    )


def top_gap_per_step(sensors: DataFrame, readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Per process step, the sensor with the largest pass/fail gap.

    Sensors lacking either mean are dropped first.
    """
    g = _gaps(sensors, readings, lots).where(
        F.col("mean_pass").isNotNull() & F.col("mean_fail").isNotNull()
    )
    w = Window.partitionBy("process_step").orderBy(F.desc("abs_diff"), F.asc("sensor_code"))
    return (
        g.withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") == 1)
        .select("process_step", "sensor_code", *_shown(g))
        .orderBy(F.desc("abs_diff"), F.asc("process_step"))
    )


def top_cv_per_step(
    sensors: DataFrame, readings: DataFrame, k: int = 3, min_abs_mean: float = 0.001
) -> DataFrame:
    """Per step, the ``k`` sensors with the highest coefficient of variation.

    ``cv = stddev / |mean|`` is defined only when ``|mean| > min_abs_mean``;
    ranking is on the unrounded value, display is rounded to 4 places.
    """
    stats = readings.where(_value().isNotNull()).groupBy("sensor_id").agg(
        F.avg(_value()).alias("mean_val"), F.stddev_samp(_value()).alias("stddev_val")
    )
    cv = F.col("stddev_val") / F.abs(F.col("mean_val"))
    w = Window.partitionBy("process_step").orderBy(F.desc("cv"), F.asc("sensor_code"))
    return (
        sensors.select("sensor_id", "sensor_code", "process_step")
        .join(stats, "sensor_id", "inner")
        .where((F.abs(F.col("mean_val")) > min_abs_mean) & F.col("stddev_val").isNotNull())
        .withColumn("cv", cv)
        .withColumn("cv_rank", F.row_number().over(w))
        .where(F.col("cv_rank") <= k)
        .select(
            "process_step",
            "cv_rank",
            "sensor_code",
            r4(F.col("mean_val")).alias("mean_val"),
            r4(F.col("stddev_val")).alias("stddev_val"),
            r4(F.col("cv")).alias("cv"),
        )
        .orderBy("process_step", "cv_rank")
    )


def excursion_day_sensor_gap(
    sensors: DataFrame,
    readings: DataFrame,
    lots: DataFrame,
    k: int = 3,
    window: int = 3,
    drop: float = 5,
) -> DataFrame:
    """For each yield excursion day, the ``k`` sensors that best separate that
    day's failing lots from its passing ones.

    The excursion days are few (one row per flagged day); the lots of those
    days are picked by a join on the calendar date, and only their cells
    reach the per-day aggregate.
    """
    days = excursion_days_h(lots, window, drop).select(F.col("event_date"))
    day_lots = lots.withColumn("event_date", calendar_date(F.col("measure_time"))).join(
        days, "event_date", "left_semi"
    )
    # Only the excursion days' lots are aggregated: the semi-join on lot_id
    # runs before the cells, with busy lots split off and broadcast.
    day_readings = join_lots(readings, day_lots.select("lot_id"), how="left_semi")
    cells = lot_sensor_cells(day_readings).join(
        day_lots.select("lot_id", "event_date"), "lot_id", "inner"
    )
    means = verdict_means(cells, day_lots, keys=["event_date"]).where(
        F.col("mean_pass").isNotNull() & F.col("mean_fail").isNotNull()
    )
    w = Window.partitionBy("event_date").orderBy(F.desc("abs_diff"), F.asc("sensor_code"))
    return (
        means.join(sensors.select("sensor_id", "sensor_code"), "sensor_id", "inner")
        .withColumn("abs_diff", r4(F.abs(F.col("mean_pass") - F.col("mean_fail"))))
        .withColumn("gap_rank", F.row_number().over(w))
        .where(F.col("gap_rank") <= k)
        .select(
            "event_date",
            "gap_rank",
            "sensor_code",
            r4(F.col("mean_pass")).alias("avg_pass"),
            r4(F.col("mean_fail")).alias("avg_fail"),
            "abs_diff",
        )
        .orderBy("event_date", "gap_rank")
    )


def monthly_sensor_drift(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Per sensor and calendar month of the reading: value count, mean and
    sample deviation, to track drift."""
    agg = readings.groupBy("sensor_id", month_label(F.col("measure_time")).alias("month")).agg(
        F.count(_value()).alias("n_values"),
        F.avg(_value()).alias("mean_val"),
        F.stddev_samp(_value()).alias("stddev_val"),
    )
    return (
        sensors.select("sensor_id", "sensor_code")
        .join(agg, "sensor_id", "inner")
        .select(
            "sensor_code",
            "month",
            "n_values",
            r4(F.col("mean_val")).alias("mean_val"),
            r4(F.col("stddev_val")).alias("stddev_val"),
        )
        .orderBy("sensor_code", "month")
    )


def sensor_fail_correlation(
    sensors: DataFrame, readings: DataFrame, lots: DataFrame
) -> DataFrame:
    """Every sensor of the dimension, ranked by how strongly its lot means move
    with failing.

    ``fail_corr`` is the Pearson correlation, over the lots with a verdict and
    at least one value of the sensor, between a lot's mean value of the
    sensor and its verdict (1 fails, 0 passes), rounded to 4 places: positive
    when high readings go with failing lots. It is NULL when the lot means or
    the verdicts do not vary; such sensors rank last. Lot means of a constant
    sensor can differ in their last bits (``(c + c + c) / 3`` need not equal
    ``c``), so a spread under ``1e-9`` of the largest mean counts as none. Unlike the pass/fail
    gap, it is scale-free, so sensors of any unit compare directly.

    Built from the ``(lot, sensor)`` cells, so each lot brings at most one row
    per sensor into the join with the register, and the moments are
    aggregated partially before the exchange on the sensor.
    """
    verdict = lots.where(F.col("pass_fail").isin(-1, 1)).select(
        "lot_id", (F.col("pass_fail") == 1).cast("double").alias("y")
    )
    lot_means = (
        lot_sensor_cells(readings)
        .where(F.col("n_values") > 0)
        .join(verdict, "lot_id", "inner")
        .select("sensor_id", (F.col("sum_value") / F.col("n_values")).alias("x"), "y")
    )
    moments = lot_means.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_lots"),
        F.sum("y").cast("long").alias("fail_lots"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sd_x"),
        F.stddev_pop("y").alias("sd_y"),
        F.max(F.abs("x")).alias("mag_x"),
    )
    varies = (F.col("sd_x") > F.lit(1e-9) * F.col("mag_x")) & (F.col("sd_y") > 0)
    corr = r4(F.when(varies, F.col("cov") / (F.col("sd_x") * F.col("sd_y"))))
    # One row per sensor: the ranking window runs over the sensor dimension.
    ranked = Window.orderBy(F.desc_nulls_last(F.abs("fail_corr")), F.asc("sensor_code"))
    return (
        sensors.select("sensor_id", "sensor_code", "process_step")
        .join(moments, "sensor_id", "left")
        .select(
            "sensor_code",
            "process_step",
            F.coalesce("n_lots", F.lit(0)).cast("long").alias("n_lots"),
            F.coalesce("fail_lots", F.lit(0)).cast("long").alias("fail_lots"),
            corr.alias("fail_corr"),
        )
        .withColumn("corr_rank", F.row_number().over(ranked))
        .select("corr_rank", "sensor_code", "process_step", "n_lots", "fail_lots", "fail_corr")
    )


def sensor_out_of_control(
    sensors: DataFrame, readings: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Per sensor of the dimension with values: how many of its readings lie
    more than ``sigmas`` sample standard deviations from its mean.

    ``n_out`` counts the non-missing values with ``|value - mean| > sigmas *
    sd``; ``out_pct`` is their share of ``n_values`` (rounded half up to 2
    places); ``mean_value`` and ``sd_value`` are rounded to 4 places. A
    sensor with one value has no spread and no outliers, and neither has a
    constant sensor whose computed spread is only floating-point noise (under
    ``1e-9`` of its mean's size). Sensors come most out of control first,
    ties by ``sensor_code``.

    The limits are one row per registered sensor, so they are broadcast to the
    readings (after a check of the dimension's size) and the readings are
    never shuffled by sensor; the outlier counts are then aggregated
    partially before their exchange.
    """
    values = readings.where(F.col("value").isNotNull()).select("sensor_id", "value")
    limits = (
        values.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("sd_value"),
        )
        .join(sensors.select("sensor_id", "sensor_code", "process_step"), "sensor_id", "inner")
    )
    spread = F.col("sd_value") > F.lit(1e-9) * F.abs(F.col("mean_value"))
    far = spread & (
        F.abs(F.col("value") - F.col("mean_value")) > F.lit(float(sigmas)) * F.col("sd_value")
    )
    outliers = (
        values.join(
            broadcast_if_bounded(limits.select("sensor_id", "mean_value", "sd_value"), sensors),
            "sensor_id",
            "inner",
        )
        .groupBy("sensor_id")
        .agg(F.count_if(far).alias("n_out"))
    )
    out_h = pct_hundredths(F.col("n_out"), F.col("n_values"))
    return (
        limits.join(outliers, "sensor_id", "inner")
        .select(
            "sensor_code",
            "process_step",
            "n_values",
            r4(F.col("mean_value")).alias("mean_value"),
            r4(F.col("sd_value")).alias("sd_value"),
            F.col("n_out").cast("long").alias("n_out"),
            hundredths_to_double(out_h).alias("out_pct"),
            out_h.alias("_out_h"),
        )
        .orderBy(F.desc("_out_h"), F.asc("sensor_code"))
        .drop("_out_h")
    )


# Reference SQL (DuckDB) over the raw tables, for the tests.

READINGS_CTE = """r AS (SELECT DISTINCT id, lot_id, sensor_id,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, measure_time
     FROM sensor_readings)"""
LOTS_CTE = "lots AS (SELECT DISTINCT lot_id, lot_code, measure_time, pass_fail FROM lot_register)"
_R4 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 4) AS DOUBLE)"

SENSORS_PER_STEP_SQL = """
SELECT process_step, count(*) AS sensor_count FROM sensor_master
GROUP BY 1 ORDER BY sensor_count DESC, process_step
"""

_STATS_CTE = f"""{READINGS_CTE}, {LOTS_CTE},
per AS (SELECT sensor_id, count(value) AS n_readings,
               count(*) FILTER (WHERE value IS NULL) AS n_nulls, stddev_samp(value) AS sd
        FROM r GROUP BY 1),
m AS (SELECT r.sensor_id, avg(value) FILTER (WHERE l.pass_fail = -1) AS ap,
             avg(value) FILTER (WHERE l.pass_fail = 1) AS af, count(*) AS n
      FROM r JOIN lots l USING (lot_id) GROUP BY 1)"""

SENSOR_STATS_SQL = f"""
WITH {_STATS_CTE}
SELECT s.sensor_code, s.process_step, coalesce(per.n_readings, 0) AS n_readings,
       CASE WHEN per.sensor_id IS NULL THEN 1 ELSE per.n_nulls END AS n_nulls,
       {_R4.format(x="m.ap")} AS avg_pass, {_R4.format(x="m.af")} AS avg_fail,
       {_R4.format(x="per.sd")} AS std_all
FROM sensor_master s LEFT JOIN per USING (sensor_id) LEFT JOIN m USING (sensor_id)
ORDER BY s.sensor_code
"""

TOP_SENSOR_DELTAS_SQL = f"""
WITH {_STATS_CTE},
st AS (SELECT s.sensor_code, s.process_step,
              round(CAST(m.ap AS DECIMAL(38,10)), 4) AS ap, round(CAST(m.af AS DECIMAL(38,10)), 4) AS af
       FROM sensor_master s JOIN m USING (sensor_id))
SELECT sensor_code, process_step, CAST(abs(ap - af) AS DOUBLE) AS delta FROM st
WHERE ap IS NOT NULL AND af IS NOT NULL
ORDER BY delta DESC, sensor_code LIMIT 10
"""

_GAPS_CTE = f"""{_STATS_CTE},
g AS (SELECT s.sensor_id, s.sensor_code, s.process_step, m.ap, m.af,
             {_R4.format(x="abs(m.ap - m.af)")} AS abs_diff
      FROM sensor_master s JOIN m USING (sensor_id))"""

PASS_FAIL_GAP_SQL = f"""
WITH {_GAPS_CTE}
SELECT sensor_code, process_step, {_R4.format(x="ap")} AS avg_pass, {_R4.format(x="af")} AS avg_fail,
       abs_diff
FROM g ORDER BY abs_diff DESC NULLS LAST, sensor_code LIMIT 10
"""

RELIABLE_SENSOR_GAPS_SQL = f"""
WITH {_GAPS_CTE},
nr AS (SELECT sensor_id, (20000 * count(*) FILTER (WHERE value IS NULL) + count(*)) // (2 * count(*)) AS nh
       FROM r GROUP BY 1)
SELECT sensor_code, process_step, CAST(nh AS DOUBLE) / 100 AS null_pct,
       {_R4.format(x="ap")} AS avg_pass, {_R4.format(x="af")} AS avg_fail, abs_diff
FROM g JOIN nr USING (sensor_id) WHERE nh <= 5000
ORDER BY abs_diff DESC NULLS LAST, sensor_code LIMIT 10
"""

TOP_GAP_PER_STEP_SQL = f"""
WITH {_GAPS_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY process_step ORDER BY abs_diff DESC, sensor_code) AS rk
      FROM g WHERE ap IS NOT NULL AND af IS NOT NULL)
SELECT process_step, sensor_code, {_R4.format(x="ap")} AS avg_pass, {_R4.format(x="af")} AS avg_fail,
       abs_diff
FROM k WHERE rk = 1 ORDER BY abs_diff DESC, process_step
"""

TOP_CV_PER_STEP_SQL = f"""
WITH {READINGS_CTE},
st AS (SELECT sensor_id, avg(value) AS mv, stddev_samp(value) AS sv FROM r
       WHERE value IS NOT NULL GROUP BY 1),
c AS (SELECT s.process_step, s.sensor_code, mv, sv, sv / abs(mv) AS cv
      FROM sensor_master s JOIN st USING (sensor_id) WHERE abs(mv) > 0.001 AND sv IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY process_step ORDER BY cv DESC, sensor_code) AS cv_rank
      FROM c)
SELECT process_step, CAST(cv_rank AS INTEGER) AS cv_rank, sensor_code, {_R4.format(x="mv")} AS mean_val,
       {_R4.format(x="sv")} AS stddev_val, {_R4.format(x="cv")} AS cv
FROM k WHERE cv_rank <= 3 ORDER BY process_step, cv_rank
"""

MONTHLY_SENSOR_DRIFT_SQL = f"""
WITH {READINGS_CTE},
a AS (SELECT sensor_id, strftime(measure_time, '%Y-%m') AS month, count(value) AS n_values,
             avg(value) AS mv, stddev_samp(value) AS sv
      FROM r GROUP BY 1, 2)
SELECT s.sensor_code, a.month, a.n_values, {_R4.format(x="mv")} AS mean_val,
       {_R4.format(x="sv")} AS stddev_val
FROM sensor_master s JOIN a USING (sensor_id) ORDER BY 1, 2
"""

EXCURSION_DAY_SENSOR_GAP_SQL = f"""
WITH {READINGS_CTE}, {LOTS_CTE},
d AS (SELECT CAST(measure_time AS DATE) AS day, count(*) AS lots,
             count(*) FILTER (WHERE pass_fail = -1) AS p FROM lots GROUP BY 1),
dh AS (SELECT *, (20000 * p + lots) // (2 * lots) AS yh FROM d),
rr AS (SELECT *, sum(yh) OVER w AS s, count(yh) OVER w AS c FROM dh
       WINDOW w AS (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
rh AS (SELECT day, (2 * s + c) // (2 * c) AS roll FROM rr),
ex AS (SELECT day FROM (SELECT day, roll, lag(roll) OVER (ORDER BY day) AS prev FROM rh)
       WHERE prev - roll > 500),
g AS (SELECT CAST(l.measure_time AS DATE) AS event_date, r.sensor_id,
             avg(r.value) FILTER (WHERE l.pass_fail = -1) AS ap,
             avg(r.value) FILTER (WHERE l.pass_fail = 1) AS af
      FROM r JOIN lots l USING (lot_id)
      WHERE CAST(l.measure_time AS DATE) IN (SELECT day FROM ex)
      GROUP BY 1, 2),
k AS (SELECT g.*, s.sensor_code, {_R4.format(x="abs(ap - af)")} AS abs_diff,
             row_number() OVER (PARTITION BY event_date
                                ORDER BY {_R4.format(x="abs(ap - af)")} DESC, s.sensor_code) AS gap_rank
      FROM g JOIN sensor_master s USING (sensor_id) WHERE ap IS NOT NULL AND af IS NOT NULL)
SELECT event_date, CAST(gap_rank AS INTEGER) AS gap_rank, sensor_code, {_R4.format(x="ap")} AS avg_pass,
       {_R4.format(x="af")} AS avg_fail, abs_diff
FROM k WHERE gap_rank <= 3 ORDER BY event_date, gap_rank
"""

SENSOR_FAIL_CORRELATION_SQL = f"""
WITH {READINGS_CTE}, {LOTS_CTE},
x AS (SELECT lot_id, sensor_id, avg(value) AS x FROM r GROUP BY 1, 2 HAVING count(value) > 0),
j AS (SELECT x.sensor_id, x.x, CASE WHEN l.pass_fail = 1 THEN 1.0 ELSE 0.0 END AS y
      FROM x JOIN lots l USING (lot_id) WHERE l.pass_fail IN (-1, 1)),
m AS (SELECT sensor_id, count(*) AS n_lots, CAST(sum(y) AS BIGINT) AS fail_lots,
             covar_pop(x, y) AS cv, stddev_pop(x) AS sx, stddev_pop(y) AS sy, max(abs(x)) AS mag
      FROM j GROUP BY 1),
c AS (SELECT s.sensor_code, s.process_step, coalesce(m.n_lots, 0) AS n_lots,
             coalesce(m.fail_lots, 0) AS fail_lots,
             CASE WHEN m.sx > 1e-9 * m.mag AND m.sy > 0 THEN {_R4.format(x="m.cv / (m.sx * m.sy)")} END AS fail_corr
      FROM sensor_master s LEFT JOIN m USING (sensor_id))
SELECT CAST(row_number() OVER (ORDER BY abs(fail_corr) DESC NULLS LAST, sensor_code) AS INTEGER) AS corr_rank,
       sensor_code, process_step, n_lots, fail_lots, fail_corr
FROM c ORDER BY corr_rank
"""

SENSOR_OUT_OF_CONTROL_SQL = f"""
WITH {READINGS_CTE},
v AS (SELECT sensor_id, value FROM r WHERE value IS NOT NULL),
m AS (SELECT sensor_id, count(*) AS n_values, avg(value) AS mu, stddev_samp(value) AS sd
      FROM v GROUP BY 1),
o AS (SELECT v.sensor_id, count(*) FILTER (WHERE m.sd > 1e-9 * abs(m.mu) AND abs(v.value - m.mu) > 3.0 * m.sd) AS n_out
      FROM v JOIN m USING (sensor_id) GROUP BY 1)
SELECT s.sensor_code, s.process_step, m.n_values, {_R4.format(x="m.mu")} AS mean_value,
       {_R4.format(x="m.sd")} AS sd_value, o.n_out,
       CAST((20000 * o.n_out + m.n_values) // (2 * m.n_values) AS DOUBLE) / 100 AS out_pct
FROM sensor_master s JOIN m USING (sensor_id) JOIN o USING (sensor_id)
ORDER BY out_pct DESC, s.sensor_code
"""
