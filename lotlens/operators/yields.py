"""Yield: the share of lots that pass, overall and over calendar time.

A lot passes when ``pass_fail = -1`` and fails when it is ``1``; a lot whose
verdict is still pending (NULL) counts in the totals only. Percentages are
exact: they are carried as whole hundredths (``lotlens.functions.numeric``)
through lags, differences and rolling means, and become doubles at the end.

Every time-keyed series is one aggregate over the lots followed, where
needed, by a window over the aggregated rows. The window has no partition
key, so it runs in one task, but only over one row per day, month or
half-year, which the calendar bounds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import (
    calendar_date,
    hundredths_to_double,
    mean_hundredths,
    month_label,
    pct_hundredths,
)

def _passes() -> Column:
    return F.col("pass_fail") == -1


def _fails() -> Column:
    return F.col("pass_fail") == 1


def _count_if(cond: Column) -> Column:
    """Conditional count that is NULL, not 0, over no rows (like SUM(CASE))."""
    return F.sum(F.when(cond, 1).otherwise(0))


def _ntz(value) -> Column:
    """A timestamp-without-zone literal from a string or ``datetime``."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def lot_status(lots: DataFrame) -> DataFrame:
    """Every lot labelled ``PASS`` or ``FAIL``; a pending verdict is ``FAIL``."""
    is_pass = _passes()
    return lots.select(
        "lot_id",
        "lot_code",
        "measure_time",
        "pass_fail",
        is_pass.alias("is_pass"),
        F.when(is_pass, "PASS").otherwise("FAIL").alias("status_label"),
    )


def overall_yield(lots: DataFrame) -> DataFrame:
    """One row: total, passing and failing lots and the pass percentage."""
    return lots.agg(
        F.count(F.lit(1)).alias("total_lots"),
        _count_if(_passes()).alias("pass_lots"),
        _count_if(_fails()).alias("fail_lots"),
    ).select(
        "total_lots",
        F.coalesce("pass_lots", F.lit(0)).cast("long").alias("pass_lots"),
        F.coalesce("fail_lots", F.lit(0)).cast("long").alias("fail_lots"),
        hundredths_to_double(pct_hundredths(F.col("pass_lots"), F.col("total_lots"))).alias(
            "yield_pct"
        ),
    )


def yield_in_range(lots: DataFrame, start, end) -> DataFrame:
    """Yield of lots with ``start <= measure_time < end`` (half-open).

    An empty range gives ``(0, NULL, NULL)``. The bounds are applied to the
    bare column so that both reach the Parquet scan as pushed filters.
    """
    t = F.col("measure_time")
    return (
        lots.where((t >= _ntz(start)) & (t < _ntz(end)))
        .agg(F.count(F.lit(1)).alias("total_lots"), _count_if(_passes()).alias("pass_lots"))
        .select(
            "total_lots",
            F.col("pass_lots").cast("long").alias("pass_lots"),
            hundredths_to_double(pct_hundredths(F.col("pass_lots"), F.col("total_lots"))).alias(
                "yield_pct"
            ),
        )
    )


def _yield_by(lots: DataFrame, key: Column, name: str) -> DataFrame:
    """``name, total_lots, pass_count, fail_count, yield_h`` per key value."""
    return (
        lots.groupBy(key.alias(name))
        .agg(
            F.count(F.lit(1)).alias("total_lots"),
            _count_if(_passes()).cast("long").alias("pass_count"),
            _count_if(_fails()).cast("long").alias("fail_count"),
        )
        .withColumn("yield_h", pct_hundredths(F.col("pass_count"), F.col("total_lots")))
    )


def daily_yield(lots: DataFrame) -> DataFrame:
    """One row per calendar day with lots, in date order."""
    return (
        _yield_by(lots, calendar_date(F.col("measure_time")), "measure_date")
        .select(
            "measure_date",
            "total_lots",
            "pass_count",
            "fail_count",
            hundredths_to_double(F.col("yield_h")).alias("yield_pct"),
        )
        .orderBy("measure_date")
    )


def _r2_pct(share: Column) -> Column:
    """A share (0..1) as a percentage rounded half up to 2 places."""
    return F.round((F.lit(100.0) * share).try_cast("decimal(38,10)"), 2).cast("double")


def yield_control_chart(lots: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Daily yield on a p-chart, in date order.

    The centre line is the pass share over all days; each day's limits lie
    ``sigmas`` binomial standard errors, ``sqrt(p (1 - p) / n)`` for that
    day's ``n`` lots, either side of it, clipped to 0 and 100 percent.
    ``signal`` is ``below`` or ``above`` for a day whose unrounded yield lies
    outside its limits and NULL for a day in control; small days get wide
    limits, so a bad day with few lots is not flagged on noise alone.
    Percentages other than ``yield_pct`` are rounded half up to 2 places.

    The centre line is a window over the daily rows, one row per day.
    """
    all_days = Window.partitionBy()
    daily = _yield_by(lots, calendar_date(F.col("measure_time")), "measure_date").withColumn(
        "p_bar", F.sum("pass_count").over(all_days) / F.sum("total_lots").over(all_days)
    )
    p_bar = F.col("p_bar")
    se = F.sqrt(p_bar * (F.lit(1.0) - p_bar) / F.col("total_lots"))
    bounded = daily.select(
        "*",
        F.greatest(F.lit(0.0), p_bar - F.lit(float(sigmas)) * se).alias("lcl"),
        F.least(F.lit(1.0), p_bar + F.lit(float(sigmas)) * se).alias("ucl"),
        (F.col("pass_count") / F.col("total_lots")).alias("p"),
    )
    signal = (
        F.when(F.col("p") < F.col("lcl"), "below").when(F.col("p") > F.col("ucl"), "above")
    )
    return bounded.select(
        "measure_date",
        "total_lots",
        "pass_count",
        hundredths_to_double(F.col("yield_h")).alias("yield_pct"),
        _r2_pct(p_bar).alias("center_pct"),
        _r2_pct(F.col("lcl")).alias("lcl_pct"),
        _r2_pct(F.col("ucl")).alias("ucl_pct"),
        signal.alias("signal"),
    ).orderBy("measure_date")


def first_days_yield(lots: DataFrame, n: int = 10) -> DataFrame:
    """The earliest ``n`` rows of the daily yield table."""
    return daily_yield(lots).orderBy("measure_date").limit(n)


def _monthly(lots: DataFrame) -> DataFrame:
    return _yield_by(lots, month_label(F.col("measure_time")), "month")


def monthly_yield(lots: DataFrame) -> DataFrame:
    """Yield per ``yyyy-MM`` month with lots; years stay apart."""
    return (
        _monthly(lots)
        .select(
            "month",
            "total_lots",
            F.col("pass_count").alias("pass_lots"),
            hundredths_to_double(F.col("yield_h")).alias("yield_pct"),
        )
        .orderBy("month")
    )


def monthly_yield_change(lots: DataFrame) -> DataFrame:
    """Monthly yield beside the previous month with lots and the change.

    The change is a difference of the rounded yields; months without lots
    are skipped, not filled.
    """
    w = Window.orderBy("month")
    prev = F.lag("yield_h").over(w)
    return (
        _monthly(lots)
        .select("month", "total_lots", "yield_h", prev.alias("prev_h"))
        .select(
            "month",
            "total_lots",
            hundredths_to_double(F.col("yield_h")).alias("yield_pct"),
            hundredths_to_double(F.col("prev_h")).alias("prev_month_yield"),
            hundredths_to_double(F.col("yield_h") - F.col("prev_h")).alias("yield_change"),
        )
        .orderBy("month")
    )


def best_worst_month(lots: DataFrame) -> DataFrame:
    """The months of lowest and highest rounded yield; ties go to the earliest."""
    m = _monthly(lots)
    return m.agg(
        F.min_by("month", F.struct(F.col("yield_h"), F.col("month"))).alias("worst_month"),
        F.min("yield_h").alias("worst_h"),
        F.min_by("month", F.struct((-F.col("yield_h")), F.col("month"))).alias("best_month"),
        F.max("yield_h").alias("best_h"),
    ).select(
        "worst_month",
        hundredths_to_double(F.col("worst_h")).alias("worst_yield_pct"),
        "best_month",
        hundredths_to_double(F.col("best_h")).alias("best_yield_pct"),
    )


def half_year_yield(lots: DataFrame) -> DataFrame:
    """Yield per year and half (``H1 2024``), with the change from the previous
    half that has lots. Years are never merged; order is by time, not label."""
    t = F.col("measure_time")
    half = F.when(F.month(t) <= 6, 1).otherwise(2)
    agg = lots.groupBy(F.year(t).alias("year"), half.alias("half")).agg(
        F.count(F.lit(1)).alias("total_lots"), _count_if(_passes()).alias("pass_lots")
    )
    w = Window.orderBy("year", "half")
    return (
        agg.withColumn("yield_h", pct_hundredths(F.col("pass_lots"), F.col("total_lots")))
        .withColumn("prev_h", F.lag("yield_h").over(w))
        .select(
            F.format_string("H%d %d", F.col("half"), F.col("year")).alias("period"),
            "total_lots",
            hundredths_to_double(F.col("yield_h")).alias("yield_pct"),
            hundredths_to_double(F.col("yield_h") - F.col("prev_h")).alias("change_pct"),
            "year",
            "half",
        )
        .orderBy("year", "half")
        .drop("year", "half")
    )


def rolling_from_counts(daily: DataFrame, window: int = 3, day: str = "day") -> DataFrame:
    """Adds ``yield_h`` and ``roll_h`` to per-day counts (``pass_count``,
    ``total_lots``): the day's rounded yield and the plain mean of this and
    the previous ``window - 1`` rows' rounded yields, rounded half up, both
    in hundredths."""
    w = Window.orderBy(day).rowsBetween(-(window - 1), Window.currentRow)
    return daily.withColumn(
        "yield_h", pct_hundredths(F.col("pass_count"), F.col("total_lots"))
    ).withColumn("roll_h", mean_hundredths(F.sum("yield_h").over(w), F.count("yield_h").over(w)))


def excursions_from_counts(
    daily: DataFrame, window: int = 3, drop: float = 5, day: str = "day"
) -> DataFrame:
    """Excursion days from per-day counts: ``event_date, roll_h, prev_h``.

    A day is an excursion when its rolling yield is strictly more than
    ``drop`` points below the previous row's; the first row never is.
    """
    drop_h = int(round(drop * 100))
    return (
        rolling_from_counts(daily, window, day)
        .withColumn("prev_h", F.lag("roll_h").over(Window.orderBy(day)))
        .where((F.col("prev_h") - F.col("roll_h")) > drop_h)
        .select(F.col(day).alias("event_date"), "roll_h", "prev_h")
    )


def _rolling_h(lots: DataFrame, window: int) -> DataFrame:
    return rolling_from_counts(
        _yield_by(lots, calendar_date(F.col("measure_time")), "day").drop("yield_h"), window
    )


def rolling_yield(lots: DataFrame, window: int = 3) -> DataFrame:
    """Daily yield with its unweighted rolling mean over days that have lots."""
    return (
        _rolling_h(lots, window)
        .select(
            "day",
            F.col("total_lots").alias("lots"),
            hundredths_to_double(F.col("yield_h")).alias("yield_pct"),
            hundredths_to_double(F.col("roll_h")).alias("rolling_3d"),
        )
        .orderBy("day")
    )


def excursion_days_h(lots: DataFrame, window: int = 3, drop: float = 5) -> DataFrame:
    """Excursion days of the lots, with ``roll_h`` and ``prev_h`` in hundredths."""
    daily = _yield_by(lots, calendar_date(F.col("measure_time")), "day").drop("yield_h")
    return excursions_from_counts(daily, window, drop)


def shown_excursions(days: DataFrame) -> DataFrame:
    """Excursion rows as reported: rolling yields and the drop as doubles."""
    return days.select(
        "event_date",
        hundredths_to_double(F.col("roll_h")).alias("rolling_3d"),
        hundredths_to_double(F.col("prev_h")).alias("prev_rolling_3d"),
        hundredths_to_double(F.col("roll_h") - F.col("prev_h")).alias("drop_pct"),
    )


def yield_excursions(lots: DataFrame, window: int = 3, drop: float = 5) -> DataFrame:
    """Days whose rolling yield falls more than ``drop`` points, in date order."""
    return shown_excursions(excursion_days_h(lots, window, drop)).orderBy("event_date")


# Reference SQL (DuckDB) over the raw tables, used by the tests as an
# independent statement of each result. Percentages use whole hundredths,
# as the Spark side does, so both are exact.

_LOTS_CTE = "lots AS (SELECT DISTINCT * FROM lot_register)"
_PCT = "CAST((20000 * {a} + {b}) // (2 * {b}) AS DOUBLE) / 100"

LOT_STATUS_SQL = f"""
WITH {_LOTS_CTE}
SELECT lot_id, lot_code, measure_time, pass_fail, pass_fail = -1 AS is_pass,
       CASE WHEN pass_fail = -1 THEN 'PASS' ELSE 'FAIL' END AS status_label
FROM lots
"""

OVERALL_YIELD_SQL = f"""
WITH {_LOTS_CTE},
c AS (SELECT count(*) AS t, count(*) FILTER (WHERE pass_fail = -1) AS p,
             count(*) FILTER (WHERE pass_fail = 1) AS f FROM lots)
SELECT t AS total_lots, p AS pass_lots, f AS fail_lots,
       CASE WHEN t > 0 THEN {_PCT.format(a="p", b="t")} END AS yield_pct
FROM c
"""

YIELD_IN_RANGE_AUGUST_2024_SQL = f"""
WITH {_LOTS_CTE},
c AS (SELECT count(*) AS t, sum(CASE WHEN pass_fail = -1 THEN 1 ELSE 0 END) AS p FROM lots
      WHERE measure_time >= TIMESTAMP '2024-08-01 00:00:00'
        AND measure_time < TIMESTAMP '2024-09-01 00:00:00')
SELECT t AS total_lots, CAST(p AS BIGINT) AS pass_lots,
       CASE WHEN t > 0 THEN {_PCT.format(a="p", b="t")} END AS yield_pct
FROM c
"""

DAILY_YIELD_SQL = f"""
WITH {_LOTS_CTE},
d AS (SELECT CAST(measure_time AS DATE) AS measure_date, count(*) AS total_lots,
             count(*) FILTER (WHERE pass_fail = -1) AS pass_count,
             count(*) FILTER (WHERE pass_fail = 1) AS fail_count
      FROM lots GROUP BY 1)
SELECT measure_date, total_lots, pass_count, fail_count,
       {_PCT.format(a="pass_count", b="total_lots")} AS yield_pct
FROM d ORDER BY measure_date
"""

FIRST_DAYS_YIELD_SQL = f"SELECT * FROM ({DAILY_YIELD_SQL}) ORDER BY measure_date LIMIT 10"

_MONTHLY_CTE = f"""{_LOTS_CTE},
m AS (SELECT strftime(measure_time, '%Y-%m') AS month, count(*) AS total_lots,
             count(*) FILTER (WHERE pass_fail = -1) AS pass_lots
      FROM lots GROUP BY 1),
mh AS (SELECT *, (20000 * pass_lots + total_lots) // (2 * total_lots) AS yh FROM m)"""

MONTHLY_YIELD_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT month, total_lots, pass_lots, CAST(yh AS DOUBLE) / 100 AS yield_pct
FROM mh ORDER BY month
"""

MONTHLY_YIELD_CHANGE_SQL = f"""
WITH {_MONTHLY_CTE},
l AS (SELECT *, lag(yh) OVER (ORDER BY month) AS ph FROM mh)
SELECT month, total_lots, CAST(yh AS DOUBLE) / 100 AS yield_pct,
       CAST(ph AS DOUBLE) / 100 AS prev_month_yield,
       CAST(yh - ph AS DOUBLE) / 100 AS yield_change
FROM l ORDER BY month
"""

BEST_WORST_MONTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT (SELECT month FROM mh ORDER BY yh, month LIMIT 1) AS worst_month,
       (SELECT CAST(min(yh) AS DOUBLE) / 100 FROM mh) AS worst_yield_pct,
       (SELECT month FROM mh ORDER BY yh DESC, month LIMIT 1) AS best_month,
       (SELECT CAST(max(yh) AS DOUBLE) / 100 FROM mh) AS best_yield_pct
"""

HALF_YEAR_YIELD_SQL = f"""
WITH {_LOTS_CTE},
h AS (SELECT year(measure_time) AS y, CASE WHEN month(measure_time) <= 6 THEN 1 ELSE 2 END AS hf,
             count(*) AS total_lots, count(*) FILTER (WHERE pass_fail = -1) AS p
      FROM lots GROUP BY 1, 2),
hh AS (SELECT *, (20000 * p + total_lots) // (2 * total_lots) AS yh FROM h),
l AS (SELECT *, lag(yh) OVER (ORDER BY y, hf) AS ph FROM hh)
SELECT 'H' || hf || ' ' || y AS period, total_lots, CAST(yh AS DOUBLE) / 100 AS yield_pct,
       CAST(yh - ph AS DOUBLE) / 100 AS change_pct
FROM l ORDER BY y, hf
"""

_ROLLING_CTE = f"""{_LOTS_CTE},
d AS (SELECT CAST(measure_time AS DATE) AS day, count(*) AS lots,
             count(*) FILTER (WHERE pass_fail = -1) AS p
      FROM lots GROUP BY 1),
dh AS (SELECT *, (20000 * p + lots) // (2 * lots) AS yh FROM d),
r AS (SELECT *, sum(yh) OVER w AS s, count(yh) OVER w AS c FROM dh
      WINDOW w AS (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
rh AS (SELECT *, (2 * s + c) // (2 * c) AS roll FROM r)"""

ROLLING_YIELD_SQL = f"""
WITH {_ROLLING_CTE}
SELECT day, lots, CAST(yh AS DOUBLE) / 100 AS yield_pct, CAST(roll AS DOUBLE) / 100 AS rolling_3d
FROM rh ORDER BY day
"""

YIELD_EXCURSIONS_SQL = f"""
WITH {_ROLLING_CTE},
l AS (SELECT day, roll, lag(roll) OVER (ORDER BY day) AS prev FROM rh)
SELECT day AS event_date, CAST(roll AS DOUBLE) / 100 AS rolling_3d,
       CAST(prev AS DOUBLE) / 100 AS prev_rolling_3d, CAST(roll - prev AS DOUBLE) / 100 AS drop_pct
FROM l WHERE prev - roll > 500 ORDER BY day
"""

_R2_PCT = "CAST(round(CAST(100.0 * {x} AS DECIMAL(38,10)), 2) AS DOUBLE)"

YIELD_CONTROL_CHART_SQL = f"""
WITH {_LOTS_CTE},
d AS (SELECT CAST(measure_time AS DATE) AS measure_date, count(*) AS total_lots,
             count(*) FILTER (WHERE pass_fail = -1) AS pass_count
      FROM lots GROUP BY 1),
c AS (SELECT *, sum(pass_count) OVER () / sum(total_lots) OVER () AS pb FROM d),
e AS (SELECT *, sqrt(pb * (1.0 - pb) / total_lots) AS se FROM c),
b AS (SELECT *, greatest(0.0, pb - 3.0 * se) AS lo, least(1.0, pb + 3.0 * se) AS hi,
             pass_count / total_lots AS p
      FROM e)
SELECT measure_date, total_lots, pass_count, {_PCT.format(a="pass_count", b="total_lots")} AS yield_pct,
       {_R2_PCT.format(x="pb")} AS center_pct, {_R2_PCT.format(x="lo")} AS lcl_pct,
       {_R2_PCT.format(x="hi")} AS ucl_pct,
       CASE WHEN p < lo THEN 'below' WHEN p > hi THEN 'above' END AS signal
FROM b ORDER BY measure_date
"""
