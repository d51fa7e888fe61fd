"""Approximate quantiles of sensor values, for control limits at scale.

``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
partition and merges the summaries, so no group's values are ever gathered in
one place and a hot sensor costs no more than any other. With accuracy
10,000 the rank error is at most 0.01% of a group's count, well inside the
1% that control limits tolerate. Every returned value is one of the group's
own values. Counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.operators.joins import DEFAULT_HOT_ROWS, join_lots

ACCURACY = 10_000
def _value() -> Column:
    return F.col("value")


def approx_sensor_quantiles(
    sensors: DataFrame,
    readings: DataFrame,
    quantiles: tuple[float, ...] = (0.05, 0.5, 0.95),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Per sensor of the dimension with values: the value count and the
    approximate 5th, 50th and 95th percentiles."""
    agg = (
        readings.where(_value().isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx(_value(), list(quantiles), accuracy).alias("q"),
        )
    )
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return (
        sensors.select("sensor_id", "sensor_code")
        .join(agg, "sensor_id", "inner")
        .select(
            "sensor_code",
            "n_values",
            *[F.col("q").getItem(i).alias(n) for i, n in enumerate(names)],
        )
        .orderBy("sensor_code")
    )


def approx_pass_fail_median_gap(
    sensors: DataFrame,
    readings: DataFrame,
    lots: DataFrame,
    accuracy: int = ACCURACY,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Per sensor with values on both passing and failing lots: the exact
    value counts, the approximate median of each group and their gap."""
    verdict = lots.select("lot_id", "pass_fail").where(F.col("pass_fail").isin(-1, 1))
    with_verdict = join_lots(readings.where(_value().isNotNull()), verdict, hot_rows)
    is_pass = F.col("pass_fail") == -1
    agg = with_verdict.groupBy("sensor_id").agg(
        F.count_if(is_pass).alias("n_pass"),
        F.count_if(~is_pass).alias("n_fail"),
        F.percentile_approx(F.when(is_pass, _value()), 0.5, accuracy).alias("median_pass"),
        F.percentile_approx(F.when(~is_pass, _value()), 0.5, accuracy).alias("median_fail"),
    )
    return (
        sensors.select("sensor_id", "sensor_code")
        .join(agg, "sensor_id", "inner")
        .where((F.col("n_pass") > 0) & (F.col("n_fail") > 0))
        .select(
            "sensor_code",
            "n_pass",
            "n_fail",
            "median_pass",
            "median_fail",
            F.abs(F.col("median_pass") - F.col("median_fail")).alias("median_gap"),
        )
        .orderBy("sensor_code")
    )
