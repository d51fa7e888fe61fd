"""The dashboard's three views, each as one bundle of DataFrames.

Every number on a page comes from the library's operators; the bundle
names the headline table (what the page shows first) and the supporting
tables (charts, pickers, downloads). ``export`` writes a bundle's download
through ``lotlens.sources.csv_files``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import quality, trace, yields
from lotlens.sources.csv_files import export_csv


@dataclass
class Page:
    headline: DataFrame
    parts: dict[str, DataFrame] = field(default_factory=dict)
    download: str | None = None

    def export(self, spark: SparkSession, root: str) -> str:
        """Writes the page's download table as CSV under ``root``."""
        if self.download is None:
            raise ValueError("this page has no download")
        return export_csv(spark, self.parts[self.download], root)


def overview(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> Page:
    """Dataset size, overall yield and best and worst months in one row,
    with the monthly yield change table for the trend chart and download."""
    summary = trace.dataset_summary(sensors, lots, readings)
    headline = summary.crossJoin(yields.overall_yield(lots)).crossJoin(yields.best_worst_month(lots))
    change = yields.monthly_yield_change(lots)
    return Page(headline, {"monthly_yield_change": change}, download="monthly_yield_change")


def sensor_health(sensors: DataFrame, readings: DataFrame, k: int = 10) -> Page:
    """Missing-data health per step, with the worst sensors and their download."""
    return Page(
        quality.step_health(sensors, readings),
        {"worst_sensors": quality.worst_sensors(sensors, readings, k=k)},
        download="worst_sensors",
    )


def lot_tracker(
    sensors: DataFrame,
    lots: DataFrame,
    raw_readings: DataFrame,
    lot_code: str,
    step: str | None = None,
) -> Page:
    """Pickers (lots, steps), the chosen lot's verdict and its readings."""
    readings = trace.lot_readings(lots, raw_readings, sensors, lot_code, step)
    return Page(
        readings,
        {
            "list_lots": trace.list_lots(lots),
            "list_steps": trace.list_steps(sensors),
            "lot_info": trace.lot_info(lots, lot_code),
            "lot_readings": readings,
        },
        download="lot_readings",
    )


# Reference SQL (DuckDB): the overview's headline row.

OVERVIEW_SQL = """
WITH lots AS (SELECT DISTINCT * FROM lot_register),
m AS (SELECT strftime(measure_time, '%Y-%m') AS month,
             (20000 * count(*) FILTER (WHERE pass_fail = -1) + count(*)) // (2 * count(*)) AS yh
      FROM lots GROUP BY 1)
SELECT (SELECT count(*) FROM sensor_master) AS n_sensors,
       (SELECT count(*) FROM lots) AS n_lots,
       (SELECT count(DISTINCT id) FROM sensor_readings) AS n_readings,
       (SELECT min(CAST(measure_time AS DATE)) FROM lots) AS start_date,
       (SELECT max(CAST(measure_time AS DATE)) FROM lots) AS end_date,
       (SELECT count(*) FROM lots) AS total_lots,
       (SELECT count(*) FROM lots WHERE pass_fail = -1) AS pass_lots,
       (SELECT count(*) FROM lots WHERE pass_fail = 1) AS fail_lots,
       (SELECT CAST((20000 * count(*) FILTER (WHERE pass_fail = -1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        FROM lots) AS yield_pct,
       (SELECT month FROM m ORDER BY yh, month LIMIT 1) AS worst_month,
       (SELECT CAST(min(yh) AS DOUBLE) / 100 FROM m) AS worst_yield_pct,
       (SELECT month FROM m ORDER BY yh DESC, month LIMIT 1) AS best_month,
       (SELECT CAST(max(yh) AS DOUBLE) / 100 FROM m) AS best_yield_pct
"""
