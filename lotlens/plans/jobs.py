"""Job entry points: each takes a Spark session and the folder that holds the
raw tables (``sensor_master``, ``lot_register``, ``sensor_readings``,
``wide_measurements`` as Parquet) and returns the job's result DataFrame.

They apply the canonical rules (a lot once per ``lot_id``, a reading once
per ``id``, NaN as missing) and call the operators with their default
parameters. Parameters that a job needs from the data, such as the lot to
trace, are derived from the tables with Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import ingest, learn, lot_values, quality, selection, sketches, timelines, trace, validate, wide_rows, yields
from lotlens.operators import sensors as sensor_ops
from lotlens.plans import dashboard, feeds, star, views
from lotlens.plans import tables as fact
from lotlens.sources import csv_files, jdbc, wide, workspace
from lotlens.sources import tables as t


def _lots(spark: SparkSession, root: str) -> DataFrame:
    return t.lots_once(t.lot_register(spark, root))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return t.readings_once(t.sensor_readings(spark, root))


def _sensors(spark: SparkSession, root: str) -> DataFrame:
    return t.sensor_master(spark, root)


MONITOR_LOT = "MON-000001"
AUGUST_2024 = ("2024-08-01 00:00:00", "2024-09-01 00:00:00")


# Yield -----------------------------------------------------------------


def lot_status(spark: SparkSession, root: str) -> DataFrame:
    return yields.lot_status(_lots(spark, root))


def overall_yield(spark: SparkSession, root: str) -> DataFrame:
    return yields.overall_yield(_lots(spark, root))


def yield_in_range(spark: SparkSession, root: str) -> DataFrame:
    return yields.yield_in_range(_lots(spark, root), *AUGUST_2024)


def daily_yield(spark: SparkSession, root: str) -> DataFrame:
    return yields.daily_yield(_lots(spark, root))


def yield_control_chart(spark: SparkSession, root: str) -> DataFrame:
    return yields.yield_control_chart(_lots(spark, root), sigmas=3.0)


def first_days_yield(spark: SparkSession, root: str) -> DataFrame:
    return yields.first_days_yield(_lots(spark, root), n=10)


def monthly_yield(spark: SparkSession, root: str) -> DataFrame:
    return yields.monthly_yield(_lots(spark, root))


def monthly_yield_change(spark: SparkSession, root: str) -> DataFrame:
    return yields.monthly_yield_change(_lots(spark, root))


def best_worst_month(spark: SparkSession, root: str) -> DataFrame:
    return yields.best_worst_month(_lots(spark, root))


def half_year_yield(spark: SparkSession, root: str) -> DataFrame:
    return yields.half_year_yield(_lots(spark, root))


def rolling_yield(spark: SparkSession, root: str) -> DataFrame:
    return yields.rolling_yield(_lots(spark, root), window=3)


def yield_excursions(spark: SparkSession, root: str) -> DataFrame:
    return yields.yield_excursions(_lots(spark, root), window=3, drop=5)


# Sensor statistics -----------------------------------------------------


def sensors_per_step(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.sensors_per_step(_sensors(spark, root))


def sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.sensor_stats(_sensors(spark, root), _readings(spark, root), _lots(spark, root))


def top_sensor_deltas(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.top_sensor_deltas(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root), k=10
    )


def pass_fail_gap(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.pass_fail_gap(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root), k=10
    )


def sensor_fail_correlation(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.sensor_fail_correlation(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root)
    )


def sensor_out_of_control(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.sensor_out_of_control(_sensors(spark, root), _readings(spark, root), sigmas=3.0)


def failing_lot_suspects(spark: SparkSession, root: str) -> DataFrame:
    return lot_values.failing_lot_suspects(
        _sensors(spark, root), _lots(spark, root), t.sensor_readings(spark, root), k=10, threshold=50
    )


def sensor_operating_window(spark: SparkSession, root: str) -> DataFrame:
    return lot_values.sensor_operating_window(
        _sensors(spark, root), _lots(spark, root), t.sensor_readings(spark, root), bands=10
    )


def reliable_sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.reliable_sensor_gaps(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root), k=10, threshold=50
    )


def top_gap_per_step(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.top_gap_per_step(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root)
    )


def top_cv_per_step(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.top_cv_per_step(_sensors(spark, root), _readings(spark, root), k=3)


def excursion_day_sensor_gap(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.excursion_day_sensor_gap(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root), k=3
    )


def monthly_sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ops.monthly_sensor_drift(_sensors(spark, root), _readings(spark, root))


# Missing-data quality --------------------------------------------------


def unreliable_sensors(spark: SparkSession, root: str) -> DataFrame:
    return quality.unreliable_sensors(_sensors(spark, root), _readings(spark, root), threshold=50)


def worst_sensors(spark: SparkSession, root: str) -> DataFrame:
    return quality.worst_sensors(_sensors(spark, root), _readings(spark, root), k=10)


def worst_sensor_per_step(spark: SparkSession, root: str) -> DataFrame:
    return quality.worst_sensor_per_step(_sensors(spark, root), _readings(spark, root), k=1)


def step_health(spark: SparkSession, root: str) -> DataFrame:
    return quality.step_health(_sensors(spark, root), _readings(spark, root), threshold=50)


def bad_sensor_share(spark: SparkSession, root: str) -> DataFrame:
    return quality.bad_sensor_share(_sensors(spark, root), _readings(spark, root), ratio=0.8)


def dirtiest_lots(spark: SparkSession, root: str) -> DataFrame:
    return quality.dirtiest_lots(_readings(spark, root), _lots(spark, root), k=10)


def yield_by_lot_null_band(spark: SparkSession, root: str) -> DataFrame:
    return quality.yield_by_lot_null_band(_readings(spark, root), _lots(spark, root))


def lot_step_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.lot_step_null_counts(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root)
    )


def monthly_step_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.monthly_step_null_rate(_sensors(spark, root), _readings(spark, root))


# Summary and tracing ---------------------------------------------------


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return trace.dataset_summary(
        _sensors(spark, root),
        _lots(spark, root),
        t.sensor_readings(spark, root).dropDuplicates(["id"]),
    )


def list_lots(spark: SparkSession, root: str) -> DataFrame:
    return trace.list_lots(_lots(spark, root))


def list_steps(spark: SparkSession, root: str) -> DataFrame:
    return trace.list_steps(_sensors(spark, root))


def _first_lot(lots: DataFrame) -> str | None:
    """The smallest lot code beside the monitor lot's."""
    return lots.where(F.col("lot_code") != MONITOR_LOT).agg(F.min("lot_code")).first()[0]


def lot_info(spark: SparkSession, root: str) -> DataFrame:
    """The monitor lot and the first other lot."""
    lots = _lots(spark, root)
    return trace.lot_info(lots, MONITOR_LOT).unionByName(trace.lot_info(lots, _first_lot(lots)))


def lot_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings of the monitor lot and the first other lot's from etching."""
    tables = _lots(spark, root), t.sensor_readings(spark, root), _sensors(spark, root)
    return trace.lot_readings(*tables, MONITOR_LOT).unionByName(
        trace.lot_readings(*tables, _first_lot(tables[0]), "Etching")
    )


# Dashboard pages ---------------------------------------------------------


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    readings_all = t.sensor_readings(spark, root).dropDuplicates(["id"])
    page = dashboard.overview(_sensors(spark, root), _lots(spark, root), readings_all)
    page.export(spark, workspace.run_folder(spark, "dashboard_overview"))
    return page.headline


def dashboard_sensor_health(spark: SparkSession, root: str) -> DataFrame:
    page = dashboard.sensor_health(_sensors(spark, root), _readings(spark, root))
    page.export(spark, workspace.run_folder(spark, "dashboard_sensor_health"))
    return page.headline


def dashboard_lot_tracker(spark: SparkSession, root: str) -> DataFrame:
    """The tracker's pages for the monitor lot and, etching only, the first other
    lot: each is exported, the readings of both are returned."""
    lots = _lots(spark, root)
    tables = _sensors(spark, root), lots, t.sensor_readings(spark, root)
    pages = [
        dashboard.lot_tracker(*tables, MONITOR_LOT),
        dashboard.lot_tracker(*tables, _first_lot(lots), "Etching"),
    ]
    for page in pages:
        page.export(spark, workspace.run_folder(spark, "dashboard_lot_tracker"))
    return pages[0].headline.unionByName(pages[1].headline)


# Load steps ---------------------------------------------------------------

LOAD_TIME = "2025-01-01 00:00:00"


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return wide.read_wide_parquet(spark, t.table_path(root, t.WIDE_MEASUREMENTS))


def split_labels(spark: SparkSession, root: str) -> DataFrame:
    return wide.split_labels(_wide(spark, root))


def build_sensors(spark: SparkSession, root: str) -> DataFrame:
    return ingest.sensors_for_wide(spark, _wide(spark, root))


def build_lots(spark: SparkSession, root: str) -> DataFrame:
    return ingest.build_lots(_wide(spark, root))


def wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    return ingest.wide_to_long(_wide(spark, root))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    return ingest.nan_to_null(t.sensor_readings(spark, root))


def with_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    return ingest.with_derived_columns(t.lot_register(spark, root), LOAD_TIME)


def load_wide_to_star(spark: SparkSession, root: str) -> DataFrame:
    target = workspace.run_folder(spark, "load_wide_to_star")
    return star.load_wide_to_star(spark, _wide(spark, root), target)


def validate_star_constraints(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_constraints(
        _sensors(spark, root), t.lot_register(spark, root), t.sensor_readings(spark, root)
    )


# The sensor count the fab registers in its sensor master.
REGISTERED_SENSORS = 612


def star_row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return star.row_count_audit(
        {
            "sensors": _sensors(spark, root),
            "lots": t.lot_register(spark, root),
            "sensor_data": t.sensor_readings(spark, root),
        },
        {"sensors": REGISTERED_SENSORS},
    )


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the raw tables as a star, then removes the monitor lot, the
    lot with the smallest other id and sensor 2 with all their readings."""
    target = workspace.run_folder(spark, "cascade_delete")
    lots_raw = t.lot_register(spark, root)
    star.publish_star(spark, target, _sensors(spark, root), lots_raw, t.sensor_readings(spark, root))
    other = lots_raw.where(F.col("lot_id") != 1).agg(F.min("lot_id").alias("m")).collect()[0]["m"]
    lot_ids = [1] + ([int(other)] if other is not None else [])
    return star.cascade_delete(spark, target, lot_ids=lot_ids, sensor_ids=[2])


def write_readings_by_month(spark: SparkSession, root: str) -> DataFrame:
    target = workspace.run_folder(spark, "write_readings_by_month")
    return fact.write_readings_by_month(spark, _readings(spark, root), target)


def quarantine_invalid_readings(spark: SparkSession, root: str) -> DataFrame:
    target = workspace.run_folder(spark, "quarantine_invalid_readings")
    return fact.publish_quarantine(
        spark, t.sensor_readings(spark, root), _sensors(spark, root), _lots(spark, root), target
    )


def export_results_csv(spark: SparkSession, root: str) -> DataFrame:
    result = yields.monthly_yield_change(_lots(spark, root))
    target = workspace.run_folder(spark, "export_results_csv")
    csv_files.export_csv(spark, result, target)
    return csv_files.read_exported_csv(spark, target, result.schema)


def export_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the lots as rows of equal width, as a table and as a CSV export."""
    return star.publish_wide_table(
        spark, _sensors(spark, root), t.lots_once(t.lot_register(spark, root)), t.sensor_readings(spark, root),
        workspace.run_folder(spark, "export_wide_table"),
    )


def refresh_star_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    target = workspace.run_folder(spark, "refresh_star_from_feeds")
    return feeds.refresh_star(spark, _sensors(spark, root), t.lot_register(spark, root), t.sensor_readings(spark, root), target)


def database_round_trip(spark: SparkSession, root: str) -> DataFrame:
    rows = t.readings_once(t.sensor_readings(spark, root)).select(
        "id", "lot_id", "sensor_id", "value", "measure_time", "loaded_at"
    )
    url = jdbc.in_process_database_url(f"lotlens_{uuid.uuid4().hex[:8]}")
    jdbc.write_jdbc(jdbc.encode_negative_zero(rows), url, "SENSOR_DATA")
    back = jdbc.decode_negative_zero(jdbc.read_jdbc(spark, url, "SENSOR_DATA", "id", num_partitions=8))
    return back.select(*rows.columns)


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    views.register_views(spark, _sensors(spark, root), _lots(spark, root), _readings(spark, root))
    return spark.sql("SELECT * FROM v_yield_by_day")


def sensor_pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    return wide_rows.sensor_pair_correlation(_sensors(spark, root), _lots(spark, root), t.sensor_readings(spark, root))


def sensor_dead_periods(spark: SparkSession, root: str) -> DataFrame:
    return timelines.sensor_dead_periods(_sensors(spark, root), _readings(spark, root), min_readings=10)


def sensor_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return timelines.sensor_level_shifts(_sensors(spark, root), _readings(spark, root))


def select_prediction_sensors(spark: SparkSession, root: str) -> DataFrame:
    return selection.select_prediction_sensors(_sensors(spark, root), _lots(spark, root), t.sensor_readings(spark, root))


# Sketches and learning ----------------------------------------------------


def approx_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_sensor_quantiles(_sensors(spark, root), _readings(spark, root))


def approx_pass_fail_median_gap(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_pass_fail_median_gap(
        _sensors(spark, root), _readings(spark, root), _lots(spark, root)
    )


def yield_fail_classifier(spark: SparkSession, root: str) -> DataFrame:
    model = learn.train_fail_model(spark, _sensors(spark, root), _readings(spark, root), _lots(spark, root))
    return learn.fail_scores(model)


def fail_model_quality(spark: SparkSession, root: str) -> DataFrame:
    model = learn.train_fail_model(spark, _sensors(spark, root), _readings(spark, root), _lots(spark, root))
    return learn.model_quality(model)


def sensor_importance_ranking(spark: SparkSession, root: str) -> DataFrame:
    model = learn.train_fail_model(spark, _sensors(spark, root), _readings(spark, root), _lots(spark, root))
    return learn.sensor_importance(spark, model)
