"""Every job against an independent DuckDB statement of its result, on the
smallest sample and on the odd sample (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from lotlens.operators import ingest, lot_values, quality, sensors, timelines, trace, validate, wide_rows, yields
from lotlens.plans import dashboard, feeds, jobs, star
from lotlens.plans import tables as fact
from lotlens.streaming import readings as reading_streams

from tests.conftest import duck_for, sample
from tests.helpers import bag, duck_rows, rows_of

PAIRS = {
    "lot_status": (jobs.lot_status, yields.LOT_STATUS_SQL),
    "overall_yield": (jobs.overall_yield, yields.OVERALL_YIELD_SQL),
    "yield_in_range": (jobs.yield_in_range, yields.YIELD_IN_RANGE_AUGUST_2024_SQL),
    "daily_yield": (jobs.daily_yield, yields.DAILY_YIELD_SQL),
    "yield_control_chart": (jobs.yield_control_chart, yields.YIELD_CONTROL_CHART_SQL),
    "first_days_yield": (jobs.first_days_yield, yields.FIRST_DAYS_YIELD_SQL),
    "monthly_yield": (jobs.monthly_yield, yields.MONTHLY_YIELD_SQL),
    "monthly_yield_change": (jobs.monthly_yield_change, yields.MONTHLY_YIELD_CHANGE_SQL),
    "best_worst_month": (jobs.best_worst_month, yields.BEST_WORST_MONTH_SQL),
    "half_year_yield": (jobs.half_year_yield, yields.HALF_YEAR_YIELD_SQL),
    "rolling_yield": (jobs.rolling_yield, yields.ROLLING_YIELD_SQL),
    "yield_excursions": (jobs.yield_excursions, yields.YIELD_EXCURSIONS_SQL),
    "sensors_per_step": (jobs.sensors_per_step, sensors.SENSORS_PER_STEP_SQL),
    "sensor_stats": (jobs.sensor_stats, sensors.SENSOR_STATS_SQL),
    "top_sensor_deltas": (jobs.top_sensor_deltas, sensors.TOP_SENSOR_DELTAS_SQL),
    "pass_fail_gap": (jobs.pass_fail_gap, sensors.PASS_FAIL_GAP_SQL),
    "reliable_sensor_gaps": (jobs.reliable_sensor_gaps, sensors.RELIABLE_SENSOR_GAPS_SQL),
    "top_gap_per_step": (jobs.top_gap_per_step, sensors.TOP_GAP_PER_STEP_SQL),
    "top_cv_per_step": (jobs.top_cv_per_step, sensors.TOP_CV_PER_STEP_SQL),
    "excursion_day_sensor_gap": (jobs.excursion_day_sensor_gap, sensors.EXCURSION_DAY_SENSOR_GAP_SQL),
    "monthly_sensor_drift": (jobs.monthly_sensor_drift, sensors.MONTHLY_SENSOR_DRIFT_SQL),
    "sensor_fail_correlation": (jobs.sensor_fail_correlation, sensors.SENSOR_FAIL_CORRELATION_SQL),
    "sensor_out_of_control": (jobs.sensor_out_of_control, sensors.SENSOR_OUT_OF_CONTROL_SQL),
    "failing_lot_suspects": (jobs.failing_lot_suspects, lot_values.FAILING_LOT_SUSPECTS_SQL),
    "sensor_operating_window": (jobs.sensor_operating_window, lot_values.SENSOR_OPERATING_WINDOW_SQL),
    "unreliable_sensors": (jobs.unreliable_sensors, quality.UNRELIABLE_SENSORS_SQL),
    "worst_sensors": (jobs.worst_sensors, quality.WORST_SENSORS_SQL),
    "worst_sensor_per_step": (jobs.worst_sensor_per_step, quality.WORST_SENSOR_PER_STEP_SQL),
    "step_health": (jobs.step_health, quality.STEP_HEALTH_SQL),
    "bad_sensor_share": (jobs.bad_sensor_share, quality.BAD_SENSOR_SHARE_SQL),
    "dirtiest_lots": (jobs.dirtiest_lots, quality.DIRTIEST_LOTS_SQL),
    "yield_by_lot_null_band": (jobs.yield_by_lot_null_band, quality.YIELD_BY_LOT_NULL_BAND_SQL),
    "lot_step_null_counts": (jobs.lot_step_null_counts, quality.LOT_STEP_NULL_COUNTS_SQL),
    "monthly_step_null_rate": (jobs.monthly_step_null_rate, quality.MONTHLY_STEP_NULL_RATE_SQL),
    "dataset_summary": (jobs.dataset_summary, trace.DATASET_SUMMARY_SQL),
    "list_lots": (jobs.list_lots, trace.LIST_LOTS_SQL),
    "list_steps": (jobs.list_steps, trace.LIST_STEPS_SQL),
    "lot_info": (jobs.lot_info, trace.LOT_INFO_PAIR_SQL),
    "lot_readings": (jobs.lot_readings, trace.LOT_READINGS_PAIR_SQL),
    "dashboard_overview": (jobs.dashboard_overview, dashboard.OVERVIEW_SQL),
    "dashboard_sensor_health": (jobs.dashboard_sensor_health, quality.STEP_HEALTH_SQL),
    "export_wide_table": (jobs.export_wide_table, wide_rows.EXPORT_WIDE_TABLE_SQL),
    "refresh_star_from_feeds": (jobs.refresh_star_from_feeds, feeds.REFRESH_STAR_SQL),
    "sensor_pair_correlation": (jobs.sensor_pair_correlation, wide_rows.SENSOR_PAIR_CORRELATION_SQL),
    "sensor_dead_periods": (jobs.sensor_dead_periods, timelines.SENSOR_DEAD_PERIODS_SQL),
    "build_sensors": (jobs.build_sensors, ingest.BUILD_SENSORS_SQL),
    "build_lots": (jobs.build_lots, star.BUILD_LOTS_SQL),
    "wide_to_long": (jobs.wide_to_long, star.WIDE_TO_LONG_SQL),
    "nan_to_null": (jobs.nan_to_null, ingest.NAN_TO_NULL_SQL),
    "with_derived_columns": (jobs.with_derived_columns, ingest.WITH_DERIVED_COLUMNS_SQL),
    "load_wide_to_star": (jobs.load_wide_to_star, star.LOAD_WIDE_TO_STAR_SQL),
    "validate_star_constraints": (jobs.validate_star_constraints, validate.VALIDATE_STAR_CONSTRAINTS_SQL),
    "star_row_count_audit": (jobs.star_row_count_audit, star.STAR_ROW_COUNT_AUDIT_SQL),
    "cascade_delete": (jobs.cascade_delete, star.CASCADE_DELETE_SQL),
    "write_readings_by_month": (jobs.write_readings_by_month, fact.WRITE_READINGS_BY_MONTH_SQL),
    "quarantine_invalid_readings": (jobs.quarantine_invalid_readings, validate.QUARANTINE_INVALID_READINGS_SQL),
    "export_results_csv": (jobs.export_results_csv, yields.MONTHLY_YIELD_CHANGE_SQL),
    "database_round_trip": (jobs.database_round_trip, fact.DISTINCT_READINGS_SQL),
    "register_sql_views": (jobs.register_sql_views, yields.DAILY_YIELD_SQL),
}

# Queries whose row order is part of the result.
ORDERED = {
    "daily_yield",
    "first_days_yield",
    "monthly_yield",
    "monthly_yield_change",
    "half_year_yield",
    "rolling_yield",
    "yield_excursions",
    "sensors_per_step",
    "top_sensor_deltas",
    "pass_fail_gap",
    "reliable_sensor_gaps",
    "top_cv_per_step",
    "sensor_fail_correlation",
    "sensor_out_of_control",
    "yield_control_chart",
    "unreliable_sensors",
    "worst_sensors",
    "dirtiest_lots",
    "list_lots",
    "list_steps",
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(sample(folder))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = PAIRS[name]
    got = rows_of(job(spark, sample(folder)))
    exp = duck_rows(duck, sql)
    if name in ORDERED:
        assert got == exp
    else:
        assert bag(got) == bag(exp)


def test_stream_tables_match_batch_sql(spark, duck, folder):
    # The streaming result tables are checked end to end in the scenario
    # tests; here their reference SQL must agree with the batch statements.
    assert bag(duck_rows(duck, reading_streams.INGESTED_READINGS_SQL)) == bag(
        duck_rows(duck, fact.DISTINCT_READINGS_SQL)
    )
