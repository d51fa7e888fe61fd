"""Approximate quantiles and medians against exact ranks computed in DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from lotlens.operators import sketches
from lotlens.plans import jobs
from lotlens.sources import tables as t

from tests.conftest import sample

_VALUES = """
WITH r AS (SELECT DISTINCT id, sensor_id, value FROM sensor_readings
           WHERE value IS NOT NULL AND NOT isnan(value))
SELECT s.sensor_code, r.value FROM r JOIN sensor_master s USING (sensor_id)
"""


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n and v in values


@pytest.fixture(scope="module")
def values_by_sensor():
    folder = sample("sf0.01")
    con = duckdb.connect()
    for name in ("sensor_master", "sensor_readings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    out: dict[str, list[float]] = {}
    for code, value in con.sql(_VALUES).fetchall():
        out.setdefault(code, []).append(value)
    return out


def test_quantiles_are_within_one_percent_rank(spark, values_by_sensor):
    rows = jobs.approx_sensor_quantiles(spark, sample("sf0.01")).collect()
    assert {r["sensor_code"] for r in rows} == set(values_by_sensor)
    for r in rows:
        vals = values_by_sensor[r["sensor_code"]]
        assert r["n_values"] == len(vals)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(vals, r[name], q), (r["sensor_code"], name)


def test_median_gap_uses_both_paths_of_the_hot_lot_split(spark):
    root = sample("odd")
    sensors = t.sensor_master(spark, root)
    readings = t.readings_once(t.sensor_readings(spark, root))
    lots = t.lots_once(t.lot_register(spark, root))
    # A low threshold sends the busiest lots down the broadcast path.
    split = sketches.approx_pass_fail_median_gap(sensors, readings, lots, hot_rows=500)
    plain = sketches.approx_pass_fail_median_gap(sensors, readings, lots, hot_rows=10**12)
    a = {r["sensor_code"]: (r["n_pass"], r["n_fail"]) for r in split.collect()}
    b = {r["sensor_code"]: (r["n_pass"], r["n_fail"]) for r in plain.collect()}
    assert a == b and a
    row = split.orderBy("sensor_code").first()
    assert row["median_gap"] == pytest.approx(abs(row["median_pass"] - row["median_fail"]))


def test_median_counts_are_exact(spark):
    root = sample("sf0.001")
    got = {r["sensor_code"]: (r["n_pass"], r["n_fail"]) for r in jobs.approx_pass_fail_median_gap(spark, root).collect()}
    con = duckdb.connect()
    for name in ("sensor_master", "sensor_readings", "lot_register"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    exp = {
        code: (p, f)
        for code, p, f in con.sql(
            """
            WITH r AS (SELECT DISTINCT id, lot_id, sensor_id, value FROM sensor_readings
                       WHERE value IS NOT NULL AND NOT isnan(value)),
            l AS (SELECT DISTINCT lot_id, pass_fail FROM lot_register)
            SELECT s.sensor_code, count(*) FILTER (WHERE l.pass_fail = -1), count(*) FILTER (WHERE l.pass_fail = 1)
            FROM r JOIN l USING (lot_id) JOIN sensor_master s USING (sensor_id) GROUP BY 1
            HAVING count(*) FILTER (WHERE l.pass_fail = -1) > 0 AND count(*) FILTER (WHERE l.pass_fail = 1) > 0
            """
        ).fetchall()
    }
    assert got == exp
