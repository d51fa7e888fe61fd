"""Sensor selection against a plain walk through the sensors, with counts and
correlations from SQL."""

from __future__ import annotations

import pytest

from lotlens.operators import lot_values, quality, wide_rows
from lotlens.plans import jobs

from tests.conftest import duck_for, sample

LOT_VALUES_SQL = """
SELECT s.sensor_id, s.sensor_code, count(v.value), coalesce(min(v.value) < max(v.value), false)
FROM sensor_master s LEFT JOIN (
    SELECT sensor_id, value FROM sensor_readings SEMI JOIN lot_register USING (lot_id)
    QUALIFY row_number() OVER (PARTITION BY lot_id, sensor_id ORDER BY loaded_at DESC, id DESC) = 1
) v ON s.sensor_id = v.sensor_id AND isfinite(v.value) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_selection_equals_a_walk_through_the_sensors(spark, folder):
    duck = duck_for(sample(folder))
    unreliable = {row[0] for row in duck.sql(quality.UNRELIABLE_SENSORS_SQL).fetchall()}
    alike: dict[tuple[int, int], float] = {}
    for a, b, n, r in duck.sql(wide_rows.SENSOR_PAIR_CORRELATION_SQL).fetchall():
        if n >= 10 and r is not None and abs(r) >= 0.9:
            alike[a, b] = alike[b, a] = abs(r)
    expected, chosen = {}, []
    for sensor, code, n, varies in sorted(duck.sql(LOT_VALUES_SQL).fetchall(), key=lambda row: (-row[2], row[0])):
        reason = "no_values" if n == 0 else "unreliable" if code in unreliable else None if varies else "constant"
        repeated = None
        if reason is None:
            like = [(-alike[sensor, other], other) for other in chosen if (sensor, other) in alike]
            if like:
                reason, repeated = "redundant", min(like)[1]
            else:
                chosen.append(sensor)
        expected[sensor] = (n, reason, repeated)
    rows = jobs.select_prediction_sensors(spark, sample(folder)).collect()
    assert {r.sensor_id: (r.lots_with_value, r.reason, r.repeats_sensor_id) for r in rows} == expected
    assert len(rows) == len(expected)


def test_the_latest_readings_are_picked_once(spark, monkeypatch):
    calls, latest = [], wide_rows.latest_readings

    def counted(*args):
        calls.append(args)
        return latest(*args)

    for module in (lot_values, wide_rows):
        monkeypatch.setattr(module, "latest_readings", counted)
    jobs.select_prediction_sensors(spark, sample("sf0.001"))
    assert len(calls) == 1
