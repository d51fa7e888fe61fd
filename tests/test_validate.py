"""Readings are judged in one shuffle, and whole stars are told from broken ones without
counting what is wrong. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from lotlens.operators.validate import constraints_hold, quarantine_readings
from lotlens.sources import tables as t

DAY = dt.datetime(2024, 3, 1)


def _tables(spark, *rows):
    """Sensors 1 to 70, lots 1 and 2, and readings from (id, lot, sensor)."""
    sensors = [(n, f"S{n}", "x", "CVD", None, None) for n in range(1, 71)]
    lots = [(n, f"L{n}", DAY, 1, DAY) for n in (1, 2)]
    readings = [(i, lot, sensor, 1.0, DAY, DAY + dt.timedelta(days=i % 5)) for i, lot, sensor in rows]
    schemas = (t.SENSOR_MASTER_SCHEMA, t.LOT_REGISTER_SCHEMA, t.SENSOR_READINGS_SCHEMA)
    return [spark.createDataFrame(data, schema) for data, schema in zip((sensors, lots, readings), schemas)]


def test_whole_readings_are_shuffled_once(spark, capsys):
    sensors, lots, readings = _tables(spark, (1, 1, 1), (1, 1, 1), (4, 1, 1), (5, 1, 1), (9, 1, 1), (6, 3, 1), (7, 1, 99), (8, 2, 70))
    df = quarantine_readings(readings, sensors, lots)
    df.explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: (\[.*\])", capsys.readouterr().out)
    assert sum("value#" in columns for columns in shuffled) == 1
    # The latest arrivals of lot 1 and sensor 1 are 4 and 9; the larger id stays.
    assert {r.id: r.reason for r in df.collect()} == {
        1: "duplicate_pair", 4: "duplicate_pair", 5: "duplicate_pair", 9: None, 6: "orphan_lot", 7: "orphan_sensor", 8: None,
    }
    assert df.count() == 7


def test_a_star_holds_until_a_rule_breaks(spark):
    good = [(1, 1, 1), (2, 1, 64), (3, 1, 65), (65, 2, 1), (66, 2, 70)]
    sensors, lots, readings = _tables(spark, *good)
    assert constraints_hold(sensors, lots, readings)
    assert constraints_hold(sensors, lots, readings.limit(0))
    assert not constraints_hold(sensors.unionByName(sensors.limit(1)), lots, readings)
    for fault in ((66, 2, 2), (4, 1, 65), (4, 3, 1), (4, 1, 71), (None, 1, 2)):
        more = _tables(spark, (9, 1, 1))[2].selectExpr(
            *(f"cast({'NULL' if v is None else v} as {k}) {c}" for v, k, c in zip(fault, ("long", "long", "int"), ("id", "lot_id", "sensor_id"))),
            "value", "measure_time", "loaded_at",
        )
        assert not constraints_hold(sensors, lots, readings.unionByName(more)), fault
