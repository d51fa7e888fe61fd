"""Wide exports with other columns than before. The rows are made up for the tests."""

from __future__ import annotations

import pytest

from lotlens.plans import changing_wide, star
from lotlens.sources import versioned


def _file(spark, path, columns, *rows):
    names = ", ".join(f"`{c}` double" for c in columns)
    schema = f"time_text string, {names}, pass_fail int"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_columns_are_known_by_name(spark, scratch):
    root = f"{scratch}/star"
    one = _file(spark, f"{scratch}/one", ["heat", "flow rate"], ("2024-01-01 00:00:00", 1.0, None, -1))
    changing_wide.append_by_name(spark, one, root)
    first = versioned.latest_manifest(spark, root).tables
    two = _file(spark, f"{scratch}/two", ["gas", "heat"], ("2024-02-01 00:00:00", 5.0, float("nan"), 1), ("2024-02-01 00:00:00", 5.0, 6.0, 1))
    rows = changing_wide.append_by_name(spark, two, root).collect()
    assert sorted((r.lot_id, r.sensor_id, r.source_column, r.value) for r in rows if r.value is not None) == [
        (1, 1, "heat", 1.0), (2, 3, "gas", 5.0), (3, 1, "heat", 6.0), (3, 3, "gas", 5.0)
    ]
    assert len(rows) == 6
    second = versioned.latest_manifest(spark, root)
    assert all(second.tables[name][0] == first[name][0] for name in first)

    # A file with a wrong verdict adds neither lots nor its new sensor.
    bad = _file(spark, f"{scratch}/bad", ["dust"], ("2024-03-01 00:00:00", 1.0, 7))
    with pytest.raises(star.LoadRejected):
        changing_wide.append_by_name(spark, bad, root)
    assert versioned.latest_manifest(spark, root).version == second.version
    assert star.read_star(spark, root, star.SENSORS).count() == 3
