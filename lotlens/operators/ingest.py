"""Load steps: from a wide per-lot export to the three star tables.

Sensor identity is positional: the i-th sensor column (from 0) is sensor
``i + 1`` with code ``S`` plus the number padded to at least 3 digits,
whatever the column is called. Lot identity is the row's position over the
input files (``lotlens.sources.wide.with_file_position``), and a reading's
id is ``(lot_id - 1) * n_sensors + sensor_id``, so reloading the same input
always produces the same keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import nan_to_null_col, padded_code
from lotlens.operators.joins import join_lots
from lotlens.sources.wide import LABEL, TIME_TEXT, sensor_columns, split_labels

# Placeholder process steps and units, assigned to sensors by position in
# this order (sensor i gets step i mod 12 and unit i mod 8).
DEFAULT_STEPS = [
    "Photolithography",
    "Etching",
    "CVD",
    "PVD",
    "CMP",
    "Ion Implantation",
    "Diffusion",
    "Cleaning",
    "Metrology",
    "Annealing",
    "Doping",
    "Inspection",
]
DEFAULT_UNITS = ["Celsius", "mTorr", "sccm", "mW", "kV", "rpm", "sec", "ratio"]

SENSOR_CODE_WIDTH = 3
LOT_CODE_WIDTH = 5


def build_sensors(
    spark: SparkSession,
    n: int,
    steps: list[str] | None = None,
    units: list[str] | None = None,
) -> DataFrame:
    """The sensor dimension for ``n`` sensor columns.

    ``sensor_id = i + 1``, code ``S001``..., name ``Sensor 001``..., step and
    unit cycled from the given lists by position.
    """
    steps = list(steps or DEFAULT_STEPS)
    units = list(units or DEFAULT_UNITS)
    i = F.col("id")
    num = (i + 1).cast("int")
    return spark.range(n).select(
        num.alias("sensor_id"),
        padded_code("S", num, SENSOR_CODE_WIDTH).alias("sensor_code"),
        padded_code("Sensor ", num, SENSOR_CODE_WIDTH).alias("sensor_name"),
        F.element_at(F.array(*[F.lit(s) for s in steps]), (F.pmod(i, len(steps)) + 1).cast("int")).alias(
            "process_step"
        ),
        F.element_at(F.array(*[F.lit(u) for u in units]), (F.pmod(i, len(units)) + 1).cast("int")).alias(
            "unit"
        ),
    )


def sensors_for_wide(
    spark: SparkSession, wide: DataFrame, steps: list[str] | None = None, units: list[str] | None = None
) -> DataFrame:
    """``build_sensors`` sized by the wide table's sensor columns."""
    return build_sensors(spark, len(sensor_columns(wide)), steps, units)


def lots_from_parsed(parsed: DataFrame, first_lot_id: int = 1) -> DataFrame:
    """Lots from ``split_labels`` rows, numbered from ``first_lot_id``."""
    lot_id = (F.col("row_pos") + (first_lot_id - 1)).cast("long")
    return parsed.select(
        lot_id.alias("lot_id"),
        padded_code("LOT", lot_id, LOT_CODE_WIDTH).alias("lot_code"),
        "measure_time",
        "pass_fail",
    )


def readings_from_parsed(parsed: DataFrame, n: int, first_lot_id: int = 1) -> DataFrame:
    """One reading per lot and sensor from ``split_labels`` rows.

    ``posexplode`` gives each value with its column position, so the unpivot
    is a single generator in the same stage as the scan.
    """
    lot_id = (F.col("row_pos") + (first_lot_id - 1)).cast("long")
    exploded = parsed.select(
        lot_id.alias("lot_id"),
        "measure_time",
        F.posexplode("sensor_values").alias("pos", "value"),
    )
    sensor_id = (F.col("pos") + 1).cast("int")
    return exploded.select(
        ((F.col("lot_id") - 1) * n + sensor_id).cast("long").alias("id"),
        "lot_id",
        sensor_id.alias("sensor_id"),
        "value",
        "measure_time",
    )


def build_lots(wide: DataFrame, first_lot_id: int = 1) -> DataFrame:
    """One lot per input row, numbered in file order from ``first_lot_id``.

    ``wide`` is either a file scan or already carries its file order.
    """
    return lots_from_parsed(split_labels(wide), first_lot_id)


def wide_to_long(wide: DataFrame, first_lot_id: int = 1) -> DataFrame:
    """One reading per lot and sensor column, missing cells included."""
    return readings_from_parsed(split_labels(wide), len(sensor_columns(wide)), first_lot_id)


def nan_to_null(df: DataFrame, col: str = "value") -> DataFrame:
    """NaN becomes NULL in ``col``; every other value and column is unchanged."""
    return df.withColumn(col, nan_to_null_col(F.col(col)))


def load_time_literal(load_time=None):
    """One timestamp-without-zone literal for a whole load (now by default)."""
    if load_time is None:
        return F.localtimestamp()
    if isinstance(load_time, _dt.datetime):
        load_time = load_time.isoformat(sep=" ")
    return F.lit(str(load_time)).cast("timestamp_ntz")


def with_derived_columns(lots: DataFrame, load_time=None) -> DataFrame:
    """Adds ``is_pass = (pass_fail = -1)`` and the load time ``created_at``."""
    return lots.select(
        "lot_id",
        "lot_code",
        "measure_time",
        "pass_fail",
        (F.col("pass_fail") == -1).alias("is_pass"),
        load_time_literal(load_time).alias("created_at"),
    )


def sensors_with_load_time(sensors: DataFrame, load_time=None) -> DataFrame:
    """The sensor dimension with the same load time as the lots."""
    return sensors.select(
        "sensor_id",
        "sensor_code",
        "sensor_name",
        "process_step",
        "unit",
        load_time_literal(load_time).alias("created_at"),
    )


def resolve_keys(long: DataFrame, lots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Replaces ``lot_code`` and ``sensor_code`` by the dimensions' ids.

    Codes match exactly. An unknown code fails the job (``raise_error``), so
    nothing is returned for a partially resolvable input. A lot that owns many
    readings is spread over tasks (``join_lots``).
    """
    lot_keys = lots.select("lot_code", "lot_id").dropDuplicates(["lot_code"])
    sensor_keys = sensors.select("sensor_code", "sensor_id")
    joined = join_lots(long, lot_keys, how="left", key="lot_code").join(sensor_keys, "sensor_code", "left")
    lot_id = F.when(
        F.col("lot_id").isNull(),
        F.raise_error(F.concat(F.lit("unknown lot code: "), F.coalesce(F.col("lot_code"), F.lit("NULL")))),
    ).otherwise(F.col("lot_id"))
    sensor_id = F.when(
        F.col("sensor_id").isNull(),
        F.raise_error(
            F.concat(F.lit("unknown sensor code: "), F.coalesce(F.col("sensor_code"), F.lit("NULL")))
        ),
    ).otherwise(F.col("sensor_id"))
    return joined.select(
        "id", lot_id.cast("long").alias("lot_id"), sensor_id.cast("int").alias("sensor_id"), "value"
    )


__all__ = [
    "DEFAULT_STEPS",
    "DEFAULT_UNITS",
    "LABEL",
    "TIME_TEXT",
    "build_sensors",
    "sensors_for_wide",
    "build_lots",
    "wide_to_long",
    "lots_from_parsed",
    "readings_from_parsed",
    "nan_to_null",
    "with_derived_columns",
    "sensors_with_load_time",
    "resolve_keys",
]


# Reference SQL (DuckDB) over the raw tables, for the tests.

NAN_TO_NULL_SQL = """
SELECT id, lot_id, sensor_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       measure_time, loaded_at
FROM sensor_readings
"""

WITH_DERIVED_COLUMNS_SQL = """
SELECT lot_id, lot_code, measure_time, pass_fail, pass_fail = -1 AS is_pass,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM lot_register
"""

BUILD_SENSORS_SQL = """
WITH i AS (SELECT range AS i FROM range(608))
SELECT CAST(i + 1 AS INTEGER) AS sensor_id, 'S' || lpad(CAST(i + 1 AS VARCHAR), 3, '0') AS sensor_code,
       'Sensor ' || lpad(CAST(i + 1 AS VARCHAR), 3, '0') AS sensor_name,
       ['Photolithography', 'Etching', 'CVD', 'PVD', 'CMP', 'Ion Implantation', 'Diffusion', 'Cleaning',
        'Metrology', 'Annealing', 'Doping', 'Inspection'][i % 12 + 1] AS process_step,
       ['Celsius', 'mTorr', 'sccm', 'mW', 'kV', 'rpm', 'sec', 'ratio'][i % 8 + 1] AS unit
FROM i
"""
