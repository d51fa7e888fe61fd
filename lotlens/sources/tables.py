"""The raw tables and their canonical forms.

A fab delivers four tables: the sensor master, the lot register, the readings
feed and wide per-lot exports. The register and the feed repeat rows (a lot
registered twice, a reading resent); every analysis counts a lot once per
``lot_id`` and a reading once per ``id``. Those two rules live here so that no
job reimplements them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.functions import nan_to_null_col

SENSOR_MASTER = "sensor_master"
LOT_REGISTER = "lot_register"
SENSOR_READINGS = "sensor_readings"
WIDE_MEASUREMENTS = "wide_measurements"

SENSOR_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("sensor_code", T.StringType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("process_step", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LOT_REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("lot_code", T.StringType()),
        T.StructField("measure_time", T.TimestampNTZType()),
        T.StructField("pass_fail", T.ShortType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SENSOR_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lot_id", T.LongType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("measure_time", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    SENSOR_MASTER: SENSOR_MASTER_SCHEMA,
    LOT_REGISTER: LOT_REGISTER_SCHEMA,
    SENSOR_READINGS: SENSOR_READINGS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def sensor_master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SENSOR_MASTER)


def lot_register(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOT_REGISTER)


def sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SENSOR_READINGS)


def wide_measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WIDE_MEASUREMENTS)


def lots_once(lot_register_df: DataFrame) -> DataFrame:
    """One row per ``lot_id``; repeated register rows are identical copies.

    The copies agree on every column, so deduplicating on the columns the
    analyses filter by gives the same rows as deduplicating on ``lot_id``,
    and lets a filter on the measure time or the verdict move below the
    deduplication into the Parquet scan. ``created_at`` stays out of the key
    so that it is read only when asked for.
    """
    keys = [c for c in ("lot_id", "lot_code", "measure_time", "pass_fail") if c in lot_register_df.columns]
    return lot_register_df.dropDuplicates(keys)


def readings_once(readings: DataFrame) -> DataFrame:
    """One row per reading ``id``, with NaN values turned into NULL.

    Copies of a reading repeat every column, so deduplicating on
    ``(lot_id, sensor_id, id)`` equals deduplicating on ``id``. Spark plans it
    as a partial aggregate before the exchange, so even a reading resent a
    huge number of times shrinks to one row per task before it is shuffled,
    and the exchange hashes on the reading id as well, so no lot or sensor,
    however busy, lands in one task. Later aggregates by lot, sensor or
    ``(lot, sensor)`` pre-aggregate in the same way before their own, much
    smaller exchanges.

    Both keys are never NULL in the feed; stating it keeps the plan identical
    in every branch of a job that reads the readings, so Spark computes the
    deduplication once and reuses its exchange.
    """
    return (
        readings.where(F.col("lot_id").isNotNull() & F.col("sensor_id").isNotNull())
        .dropDuplicates(["lot_id", "sensor_id", "id"])
        .withColumn("value", nan_to_null_col(F.col("value")))
    )


def lot_verdicts(lot_register_df: DataFrame) -> DataFrame:
    """``lot_id`` with ``is_pass`` (NULL while the verdict is pending)."""
    return lots_once(lot_register_df).select(
        "lot_id", (F.col("pass_fail") == -1).alias("is_pass"), "pass_fail"
    )
