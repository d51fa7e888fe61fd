"""The star schema load: wide exports in, validated sensors, lots and
readings out, published together as one version (see ``lotlens.sources.versioned``).

Each run computes the three tables once, writes them into a new, unlisted
segment, validates the written tables with ``check_load`` (a columnar scan instead of
recomputing the unpivot), and only then writes the
manifest that publishes them. A failed check, an error or a stop anywhere
before the manifest leaves the published star as it was.

Readings are laid out partitioned by calendar month and range-partitioned on
``(month, lot_id)`` before the write, so each task writes a contiguous slice
and every file is ordered by ``lot_id``: a month filter prunes folders and a
lot lookup skips row groups.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import month_label
from lotlens.operators import ingest
from lotlens.operators.validate import constraints_hold, validate_constraints, validate_numbered
from lotlens.operators.wide_rows import wide_lots
from lotlens.plans import months
from lotlens.sources import versioned as store
from lotlens.sources.wide import sensor_columns, split_labels, write_wide_csv

SENSORS = "sensors"
LOTS = "lots"
READINGS = "readings"
WIDE, WIDE_CSV = "wide_lots", "wide_lots_csv"


class LoadRejected(ValueError):
    """Raised when a load fails validation; nothing was published."""


def readings_layout(readings: DataFrame, shuffle: bool = True) -> DataFrame:
    """Readings with ``month`` added, ordered for a month-partitioned write.

    With ``shuffle`` the rows are range-partitioned first, so each task
    writes a contiguous slice of months and lots; the range key ends with the
    reading id, so a lot with very many readings in one month is still cut
    across several tasks. Without it each task sorts and writes its own rows,
    which suits input already in time order (a wide export numbered in file
    order) and saves the sampling pass and the exchange. Either way every
    file is ordered by ``lot_id``.
    """
    keys = ["month", "lot_id"] + (["id"] if "id" in readings.columns else [])
    out = readings.withColumn("month", month_label(F.col("measure_time")))
    if shuffle:
        out = out.repartitionByRange(*keys)
    return out.sortWithinPartitions(*keys)


def write_segment(
    segment: str, tables: dict[str, DataFrame], shuffle_readings: bool = True
) -> dict[str, list[str]]:
    """Writes the given tables into ``segment``; readings by month."""
    paths = {}
    for name, df in tables.items():
        path = store.table_folder(segment, name)
        if name == READINGS:
            rows = readings_layout(df, shuffle_readings)
            rows.write.mode("errorifexists").partitionBy("month").parquet(path)
            if df.sparkSession.read.schema(rows.schema).parquet(path).isEmpty():
                # No rows make no month folder; a file without rows keeps the columns.
                df.limit(0).write.parquet(f"{path}/month={months.NO_MONTH}")
        else:
            df.write.mode("errorifexists").parquet(path)
        paths[name] = [path]
    return paths


def read_star(spark: SparkSession, root: str, table: str, with_month: bool = False) -> DataFrame:
    """One table of the newest published star."""
    df = store.read_published(spark, root, table)
    if table == READINGS and not with_month and "month" in df.columns:
        df = df.drop("month")
    return df


def check_star(spark: SparkSession, sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> DataFrame:
    """The constraint report; raises ``LoadRejected`` if any rule is broken."""
    report = validate_constraints(sensors, lots, readings)
    # Counting violations shuffles all readings, so it is left to stars that have some.
    if not constraints_hold(sensors, lots, readings):
        _reject_if_broken(report)
    return report


def check_load(sensors: DataFrame, lots: DataFrame, readings: DataFrame, n_sensors: int, first_lot: int = 1) -> int:
    """Checks a wide export's written tables in one pass over the readings; raises
    ``LoadRejected`` if any rule is broken. Returns the last ``lot_id``."""
    last_lot = first_lot + lots.count() - 1
    _reject_if_broken(validate_numbered(sensors, lots, readings, n_sensors, first_lot, last_lot))
    return last_lot


def _reject_if_broken(report: DataFrame) -> None:
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
        raise LoadRejected(f"load rejected, nothing published: {detail}")


def row_count_audit(tables: dict[str, DataFrame], expected: dict[str, int] | None = None) -> DataFrame:
    """Row count of each table beside an optional expected count; never fails."""
    expected = expected or {}
    frames = []
    for name, df in tables.items():
        exp = expected.get(name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(exp).cast("long").alias("expected"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("matches", F.col("n_rows") == F.col("expected"))


def load_wide_to_star(
    spark: SparkSession,
    wide: DataFrame,
    root: str,
    load_time=None,
    steps: list[str] | None = None,
    units: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Loads a wide export (a file scan) into a new published star version.

    Every column but ``time_text`` and ``pass_fail`` is a sensor; lots are
    numbered in file order. Raises ``LoadRejected`` and publishes nothing when
    any constraint fails (a label outside -1/1, an unparsable time, a code
    over 20 characters, ...). Returns the published readings.
    """
    load_time = load_time or datetime.now()  # one time for sensors and lots
    n = len(sensor_columns(wide))
    parsed = split_labels(wide)
    sensors = ingest.sensors_with_load_time(ingest.build_sensors(spark, n, steps, units), load_time)
    lots = ingest.with_derived_columns(ingest.lots_from_parsed(parsed), load_time)
    readings = ingest.nan_to_null(ingest.readings_from_parsed(parsed, n))
    segment = store.new_segment(root)
    paths = write_segment(
        segment, {SENSORS: sensors, LOTS: lots, READINGS: readings}, shuffle_readings=False
    )
    written = {k: spark.read.parquet(v[0]) for k, v in paths.items()}
    last = check_load(written[SENSORS], written[LOTS], written[READINGS], n)
    store.publish(spark, root, paths, {**(properties or {}), "n_sensors": n, "max_lot_id": last})
    return read_star(spark, root, READINGS)


def append_wide_to_star(
    spark: SparkSession,
    wide: DataFrame,
    root: str,
    load_time=None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Appends a new wide export to the published star.

    New rows become lots numbered after the largest published ``lot_id``;
    earlier tables are listed again, not rewritten. A file whose sensor
    column count differs from the star's is rejected and nothing changes.
    Only the new rows are validated: their ids lie above every earlier id by
    construction, and their readings refer only to the new lots.
    """
    m = store.latest_manifest(spark, root)
    if m is None:
        return load_wide_to_star(spark, wide, root, load_time, properties=properties)
    n = int(m.properties["n_sensors"])
    got = len(sensor_columns(wide))
    if got != n:
        raise LoadRejected(f"file has {got} sensor columns, the star has {n}; nothing published")
    first = int(m.properties["max_lot_id"]) + 1
    parsed = split_labels(wide)
    lots = ingest.with_derived_columns(ingest.lots_from_parsed(parsed, first), load_time)
    readings = ingest.nan_to_null(ingest.readings_from_parsed(parsed, n, first))
    segment = store.new_segment(root)
    paths = write_segment(segment, {LOTS: lots, READINGS: readings}, shuffle_readings=False)
    new_lots = spark.read.parquet(paths[LOTS][0])
    new_readings = spark.read.parquet(paths[READINGS][0])
    last = check_load(read_star(spark, root, SENSORS), new_lots, new_readings, n, first)
    tables = {
        SENSORS: m.tables[SENSORS],
        LOTS: m.tables[LOTS] + paths[LOTS],
        READINGS: m.tables[READINGS] + paths[READINGS],
    }
    store.publish(spark, root, tables, {**(properties or {}), "n_sensors": n, "max_lot_id": last})
    return read_star(spark, root, READINGS)


def publish_star(
    spark: SparkSession,
    root: str,
    sensors: DataFrame,
    lots: DataFrame,
    readings: DataFrame,
    properties: dict[str, str] | None = None,
) -> store.Manifest:
    """Publishes three given tables, as they are, as the newest star version."""
    paths = write_segment(store.new_segment(root), {SENSORS: sensors, LOTS: lots, READINGS: readings})
    return store.publish(spark, root, paths, properties)


def publish_wide_table(spark: SparkSession, sensors: DataFrame, lots: DataFrame, readings: DataFrame, root: str) -> DataFrame:
    """Publishes one row per lot with a value for every sensor, as a table and, in the
    same version, as a CSV export. Returns the table."""
    segment = store.new_segment(root)
    lots = lots.select("lot_id", "lot_code", "measure_time", "pass_fail")
    wide_lots(sensors, lots, readings).write.parquet(f"{segment}/{WIDE}")
    # One code per registered sensor, for the header.
    codes = [r.sensor_code for r in sensors.orderBy("sensor_id").select("sensor_code").collect()]
    write_wide_csv(spark.read.parquet(f"{segment}/{WIDE}"), codes, f"{segment}/{WIDE_CSV}")
    store.publish(spark, root, {name: [f"{segment}/{name}"] for name in (WIDE, WIDE_CSV)})
    return store.read_published(spark, root, WIDE)


def cascade_delete(
    spark: SparkSession,
    root: str,
    lot_ids: list[int] | None = None,
    sensor_ids: list[int] | None = None,
) -> DataFrame:
    """Removes lots and sensors and all their readings, and republishes the
    three tables together as one new version. Absent ids are ignored; every
    other row stays as stored. Returns the remaining readings.

    Only months that hold a removed reading are written anew, and of the lots and
    sensors only the table that loses rows.
    """
    m = store.latest_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"no published star under {root}")
    removed = {LOTS: F.col("lot_id").isin(lot_ids or []), SENSORS: F.col("sensor_id").isin(sensor_ids or [])}
    segment = store.new_segment(root)
    tables = dict(m.tables)
    for name, ids in ((LOTS, lot_ids), (SENSORS, sensor_ids)):
        if ids:
            kept = read_star(spark, root, name).where(~F.coalesce(removed[name], F.lit(False)))
            tables |= write_segment(segment, {name: kept})
    gone = removed[LOTS] | removed[SENSORS]
    stored = months.stored_rows(spark, m.tables[READINGS])
    touched = months.folders(root, stored.where(gone))
    if touched:
        kept = months.stored_rows(spark, sorted(touched)).drop(*months.PLACE).where(~F.coalesce(gone, F.lit(False)))
        others = sorted(set(months.folders(root, stored)) - set(touched))
        tables[READINGS] = others + write_segment(segment, {READINGS: kept})[READINGS]
    store.publish(spark, root, tables, m.properties)
    return read_star(spark, root, READINGS)


# Reference SQL (DuckDB) for the tests: the rows a load publishes.

WIDE_TO_LONG_SQL = """
WITH w AS (SELECT row_number() OVER () AS lot_id, * FROM wide_measurements),
u AS (SELECT * FROM w UNPIVOT INCLUDE NULLS
      (value FOR col IN (COLUMNS(* EXCLUDE (lot_id, time_text, pass_fail)))))
SELECT (lot_id - 1) * 608 + CAST(substr(col, 2) AS INTEGER) AS id, lot_id,
       CAST(substr(col, 2) AS INTEGER) AS sensor_id, value,
       strptime(time_text, '%Y-%m-%d %H:%M:%S') AS measure_time
FROM u
"""

# The published readings are the unpivoted rows with NaN stored as NULL.
LOAD_WIDE_TO_STAR_SQL = WIDE_TO_LONG_SQL.replace(
    "sensor_id, value,", "sensor_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,"
)

# Codes here have at most 5 digits, so lpad does not cut them.
BUILD_LOTS_SQL = """
WITH w AS (SELECT row_number() OVER () AS lot_id, time_text, pass_fail FROM wide_measurements)
SELECT lot_id, 'LOT' || lpad(CAST(lot_id AS VARCHAR), 5, '0') AS lot_code,
       strptime(time_text, '%Y-%m-%d %H:%M:%S') AS measure_time, CAST(pass_fail AS SMALLINT) AS pass_fail
FROM w
"""

CASCADE_DELETE_SQL = """
SELECT * FROM sensor_readings
WHERE lot_id <> 1 AND lot_id <> (SELECT min(lot_id) FROM lot_register WHERE lot_id <> 1) AND sensor_id <> 2
"""

STAR_ROW_COUNT_AUDIT_SQL = """
SELECT 'sensors' AS table_name, count(*) AS n_rows, CAST(612 AS BIGINT) AS expected, count(*) = 612 AS matches
FROM sensor_master
UNION ALL SELECT 'lots', count(*), NULL, NULL FROM lot_register
UNION ALL SELECT 'sensor_data', count(*), NULL, NULL FROM sensor_readings
"""
