"""Constraint checks and quarantine for the star tables.

The checks are the schema's declared constraints, evaluated as Spark jobs:
key uniqueness as ``groupBy(key).count() > 1``, references as left anti
joins, and not-null, length and domain rules as conditional counts. They
report and never fail; the load job rejects the load when any count is
non-zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import nan_to_null_col
from lotlens.operators.joins import broadcast_if_bounded

SENSORS = "sensors"
LOTS = "lots"
SENSOR_DATA = "sensor_data"
#: Parts that a lot's readings are dealt to, by sensor.
LOT_PARTS = 64


def _rows_with_repeated(df: DataFrame, keys: list[str]) -> Column:
    """Number of rows whose key occurs more than once (NULL keys excluded)."""
    return df.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    )


def _count(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).cast("long").alias("violations"))


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _longer(col: str, n: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > n, F.lit(False))


def _orphans_of_counts(per_key: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Sum of ``n`` over keys absent from ``parent`` (a NULL key has no parent).

    The child rows arrive already counted per key, so a key that owns most
    rows costs one row here, and only the counts meet the parent's keys.
    """
    orphans = per_key.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def _tag(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Several row-level rules of one table counted in a single pass."""
    counts = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in rules.items()])
    stacked = F.stack(
        F.lit(len(rules)), *[x for name in rules for x in (F.lit(name), F.col(name))]
    )
    return counts.select(stacked.alias("rule", "violations")).select(
        F.lit(table).alias("table_name"), "rule", "violations"
    )


def broken_sensor_rules() -> Column:
    """Whether a sensor lacks a required column or has too long a text."""
    return _any_null(["sensor_id", "sensor_code", "sensor_name", "process_step"]) | _long_sensor_text()


def broken_lot_rules() -> Column:
    """Whether a lot lacks a required column, has too long a code or a wrong verdict."""
    return _any_null(["lot_id", "lot_code", "measure_time", "pass_fail"]) | _longer("lot_code", 20) | ~F.col("pass_fail").isin(-1, 1)


def _long_sensor_text() -> Column:
    return _longer("sensor_code", 20) | _longer("unit", 20) | _longer("process_step", 50) | _longer("sensor_name", 100)


def validate_constraints(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> DataFrame:
    """``table_name, rule, violations`` for every rule, zero counts included.

    Counts are of stored rows, repeats included; lengths are in characters.
    Row-level rules of a table share one pass; the pair, lot and sensor
    checks of the readings share one ``(lot_id, sensor_id)`` count, which is
    pre-aggregated before its exchange.
    """
    pairs = readings.where(~_any_null(["lot_id", "sensor_id"])).groupBy("lot_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    pair_dups = pairs.where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    )
    null_lot = readings.where(F.col("lot_id").isNull()).groupBy("lot_id").agg(F.count(F.lit(1)).alias("n"))
    null_sensor = readings.where(F.col("sensor_id").isNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_lot = pairs.groupBy("lot_id").agg(F.sum("n").alias("n")).unionByName(null_lot)
    per_sensor = pairs.groupBy("sensor_id").agg(F.sum("n").alias("n")).unionByName(null_sensor)
    checks = [
        *_dimension_checks(sensors, lots),
        _tag(_rows_with_repeated(readings, ["id"]), SENSOR_DATA, "pk_unique"),
        _tag(pair_dups, SENSOR_DATA, "pair_unique"),
        _rules(
            readings,
            SENSOR_DATA,
            {"not_null": _any_null(["id", "lot_id", "sensor_id", "measure_time"])},
        ),
        _tag(_orphans_of_counts(per_lot, lots, "lot_id"), SENSOR_DATA, "fk_lot"),
        _tag(_orphans_of_counts(per_sensor, sensors, "sensor_id"), SENSOR_DATA, "fk_sensor"),
    ]
    return reduce(DataFrame.unionByName, checks)


def constraints_hold(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> bool:
    """Whether ``validate_constraints`` would count no violation at all.

    Keys are compared as bits, 64 neighbours in one number, put together where the readings
    are read: a key repeats if its word has more rows than bits.
    """
    required = _any_null(["id", "lot_id", "sensor_id", "measure_time"])

    def packed(key: str, *others: str) -> DataFrame:
        bit = F.expr(f"shiftleft(1L, cast(pmod({key}, 64) as int))")
        return readings.groupBy(*others, F.expr(f"{key} div 64").alias("word")).agg(
            F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("seen"), F.count_if(required).alias("incomplete")
        )

    def faults(words: DataFrame) -> DataFrame:
        faulty = (F.col("incomplete") > 0) | (F.col("n") > F.coalesce(F.bit_count("seen"), F.lit(0)))
        return words.agg(F.count_if(faulty).cast("long").alias("violations"))

    pairs = packed("sensor_id", "lot_id")
    per_lot = pairs.groupBy("lot_id").agg(F.sum("n").alias("n"))
    per_sensor = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    checks = [
        *(check.select("violations") for check in _dimension_checks(sensors, lots)),
        faults(packed("id")), faults(pairs),
        _orphans_of_counts(per_lot, lots, "lot_id"), _orphans_of_counts(per_sensor, sensors, "sensor_id"),
    ]
    return reduce(DataFrame.unionByName, checks).where("violations > 0").isEmpty()


def _dimension_checks(sensors: DataFrame, lots: DataFrame) -> list[DataFrame]:
    return [
        _tag(_rows_with_repeated(sensors, ["sensor_id"]), SENSORS, "pk_unique"),
        _tag(_rows_with_repeated(sensors, ["sensor_code"]), SENSORS, "code_unique"),
        _rules(
            sensors,
            SENSORS,
            {
                "not_null": _any_null(["sensor_id", "sensor_code", "sensor_name", "process_step"]),
                "length": _long_sensor_text(),
            },
        ),
        _tag(_rows_with_repeated(lots, ["lot_id"]), LOTS, "pk_unique"),
        _tag(_rows_with_repeated(lots, ["lot_code"]), LOTS, "code_unique"),
        _rules(
            lots,
            LOTS,
            {
                "not_null": _any_null(["lot_id", "lot_code", "measure_time", "pass_fail"]),
                "length": _longer("lot_code", 20),
                "label_domain": F.col("pass_fail").isNotNull() & ~F.col("pass_fail").isin(-1, 1),
            },
        ),
    ]


def validate_numbered(
    sensors: DataFrame, lots: DataFrame, readings: DataFrame, n_sensors: int, first_lot: int, last_lot: int
) -> DataFrame:
    """``table_name, rule, violations`` like ``validate_constraints``, for a load that
    numbers sensors from 1 and lots from ``first_lot``, without gaps.

    The numbers prove in one pass what otherwise takes shuffles of all readings: a
    reference is known if it lies in the range, and if every reading's id follows from
    its lot and sensor, ids are unique when pairs are. Pairs are compared as bits, 64
    sensors of a lot in one number, put together where the readings are read. Readings
    without an ``id`` are known by their pair.
    """
    has_id = "id" in readings.columns
    lot, sensor = F.col("lot_id"), F.col("sensor_id")

    def broken(rule: Column) -> Column:
        return F.count_if(~F.coalesce(rule, F.lit(False)))

    bits = readings.groupBy("lot_id", F.expr("sensor_id div 64").alias("word")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_or(F.expr("shiftleft(1L, sensor_id % 64)")).alias("seen"),
        F.count_if(_any_null([*(["id"] if has_id else []), "lot_id", "sensor_id", "measure_time"])).alias("not_null"),
        broken(F.col("id") == (lot - 1) * n_sensors + sensor if has_id else F.lit(True)).alias("id_of_pair"),
        broken(lot.between(first_lot, last_lot)).alias("fk_lot"),
        broken(sensor.between(1, n_sensors)).alias("fk_sensor"),
    )
    repeats = F.col("rows") - F.coalesce(F.bit_count("seen"), F.lit(0))
    rules = {"pair_unique": repeats} | {c: F.col(c) for c in ("not_null", "id_of_pair", "fk_lot", "fk_sensor")}
    counts = bits.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(rule) for rule, c in rules.items()])
    stacked = F.stack(F.lit(len(rules)), *[x for rule in rules for x in (F.lit(rule), F.col(rule))])
    checks = [
        *_dimension_checks(sensors, lots),
        _rules(lots, LOTS, {"numbered": ~lot.between(first_lot, last_lot)}),
        # Sensors that were deleted since the star's first load leave gaps, too.
        _tag(sensors.agg((n_sensors - F.count_if(sensor.between(1, n_sensors))).alias("violations")), SENSORS, "numbered"),
        counts.select(stacked.alias("rule", "violations")).select(F.lit(SENSOR_DATA).alias("table_name"), "rule", "violations"),
    ]
    return reduce(DataFrame.unionByName, checks)


def judged_readings(readings: DataFrame, sensors: DataFrame, lots: DataFrame) -> DataFrame:
    """Each stored row of ``readings`` with ``repeated``, whether it is a copy beyond the
    first of its reading, and ``reason``, the first rule that the reading breaks, or NULL.

    ``orphan_lot`` and ``orphan_sensor`` for unknown references, then
    ``duplicate_pair`` for every reading of a (lot, sensor) pair but the one
    kept: the latest ``loaded_at``, ties to the larger id. Missing values are
    valid.

    The readings are shuffled once. They meet the lots where their pairs are sorted, a
    lot's sensors dealt to ``LOT_PARTS`` parts, so that no task gets all of a busy lot.
    """
    # Neighbouring sensors stay together, which keeps written files small.
    part = F.coalesce(F.expr(f"cast(pmod(sensor_id div 8, {LOT_PARTS}) as int)"), F.lit(0))
    parts = F.explode(F.sequence(F.lit(0), F.lit(LOT_PARTS - 1)))
    known_lots = lots.select("lot_id").distinct().select("lot_id", parts.alias("_part"), F.lit(True).alias("_lot_ok"))
    sensor_ids = sensors.select("sensor_id").distinct().withColumn("_sensor_ok", F.lit(True))
    flagged = (
        readings.withColumn("_part", part)
        .join(known_lots.hint("shuffle_hash"), ["lot_id", "_part"], "left")
        .join(broadcast_if_bounded(sensor_ids, sensors), "sensor_id", "left")
    )
    # Copies of a reading repeat every column, so they lie side by side.
    latest_first = Window.partitionBy("lot_id", "_part", "sensor_id").orderBy(F.desc("loaded_at"), F.desc("id"))
    placed = flagged.withColumn("_place", F.rank().over(latest_first)).withColumn("_row", F.row_number().over(latest_first))
    reason = (
        F.when(F.col("_lot_ok").isNull(), "orphan_lot")
        .when(F.col("_sensor_ok").isNull(), "orphan_sensor")
        .when((F.col("_place") > 1) | F.col("loaded_at").isNull(), "duplicate_pair")
    )
    return placed.select(
        "id", "lot_id", "sensor_id", nan_to_null_col(F.col("value")).alias("value"), "measure_time", "loaded_at",
        (F.col("_row") > F.col("_place")).alias("repeated"), reason.alias("reason"),
    )


def quarantine_readings(readings: DataFrame, sensors: DataFrame, lots: DataFrame) -> DataFrame:
    """Each distinct reading with ``quarantined`` and the first failing rule; see
    ``judged_readings``."""
    return judged_readings(readings, sensors, lots).where(~F.col("repeated")).select(
        "id", "lot_id", "sensor_id", "value", "measure_time", "loaded_at", F.col("reason").isNotNull().alias("quarantined"), "reason"
    )


# Reference SQL (DuckDB) over the raw tables, for the tests.

def _dup_rows(table: str, keys: str) -> str:
    return (
        f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
        f"WHERE ({' AND '.join(k + ' IS NOT NULL' for k in keys.split(', '))}) "
        f"GROUP BY {keys} HAVING count(*) > 1))"
    )


VALIDATE_STAR_CONSTRAINTS_SQL = f"""
SELECT * FROM (VALUES
 ('sensors', 'pk_unique', {_dup_rows('sensor_master', 'sensor_id')}),
 ('sensors', 'code_unique', {_dup_rows('sensor_master', 'sensor_code')}),
 ('sensors', 'not_null', (SELECT count(*) FROM sensor_master WHERE sensor_id IS NULL OR sensor_code IS NULL
                          OR sensor_name IS NULL OR process_step IS NULL)),
 ('sensors', 'length', (SELECT count(*) FROM sensor_master WHERE coalesce(length(sensor_code) > 20, false)
     OR coalesce(length(unit) > 20, false) OR coalesce(length(process_step) > 50, false)
     OR coalesce(length(sensor_name) > 100, false))),
 ('lots', 'pk_unique', {_dup_rows('lot_register', 'lot_id')}),
 ('lots', 'code_unique', {_dup_rows('lot_register', 'lot_code')}),
 ('lots', 'not_null', (SELECT count(*) FROM lot_register WHERE lot_id IS NULL OR lot_code IS NULL
                       OR measure_time IS NULL OR pass_fail IS NULL)),
 ('lots', 'length', (SELECT count(*) FROM lot_register WHERE coalesce(length(lot_code) > 20, false))),
 ('lots', 'label_domain', (SELECT count(*) FROM lot_register WHERE pass_fail IS NOT NULL AND pass_fail NOT IN (-1, 1))),
 ('sensor_data', 'pk_unique', {_dup_rows('sensor_readings', 'id')}),
 ('sensor_data', 'pair_unique', {_dup_rows('sensor_readings', 'lot_id, sensor_id')}),
 ('sensor_data', 'not_null', (SELECT count(*) FROM sensor_readings WHERE id IS NULL OR lot_id IS NULL
                              OR sensor_id IS NULL OR measure_time IS NULL)),
 ('sensor_data', 'fk_lot', (SELECT count(*) FROM sensor_readings
                            WHERE lot_id NOT IN (SELECT lot_id FROM lot_register WHERE lot_id IS NOT NULL))),
 ('sensor_data', 'fk_sensor', (SELECT count(*) FROM sensor_readings
                               WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_master WHERE sensor_id IS NOT NULL)))
) AS t(table_name, rule, violations)
"""

QUARANTINE_INVALID_READINGS_SQL = """
WITH r AS (SELECT DISTINCT id, lot_id, sensor_id,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
           FROM sensor_readings),
f AS (SELECT r.*, lot_id IN (SELECT lot_id FROM lot_register) AS lok,
             sensor_id IN (SELECT sensor_id FROM sensor_master) AS sok FROM r),
k AS (SELECT id, row_number() OVER (PARTITION BY lot_id, sensor_id ORDER BY loaded_at DESC, id DESC) AS rn
      FROM f WHERE lok AND sok),
g AS (SELECT f.*, CASE WHEN NOT lok THEN 'orphan_lot' WHEN NOT sok THEN 'orphan_sensor'
                       WHEN k.rn > 1 THEN 'duplicate_pair' END AS reason
      FROM f LEFT JOIN k USING (id))
SELECT id, lot_id, sensor_id, value, reason IS NOT NULL AS quarantined, reason FROM g
"""
