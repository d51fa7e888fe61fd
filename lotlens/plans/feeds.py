"""The star rebuilt from the raw feeds, with an account of every feed row.

A fab's feeds hold copies, unfinished lots and readings that refer to nothing. The
refresh loads what the star's constraints allow and gives each other row the first
reason that keeps it out, so that the counts add up to what the feeds delivered. The
star, the rows held back and the views' tables are published as one version: readers
see all of it or the version before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import month_label
from lotlens.operators import yields
from lotlens.operators.sensors import sensor_stats
from lotlens.operators.validate import broken_lot_rules, broken_sensor_rules, judged_readings
from lotlens.plans import star
from lotlens.sources import versioned as store

LOADED = "loaded"
#: What can become of a row of each feed. The first outcome that applies counts.
OUTCOMES = {
    star.SENSORS: ("rejected", LOADED),
    star.LOTS: ("repeated", "rejected", LOADED),
    "sensor_data": ("repeated", "no_lot", "no_sensor", "superseded", LOADED),
}
HELD_BACK = {star.SENSORS: "held_back_sensors", star.LOTS: "held_back_lots", "sensor_data": "held_back_readings"}
DAILY_YIELD, SENSOR_STATS = "daily_yield", "sensor_stats"
_REASONS = {"orphan_lot": "no_lot", "orphan_sensor": "no_sensor", "duplicate_pair": "superseded"}


def _judged(feed: DataFrame, key: str, code: str, broken: Column) -> DataFrame:
    """Each distinct row of a dimension's feed with ``copies`` and ``outcome``:
    rejected if it breaks a rule or another key has its code, too."""
    others = [F.first(c).alias(c) for c in feed.columns if c != key]
    once = feed.groupBy(key).agg(*others, F.count(F.lit(1)).alias("copies"))
    shared = once.groupBy(code).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(code, F.lit(True).alias("_shared"))
    rejected = F.coalesce(broken, F.lit(True)) | F.col("_shared").isNotNull()
    return once.join(shared, code, "left").select(*feed.columns, "copies", F.when(rejected, "rejected").otherwise(LOADED).alias("outcome"))


def _held_back(judged: DataFrame) -> DataFrame:
    """Rows that aren't loaded with ``outcome`` and ``n_rows``, the number of stored rows
    that they stand for. Copies beyond a row's first are held back as repeated."""
    first = F.when(F.col("outcome") != LOADED, F.struct("outcome", F.lit(1).cast("long").alias("n_rows")))
    more = F.when(F.col("copies") > 1, F.struct(F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("n_rows")))
    rows = judged.withColumn("_held", F.explode(F.array_compact(F.array(first, more))))
    return rows.drop("copies", "outcome").select("*", "_held.outcome", "_held.n_rows").drop("_held")


def _held_back_readings(stored: DataFrame) -> DataFrame:
    """Readings that aren't loaded, like ``_held_back``: ``stored`` has a row for each copy."""
    rows = stored.where(F.col("table") != star.READINGS).withColumnRenamed("table", "outcome")
    key = ("lot_id", "sensor_id", "id")
    others = [F.first(c).alias(c) for c in rows.columns if c not in key]
    repeated = rows.where("outcome = 'repeated'").groupBy(*key).agg(*others, F.count(F.lit(1)).alias("n_rows"))
    once = rows.where("outcome <> 'repeated'").withColumn("n_rows", F.lit(1).cast("long"))
    return once.unionByName(repeated).select(*[c for c in rows.columns if c != "outcome"], "outcome", "n_rows")


def refresh_star(spark: SparkSession, sensor_feed: DataFrame, lot_feed: DataFrame, reading_feed: DataFrame, root: str) -> DataFrame:
    """Publishes a new version under ``root`` and returns ``table_name, outcome, n_rows``,
    a row for each of ``OUTCOMES``.

    The version holds the star's three tables, ``HELD_BACK`` with the rows of each feed
    that were not loaded, and the daily yield and sensor statistics of the loaded rows.
    Rows with the same ``sensor_id``, ``lot_id`` or reading ``id`` are copies. Lots without
    a verdict are rejected until they have one. A missing value is loaded as NULL. Raises
    ``LoadRejected`` and publishes nothing if the written star breaks a constraint.
    """
    segment = store.new_segment(root)

    def written(df: DataFrame, name: str, *parts: str) -> DataFrame:
        df.write.partitionBy(*parts).parquet(f"{segment}/{name}") if parts else df.write.parquet(f"{segment}/{name}")
        return spark.read.schema(df.schema).parquet(f"{segment}/{name}")

    judged = {
        star.SENSORS: written(_judged(sensor_feed, "sensor_id", "sensor_code", broken_sensor_rules()), "judged_sensors"),
        star.LOTS: written(_judged(lot_feed, "lot_id", "lot_code", broken_lot_rules()), "judged_lots"),
    }
    sensors, lots = (judged[n].where(F.col("outcome") == LOADED).drop("copies", "outcome") for n in (star.SENSORS, star.LOTS))
    # Readings are judged once and stored by outcome and month: the loaded ones are the star's.
    reason = F.coalesce(*[F.when(F.col("reason") == k, v) for k, v in _REASONS.items()], F.lit(star.READINGS))
    rows = judged_readings(reading_feed, sensors, lots).select(
        *reading_feed.columns, F.when(F.col("repeated"), "repeated").otherwise(reason).alias("table"), month_label(F.col("measure_time")).alias("month")
    )
    readings_segment = store.new_segment(root)
    rows.sortWithinPartitions("table", "month", "lot_id", "id").write.partitionBy("table", "month").parquet(readings_segment)
    stored = spark.read.schema(rows.schema).parquet(readings_segment)

    paths = star.write_segment(segment, {star.SENSORS: sensors, star.LOTS: lots})
    if stored.where(F.col("table") == star.READINGS).isEmpty():
        paths |= star.write_segment(segment, {star.READINGS: reading_feed.limit(0)})
    else:
        paths[star.READINGS] = [store.table_folder(readings_segment, star.READINGS)]
    held = {name: written(_held_back(df), HELD_BACK[name]) for name, df in judged.items()}
    held["sensor_data"] = written(_held_back_readings(stored), HELD_BACK["sensor_data"])
    loaded = {name: spark.read.parquet(path[0]) for name, path in paths.items()}
    star.check_star(spark, loaded[star.SENSORS], loaded[star.LOTS], loaded[star.READINGS].drop("month"))
    written(yields.daily_yield(loaded[star.LOTS]), DAILY_YIELD)
    written(sensor_stats(loaded[star.SENSORS], loaded[star.READINGS], loaded[star.LOTS]), SENSOR_STATS)
    others = [*HELD_BACK.values(), DAILY_YIELD, SENSOR_STATS]
    store.publish(spark, root, paths | {name: [f"{segment}/{name}"] for name in others})

    loaded["sensor_data"] = loaded.pop(star.READINGS)
    counts = [df.groupBy("outcome").agg(F.sum("n_rows").alias("n")).select(F.lit(name).alias("table_name"), "outcome", "n") for name, df in held.items()]
    counts += [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(LOADED).alias("outcome"), "n") for name, df in loaded.items()]
    every = spark.createDataFrame([(name, outcome) for name, outcomes in OUTCOMES.items() for outcome in outcomes], "table_name string, outcome string")
    return every.join(reduce(DataFrame.unionByName, counts), ["table_name", "outcome"], "left").select(
        "table_name", "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows")
    )


# Reference SQL (DuckDB) over the raw tables, for the tests.

REFRESH_STAR_SQL = """
WITH s AS (SELECT sensor_id, sensor_id IS NULL OR sensor_code IS NULL OR sensor_name IS NULL OR process_step IS NULL
                  OR coalesce(length(sensor_code) > 20, false) OR coalesce(length(unit) > 20, false)
                  OR length(process_step) > 50 OR length(sensor_name) > 100 OR count(*) OVER (PARTITION BY sensor_code) > 1 AS bad
           FROM sensor_master),
d AS (SELECT lot_id, any_value(lot_code) AS lot_code, any_value(measure_time) AS measure_time, any_value(pass_fail) AS pass_fail
      FROM lot_register GROUP BY lot_id),
l AS (SELECT lot_id, lot_code IS NULL OR measure_time IS NULL OR pass_fail IS NULL OR pass_fail NOT IN (-1, 1)
             OR length(lot_code) > 20 OR count(*) OVER (PARTITION BY lot_code) > 1 AS bad FROM d),
r AS (SELECT DISTINCT id, lot_id, sensor_id, loaded_at FROM sensor_readings),
k AS (SELECT *, row_number() OVER (PARTITION BY lot_id, sensor_id ORDER BY loaded_at DESC, id DESC) AS place FROM r),
o AS (SELECT CASE WHEN lot_id NOT IN (SELECT lot_id FROM l WHERE NOT bad) THEN 'no_lot'
                  WHEN sensor_id NOT IN (SELECT sensor_id FROM s WHERE NOT bad) THEN 'no_sensor'
                  WHEN place > 1 THEN 'superseded' ELSE 'loaded' END AS outcome FROM k)
SELECT 'sensors' AS table_name, 'rejected' AS outcome, count(*) FILTER (WHERE bad) AS n_rows FROM s
UNION ALL SELECT 'sensors', 'loaded', count(*) FILTER (WHERE NOT bad) FROM s
UNION ALL SELECT 'lots', 'repeated', (SELECT count(*) FROM lot_register) - (SELECT count(*) FROM d)
UNION ALL SELECT 'lots', 'rejected', count(*) FILTER (WHERE bad) FROM l
UNION ALL SELECT 'lots', 'loaded', count(*) FILTER (WHERE NOT bad) FROM l
UNION ALL SELECT 'sensor_data', 'repeated', (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM r)
UNION ALL SELECT 'sensor_data', outcome, count(o.outcome)
          FROM (VALUES ('no_lot'), ('no_sensor'), ('superseded'), ('loaded')) AS v(outcome) LEFT JOIN o USING (outcome) GROUP BY outcome
"""
