"""Which sensors a yield prediction should learn from."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.numeric import is_missing
from lotlens.operators.cells import sensor_null_rates
from lotlens.operators.wide_rows import lot_matrix, matrix_correlation


def _first_chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For sensors in order of rank, the first of those like it that was chosen before.
    A sensor without one is chosen."""
    chosen: set[int] = set()
    for batch in batches:
        repeats = []
        for sensor, alike in zip(batch["sensor_id"], batch["alike"]):
            repeats.append(next((int(other) for other in alike if other in chosen), None))
            if repeats[-1] is None:
                chosen.add(sensor)
        yield pd.DataFrame({"sensor_id": batch["sensor_id"], "repeats_sensor_id": pd.array(repeats, "Int32")})


def select_prediction_sensors(
    sensors: DataFrame, lots: DataFrame, readings: DataFrame,
    threshold: float = 50, least_correlation: float = 0.9, least_lots: int = 10,
) -> DataFrame:
    """Every sensor with the first ``reason`` not to use it, NULL if it is chosen.

    ``no_values``: no lot has a value of it. ``unreliable``: more than ``threshold``
    percent of its readings are missing. ``constant``: all lots have the same value.
    ``redundant``: over at least ``least_lots`` common lots it correlates by
    ``least_correlation`` or more, of either sign, with a chosen sensor that more lots
    have a value of (ties: the smaller id); ``repeats_sensor_id`` is the most alike.

    Lots are counted and correlated in parallel. Only the choice goes through the sensors
    one by one, in a task that holds the ids chosen so far and reads a sensor's at a time.
    """
    matrix = lot_matrix(sensors, lots, readings)
    varies = matrix.low < matrix.high
    facts = sensors.sparkSession.createDataFrame(
        list({int(k): (int(k), int(n), bool(v)) for k, n, v in zip(matrix.sensor_ids, matrix.n, varies)}.values()),
        "sensor_id int, lots_with_value long, varies boolean",
    )
    # A copy repeats its reading, so whether a value is missing is all that is needed of each id.
    once = readings.groupBy("sensor_id", "id").agg(F.bool_or(~is_missing(F.col("value"))).alias("there"))
    rates = sensor_null_rates(sensors, once.select("sensor_id", F.when(F.col("there"), 1).alias("value")))
    unreliable = rates.where(F.col("null_h") > round(threshold * 100))
    reason = (
        F.when(F.coalesce("lots_with_value", F.lit(0)) == 0, "no_values")
        .when(F.col("unreliable").isNotNull(), "unreliable")
        .when(~F.col("varies"), "constant")
    )
    # One row per registered sensor, stored because it is used three times.
    judged = (
        sensors.select("sensor_id", "sensor_code", "process_step").join(facts, "sensor_id", "left")
        .join(unreliable.select("sensor_id", F.lit(True).alias("unreliable")), "sensor_id", "left")
        .select("sensor_id", "sensor_code", "process_step", F.coalesce("lots_with_value", F.lit(0)).cast("long").alias("lots_with_value"), reason.alias("reason"))
        .checkpoint()
    )
    by_rank = Window.orderBy(F.desc("lots_with_value"), "sensor_id")
    ranked = judged.where("reason IS NULL").select("sensor_id", F.row_number().over(by_rank).alias("rank"))

    pairs = matrix_correlation(matrix).where(
        (F.col("n_lots") >= least_lots) & (F.abs("correlation") >= least_correlation)
    )
    both = pairs.select("correlation", F.explode(F.array(
        F.struct(F.col("sensor_a").alias("sensor_id"), F.col("sensor_b").alias("other")),
        F.struct(F.col("sensor_b").alias("sensor_id"), F.col("sensor_a").alias("other")),
    )).alias("pair")).select("pair.*", "correlation")
    alike = both.groupBy("sensor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.abs("correlation")).alias("order"), "other"))).alias("alike")
    )
    choice = (
        ranked.join(alike, "sensor_id", "left")
        .select("sensor_id", "rank", F.coalesce(F.col("alike.other"), F.array().cast("array<int>")).alias("alike"))
        .repartition(1).sortWithinPartitions("rank")
        .mapInPandas(_first_chosen, "sensor_id int, repeats_sensor_id int")
    )
    redundant = F.when(F.col("repeats_sensor_id").isNotNull(), "redundant")
    return judged.join(choice, "sensor_id", "left").select(
        "sensor_id", "sensor_code", "process_step", "lots_with_value", F.coalesce("reason", redundant).alias("reason"), "repeats_sensor_id"
    )
