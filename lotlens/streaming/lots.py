"""The lot register as a stream: daily yield and yield excursions kept
current while lots arrive, late lots included.

Per-day counts live in the aggregation state with no watermark on the day,
so a lot that arrives however late still updates its own day; the state
holds one row per calendar day. Each batch replaces the changed days in the
output table; excursions are then recomputed from the whole daily table,
which the calendar keeps small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import calendar_date, pct
from lotlens.operators import yields
from lotlens.sources.tables import LOT_REGISTER_SCHEMA
from lotlens.streaming.common import (
    first_copies,
    read_result,
    read_stream,
    replace_rows,
    run,
)

DAILY_COUNTS = "daily_counts"
EXCURSIONS = "excursions"


def _daily_counts(stream: DataFrame) -> DataFrame:
    return (
        first_copies(stream, "lot_id")
        .groupBy(calendar_date(F.col("measure_time")).alias("measure_date"))
        .agg(
            F.count(F.lit(1)).alias("total_lots"),
            F.count_if(F.col("pass_fail") == -1).alias("pass_count"),
            F.count_if(F.col("pass_fail") == 1).alias("fail_count"),
        )
    )


def _excursions_from_daily(daily: DataFrame, window: int, drop: float) -> DataFrame:
    days = yields.excursions_from_counts(daily, window, drop, day="measure_date")
    return yields.shown_excursions(days)


def track_daily_yield(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    excursions: bool = False,
    window: int = 3,
    drop: float = 5,
) -> None:
    """Keeps the per-day lot counts (and, if asked, the excursion days) in
    ``target`` current. A repeated lot row counts once."""
    stream = read_stream(spark, source, LOT_REGISTER_SCHEMA, max_files_per_trigger)
    counts = _daily_counts(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        derived = {EXCURSIONS: lambda daily: _excursions_from_daily(daily, window, drop)} if excursions else {}
        replace_rows(spark, batch, target, DAILY_COUNTS, ["measure_date"], derived)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run(query)


def read_daily_yield(spark: SparkSession, target: str) -> DataFrame:
    return (
        read_result(spark, target, DAILY_COUNTS)
        .select(
            "measure_date",
            "total_lots",
            "pass_count",
            "fail_count",
            pct(F.col("pass_count"), F.col("total_lots")).alias("yield_pct"),
        )
        .orderBy("measure_date")
    )


def read_excursions(spark: SparkSession, target: str) -> DataFrame:
    return read_result(spark, target, EXCURSIONS).orderBy("event_date")

