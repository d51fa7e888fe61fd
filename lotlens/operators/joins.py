"""Joining readings to the lot register without a hot task.

One lot (a monitor lot measured over and over) can own a large share of the
readings. A plain shuffle join on the lot would send all of its readings
to one task, so the join is split: the busiest lots are found with a partial
count (one small row per lot), their few register rows are broadcast to the
readings where they lie, and only the remaining lots take the shuffle join. At
most ``MOST_BUSY`` lots are broadcast, however many readings there are; each
of the others then has at most that fraction of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
MOST_BUSY = 1000

# The most rows a dimension-sized table may have to be broadcast to the
# readings; beyond it the join is left to Spark's planner (a sort-merge join,
# whose skewed partitions adaptive execution splits).
BROADCAST_DIMENSION_ROWS = 200_000


def broadcast_if_bounded(small: DataFrame, bound: DataFrame) -> DataFrame:
    """``small`` marked for broadcast when ``bound``, a table known to have at
    least as many rows as ``small`` (the dimension it was joined to), has at
    most ``BROADCAST_DIMENSION_ROWS`` rows.

    Counting the dimension is cheap and happens before ``small`` is computed,
    so the check costs no pass over the readings.
    """
    if bound.count() <= BROADCAST_DIMENSION_ROWS:
        return F.broadcast(small)
    return small


def join_lots(
    readings: DataFrame,
    lots: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    how: str = "inner",
    key: str = "lot_id",
) -> DataFrame:
    """Join of readings with ``lots`` on ``key`` (``inner``, ``left`` or
    ``left_semi``), with lots of more than ``hot_rows`` readings split off and
    broadcast, the busiest first."""
    per_lot = readings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = per_lot.where(F.col("_n") > hot_rows).orderBy(F.desc("_n"), key).limit(MOST_BUSY).select(key)
    hot_lots = lots.join(F.broadcast(hot), key, "left_semi")
    hot_part = readings.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_lots), key, how)
    cold_part = readings.join(F.broadcast(hot), key, "left_anti").join(lots, key, how)
    return hot_part.unionByName(cold_part)
