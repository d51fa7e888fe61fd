"""One row per lot with a value for every sensor, and what sensors have in common.

Prediction needs lots as rows of equal width. The width is that of the sensor register,
so a new sensor adds an entry and changes nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import nan_to_null_col, r4
from lotlens.operators.cells import latest_readings
from lotlens.operators.joins import broadcast_if_bounded

#: Sensors whose pairs one task compares; more are compared block by block.
BLOCK = 1024
#: Tasks that sum up products; each returns a row per pair of sensors.
MOST_TASKS = 256
#: Lots multiplied at once. Sums of squared 20-bit numbers are exact up to here.
_LOTS = 4096


def wide_lots(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> DataFrame:
    """``lots`` with ``sensor_values``, one entry per row of ``sensors`` in ``sensor_id``
    order: the value of the reading that arrived last (ties to the larger id), NULL if
    that is missing or there is none. Readings of other sensors and lots are left out;
    ``readings`` may hold resent copies."""
    width = sensors.count()
    # One row per registered sensor.
    places = sensors.select("sensor_id", F.row_number().over(Window.orderBy("sensor_id")).alias("place"))
    known = latest_readings(readings, "value").join(broadcast_if_bounded(places, sensors), "sensor_id")
    packed = known.groupBy("lot_id").agg(
        F.array_sort(F.collect_list(F.struct("place", nan_to_null_col(F.col("value")).alias("value")))).alias("found")
    )
    found, missing = F.col("found"), F.lit(None).cast("double")

    def place(i: Column | int) -> Column:
        return F.coalesce(F.get(found, i)["place"], F.lit(0))

    filled = F.flatten(F.transform(found, lambda x, i: F.concat(F.array_repeat(missing, x["place"] - place(i - 1) - 1), F.array(x["value"]))))
    behind = F.array_repeat(missing, F.lit(width) - F.coalesce(place(F.size(found) - 1), F.lit(0)))
    values = F.when(found.isNull(), F.array_repeat(missing, width)).otherwise(F.concat(filled, behind))
    return lots.join(packed, "lot_id", "left").select(*lots.columns, values.alias("sensor_values"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Values of many lots, NaN where missing or infinite."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    return np.where(np.isfinite(x), x, np.nan)


def _ranges(width: int):
    """Per sensor the number, sum and extremes of its values."""

    def ranges(batches):
        n, total, low, high = np.zeros(width, np.int64), np.zeros(width), np.full(width, np.inf), np.full(width, -np.inf)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            n += np.isfinite(x).sum(axis=0)
            total += np.nansum(x, axis=0)
            low, high = np.fmin(low, np.fmin.reduce(x, axis=0, initial=np.inf)), np.fmax(high, np.fmax.reduce(x, axis=0, initial=-np.inf))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), *map(pa.array, (n, total, low, high))], ["place", "n", "total", "low", "high"])

    return ranges


def _products(ids: np.ndarray, centre: np.ndarray, scale: np.ndarray, a: slice, b: slice):
    """Sums over common lots for every pair of a sensor in ``a`` and one in ``b``."""

    def products(batches):
        sums, exact = np.zeros((5, len(ids[a]), len(ids[b]))), np.zeros((5, len(ids[a]), len(ids[b])), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _LOTS):
                x = (_matrix(batch.column(0).slice(start, _LOTS), len(ids)) - centre) / scale
                there = np.isfinite(x).astype(np.float64)
                x = np.where(there > 0, x, 0.0)
                # 20 bits of each value, from which equal values can be told.
                bits = (x + 0.0).view(np.uint64)
                bits = (bits ^ (bits >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                bits = ((bits ^ (bits >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(44)).astype(np.float64) * there
                p, q, u, v, g, h = x[:, a].T, x[:, b], there[:, a].T, there[:, b], bits[:, a].T, bits[:, b]
                sums += np.stack([p @ v, u @ q, p**2 @ v, u @ q**2, p @ q])
                exact += np.stack([u @ v, g @ v, u @ h, g**2 @ v, u @ h**2]).astype(np.int64)
        i, j = np.nonzero((exact[0] > 0) & (ids[a][:, None] < ids[b]))
        columns = [ids[a][i], ids[b][j], *(s[i, j] for s in sums), *(s[i, j] for s in exact)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_PAIR, *_SUMS, *_EXACT])

    return products


_PAIR, _SUMS, _EXACT = ("sensor_a", "sensor_b"), ("x", "y", "xx", "yy", "xy"), ("n", "g", "h", "gg", "hh")


@dataclass
class LotMatrix:
    """Lots as stored rows with an entry per sensor, and each sensor's values in short."""

    sensor_ids: np.ndarray
    rows: DataFrame
    #: Per sensor the number of lots with a value, their sum and extremes.
    n: np.ndarray
    total: np.ndarray
    low: np.ndarray
    high: np.ndarray


def lot_matrix(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> LotMatrix:
    """The values of ``wide_lots``, computed once for all that is asked of them. Infinite
    values count as missing."""
    ids = np.array([r.sensor_id for r in sensors.select("sensor_id").orderBy("sensor_id").collect()], np.int32)
    rows = wide_lots(sensors, lots.select("lot_id"), readings).select("sensor_values").checkpoint().coalesce(MOST_TASKS)
    width = len(ids)
    parts = rows.mapInArrow(_ranges(width), "place bigint, n bigint, total double, low double, high double")
    n, total, low, high = np.zeros(width, np.int64), np.zeros(width), np.full(width, np.inf), np.full(width, -np.inf)
    # One row per registered sensor.
    for place, *facts in parts.groupBy("place").agg(F.sum("n"), F.sum("total"), F.min("low"), F.max("high")).collect():
        n[place], total[place], low[place], high[place] = facts
    return LotMatrix(ids, rows, n, total, low, high)


def sensor_pair_correlation(sensors: DataFrame, lots: DataFrame, readings: DataFrame) -> DataFrame:
    """``sensor_a, sensor_b, n_lots, correlation`` for every pair of sensors with a value
    on at least one common lot: the Pearson correlation over exactly these lots, NULL if
    either sensor's values there are all equal. Infinite values are missing.

    Pairs are never joined: lots become rows of a matrix, and products of the values and
    of masks of what is there give all sums over common lots at once.
    """
    return matrix_correlation(lot_matrix(sensors, lots, readings))


def matrix_correlation(matrix: LotMatrix) -> DataFrame:
    """``sensor_pair_correlation`` of lots that are rows of a matrix already."""
    ids, rows, width = matrix.sensor_ids, matrix.rows, len(matrix.sensor_ids)
    # Shifted and scaled values keep sums of squares exact enough.
    centre, scale = np.zeros(width), np.ones(width)
    for place in np.flatnonzero(matrix.n):
        low, high = matrix.low[place], matrix.high[place]
        centre[place] = matrix.total[place] / matrix.n[place] if low < high else low
        scale[place] = max(high - centre[place], centre[place] - low) or 1.0
    blocks = [slice(k, k + BLOCK) for k in range(0, max(width, 1), BLOCK)]
    schema = ", ".join([*(f"{c} int" for c in _PAIR), *(f"{c} double" for c in _SUMS), *(f"{c} bigint" for c in _EXACT)])
    pairs = None
    for k, a in enumerate(blocks):
        for b in blocks[k:]:
            more = rows.mapInArrow(_products(ids, centre, scale, a, b), schema)
            pairs = more if pairs is None else pairs.unionByName(more)
    sums = pairs.groupBy(*_PAIR).agg(*[F.sum(c).alias(c) for c in _SUMS], *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in _EXACT])
    n = F.col("n").cast("double")
    spread = [n * F.col(c + c) - F.col(c) * F.col(c) for c in ("x", "y")]
    differ = [F.col("n") * F.col(c + c) > F.col(c) * F.col(c) for c in ("g", "h")]
    value = (n * F.col("xy") - F.col("x") * F.col("y")) / (F.sqrt(spread[0]) * F.sqrt(spread[1]))
    usable = differ[0] & differ[1] & (spread[0] > 0) & (spread[1] > 0)
    return sums.select(*_PAIR, F.col("n").cast("long").alias("n_lots"), r4(F.when(usable, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))).alias("correlation"))


# Reference SQL (DuckDB) over the raw tables, for the tests.

_LATEST = """l AS (SELECT DISTINCT lot_id, lot_code, measure_time, pass_fail FROM lot_register),
c AS (SELECT lot_id, sensor_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
      FROM sensor_readings SEMI JOIN sensor_master USING (sensor_id)
      QUALIFY row_number() OVER (PARTITION BY lot_id, sensor_id ORDER BY loaded_at DESC, id DESC) = 1)"""

EXPORT_WIDE_TABLE_SQL = f"""
WITH {_LATEST},
w AS (SELECT lot_id, list(value ORDER BY sensor_id) AS sensor_values
      FROM (SELECT lot_id, sensor_id FROM l CROSS JOIN sensor_master) LEFT JOIN c USING (lot_id, sensor_id) GROUP BY lot_id)
SELECT lot_id, lot_code, measure_time, pass_fail, sensor_values FROM l JOIN w USING (lot_id)
"""

SENSOR_PAIR_CORRELATION_SQL = f"""
WITH {_LATEST},
v AS (SELECT c.* FROM c SEMI JOIN l USING (lot_id) WHERE isfinite(value)),
p AS (SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS n_lots,
             min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS differ,
             covar_pop(a.value, b.value) AS together, stddev_pop(a.value) * stddev_pop(b.value) AS apart
      FROM v a JOIN v b ON a.lot_id = b.lot_id AND a.sensor_id < b.sensor_id GROUP BY ALL)
SELECT sensor_a, sensor_b, n_lots, CASE WHEN differ THEN round(CAST(together / apart AS DECIMAL(38, 10)), 4)::DOUBLE END AS correlation FROM p
"""
