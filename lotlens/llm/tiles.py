"""Comparison of all rows of a group in tiles of bounded size.

Groups of up to ``most`` rows are one tile. A larger one is banded by the rows'
sizes, a band is cut into blocks, and every two blocks whose bands are equal or
neighbours make a tile. Bands are so wide that partners never lie further apart,
so every possible pair meets in exactly one tile and no task gets a whole large
group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(members: DataFrame, group: str, key: str, size: str, ratio: float, most: int) -> DataFrame:
    """Every row of ``members`` once for each ``tile`` (long) it belongs to, with
    its ``side`` in it: rows of one side are compared only if ``same`` holds.
    Rows alone in their group are left out. Partners' sizes differ by a factor
    of up to ``1 / ratio``."""
    band = F.floor(F.log(F.greatest(F.col(size), F.lit(1))) / -math.log(ratio) + 1e-9).cast("int")
    counts = members.groupBy(group).agg(F.count("*").alias("_rows")).filter("_rows > 1").checkpoint()
    bands = (
        members.join(counts.filter(F.col("_rows") > most), group)
        .groupBy(group, band.alias("_band")).agg(F.ceil(F.count("*") / most).cast("int").alias("_blocks"))
        .groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("_band", "_blocks"))).alias("_bands"))
    )
    rows = members.join(counts, group).join(bands, group, "left").withColumn("_band", band)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.coalesce(F.try_element_at("_bands", "_band"), F.lit(1))).cast("int"))

    def blocks(step: int):
        other = F.col("_band") + step
        n = F.coalesce(F.try_element_at("_bands", other), F.lit(0))
        return F.transform(F.filter(F.sequence(F.lit(0), n), lambda k: k < n), lambda k: F.struct(other.alias("band"), k.alias("block")))

    own = F.struct(F.col("_band").alias("band"), F.col("_block").alias("block"))

    def tile(other: Column) -> Column:
        return F.struct(
            F.xxhash64(group, F.least(own, other), F.greatest(own, other)).alias("tile"),
            F.when(own <= other, 0).otherwise(1).alias("side"),
            (own == other).alias("same"),
        )

    alone = F.array(F.struct(F.xxhash64(group).alias("tile"), F.lit(0).alias("side"), F.lit(True).alias("same")))
    many = F.transform(F.concat(blocks(-1), blocks(0), blocks(1)), tile)
    placed = rows.withColumn("_tile", F.explode(F.when(F.col("_bands").isNull(), alone).otherwise(many)))
    return placed.select(*members.columns, "_tile.*")


class Forest:
    """Sets of row numbers that grow together as links between them are found."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.root[a] != self.root[b]

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            np.minimum.at(self.root, high, low)
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
            left = self.apart(a, b)
            a, b = a[left], b[left]


def candidate_pairs(tile: np.ndarray, size: np.ndarray, side: np.ndarray, same: np.ndarray, ratio: float):
    """Yield arrays (i, j) of row numbers of one tile each, together every pair
    once. Rows must be sorted by tile, then size."""
    i = np.arange(len(tile))
    step = 0
    while len(i):
        step += 1
        i = i[i + step < len(tile)]
        j = i + step
        near = (tile[i] == tile[j]) & (size[i] >= ratio * size[j] - 1e-9)
        i, j = i[near], j[near]
        use = same[i] | (side[i] != side[j])
        yield i[use], j[use]


def whole_groups(batches, column: str, most_bytes: int = 16 << 20):
    """Tables of complete groups, joined up to about ``most_bytes``, from the
    batches of a partition that is sorted by ``column``."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = batch.column(batch.schema.get_field_index(column))
        size += table.nbytes
        if size >= most_bytes:
            last = values[-1]
            ends = np.flatnonzero(values.to_numpy(zero_copy_only=False) != last.as_py())
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if held and held[-1].column(column)[-1].as_py() != values[0].as_py() and not cut:
                yield pa.concat_tables(held)
                held = []
            if cut:
                yield pa.concat_tables([*held, table.slice(0, cut)])
                held, table = [], table.slice(cut)
            size = sum(t.nbytes for t in held) + table.nbytes
        held.append(table)
    if held:
        yield pa.concat_tables(held)
