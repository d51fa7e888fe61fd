"""Connected components of a graph that is given as a table of edges.

Alternates the two star steps of Kiveris et al. (2014): every vertex's larger
neighbours, then its smaller ones, are hung below its smallest neighbour, until
each component is a star round its smallest vertex. Every step is a join and an
aggregate over the edges; no component has to fit into a task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _below_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Per vertex u: hang its neighbours v (only those above u if ``larger``)
    below the smallest of u and its neighbours."""
    # Stored, so that adaptive execution can split the rows of a busy vertex.
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    joined = pairs.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every vertex of
    ``edges``, whose first two columns are ids of one type. NULL ids and edges
    from a vertex to itself are left out."""
    a, b = (F.col(c) for c in edges.columns[:2])
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(a.isNotNull() & b.isNotNull() & (a != b))
    pairs = pairs.distinct().checkpoint()
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = _below_smallest(_below_smallest(both, larger=True), larger=False).checkpoint()
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
