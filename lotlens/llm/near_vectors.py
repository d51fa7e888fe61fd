"""Near-duplicate embeddings by spherical caps.

Several codes of random directions each name the caps that fit a vector best; near
vectors share caps, far ones hardly ever do. A cap's direction is the sum of one
word from each of three lists, so a few inner products rank very many caps. Words
span the whole vector, so it does not matter how a vector's weight is spread. The
larger the table, the smaller the caps and the more codes there are.

Vectors that meet are verified in double precision. What is linked is compared once
more, all with all in tiles, to count every link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.components import connected_components
from lotlens.llm.tiles import Forest, candidate_pairs, in_tiles, whole_groups

#: Caps of each code that a vector lies in.
CAPS = 8
#: Vectors in a cap, about; more vectors get smaller caps.
CAP_ROWS = 24
TILE = 2048


def _matrix(column) -> np.ndarray:
    """Unit vectors of an Arrow list column whose lists are equally long."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(values.flatten().to_numpy(zero_copy_only=False), float).reshape(len(values), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _decode(rows: int):
    """A function from vectors to (vector, cap) pairs, for a table of ``rows`` vectors.

    Two vectors of cosine 0.9 share a cap of one code with probability 0.94 among
    10,000 vectors, 0.77 among a million and 0.55 among a billion. With a code more
    than ``rows`` has digits, about 1 pair in 5,000 or fewer shares none.
    """
    words = max(3, int(np.ceil((rows * CAPS / CAP_ROWS) ** (1 / 3))))
    codes = len(str(rows)) + 1
    best = min(words, CAPS)
    # The sum of the i-th, j-th and k-th best words has i * j * k - 1 sums above it.
    ranks = np.array([r for r in np.ndindex(best, best, best) if np.prod(np.add(r, 1)) <= CAPS])

    def decode(batches):
        lists = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                x = _matrix(part.column(1))
                if lists is None or len(lists) != x.shape[1]:
                    lists = np.random.default_rng(x.shape[1]).normal(size=(x.shape[1], codes * 3 * words))
                scores = (x @ lists).reshape(-1, 3, words)
                word = np.argpartition(-scores, best - 1, axis=2)[:, :, :best]
                order = np.argsort(-np.take_along_axis(scores, word, 2), axis=2)
                word = np.take_along_axis(word, order, 2)
                top = np.take_along_axis(scores, word, 2)
                sums = sum(top[:, k, ranks[:, k]] for k in range(3))
                chosen = ranks[np.argpartition(-sums, CAPS - 1, axis=1)[:, :CAPS]]
                caps = np.tile(np.arange(codes), len(x))[:, None]
                for k in range(3):
                    caps = caps * words + np.take_along_axis(word[:, k], chosen[:, :, k], 1)
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(x)), codes * CAPS)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(caps.ravel())], ["id", "cap"])

    return decode


def _compare(similarity: float, count: bool):
    """Per tile: links as a spanning forest, or each vector's number of links."""

    def compare(batches):
        for table in whole_groups(batches, "tile"):
            table = table.sort_by("tile").combine_chunks()
            tile, side, same, copies = (table.column(c).to_numpy() for c in ("tile", "side", "same", "copies"))
            ids, x = table.column("id").combine_chunks(), _matrix(table.column("vector"))
            forest, links = Forest(len(x)), np.zeros(len(x), np.int64)
            for i, j in candidate_pairs(tile, np.ones(len(x)), side, same, 1.0):
                for at in range(0, len(i), 1 << 16):
                    a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                    if not count:
                        apart = forest.apart(a, b)
                        a, b = a[apart], b[apart]
                    near = np.einsum("ij,ij->i", x[a], x[b]) >= similarity
                    a, b = a[near], b[near]
                    if count:
                        np.add.at(links, a, copies[b])
                        np.add.at(links, b, copies[a])
                    else:
                        forest.link(a, b)
            if count:
                yield pa.RecordBatch.from_arrays([ids, pa.array(links)], ["id", "links"])
            else:
                low = np.flatnonzero(forest.root != np.arange(len(x)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(low)), ids.take(pa.array(forest.root[low]))], ["a", "b"])

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows whose cosine is
    at least ``similarity``), ``component_id`` (the smallest id reachable by links)
    and ``kept`` (whether that is its own).

    Vectors that are NULL, empty, all zero or hold a NULL, NaN or infinity link with
    nothing; vectors of different lengths never link with each other. Equal vectors
    are compared once, however many there are. Ids must be unique and not NULL.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    usable = usable.withColumn("digest", F.sha2(F.array_join("vector", ","), 256))
    classes = usable.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()
    kind = rows.schema["id"].dataType.simpleString()
    edges, counts = [], []
    for size, n in sorted(map(tuple, classes.groupBy(F.size("vector")).count().collect())):
        own = classes.filter(F.size("vector") == size)
        caps = own.select("id", "vector").mapInArrow(_decode(n), f"id {kind}, cap bigint").withColumn("one", F.lit(1))
        tiled = in_tiles(caps, "cap", "id", "one", 0.5, TILE).join(own, "id")
        edges.append(tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare(similarity, False), f"a {kind}, b {kind}"))
    if not edges:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = edges[0]
    for more in edges[1:]:
        found = found.unionByName(more)
    groups = connected_components(found).checkpoint()
    tiled = in_tiles(groups.withColumn("one", F.lit(1)), "component", "id", "one", 0.5, TILE).join(classes, "id")
    counts = tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare(similarity, True), f"id {kind}, links bigint")
    links = counts.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = (
        classes.select("digest", "id", "copies").join(groups, "id", "left").join(links, "id", "left")
        .select("digest", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = usable.select("id", "digest").join(of_class, "digest").drop("digest")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
