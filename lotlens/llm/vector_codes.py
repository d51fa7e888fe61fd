"""Product quantization of vectors, learnt by Lloyd's algorithm where the parts lie.

Vectors are cut into parts, and every position has a codebook. The parts are written
to tables dealt out by position, entry and salt, so an entry's members lie together and
one busy entry still fills many tasks. An entry is updated from sums over its resident
members. Then each member looks for its nearest entry again: those that stay are not
written again, and only those that change are shuffled into the table of the next
round. A part belongs to a table for as long as every later codebook leaves it with the
entry that it was written under.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.integer_vectors import int_lists, integer_vectors, matrix
from lotlens.sources.workspace import run_folder

#: Members of an entry that one task takes, even if all vectors share that entry.
SALT_ROWS = 1_000_000
#: Parts compared at once.
BLOCK = 8192

_PART = "row bigint, position int, entry int, part array<int>"


def _nearest(books: list[np.ndarray], position: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance for each part; of equally near entries the first."""
    entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for k in np.unique(position):
        at = np.flatnonzero(position == k)
        # Whole numbers below 2**53, so exact.
        own, book = parts[at].astype(np.float64), books[k].astype(np.float64)
        apart = (book**2).sum(axis=1) - 2 * (own @ book.T)
        entry[at] = apart.argmin(axis=1)
        error[at] = apart[np.arange(len(at)), entry[at]] + (own**2).sum(axis=1)
    return entry, error


def _cut(books: list[np.ndarray]):
    """Vectors as parts, each with its nearest entry."""
    n, width = len(books), books[0].shape[1]

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK // n):
                block = batch.slice(start, BLOCK // n)
                parts = matrix(block.column(1), n * width).reshape(-1, width)
                position = np.tile(np.arange(n), block.num_rows)
                rows = np.repeat(block.column(0).to_numpy(), n)
                yield _parts(rows, position, _nearest(books, position, parts)[0], parts)

    return cut


def _parts(rows, position, entry, parts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(rows), pa.array(position, pa.int32()), pa.array(entry, pa.int32()), int_lists(parts, pa.int32())], ["row", "position", "entry", "part"]
    )


def _members(codebooks: list[list[np.ndarray]], moving: bool = False, errors: bool = False):
    """Of a table written under ``codebooks[0]`` the parts that every later codebook
    leaves with their entry, or, if ``moving``, those that only the last one takes away,
    with their new entry. ``errors``: squared distances in place of the parts."""
    width = codebooks[0][0].shape[1]

    def members(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                rows, position, entry = (block.column(k).to_numpy() for k in range(3))
                parts = matrix(block.column(3), width)
                for books in codebooks[1 : len(codebooks) - moving]:
                    stays = _nearest(books, position, parts)[0] == entry
                    rows, position, entry, parts = rows[stays], position[stays], entry[stays], parts[stays]
                if moving:
                    new, _ = _nearest(codebooks[-1], position, parts)
                    moves = new != entry
                    rows, position, entry, parts = rows[moves], position[moves], new[moves], parts[moves]
                if errors:
                    error = ((parts - np.stack(codebooks[-1])[position, entry]) ** 2).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(position), pa.array(entry), pa.array(error)], ["row", "position", "entry", "error"])
                else:
                    yield _parts(rows, position, entry, parts)

    return members


def _updated(members: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry moved to the floored mean of its members. One row per entry, never
    one per member, reaches the driver."""
    width = books[0].shape[1]
    sums = members.groupBy("position", "entry").agg(F.count("*"), *[F.sum(F.col("part")[k]).alias(f"s{k}") for k in range(width)])
    new = [b.copy() for b in books]
    for position, entry, n, *total in sums.collect():
        new[position][entry] = [t // n for t in total]
    return new


def _code(parts: int) -> list[Column]:
    """Entries of eight positions packed into each of a few integers, the first
    position on top, so that an ordinary sum puts a code together."""
    byte = F.col("entry").cast("long")
    return [
        F.sum(F.when(F.floor(F.col("position") / 8) == k, F.expr("shiftleft(cast(entry as bigint), 8 * (7 - position % 8))")).otherwise(byte * 0)).alias(f"code{k}")
        for k in range((parts + 7) // 8)
    ]


def vector_codes(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
) -> DataFrame:
    """One row per vector: its id, ``code`` (two hex digits for each part's entry),
    ``error`` (squared distances to these entries, summed), ``label_error`` (``error``
    summed over the rows with the same label, NULL being one) and ``codebooks_sha256``.

    Components count as ``floor(256 * x)``; beyond 16,384 as that. Codebooks start as the
    parts of the ``entries`` (at most 256) vectors with the smallest ids; fewer vectors
    give fewer entries. An entry moves to the floored mean of its members, or stays if it
    has none.

    Left out are vectors that are NULL or hold a NULL, NaN or infinity, and those whose
    length differs from that of the vector with the smallest id or isn't a multiple of
    ``parts``. NULL ids come last. Repeated rows each get their code. Other columns are not
    read. An empty table gives an empty one.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    label_kind = vectors.schema[label_col].dataType.simpleString()
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    first = named.where(finite & (F.size("x") % parts == 0) & (F.size("x") > 0)).orderBy(F.col("id").asc_nulls_last(), "x").select(F.size("x")).first()
    size = first[0] if first else parts

    def integers(batches):
        for batch in batches:
            rows, x = integer_vectors(batch.column(2), size)
            kept = pa.array(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), batch.column(1).take(kept), int_lists(x, pa.int32())], ["id", "label", "x"])

    # Rows are numbered once they are stored, so that numbers never change.
    kept = named.mapInArrow(integers, f"id {kind}, label {label_kind}, x array<int>").checkpoint().withColumn("row", F.monotonically_increasing_id())
    start = np.array([r.x for r in kept.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(entries).collect()], np.int64).reshape(-1, size)
    books = [start[:, k : k + size // parts] for k in range(0, size, size // parts)]
    folder, salts = run_folder(spark, "vector-codes"), 1 + kept.count() // SALT_ROWS
    history: list[list[np.ndarray]] = [books]

    def dealt(moved: DataFrame, n: int) -> DataFrame:
        path = f"{folder}/round-{n}"
        moved.repartition("position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts))).write.parquet(path)
        return spark.read.schema(_PART).parquet(path)

    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for more in frames[1:]:
            out = out.unionByName(more)
        return out

    tables = [dealt(kept.select("row", "x").mapInArrow(_cut(books), _PART), 0)]
    for n in range(1, rounds + 1 if len(start) else 0):
        members = union([t.mapInArrow(_members(history[k:]), _PART) for k, t in enumerate(tables)])
        history.append(_updated(members, history[-1]))
        tables.append(dealt(union([t.mapInArrow(_members(history[k:], moving=True), _PART) for k, t in enumerate(tables)]), n))
    final = union([t.mapInArrow(_members(history[k:], errors=True), "row bigint, position int, entry int, error bigint") for k, t in enumerate(tables)])
    codes = final.groupBy("row").agg(*_code(parts), F.sum("error").alias("error"))
    text = F.concat(*[F.lpad(F.hex(f"code{k}"), 16, "0") for k in range((parts + 7) // 8)])
    coded = kept.select("row", "id", "label").join(codes, "row").select("id", "label", F.lower(F.substring(text, 1, 2 * parts)).alias("code"), "error").checkpoint()
    # Stored, so that adaptive execution can split the rows of a busy label.
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    numbers = ",".join(map(str, np.concatenate([b.ravel() for b in history[-1]]).tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
