"""Mixing of sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash and laid end to end; a document's
virtual finish time is the number of its source's words up to its end, divided by
the source's target. Read in the order of these times, the sources progress in
proportion to their targets. At time 1 every source has had its target and the mix its
total budget, so the order is cut there. A source whose target exceeds its size comes
round again, up to ``repeats`` times.

The document that lies across the cut goes to the nearer side. So that it is a short
one, a source's long documents queue apart, and the short ones make up for what the
long ones take too much or too little.

Running sums are built from sums of hash ranges of a source, so no task holds a
whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lotlens.llm.columns import unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in one hash range of a source, about.
RANGE_ROWS = 20_000
#: A document is long if it has more than this share of its source's last round.
LONG = 0.02


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """``target`` for each row (one per source: ``source``, ``source_size``).

    Sources in code point order, NULL last, take the weights in turn and share the
    sum of all sizes; a target stops at ``repeats`` times its source's size, and
    the others share the excess by weight. The windows run over one row per source.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    position = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(repeats)
    # With the sources that fill up first in front, what is left for a unit of
    # weight rises until the first source that doesn't fill up, then falls.
    earlier = W.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0.0))

    left = F.sum("source_size").over(everything) - before("_cap")
    share = left / (F.sum("_weight").over(everything) - before("_weight"))
    return (
        sizes.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_share", share)
        .withColumn("target", F.least("_cap", F.max("_share").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def _through(rows: DataFrame) -> DataFrame:
    """``rows`` with ``through``, the words of their queue up to their end, and
    ``queue``, all words of it. A source has a queue of long documents and one of
    short ones."""
    inside = W.partitionBy("key", "range", "long").orderBy("place", "id", "size").rowsBetween(W.unboundedPreceding, 0)
    queues = rows.groupBy("key", "range", "long").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("key", "long").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = queues.select(
        "key", "range", "long", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"), F.sum("words").over(W.partitionBy("key", "long")).alias("queue")
    )
    placed = rows.withColumn("inside", F.sum("size").over(inside)).join(starts, ["key", "range", "long"])
    return placed.withColumn("through", F.col("before") + F.col("inside")).drop("before", "inside")


def _planned(sized: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """``sized`` (``row``, ``id``, ``source``, ``size``, ``place``) with its source's
    ``source_size`` and ``target`` and the ``finish`` times of the copies taken."""
    sized = sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()
    bits = max(6, (sized.count() // RANGE_ROWS).bit_length())
    sized = sized.withColumn("range", F.shiftrightunsigned("place", 64 - bits))
    ranges = sized.groupBy("key", "range").agg(F.first("source").alias("source"), F.sum("size").alias("words")).checkpoint()
    per_source = ranges.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(per_source, weights, repeats).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("rounds", rounds).withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))

    def with_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
        # By range, so that the rows of a busy source don't meet in one task.
        return rows.join(ranges.select("key", "range").join(facts, "key"), ["key", "range"])

    long = F.col("size") > LONG * F.col("rest")
    placed = _through(with_source(sized, targets).withColumn("long", long)).checkpoint()
    # How much of the last round goes to long documents: as many from the front of their
    # queue as leave the short ones a part that they can fill, and near the long ones' share.
    share = F.col("rest") * F.col("queue") / F.col("source_size")

    def choice(words: Column) -> Column:
        left = F.col("rest") - words
        missed = F.greatest(-left, left - (F.col("source_size") - F.col("queue")), F.lit(0.0))
        return F.struct(missed.alias("missed"), F.abs(words - share).alias("apart"), words.cast("long").alias("words"))

    best = F.min(F.when(F.col("long"), F.least(choice(F.lit(0)), choice(F.col("through")))))
    long_part = placed.groupBy("key").agg(F.coalesce(best["words"], F.lit(0)).alias("long_part"))
    part = F.when(F.col("long"), F.col("long_part")).otherwise(F.col("rest") - F.col("long_part"))
    middle = F.col("through") - F.col("size") / 2
    full = F.col("source_size") / F.col("queue")
    times = [F.when(F.col("rounds") > k, (k * F.col("source_size") + F.col("through") * full) / F.col("target")) for k in range(repeats)]
    last = F.when(middle < F.col("part"), (F.col("rounds") * F.col("source_size") + F.col("through") * F.col("rest") / F.col("part")) / F.col("target"))
    finish = F.when(F.col("size") > 0, F.array_compact(F.array(*times, last))).otherwise(F.array().cast("array<double>"))
    return with_source(placed, long_part).withColumn("part", part).withColumn("finish", finish)


def _sized(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(
        row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("place")
    )


def mixed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` in words, its source's
    ``source_size`` and ``target``, ``taken`` (words that the mix takes: 0 to
    ``repeats`` times the size) and ``finish``, the virtual finish times of the
    copies taken.

    A NULL or blank text has size 0 and is never taken. NULL is a source of its
    own. Repeated rows count as often as they occur; of rows that share an id, the
    shorter comes first. Other columns are not read. Reruns agree.
    """
    plan = _planned(_sized(docs, F.lit(0), id_col, text_col, source_col, seed), weights, repeats)
    return plan.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.size("finish") * F.col("size")).alias("taken"), "finish")


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 17,
) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, sorted by
    virtual finish time over all partitions.

    ``docs`` is read twice and must give the same rows in the same order, as a stored
    table does. Ids may be NULL or repeated, and columns may have any names.
    """
    row, finish = unused_name(docs, "row"), unused_name(docs, "finish")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    plan = _planned(_sized(numbered, F.col(row), id_col, text_col, source_col, seed), weights, repeats)
    taken = plan.select(F.col("row").alias(row), F.explode("finish").alias(finish))
    return numbered.join(taken, row).orderBy(finish, row).select(*docs.columns)
