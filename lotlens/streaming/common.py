"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotlens.sources import versioned


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run(query: StreamingQuery) -> StreamingQuery:
    """Waits for an ``availableNow`` query to finish and surfaces its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def replace_rows(
    spark: SparkSession, updates: DataFrame, root: str, table: str, keys: list[str],
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> None:
    """Publishes ``table`` with the rows of ``updates`` replacing those with
    the same ``keys``, and the tables ``derived`` from it, as one version. Used for
    small result tables (one row per day or per sensor) that a stream keeps current."""
    updates = updates.persist()  # a micro-batch, read twice
    m = versioned.latest_manifest(spark, root)
    if m is not None and table in m.tables:
        current = versioned.read_published(spark, root, table)
        merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = updates
    segment = versioned.new_segment(root)
    merged.write.parquet(f"{segment}/{table}")
    updates.unpersist()
    for name, derive in (derived or {}).items():
        derive(spark.read.parquet(f"{segment}/{table}")).write.parquet(f"{segment}/{name}")
    versioned.publish(spark, root, {name: [f"{segment}/{name}"] for name in (table, *(derived or {}))})


def read_result(spark: SparkSession, root: str, table: str) -> DataFrame:
    return versioned.read_published(spark, root, table)


def first_copies(stream: DataFrame, key: str) -> DataFrame:
    """The first row of each key, however late its copies arrive.

    The checkpoint remembers every key, without a time limit, spread over the
    shuffle partitions. For long feeds set the session's state store to RocksDB,
    which keeps the keys on disk.
    """
    return stream.dropDuplicates([key])


def missing(value_col: str = "value"):
    c = F.col(value_col)
    return c.isNull() | F.isnan(c)
