"""Versioned table folders: publish several tables at once, all or nothing.

Spark has no multi-table transaction, so a publication is made visible by a
manifest written last:

``root/segments/segment=<id>/``
    data written by one run; a segment is never modified after it is written.
    Tables that grow or change in parts lie in ``table=<name>`` folders, so one scan
    reads all of a table's segments, however many there are.
``root/_manifests/version=<n>/attempt=<id>/``
    one JSON row naming, per table, the segments that make up version ``n``.

Readers resolve the newest manifest and read only the segments it lists. A
run that stops before its manifest is written leaves an unlisted segment that
no reader sees; a rerun writes a fresh segment and a new manifest. Appending
lists the earlier segments plus a new one, so earlier data is never
rewritten. A version may also list single partition folders of a segment, so a change
rewrites only the partitions that it touches (``lotlens.plans.months``). Replaced versions and unlisted segments are left in place for a
retention job; nothing here deletes files.

Manifest files are committed by Spark's output committer, so a manifest
becomes visible only when its write job has committed. Each attempt has a folder
of its own, so what a stopped one leaves behind never blocks the next.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]
)


@dataclass
class Manifest:
    version: int
    tables: dict[str, list[str]]
    properties: dict[str, str] = field(default_factory=dict)


def _manifest_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_manifests"


def manifests(spark: SparkSession, root: str) -> DataFrame:
    """One row per published version under ``root``: the history of the tables."""
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).json(_manifest_dir(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MANIFEST_SCHEMA)


def latest_manifest(spark: SparkSession, root: str) -> Manifest | None:
    """The newest published manifest under ``root``, or None."""
    rows = manifests(spark, root).orderBy(F.desc("version"), F.desc("published_at")).limit(1).collect()
    if not rows:
        return None
    row = rows[0]
    return Manifest(
        int(row["version"]),
        {k: list(v) for k, v in (row["tables"] or {}).items()},
        dict(row["properties"] or {}),
    )


def new_segment(root: str) -> str:
    """A fresh folder for one run's data, unique across runs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return segment_folder(root, f"{stamp}-{uuid.uuid4().hex[:12]}")


def segment_folder(root: str, segment: str) -> str:
    return f"{root.rstrip('/')}/segments/segment={segment}"


def table_folder(segment: str, table: str) -> str:
    """Where a segment keeps its part of a table that grows or changes in parts."""
    return f"{segment}/table={table}"


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, list[str]],
    properties: dict[str, str] | None = None,
) -> Manifest:
    """Makes ``tables`` (name to segment table folders) the newest version."""
    current = latest_manifest(spark, root)
    version = 1 if current is None else current.version + 1
    row = (
        version,
        _dt.datetime.now(_dt.timezone.utc).isoformat(),
        {k: list(v) for k, v in tables.items()},
        {k: str(v) for k, v in (properties or {}).items()},
    )
    (
        spark.createDataFrame([row], _MANIFEST_SCHEMA)
        .drop("version")
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{_manifest_dir(root)}/version={version}/attempt={uuid.uuid4().hex[:12]}")
    )
    return Manifest(version, dict(tables), dict(properties or {}))


def read_folders(spark: SparkSession, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of the listed folders. Those made by ``table_folder`` share one scan
    and keep ``segment`` and ``table`` as partition columns."""
    bases: dict[str, list[str]] = {}
    for path in paths:
        bases.setdefault(path.split("/segment=")[0] if "/table=" in path else path, []).append(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reduce(DataFrame.unionByName, [reader.option("basePath", base).parquet(*some) for base, some in bases.items()])


def read_published(
    spark: SparkSession, root: str, table: str, schema: T.StructType | None = None
) -> DataFrame:
    """Table ``table`` of the newest version: the union of its segments."""
    m = latest_manifest(spark, root)
    if m is None or table not in m.tables:
        raise FileNotFoundError(f"no published table {table!r} under {root}")
    rows = read_folders(spark, m.tables[table], schema)
    return rows.drop("segment", "table") if "/table=" in m.tables[table][0] else rows
