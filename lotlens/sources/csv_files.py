"""CSV export of results, for download from the dashboard.

Files are UTF-8 with one header line, no index column, NULL as an empty
field and RFC 4180 quoting (quotes doubled, fields with commas, quotes or
line breaks quoted). Doubles are written in plain decimal form whenever the
plain form parses back to the same double, so an export reads back
unchanged. Exports go through ``lotlens.sources.versioned``: writing again
publishes a new version that replaces the previous one for readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.sources import versioned as store

_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An empty field is NULL, a quoted empty one an empty text. The reader compares
# parsed text with its marks, so there NULL needs one that no text equals.
_WRITE = {"nullValue": "", "emptyValue": '""'}
_READ = {"nullValue": "\u0000NULL\u0000", "emptyValue": ""}
TABLE = "csv"


def plain_double(x: Column) -> Column:
    """A double as text without exponent, when that text is exact."""
    shortest = x.cast("string")
    fixed = x.cast("string").try_cast("decimal(38,24)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    exact = (trimmed.try_cast("double") == x) & (shortest != "-0.0")
    return F.when(x.isNull(), F.lit(None)).when(
        fixed.isNotNull() & F.coalesce(exact, F.lit(False)), trimmed
    ).otherwise(shortest)


def _for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_double(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Writes ``df`` as CSV and publishes it under ``root``; returns the folder."""
    folder = f"{store.new_segment(root)}/{TABLE}"
    writer = _for_csv(df).write.mode("errorifexists")
    for k, v in (_OPTIONS | _WRITE).items():
        writer = writer.option(k, v)
    writer.csv(folder)
    store.publish(spark, root, {TABLE: [folder]})
    return folder


def read_exported_csv(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest export under ``root``, parsed with ``schema``."""
    m = store.latest_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"no export under {root}")
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for k, v in (_OPTIONS | _READ).items():
        reader = reader.option(k, v)
    return reader.csv(m.tables[TABLE])
