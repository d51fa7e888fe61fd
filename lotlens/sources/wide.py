"""Wide per-lot exports: one row per lot, one column per sensor.

A lot's identity in such an export is its position: rows are numbered over
all files in path order and, within a file, in file order. Spark reads files
as independent splits, so the numbering is computed from the splits
themselves - each row's position inside its split plus the number of rows in
all earlier splits - never from a global sort or window, and it is the same
whatever the split size.

* Parquet files expose each row's physical position (``_metadata.row_index``),
  so the position inside a file is exact.
* CSV files have no row index; inside one split the rows arrive in file order
  and receive consecutive ``monotonically_increasing_id`` values, so the
  position is the distance from the split's smallest id. The scan is planned
  identically each time it is evaluated, which keeps those ids stable.

The offsets table has one row per file or split, so it stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_TEXT = "time_text"
LABEL = "pass_fail"
# Carries the file order beside the sensor columns, whose names are free.
POSITION = "__file_position__"
# Texts that stand for a missing value in a cell, besides an empty one.
MISSING = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NaN", "nan", "-NaN", "-nan",
    "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
NUMBER_PATTERN = r"(?i)^ *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *$"
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def sensor_columns(wide: DataFrame, time_col: str = TIME_TEXT, label_col: str = LABEL) -> list[str]:
    """Every column but the time and the label, in column order."""
    skip = {time_col, label_col, POSITION}
    return [c for c in wide.columns if c not in skip]


def read_wide_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_wide_csv(
    spark: SparkSession,
    path: str,
    time_col: str = TIME_TEXT,
    label_col: str = LABEL,
) -> DataFrame:
    """A headed CSV export with any number of sensor columns, numbered.

    The schema is built from the header line (time as text, label as int,
    every other column a double), so the data is never sampled for types.
    Empty sensor cells and those in ``MISSING`` are NULL. Any other cell that is
    no number, and a line with more or fewer cells than the header, fails the
    read. Rows get their place in file order (``POSITION``) straight from the scan, and the
    time and label columns are renamed to ``time_text`` and ``pass_fail``.
    """
    header = spark.read.option("header", True).csv(path).columns
    fields = []
    for name in header:
        if name == time_col:
            fields.append(T.StructField(name, T.StringType()))
        elif name == label_col:
            fields.append(T.StructField(name, T.IntegerType()))
        else:
            fields.append(T.StructField(name, T.StringType()))
    scan = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else the cells of a line aren't counted
        .csv(path)
    )
    sensors = [c for c in header if c not in (time_col, label_col)]
    # Parsed as one array: hundreds of separate expressions take long to plan.
    cells = F.transform(F.array(*[f"`{c}`" for c in sensors]), _number).alias("_cells")
    columns = [F.col(f"`{time_col}`").alias(TIME_TEXT), F.col(f"`{label_col}`").alias(LABEL), cells]
    numbered = with_file_position(scan, POSITION, columns)
    return numbered.selectExpr(TIME_TEXT, LABEL, *[f"get(_cells, {n}) AS `{c}`" for n, c in enumerate(sensors)], POSITION)


def _number(cell: Column) -> Column:
    """A CSV cell as a double, NULL if missing; other text fails the job."""
    wrong = F.raise_error(F.concat(F.lit("not a number: "), cell)).cast("double")
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double")).when(~cell.isin("", *MISSING), wrong)


def with_packed_sensors(wide: DataFrame) -> DataFrame:
    """``row_pos, time_text, pass_fail, sensor_values`` of a numbered export, the
    sensors' cells as one array in column order."""
    cells = F.array(*[f"`{c}`" for c in sensor_columns(wide)])
    return wide.select(F.col(POSITION).alias("row_pos"), TIME_TEXT, LABEL, cells.alias("sensor_values"))


def with_file_position(
    wide: DataFrame, name: str = "row_pos", columns: list[Column] | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based row position over all files in path order.

    ``wide`` must be a file scan (it needs the ``_metadata`` column).
    ``columns`` are the expressions to keep beside the position (all columns
    by default); passing a compact projection keeps hundreds of sensor
    columns out of the numbering join.
    """
    carried = columns if columns is not None else [F.col(f"`{c}`") for c in wide.columns]
    meta = wide.select(*carried, F.col("_metadata").alias("_meta"))
    kept = [c for c in meta.columns if c != "_meta"]
    meta_fields = {f.name for f in meta.schema["_meta"].dataType.fields}
    if "row_index" in meta_fields:
        keyed = meta.select(
            *[F.col(f"`{c}`") for c in kept],
            F.col("_meta.file_path").alias("_file"),
            F.lit(0).cast("long").alias("_block"),
            F.col("_meta.row_index").alias("_local"),
        )
    else:
        keyed = meta.select(
            *[F.col(f"`{c}`") for c in kept],
            F.col("_meta.file_path").alias("_file"),
            F.col("_meta.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        first = keyed.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"))
        keyed = keyed.join(F.broadcast(first), ["_file", "_block"]).select(
            *[F.col(f"`{c}`") for c in kept],
            "_file",
            "_block",
            (F.col("_mono") - F.col("_first")).alias("_local"),
        )
    sizes = keyed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per file or split: a broadcast whose size is bounded by the
    # number of input splits, so even a file holding most rows is not
    # gathered into one task by the join.
    return keyed.join(F.broadcast(offsets), ["_file", "_block"]).select(
        *[F.col(f"`{c}`") for c in kept],
        (F.col("_offset") + F.col("_local") + 1).cast("long").alias(name),
    )


def write_wide_csv(lots: DataFrame, sensor_codes: list[str], path: str, time_col: str = "Time", label_col: str = "Pass/Fail") -> None:
    """Writes ``lots`` (``lot_id, measure_time, pass_fail, sensor_values``) as a headed CSV
    export like those that ``read_wide_csv`` reads, in ``lot_id`` order over the files.

    The header and the width come from ``sensor_codes``. Missing cells are empty, values
    read back unchanged, and times are written to the second.
    """
    quoted = ['"' + c.replace('"', '""') + '"' if set(c) & set('",\r\n') else c for c in (time_col, *sensor_codes, label_col)]
    cells = F.array_join(F.transform("sensor_values", lambda x: x.cast("string")), ",", "")
    line = F.concat_ws(",", F.coalesce(F.date_format("measure_time", "yyyy-MM-dd HH:mm:ss"), F.lit("")), cells, F.coalesce(F.col("pass_fail").cast("string"), F.lit("")))
    # A line is one text: hundreds of columns take long to plan. Control characters that
    # no line holds keep the writer from quoting it.
    sorted_lots = lots.repartitionByRange("lot_id").sortWithinPartitions("lot_id")
    sorted_lots.select(line.alias(",".join(quoted))).write.options(header="true", sep="\x01", quote="\x02", escape="\x02").csv(path)


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without zone; NULL when the
    text does not have that form or names no real time. Built from its parts,
    so no session time zone is involved."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i).try_cast("int")

    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def split_labels(
    wide: DataFrame, time_col: str = TIME_TEXT, label_col: str = LABEL
) -> DataFrame:
    """``row_pos, measure_time, pass_fail, sensor_values``: the parsed time, the
    label as a small integer and every other column, in order, as an array of
    doubles (NULL and NaN kept). The array is packed in the scan's own
    projection, before the rows are numbered."""
    cols = sensor_columns(wide, time_col, label_col)
    packed = [
        parse_time(F.col(f"`{time_col}`")).alias("measure_time"),
        F.col(f"`{label_col}`").cast("smallint").alias("pass_fail"),
        F.array(*[F.col(f"`{c}`").cast("double") for c in cols]).alias("sensor_values"),
    ]
    if POSITION in wide.columns:
        return wide.select(F.col(POSITION).alias("row_pos"), *packed)
    return with_file_position(wide, columns=packed).select(
        "row_pos", "measure_time", "pass_fail", "sensor_values"
    )
