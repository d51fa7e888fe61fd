"""Readings stored by month, and changed a month at a time.

A published version lists the folders that hold its readings. A job that removes or
replaces some readings finds the month folders that hold them, writes the rows that stay
into a new segment, and lists all other month folders as they are. What a change costs
so depends on the months it touches, not on the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources import versioned as store

#: Spark's folder name for rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
#: Partition columns that tell where a reading is stored.
PLACE = ("segment", "table", "month")


def stored_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The readings in ``paths``, as a manifest lists them, with the columns ``PLACE``."""
    return store.read_folders(spark, paths)


def folders(root: str, rows: DataFrame) -> dict[str, str | None]:
    """The month folders under ``root`` that hold ``rows`` of ``stored_rows``, each with
    its month. Without a filter on the rows, only file footers are read."""
    places = rows.select(*PLACE).distinct().collect()  # a row per month and segment
    return {
        f"{store.table_folder(store.segment_folder(root, p.segment), p.table)}/month={p.month or NO_MONTH}": p.month
        for p in places
    }
