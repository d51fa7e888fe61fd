"""Wide export files loaded into the star as they land in a folder.

The file source hands each micro-batch the next landed file(s), in order
of arrival; ``foreachBatch`` appends each file to the published star as
``append_wide_to_star`` does (numbering its lots after all earlier ones,
validated, published all or nothing). Each file is re-read on its own, with
its own schema, so its row order and sensor count are its own. Every manifest
records the file its append came from: a batch replayed after a stop finds
which of its files any version already holds and skips them, so no file is
loaded twice and none is skipped. A file whose sensor count differs from the star's is
rejected, recorded under ``_rejected`` and the stream goes on.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.plans import star
from lotlens.sources import versioned
from lotlens.sources.wide import TIME_TEXT
from lotlens.streaming.common import run

SOURCE_FILES = "source_files"


def _published_files(spark: SparkSession, root: str, paths: list[str]) -> set[str]:
    """Which of ``paths`` any version was appended from. The manifests of all versions
    together are the ledger of loaded files, so it never has to be rewritten."""
    sources = F.from_json(F.col("properties")[SOURCE_FILES], "array<string>")
    loaded = versioned.manifests(spark, root).select(F.explode(sources).alias("path"))
    return {r.path for r in loaded.where(F.col("path").isin(paths)).distinct().collect()}


def append_landed_files(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    load_time=None,
) -> None:
    """Appends every file landed in ``landing`` to the star under ``root``."""
    probe = T.StructType([T.StructField(TIME_TEXT, T.StringType())])
    files = (
        spark.readStream.schema(probe)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(landing)
        .select(F.col("_metadata.file_path").alias("path"))
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = sorted({r["path"] for r in batch.distinct().collect()})
        done = _published_files(spark, root, paths)
        for path in paths:
            if path in done:
                continue
            wide = spark.read.parquet(path)
            try:
                star.append_wide_to_star(
                    spark, wide, root, load_time, properties={SOURCE_FILES: json.dumps([path])}
                )
            except star.LoadRejected as exc:
                record = spark.createDataFrame(
                    [(path, str(exc), batch_id)], "path string, reason string, batch_id long"
                )
                record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_rejected")

    query = (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    run(query)


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("path string, reason string, batch_id long").json(
        f"{root.rstrip('/')}/_rejected"
    )
