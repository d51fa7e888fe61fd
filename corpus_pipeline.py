"""From raw documents to a training mix, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder with the reference tables (``labels``, ``benchmark``). Between
stages the documents are written as Parquet, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.benchmark_overlap import without_benchmark
from lotlens.llm.columns import unused_name
from lotlens.llm.ngram_join import ngram_groups
from lotlens.llm.quality import good_documents, train_quality, with_statistics
from lotlens.llm.secrets import redacted
from lotlens.llm.source_mix import mix_documents
from lotlens.sources.workspace import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier learnt from ``labels`` rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_documents(docs, train_quality(with_statistics(docs), labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the first document in the table's order. Ids may
    be NULL or repeated: rows are told apart by their place. Blank texts all stay."""
    row = unused_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    first = ngram_groups(numbered, id_col=row).filter(F.col(row) == F.col("component_id")).select(row)
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the text."""
    return redacted(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources stand in the target proportions,
    in an order that mixes them evenly."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
