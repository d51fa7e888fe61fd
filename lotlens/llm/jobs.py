"""One function per corpus job, over a folder of Parquet tables: ``documents``
(doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import benchmark_overlap, hadamard_clusters, licenses, near_vectors, ngram_join, quality, repeated_passages, secrets, source_mix, token_counts, toxicity, vector_codes, warc
from lotlens.sources.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """A fold number for the column ``id``, the same wherever it is computed."""
    return F.crc32(F.col("id").cast("string").cast("binary")) % folds


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix.mixed(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.ngram_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a third of the labels is held out."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(3) == 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(5) == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in each document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC archive, written and read back, has it."""
    path = run_folder(spark, "warc")
    pages = _table(spark, folder, "pages")
    warc.write_warc(pages, path)
    return warc.archived_pages(warc.read_warc(spark, path), pages.schema["page_id"].dataType.simpleString())


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of each embedding."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return repeated_passages.without_repeats(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that documents hold."""
    return benchmark_overlap.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding."""
    return hadamard_clusters.clustered(_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The length of each document in tokens. ``tokenizers`` is the folder of the model,
    by default the one that ``TOKENIZER_DIR`` names."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, folder, "documents"), model)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding, and what it loses."""
    return vector_codes.vector_codes(_table(spark, folder, "embeddings"))
