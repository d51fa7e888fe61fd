"""A text quality classifier: random Fourier features and ridge regression.

Each text is described by statistics of its characters, words and lines. Random
cosine features of them approximate a Gaussian kernel, so a linear model on top
separates groups that no single threshold does. Partitions sum their part of the
normal equations; the driver solves one system of fixed size. Scores become
probabilities by isotonic regression over rows kept out of the fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import shingles, text_blocks, words

#: Random features; the normal equations have this many unknowns and one more.
FEATURES = 192
RIDGE = 1e-3
#: Score ranges that isotonic regression starts from.
BINS = 400

_NEWLINE, _SPACE = 10, 32
_CLASS = np.zeros(256, dtype=np.int64)  # other ASCII: punctuation and controls
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3, 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 5


def _share_distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) / (b - a) if b > a else 1.0 for a, b in zip(first[:-1], first[1:], strict=True)])


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text of an Arrow column; NULL counts as empty."""
    found = words(column)
    counts = np.diff(found.first)
    n = len(column)
    data = found.data
    ends = np.concatenate([[0], np.cumsum([len(x) for x in column.cast(pa.large_binary()).fill_null(b"").to_pylist()])])
    doc = np.repeat(np.arange(n), np.diff(ends))
    size = np.maximum(np.diff(ends), 1)
    classes = np.bincount(doc * 6 + _CLASS[data], minlength=n * 6).reshape(n, 6) / size[:, None]
    lines = np.bincount(doc[data == _NEWLINE], minlength=n) + 1
    word = np.repeat(np.arange(n), counts)
    per_word = np.maximum(counts, 1)
    length = (found.end - found.start).astype(float)
    mean = np.bincount(word, length, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(word, length**2, n) / per_word - mean**2, 0))
    same = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (word[1:] == word[:-1]))
    last = _CLASS[data[found.end - 1]] == 0 if len(word) else np.zeros(0, bool)
    pairs, pair_first = shingles(found.hashes, found.first, 2, whole=False)
    return np.column_stack([
        classes, np.log1p(counts), np.log1p(size / lines), mean, spread,
        np.bincount(word[same], minlength=n) / per_word,
        np.bincount(word[last], minlength=n) / per_word,
        _share_distinct(found.hashes, found.first), _share_distinct(pairs, pair_first),
    ])


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return _fourier((statistics - self.centre) / self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.levels)


def _fourier(x: np.ndarray) -> np.ndarray:
    """Cosines whose products approximate a Gaussian kernel, and a constant."""
    draw = np.random.default_rng(7)
    directions = draw.normal(scale=1 / np.sqrt(x.shape[1]), size=(x.shape[1], FEATURES))
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip(x, -8, 8) @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(x))])


def _summed(rows: DataFrame, terms) -> np.ndarray:
    """The sum over all rows of the vectors that ``terms`` makes of a matrix of
    statistics and labels: by partition first, then by position in Spark."""

    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(0).to_pylist(), float)
                part = terms(x, batch.column(1).to_numpy(zero_copy_only=False).astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "v"])

    sums = rows.select("statistics", "label").mapInArrow(partial, "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
    return np.array([r.v for r in sorted(sums.collect())])


def _isotonic(ones: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``ones / counts``."""
    blocks: list[list[float]] = []
    for one, count in zip(ones, counts, strict=True):
        blocks.append([one, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), one / count) for one, count, n in blocks])


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on ``rows``: ``statistics`` (array), ``label`` (0 or 1) and ``fit``
    (false: for calibration). Needs rows of both labels for a useful model; with
    none, every text scores 0.5."""
    wide = rows.filter("fit")
    moments = _summed(wide, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
    if not len(moments):
        p = text_statistics(pa.array([""])).shape[1]
        return QualityModel(np.zeros(p), np.ones(p), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    p = len(moments) // 2
    centre = moments[1 : p + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[p + 1 :] / moments[0] - centre**2, 0)) + 1e-6
    corner = np.triu_indices(FEATURES + 1)

    def equations(x, y):
        z = _fourier((x - centre) / scale)
        return np.concatenate([(z.T @ z)[corner], z.T @ y])

    sums = _summed(wide, equations)
    matrix = np.zeros((FEATURES + 1, FEATURES + 1))
    matrix[corner] = sums[: len(corner[0])]
    matrix = matrix + np.triu(matrix, 1).T + RIDGE * np.eye(FEATURES + 1) * moments[0] / FEATURES
    model = QualityModel(centre, scale, np.linalg.solve(matrix, sums[len(corner[0]) :]), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def histogram(x, y):
        part = np.clip((model.raw(x) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.concatenate([np.bincount(part, minlength=BINS), np.bincount(part, y, BINS)]).astype(float)

    counts = _summed(rows.filter("not fit"), histogram)
    if not len(counts):
        return model
    used = counts[:BINS] > 0
    middles = (np.arange(BINS)[used] + 0.5) / BINS * 2 - 0.5
    return model._replace(steps=middles, levels=_isotonic(counts[BINS:][used], counts[:BINS][used]))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``statistics`` of every row."""

    def describe(batches):
        for batch in text_blocks(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))], ["id", "statistics"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<double>")


def train_quality(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", learn: Column | None = None) -> QualityModel:
    """Fit on the rows of ``statistics`` that ``labels`` marks 0 or 1, of those
    where ``learn`` (over ``id``) holds; a fifth of them calibrates."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).filter("label in (0, 1)")
    rows = statistics.join(known if learn is None else known.filter(learn), "id")
    return fit_quality(rows.withColumn("fit", F.pmod(F.xxhash64("id"), F.lit(5)) != 0).checkpoint())


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for better text)."""

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(np.array(batch.column(1).to_pylist(), float)))], ["id", "score"])

    return statistics.mapInArrow(score, f"id {statistics.schema['id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged, in one pass
    and without a shuffle. A NULL text is scored as an empty one."""
    at = docs.columns.index(text_col)

    def keep(batches):
        for batch in text_blocks(batches, at):
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(at))) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``score`` and ``predicted``
    (1 from 0.5 on). ``held_out`` is an expression over ``id``; the labels of those
    rows, and labels other than 0 and 1, are not learnt from.

    A NULL or empty text gets the score of a text without words. Repeated rows come
    back repeated; each repeats in the fit as well. Scores use the text alone.
    """
    statistics = with_statistics(docs, id_col, text_col).checkpoint()
    model = train_quality(statistics, labels, id_col, label_col, ~held_out)
    return score_statistics(statistics, model).select(
        F.col("id").alias(id_col), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
