"""Removal of passages that an earlier document already has.

A window is ``size`` consecutive words. Any window has one anchor, the smallest
hash of the shorter phrases in it, so equal windows have equal anchors, and a text
needs only a fraction as many anchors as windows. Anchors that several documents
share show where to look; only windows at those are compared across documents.
Documents with the words of an earlier one are known by a digest and not compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import Words, shingles, text_blocks, words

PHRASE = 5


def _anchors(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and where each text's windows begin."""
    phrases, first = shingles(found.hashes, found.first, PHRASE, whole=False)
    span = size - PHRASE + 1
    least, width = phrases, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    counts = np.maximum(np.diff(first) - span + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    return least[at], starts


def _kept(found: Words, text: int, removed: np.ndarray | None = None) -> str:
    """SHA-256 of a text's words without the removed ones, joined by spaces."""
    a, b = found.first[text], found.first[text + 1]
    if a == b:
        return hashlib.sha256(b"").hexdigest()
    low = int(found.start[a])
    data = found.data[low : found.end[b - 1]].tobytes().split()
    if removed is not None:
        data = [word for word, gone in zip(data, removed, strict=True) if not gone]
    return hashlib.sha256(b" ".join(data)).hexdigest()


def _describe(batches):
    for batch in text_blocks(batches, 1):
        found = words(batch.column(1))
        kept = [_kept(found, n) for n in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(found.first)), pa.array(kept)], ["id", "n", "kept"])


def _own_anchors(size: int):
    """One row for each text and different anchor in it."""

    def own(batches):
        for batch in text_blocks(batches, 1):
            anchors, first = _anchors(words(batch.column(1)), size)
            each = [np.unique(anchors[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            text = np.repeat(np.arange(len(each)), [len(x) for x in each])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(np.concatenate(each))], ["id", "anchor"])

    return own


def _windows(size: int):
    """Rows of ``id``, ``text`` and shared ``anchors`` to one row per window there."""

    def windows(batches):
        for batch in text_blocks(batches, 1):
            found = words(batch.column(1))
            anchors, first = _anchors(found, size)
            hashes, _ = shingles(found.hashes, found.first, size, whole=False)
            shared = batch.column(2)
            picked = [
                a + np.flatnonzero(np.isin(anchors[a:b], np.asarray(shared[n].values).view(np.uint64)))
                for n, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True))
            ]
            text = np.repeat(np.arange(len(picked)), [len(p) for p in picked])
            picked = np.concatenate(picked)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array((picked - first[text]).astype(np.int32)), pa.array(hashes[picked].view(np.int64))],
                ["id", "at", "hash"],
            )

    return windows


def _cut(size: int):
    """Rows of ``id``, ``text`` and the places of windows to remove."""

    def cut(batches):
        for batch in text_blocks(batches, 1):
            found = words(batch.column(1))
            gone, kept = [], []
            for n in range(batch.num_rows):
                edge = np.zeros(found.first[n + 1] - found.first[n] + 1, int)
                at = np.asarray(batch.column(2)[n].values)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + size, -1)
                removed = np.cumsum(edge)[:-1] > 0
                gone.append(int(removed.sum()))
                kept.append(_kept(found, n, removed))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gone, pa.int64()), pa.array(kept)], ["id", "gone", "left"])

    return cut


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``kept_sha256`` of the words left, joined by one space.

    A word goes if one of the windows over it also starts in a document with a
    smaller id; windows are those of the input, so what goes from one document
    doesn't save another. A document never loses words to itself. Texts that are
    NULL, empty or shorter than a window lose nothing. Ids must be unique and not
    NULL.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = texts.mapInArrow(_describe, f"id {kind}, n bigint, kept string").checkpoint()
    first = described.groupBy("kept").agg(F.min("id").alias("first")).checkpoint()
    copies = F.col("id") > F.col("first")

    # All joins by id below share one shuffle of the texts.
    new = texts.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    anchors = new.mapInArrow(_own_anchors(size), f"id {kind}, anchor bigint")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("texts")).filter("texts > 1").select("anchor")
    marked = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))

    windows = new.join(marked, "id").select("id", "text", "anchors").mapInArrow(_windows(size), f"id {kind}, at int, hash bigint")
    earliest = windows.groupBy("hash").agg(F.min("id").alias("first"))
    repeats = windows.join(earliest, "hash").filter("id > first").groupBy("id").agg(F.collect_list("at").alias("at"))
    cut = new.join(repeats, "id").select("id", "text", "at").mapInArrow(_cut(size), f"id {kind}, gone bigint, left string")
    plain = described.join(first, "kept")

    gone = F.when(copies & (F.col("n") >= size), F.col("n")).otherwise(F.coalesce("gone", F.lit(0)))
    left = F.when(copies & (F.col("n") >= size), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("left", "kept"))
    return plain.join(cut, "id", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_words"), gone.alias("n_removed"), left.alias("kept_sha256"))
