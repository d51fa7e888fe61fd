"""Documents whose sets of word n-grams are alike: an exact Jaccard join.

1. One scan gives every text its set size, a digest of the set, a hashed bitmap
   of it and tile keys (bands of min-hashes). Equal sets become one class at
   once, however many copies there are.
2. Classes that share a tile key are compared by bitmap. Each n-gram flips one
   bit, so the bits in which two bitmaps differ are at most the n-grams that the
   sets don't share: the count bounds the overlap from above. Pairs within the
   bound are joined to suspect groups; only a spanning forest leaves a task.
3. Each suspect group is compared in size-banded tiles by intersecting the sorted
   n-gram arrays, again leaving a spanning forest of real links.

Two sets of similarity 0.8 miss each other in all 28 tile keys of 4 min-hashes
with probability 4e-7, more alike ones less often still. Everything after the
keys is exact: no partner, candidate or group is capped.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.components import connected_components
from lotlens.llm.tiles import Forest, candidate_pairs, in_tiles, whole_groups
from lotlens.llm.words import mix, shingles, text_blocks, words

KEYS, HASHES = 28, 4
BITS = 512
#: Rows of a tile when bitmaps and when whole texts are compared.
BITMAP_TILE, TEXT_TILE = 4096, 512

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, KEYS * HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    found = words(texts, lower=True)
    grams, first = shingles(found.hashes, found.first, k)
    return [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A row of ``bits`` bits for each set, as 64-bit words."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate(sets) >> np.uint64(20)) & np.uint64(bits - 1) if len(row) else np.zeros(0, np.uint64)
    odd = np.bincount(row * bits + place.astype(np.int64), minlength=len(sets) * bits) & 1
    return np.packbits(odd.astype(bool).reshape(len(sets), bits), axis=1).view(np.uint64)


def _tile_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``KEYS`` keys for each set; none may be empty."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.tile(np.arange(1, KEYS + 1, dtype=np.uint64), (len(sets), 1))
    for n, factor in enumerate(_FACTORS):
        keys[:, n // HASHES] = mix(keys[:, n // HASHES] + np.minimum.reduceat(low * factor, first))
    return keys.view(np.int64)


def _describe(k: int):
    def describe(batches):
        for batch in text_blocks(batches, 1):
            sets = _sets(batch.column(1), k)
            full = np.array([len(s) > 0 for s in sets])
            keys = [None] * len(sets)
            if full.any():
                for i, row in zip(np.flatnonzero(full), _tile_keys([s for s in sets if len(s)]), strict=True):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([b.tobytes() for b in _bitmaps(sets, BITS)], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "n", "digest", "bits", "keys"],
            )

    return describe


def _within(a, b, na, nb, similarity):
    """Whether bitmaps allow this similarity: unshared n-grams at least as many
    as differing bits."""
    return np.bitwise_count(a ^ b).sum(axis=1) <= (na + nb) * (1 - similarity) / (1 + similarity) + 1e-9


def _edges(ids: pa.Array, forest: Forest) -> pa.RecordBatch:
    low = np.flatnonzero(forest.root != np.arange(len(forest.root)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(low)), ids.take(pa.array(forest.root[low]))], ["a", "b"])


def _suspects(similarity: float):
    def suspects(batches):
        for table in whole_groups(batches, "tile"):
            table = table.sort_by([("tile", "ascending"), ("n", "ascending")]).combine_chunks()
            tile, side, same, n = (table.column(c).to_numpy() for c in ("tile", "side", "same", "n"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(n), -1)
            forest = Forest(len(n))
            for i, j in candidate_pairs(tile, n, side, same, similarity):
                apart = forest.apart(i, j)
                i, j = i[apart], j[apart]
                near = _within(bits[i], bits[j], n[i], n[j], similarity)
                forest.link(i[near], j[near])
            yield _edges(table.column("id").combine_chunks(), forest)

    return suspects


def _links(k: int, similarity: float):
    percent = round(100 * similarity)

    def links(batches):
        for table in whole_groups(batches, "tile"):
            table = table.sort_by([("tile", "ascending"), ("n", "ascending")]).combine_chunks()
            tile, side, same, n = (table.column(c).to_numpy() for c in ("tile", "side", "same", "n"))
            blocks = text_blocks(table.select(["text"]).to_batches(), 0)
            sets = [found for block in blocks for found in _sets(block.column(0), k)]
            bits = np.concatenate([_bitmaps(sets[at : at + 256], 4 * BITS) for at in range(0, len(sets), 256)])
            forest = Forest(len(n))
            for i, j in candidate_pairs(tile, n, side, same, similarity):
                apart = forest.apart(i, j)
                i, j = i[apart], j[apart]
                near = _within(bits[i], bits[j], n[i], n[j], similarity)
                for a, b in zip(i[near], j[near], strict=True):
                    if forest.root[a] != forest.root[b]:
                        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                        if 100 * shared >= percent * (n[a] + n[b] - shared):
                            forest.link(np.array([a]), np.array([b]))
            yield _edges(table.column("id").combine_chunks(), forest)

    return links


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct n-grams of the
    lower-cased text; a text of fewer than ``k`` words is one n-gram) and
    ``component_id``, the smallest id reachable by links between texts whose sets'
    Jaccard similarity is at least ``similarity`` (to whole percents).

    A NULL, empty or blank text has no n-grams and links with nothing. Repeated
    rows come back repeated. A row whose id is NULL keeps its size and gets the
    component of equal texts, or NULL. Other columns are not read. An empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    edge = f"a {id_type}, b {id_type}"
    described = texts.mapInArrow(_describe(k), f"id {id_type}, n bigint, digest binary, bits binary, keys array<bigint>").checkpoint()
    classes = (
        described.filter("digest is not null and id is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("keys").alias("keys")).checkpoint()
    )
    members = classes.select("id", "n", F.explode("keys").alias("key"))
    tiled = in_tiles(members, "key", "id", "n", similarity, BITMAP_TILE).select("id", "n", "tile", "side", "same")
    suspects = (
        tiled.join(classes.select("id", "bits"), "id").repartition("tile").sortWithinPartitions("tile").mapInArrow(_suspects(similarity), edge)
    )
    groups = connected_components(suspects).join(classes.select("id", "n"), "id")
    tiled = in_tiles(groups, "component", "id", "n", similarity, TEXT_TILE).select("id", "n", "tile", "side", "same")
    # An id that several different texts carry stands for each of them.
    links = tiled.join(texts, "id").repartition("tile").sortWithinPartitions("tile").mapInArrow(_links(k, similarity), edge)
    found = connected_components(links)
    class_of = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return described.join(class_of, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
