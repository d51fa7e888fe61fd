"""Words and word shingles of whole Arrow text columns, hashed in numpy.

A word is a run of bytes outside ASCII white space (space, tab to carriage
return); text is UTF-8, so other white space belongs to words. Hashes depend on
the bytes alone: they agree between runs, tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Bytes whose running sums are held at once.
_STEP = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``, which lie
    at ``start`` to ``end`` (exclusive) in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; NULL is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterator[pa.RecordBatch], text: int, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in column ``text`` of each hold about
    ``most`` bytes; no text is cut."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(_STEP, _BASE), np.full(_STEP, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end: the difference of two running
    sums over powers of a base, brought down to the power at the start."""
    up, down = _powers()
    hashes, sums, before = np.zeros(len(start), np.uint64), np.zeros(_STEP + 1, np.uint64), np.zeros(1, np.uint64)
    factor = np.zeros(len(start), np.uint64)
    for low in range(0, len(data), _STEP):
        part = data[low : low + _STEP].astype(np.uint64) + np.uint64(1)
        np.cumsum(part * up[: len(part)], out=sums[1 : len(part) + 1])
        here = sums[: len(part) + 1] * np.uint64(pow(int(_BASE), low, 1 << 64)) + before
        begins = slice(*np.searchsorted(start, [low, low + _STEP]))
        hashes[begins] -= here[start[begins] - low]
        factor[begins] = down[start[begins] - low] * np.uint64(pow(int(_BASE_INVERSE), low, 1 << 64))
        ends = slice(*np.searchsorted(end, [low + 1, low + _STEP + 1]))
        hashes[ends] += here[end[ends] - low]
        before = here[-1:].copy()
    return mix(hashes * factor)


def _in_letters(data: np.ndarray) -> np.ndarray:
    """Bytes of letters: a to z and what lies outside ASCII, but for the symbols of
    Latin-1 (lead byte C2) and of U+2000 to U+2FFF (lead byte E2)."""
    inside = ((data >= 97) & (data <= 122)) | ((data >= 65) & (data <= 90)) | (data >= 128)
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        at = np.flatnonzero(data == lead)
        for k in range(size):
            inside[np.minimum(at + k, len(data) - 1)] = False
    return inside


def words(column: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """The words of every text, lower-cased (A-Z) if asked. ``letters``: runs of
    letters instead of runs outside white space."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _in_letters(data) if letters else ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(_hashes(data, start, end), np.searchsorted(start, offsets), start, end, data)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``k`` consecutive words of a text, and where each text's
    begin. ``whole``: a shorter text that has words gives one, of all its words."""
    counts = np.diff(first)
    made = np.maximum(counts - k + 1, 0)
    if whole:
        made[(counts > 0) & (counts < k)] = 1
    starts = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], made)
    size = np.repeat(np.minimum(counts, k), made)
    out = size.astype(np.uint64)
    factor = 0xD6E8FEB86659FD93
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    for j in range(k):
        step = padded[at + j] * np.uint64(factor)
        out += step if j == 0 or not whole else np.where(j < size, step, np.uint64(0))
        factor = factor * 0xA0761D6478BD642F % (1 << 64)
    return mix(out), starts
