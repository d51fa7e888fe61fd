"""Benchmark passages in documents, found in spite of small edits.

By the q-gram lemma a passage of n characters that was changed by e edits still
shares n + 1 - q(e + 1) of its q-grams. Matching q-grams of a document and a
benchmark item lie near one diagonal (place in the document minus place in the
item), so they are counted in overlapping bands of diagonals. Regions with enough
of them are cut into pieces that are equal byte by byte, and only what lies between
pieces is aligned. Items too short for that are looked up whole.

Ruled lines and other stretches that repeat a few characters over and over are
shortened first, and a passage needs several different words: neither a line of dashes
nor a stock phrase shows that a document knows the benchmark.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import mix, text_blocks, text_bytes

Q = 12
#: Edits for each character of a passage.
EDITS = 0.05
#: Bytes of a passage at least; a shorter item must be there as a whole.
SHORTEST = 50
#: Shorter items must be there unchanged, as an edit can leave them no q-gram.
EDITED_FROM = 2 * Q
#: Different words that a passage has at least; outside ASCII each letter counts as one.
DIFFERENT = 5
#: Bytes of benchmark text that documents are compared with in one pass.
BLOCK_BYTES = 4 << 20

#: Places of a text, or pairs of equal q-grams, that are held at once.
STEP = 1 << 20

_WORD = re.compile(rb"[a-z0-9]+|[\xc2-\xf4][\x80-\xbf]+")
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[9, 10, 11, 12, 13]] = 32
_IN_WORDS = np.array([n >= 128 or chr(n).isalnum() for n in range(256)])


class Match(NamedTuple):
    text: int
    item: int
    start: int
    end: int
    edits: int


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each place on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data).data, strides=(1,))
    return mix(eight[: len(data) - Q + 1] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8 : len(data) - 7])


def banded_distance(a: bytes, b: bytes, most: int) -> int:
    """The edit distance of ``a`` and ``b``, or ``most + 1`` if it is larger."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > most:
        return most + 1
    far = most + 1
    above = {j: j for j in range(min(len(b), most) + 1)}
    for i in range(1, len(a) + 1):
        row = {}
        for j in range(max(0, i - most), min(len(b), i + most) + 1):
            best = min(above.get(j, far) + 1, row.get(j - 1, far) + 1)
            if j:
                best = min(best, above.get(j - 1, far) + (a[i - 1] != b[j - 1]))
            row[j] = min(best, i if j == 0 else far)
        if min(row.values()) > most:
            return far
        above = row
    return min(above.get(len(b), far), far)


def _starts(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place in ``at`` on."""
    padded = np.concatenate([data, np.zeros(size + 8, np.uint8)])
    eight = np.ndarray(len(data) + size, "<u8", padded.data, strides=(1,))
    hashes = np.full(len(at), size, np.uint64)
    for k in range(0, size, 8):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + (eight[at + k] & np.uint64((1 << 8 * min(8, size - k)) - 1)))
    return hashes


def _pieces(at: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and diagonal of the stretches that shared q-grams cover, in order.
    Of stretches that stand in another order in the item, the longest stay."""
    order = np.lexsort((at, at - place))
    at, diagonal = at[order], (at - place)[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(diagonal) != 0) | (np.diff(at) > 1)]))
    start, end = at[new], at[np.append(new[1:], len(at)) - 1] + Q
    kept: list[tuple[int, int, int]] = []
    for k in np.argsort(start - end, kind="stable"):
        s, e, d = int(start[k]), int(end[k]), int(diagonal[new[k]])
        if all((s < a) == (e < b) == (s - d < a - c) == (e - d < b - c) for a, b, c in kept):
            kept.append((s, e, d))
    return sorted(kept)


def _reach(a: bytes, b: bytes, edits: int) -> tuple[int, int]:
    """How much of ``a`` a beginning of ``b`` equals but for ``edits``, and that
    beginning's length."""
    n = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    if not edits or n == len(a):
        return n, n
    further = [(i, j, *_reach(a[i:], b[j:], edits - 1)) for i, j in ((n + 1, n + 1), (n + 1, n), (n, n + 1)) if j <= len(b)]
    return max((i + x, j + y) for i, j, x, y in further)


def _telling(passage: np.ndarray) -> bool:
    """Whether a passage has enough different words."""
    different: set[bytes] = set()
    for word in _WORD.finditer(passage.tobytes()):
        different.add(word[0])
        if len(different) == DIFFERENT:
            return True
    return False


def _kept(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes stay when stretches that repeat one to four bytes over and over are
    cut down to three rounds. Stretches end where a text does."""
    keep = np.ones(len(data), bool)
    starts = offsets[:-1]
    for period in range(1, 5):
        same = np.zeros(len(data), bool)
        same[period:] = data[period:] == data[:-period]
        for k in range(period):
            same[starts[starts + k < len(data)] + k] = False
        # True where the last ``width`` bytes were all repeated ones.
        width = 1
        while width < 3 * period:
            step = min(width, 3 * period - width)
            same[step:] = same[step:] & same[:-step]
            same[:step] = False
            width += step
        keep &= ~same
    return keep


class _Places:
    """Finds a kept byte's place among all bytes."""

    def __init__(self, keep: np.ndarray):
        self.keep = keep
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(keep, np.arange(0, len(keep), STEP), dtype=np.int64))])

    def __getitem__(self, at: int) -> int:
        block = int(np.searchsorted(self.before, at, side="right")) - 1
        return block * STEP + int(np.flatnonzero(self.keep[block * STEP : (block + 1) * STEP])[at - self.before[block]])


class BenchmarkIndex:
    """The q-grams of a block of benchmark texts."""

    def __init__(self, texts: list[str]):
        self.texts = []
        for t in texts:
            data = _PLAIN[np.frombuffer(t.strip().encode(), np.uint8)]
            data = data[_kept(data, np.array([0, len(data)]))] if len(data) else data
            self.texts.append(data if _telling(data) else data[:0])
        self.short: dict[int, dict[int, list[int]]] = {}
        for n, t in enumerate(self.texts):
            if 0 < len(t) < EDITED_FROM:
                self.short.setdefault(len(t), {}).setdefault(int(_starts(t, np.array([0]), len(t))[0]), []).append(n)
        grams = [_grams(t if len(t) >= EDITED_FROM else t[:0]) for t in self.texts]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, int)]).astype(int)[order]
        self.bits = max(16, min(24, 4 + len(hashes).bit_length()))
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[hashes >> np.uint64(64 - self.bits)] = True
        self.needed = np.array([min(SHORTEST, len(t)) for t in self.texts], int)
        # Bands are twice as wide as the edits shift a passage, and overlap by half.
        self.shift = np.maximum(1, (EDITS * np.array([len(t) for t in self.texts])).astype(int) + 1)

    def find(self, column: pa.Array) -> list[Match]:
        """The passages of benchmark texts in an Arrow text column; ``start`` and
        ``end`` are in bytes of the text."""
        data, all_offsets = text_bytes(column)
        if not len(data):
            return []
        data = _PLAIN[data]
        keep = _kept(data, all_offsets)
        data, places = data[keep], _Places(keep)
        offsets = np.concatenate([[0], np.cumsum([np.count_nonzero(keep[a:b]) for a, b in zip(all_offsets, all_offsets[1:], strict=False)])])
        found = self._whole(data, offsets)
        at, low, many = self._shared(data, offsets)
        for text, item, band, half in self._bands(at, low, many, offsets):
            known = found.get((text, item))
            if known and known.end - known.start >= (1 - EDITS) * len(self.texts[item]):
                continue
            match = self._aligned(data, offsets, text, item, *self._pairs(at, low, many, offsets, text, item, band, half))
            if match and _telling(data[match.start : match.end]):
                match = match._replace(start=match.start - int(offsets[text]), end=match.end - int(offsets[text]))
                found[text, item] = max(known or match, match, key=lambda m: m.end - m.start)
        return [
            m._replace(start=places[int(offsets[m.text]) + m.start] - int(all_offsets[m.text]), end=places[int(offsets[m.text]) + m.end - 1] + 1 - int(all_offsets[m.text]))
            for m in found.values()
        ]

    def _shared(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where q-grams start that the benchmark has, too, and which of its sorted
        q-grams equal them: the first one's number and how many."""
        out = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(data), STEP):
            grams = _grams(data[start : start + STEP + Q - 1])
            at = np.flatnonzero(self.seen[grams >> np.uint64(64 - self.bits)])
            low, high = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
            at, many = at + start, high - low
            # Not across the end of a text.
            real = (many > 0) & (at + Q <= offsets[np.searchsorted(offsets, at, side="right")])
            out.append(np.stack([at[real], low[real], many[real]]))
        at, low, many = np.concatenate(out, axis=1)
        return at, low, many

    @staticmethod
    def _steps(at: np.ndarray, low: np.ndarray, many: np.ndarray):
        """Pairs of a place in the texts and an equal q-gram of the benchmark, a bounded
        number at a time."""
        sums = np.cumsum(many)
        first = 0
        while first < len(at):
            last = max(first + 1, int(np.searchsorted(sums, (sums[first - 1] if first else 0) + STEP, side="right")))
            n, begin = many[first:last], low[first:last]
            entry = np.repeat(begin - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            yield np.repeat(at[first:last], n), entry
            first = last

    def _bands(self, at, low, many, offsets) -> list[tuple[int, int, int, int]]:
        """Text, item, band and half of the bands that share enough q-grams."""
        # One number for text, item, band and half. Bands before a text's start are negative.
        lowest = -max(map(len, self.texts), default=0) - 1
        width = 2 * (int(offsets[-1]) - 2 * lowest)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for places, entry in self._steps(at, low, many):
            item, shift = self.item[entry], self.shift[self.item[entry]]
            own = ((np.searchsorted(offsets, places, side="right") - 1) * len(self.texts) + item) * width
            diagonal = places - self.place[entry]
            for half in (0, 1):
                new, n = np.unique(own + 2 * ((diagonal + half * shift) // (2 * shift) - lowest) + half, return_counts=True)
                keys, inverse = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(inverse, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        own, band = np.divmod(keys, width)
        text, item = np.divmod(own, max(1, len(self.texts)))
        needed = self.needed[item]
        enough = counts >= needed + 1 - Q * ((EDITS * needed).astype(int) + 1)
        return list(zip(*(x[enough].tolist() for x in (text, item, band // 2 + lowest, band % 2)), strict=True))

    def _pairs(self, at, low, many, offsets, text: int, item: int, band: int, half: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of one band: places in the texts and in the item."""
        shift = int(self.shift[item])
        start = band * 2 * shift - half * shift
        own = slice(*np.searchsorted(at, [max(offsets[text], start), min(offsets[text + 1], start + 2 * shift + len(self.texts[item]))]))
        out = [np.zeros((2, 0), np.int64)]
        for places, entry in self._steps(at[own], low[own], many[own]):
            diagonal = places - self.place[entry]
            inside = (self.item[entry] == item) & (diagonal >= start) & (diagonal < start + 2 * shift)
            out.append(np.stack([places[inside], self.place[entry[inside]]]))
        places, there = np.concatenate(out, axis=1)
        return places, there

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], Match]:
        """The first place of each short item in each text, not inside of words."""
        found: dict[tuple[int, int], Match] = {}
        if not self.short or not len(data):
            return found
        inside = np.zeros(len(data) + 1, bool)
        inside[1:-1] = _IN_WORDS[data[:-1]] & _IN_WORDS[data[1:]]
        inside[offsets] = False
        border = np.flatnonzero(~inside[:-1])
        for size, items in self.short.items():
            at = border[border + size <= len(data)]
            at = at[~inside[at + size]]
            hashes = _starts(data, at, size)
            hit = np.isin(hashes, np.array(list(items), np.uint64))
            at, hashes = at[hit], hashes[hit]
            text = np.searchsorted(offsets, at, side="right") - 1
            fits = at + size <= offsets[text + 1]
            at, hashes, text = at[fits], hashes[fits], text[fits]
            _, first = np.unique(np.column_stack([text.astype(np.uint64), hashes]), axis=0, return_index=True)
            for k in first:
                start = int(at[k] - offsets[text[k]])
                for item in items[int(hashes[k])]:
                    found[int(text[k]), item] = Match(int(text[k]), item, start, start + size, 0)
        return found

    def _aligned(self, data, offsets, text, item, at, place) -> Match | None:
        """The longest passage that is alike enough, if it is long enough."""
        own, needed = self.texts[item], int(self.needed[item])
        most = int(EDITS * (int(place.max()) + Q - int(place.min())))
        pieces = _pieces(at, place)
        chain: list[tuple[int, int, int, int, int]] = []
        for start, end, diagonal in pieces:
            spent = 0
            if chain:
                _, before, _, high, spent = chain[-1]
                start += max(0, before - start, high - start + diagonal)
                if start >= end:
                    continue
                spent += banded_distance(own[high : start - diagonal].tobytes(), data[before:start].tobytes(), most)
            chain.append((start, end, start - diagonal, end - diagonal, spent))
        start, end, low, high, spent = np.array(chain).T
        length, edits = high - low[:, None], spent - spent[:, None]
        length = np.where((length > 0) & (edits >= 0) & (edits <= EDITS * length), np.triu(length), 0)
        i, j = np.unravel_index(np.argmax(length), length.shape)
        if length[i, j] >= needed:
            return Match(text, item, int(start[i]), int(end[j]), int(edits[i, j]))
        # Edits near the ends of a short passage leave pieces without a q-gram there.
        most = int(EDITS * needed)
        for s, e, d in pieces:
            before = own[max(0, s - d - needed) : s - d][::-1].tobytes(), data[max(offsets[text], s - needed - most) : s][::-1].tobytes()
            after = own[e - d : e - d + needed].tobytes(), data[e : min(offsets[text + 1], e + needed + most)].tobytes()
            for left, right in ((a, b - a) for b in range(most + 1) for a in range(b + 1)):
                (more, back), (further, on) = _reach(*before, left), _reach(*after, right)
                if more + e - s + further >= needed:
                    return Match(text, item, s - back, e + on, left + right)
        return None


def _blocks(benchmark: DataFrame, id_col: str, text_col: str):
    """Ids and texts of the benchmark, a bounded number of bytes at a time."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for n in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == n).distinct().orderBy("id", "text").collect()
        if rows:
            yield [r.id for r in rows], [r.text for r in rows]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per row of ``docs`` and benchmark item of which it holds a passage:
    their ids, ``start_byte`` and ``end_byte`` of the passage in the text and
    ``edits``. Case and kinds of white space don't count.

    A passage has at least 50 bytes, however long its item is, and 5 different words. A
    shorter item must be there as a whole; one under 24 bytes also unchanged and not inside
    of words. Items with fewer different words, as a bare "Yes", are never found. How often
    a few characters are repeated, as in a ruled line, doesn't count. NULL, empty and blank
    texts never match. The benchmark is compared block by block, whatever
    its size; with an empty one the result is empty. Repeated documents come back
    repeated, repeated items once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [rows.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, start_byte bigint, end_byte bigint, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark, item_col, text_col):

        def find(batches, ids=ids, texts=texts):
            index = BenchmarkIndex(texts)
            for batch in text_blocks(batches, 1):
                found = index.find(batch.column(1))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([m.text for m in found])), pa.array([ids[m.item] for m in found]),
                            *(pa.array([m[k] for m in found], pa.int64()) for k in (2, 3)), pa.array([m.edits for m in found], pa.int32()),
                        ],
                        [id_col, item_col, "start_byte", "end_byte", "edits"],
                    )

        result = result.unionByName(rows.mapInArrow(find, schema))
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged and without a
    shuffle. Texts that are NULL stay."""
    at = docs.columns.index(text_col)
    for _, texts in _blocks(benchmark, benchmark.columns[0], text_col):

        def clean(batches, texts=texts):
            index = BenchmarkIndex(texts)
            for batch in text_blocks(batches, at):
                keep = np.ones(batch.num_rows, bool)
                keep[[m.text for m in index.find(batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
