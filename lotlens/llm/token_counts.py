"""Token counts of whole texts, with most words looked up instead of tokenized.

In a SentencePiece BPE model that has no piece with a space after another character,
merges never cross the border between a word and the spaces in front of the next one.
So a text has as many tokens as its words have when they stand alone. Which pieces of
the vocabulary stand alone as one token is found out once, before any text is read;
words equal to such a piece count one, and only others are merged by the library, each
distinct word once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import text_blocks

#: How the library writes a space.
SPACE = "▁"
#: Distinct words whose counts a task remembers.
REMEMBERED = 1_000_000
#: Longer words are cut where no piece reaches across.
LONG_WORD = 4096


class WordCounter:
    """Counts a model's tokens in texts, word by word where that is exact."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(n) for n in range(self.processor.get_piece_size())]
        # A model that rewrites characters, drops spaces or has pieces of several
        # words must see whole texts.
        self.by_word = (
            b"\n\x08identity" in model
            and not any(SPACE in p.lstrip(SPACE) for p in pieces)
            and self.processor.normalize(" a  b ") == f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}"
        )
        #: Words as they stand behind one space.
        self.single = {p[1:]: 1 for p in pieces if len(p) > 1 and p[0] == SPACE and SPACE not in p[1:] and len(self.processor.encode(p[1:])) == 1}
        self.pairs = {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}
        # The name of a single space at the end of a text. NUL is in no piece, so it
        # keeps spaces before it and characters behind it apart.
        self.single[""] = len(self.processor.encode("\0")) - 1
        self.known: dict[str, int] = dict(self.single)

    def _merged(self, word: str) -> int:
        """Tokens of a long word. It is cut between characters that stand side by side
        in no piece, as no merge can join them."""
        word, total, start = word.replace(" ", SPACE), 0, 0
        while start < len(word):
            end = min(start + LONG_WORD, len(word))
            while end < len(word) and word[end - 1 : end + 1] in self.pairs:
                end += 1
            # The library puts a space in front, here a token of its own before NUL.
            total += len(self.processor.encode("\0" + word[start:end])) - 1 - self.single[""] if start else len(self.processor.encode(word[:end]))
            start = end
        return total

    def _learn(self, words: list[str]) -> None:
        short = [w for w in words if len(w) <= LONG_WORD]
        self.known.update(zip(short, map(len, self.processor.encode(short, num_threads=1)), strict=True))
        self.known.update((w, self._merged(w)) for w in words if len(w) > LONG_WORD)

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text of a column without NULLs."""
        if not self.by_word:
            return np.array([len(self.processor.encode(t)) for t in column.to_pylist()], np.int64)
        # The library takes its own sign for a space as a space.
        split = pc.split_pattern(pc.replace_substring(column, SPACE, " "), " ")
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        # Joined and split again, which is many times faster than reading word by word.
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.string())), " ")[0].as_py().split(" ")
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # Between two spaces in a row lies an empty word. Such spaces belong to the
        # next word, or to nothing at the end of a text.
        empty = np.array([not w for w in words], bool)[codes]
        closes = ~empty
        closes[first[1:][np.diff(first) > 0] - 1] = True
        at = np.flatnonzero(closes)
        spaces = np.diff(at, prepend=-1) - 1
        # Most words follow one space; the others get names and codes of their own.
        codes, wide = codes[at], np.flatnonzero(spaces)
        more, codes_of_wide = np.unique(np.column_stack([spaces[wide], codes[wide]]), axis=0, return_inverse=True)
        codes[wide] = len(words) + codes_of_wide.ravel()
        words += [" " * n + words[k] for n, k in more.tolist()]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.single)
        self._learn([w for w in words if w not in self.known])
        counts = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[codes]
        sums = np.concatenate([[0], np.cumsum(counts)])
        total = np.diff(sums[np.searchsorted(at, first)])
        total[pc.equal(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)] = 0
        return total


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` of the text in UTF-8,
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the SentencePiece model at ``model_path``, which is read here
    and sent to the tasks, without tokens for a text's beginning and end. Strings that
    look like special tokens are plain text. A NULL or empty text has no bytes and no
    tokens. Repeated rows come back repeated; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches):
        counter = WordCounter(model)
        for batch in text_blocks(batches, 1):
            texts = pc.fill_null(batch.column(1), "")
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts))], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
