"""Toxicity of texts: a learnt lexicon, matched with spelling errors, in context.

The lexicon holds word beginnings that labelled toxic texts use significantly more often
than others, however rare each one is. It is kept as a trie; the Levenshtein automaton of
a word, walked along the trie, finds the terms that the word starts with, give or take an
edit. A term that stands in a quotation counts apart from one that addresses somebody. A
logistic regression weighs the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import mix, shingles, text_blocks, words

#: Labelled texts of each label that the lexicon and the weights are learnt from.
SAMPLE_ROWS = 5_000
#: Letters of a term. From ``LONG_TERM`` letters on, a misspelt beginning of a longer word
#: counts, too; a shorter term must be the whole word but for one edit behind its first letter.
SHORTEST, LONGEST, LONG_TERM = 4, 10, 6
#: Toxic texts that a term needs, and how much more often than others they must use it.
TEXTS, RATIO = 3, 5
#: Chances that a harmless term gets into the lexicon. Rare insults need a lax lexicon,
#: texts of many rare words a strict one; what predicts unseen texts best is taken.
CHANCES = (1e-6, 2e-2)
#: How much of a term's weight a misspelt one has.
MISSPELT = 0.7
#: Parts of the sample, each weighed by a lexicon learnt from the others.
FOLDS = 4
#: Tasks that look at the sample; it is small, but words take time to match.
SAMPLE_PARTS = 48
#: Bytes to either side of a term in which quotation marks are looked for.
WINDOW = 80

#: Runs of letters, as ``words(..., letters=True)`` finds them.
_LETTERS = re.compile("[a-z\u00c0-\u1fff\u3000-\U0010ffff]+")
_LOWER = {n: n + 32 for n in range(65, 91)}
_QUOTES = re.compile("[\"“”„«»‹›]")
EXACT, FUZZY = 1, 2


class Trie:
    """Terms by their letters; ``""`` holds a complete one. ``innocent`` words are no
    misspellings."""

    def __init__(self, terms, innocent=()):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.terms, self.innocent = set(terms), set(innocent)
        self.sizes = sorted({len(t) for t in terms})
        # What an edit leaves: of a long term one of its halves, of a short one what
        # also remains of the word when either loses a letter.
        long = [t for t in terms if len(t) >= LONG_TERM]
        self.heads = {t[: len(t) // 2] for t in long}
        self.tails = {(len(t) // 2, t[len(t) // 2 :]) for t in long}
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_places = sorted({(at, len(t)) for at, t in self.tails})
        self.rests = {r for t in terms if len(t) < LONG_TERM for r in self._rests(t)}

    @staticmethod
    def _rests(word: str) -> list[str]:
        return [word, *(word[:k] + word[k + 1 :] for k in range(1, len(word)))]

    def match(self, word: str) -> tuple[int, str]:
        """``EXACT`` and the longest term that starts ``word``, or ``FUZZY`` and one that
        does so but for an inserted, dropped or changed letter, or 0."""
        for n in reversed(self.sizes):
            if word[:n] in self.terms:
                return EXACT, word[:n]
        if len(word) >= SHORTEST and self._likely(word) and word not in self.innocent:
            term = self._accepted(word)
            if term:
                return FUZZY, term
        return 0, ""

    def _likely(self, word: str) -> bool:
        return (
            any(word[:n] in self.heads for n in self.head_sizes)
            or any((at, word[k : k + n]) in self.tails for at, n in self.tail_places for k in (at - 1, at, at + 1))
            or len(word) <= LONG_TERM and any(r in self.rests for r in self._rests(word))
        )

    def _accepted(self, word: str) -> str:
        """The term of the trie that the automaton of ``word`` accepts; of several the
        first by letters. The automaton reads the word letter by letter and may spend one
        edit anywhere; from then on only equal letters lead on."""
        found: list[str] = []

        def spent(node: dict | None, at: int) -> None:
            while node is not None:
                term = node.get("", "")
                if len(term) >= LONG_TERM or term and at == len(word) and term[0] == word[0]:
                    found.append(term)
                node, at = node.get(word[at]) if at < len(word) else None, at + 1

        node, at = self.root, 0
        while node is not None:
            following = word[at : at + 1]
            for letter, below in node.items():
                if letter:
                    if not following or following in below or "" in below:
                        spent(below, at)  # the word lacks the letter
                    if following:
                        spent(below, at + 1)  # it has another one
            if following:
                spent(node, at + 1)  # it has one too many
            node, at = node.get(following) if following else None, at + 1
        return min(found, default="")


def _opens(text: str, at: int) -> bool:
    """Whether the quotation mark at ``at`` opens a quotation: it leans on the word
    behind it. With spaces on both sides its form tells."""
    before, behind = text[at - 1 : at], text[at + 1 : at + 2]
    free = not before or before.isspace() or before in "([{-–—"
    leans = bool(behind) and not behind.isspace()
    return free if leans else free and text[at] in "“„«‹"


def quoted(before: str, after: str) -> bool:
    """Whether what stands between the two texts is part of a quotation, and not
    between the end of one and the beginning of another."""
    before, after = before + "x", "x" + after
    marks, closing = [m.start() for m in _QUOTES.finditer(before)], _QUOTES.search(after)
    return bool(marks and closing and _opens(before, marks[-1]) and not _opens(after, closing.start()))


class ToxicityModel(NamedTuple):
    """``terms`` with what each is worth as evidence; ``innocent`` words; ``weights``."""

    terms: dict[str, float]
    innocent: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()

    def evidence_of(self):
        """A function from an Arrow text column to a row of evidence per text: sums and
        shares of the worth of terms that address somebody and of quoted ones."""
        trie, known = Trie(self.terms, self.innocent), {}

        def worth(word: bytes) -> float:
            kind, term = trie.match(word.decode("utf-8", "replace"))
            return self.terms[term] * (MISSPELT if kind == FUZZY else 1) if kind else 0.0

        def evidence(column: pa.Array) -> np.ndarray:
            found = words(column, lower=True, letters=True)
            data = found.data.tobytes()
            if len(known) > 1_000_000:
                known.clear()
            long = np.flatnonzero(found.end - found.start >= SHORTEST)
            _, first, inverse = np.unique(found.hashes[long], return_index=True, return_inverse=True)
            worths = np.zeros(len(first))
            for n, at in enumerate(long[first].tolist()):
                word = data[found.start[at] : found.end[at]]
                value = known.get(word)
                if value is None:
                    value = known[word] = worth(word)
                worths[n] = value
            worths = worths[inverse]
            hits, worths = long[worths > 0], worths[worths > 0]
            sums = np.zeros((len(column), 2))
            for hit, text, value in zip(hits, np.searchsorted(found.first, hits, side="right") - 1, worths, strict=True):
                low, high = found.start[found.first[text]], found.end[found.first[text + 1] - 1]
                before = data[max(low - 1, found.start[hit] - WINDOW, 0) : found.start[hit]].decode("utf-8", "ignore")
                after = data[found.end[hit] : min(high + 1, found.end[hit] + WINDOW)].decode("utf-8", "ignore")
                sums[text, int(quoted(before, after))] += value
            share = sums / np.maximum(np.diff(found.first), 1)[:, None]
            return np.column_stack([np.log1p(sums), np.log1p(1000 * share), sums > 0, np.ones(len(column))])

        return evidence

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ np.array(self.weights), -30, 30)))


def _term_counts(batches):
    """In how many texts of each label and fold word beginnings occur."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, label, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = set(_LETTERS.findall((text or "").translate(_LOWER)))
            for term in {w[:n] for w in found for n in range(SHORTEST, min(len(w), LONGEST) + 1)}:
                counts.setdefault(term, [0] * 2 * FOLDS)[label * FOLDS + fold] += 1
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array(list(counts)), *(pa.array(c, pa.int64()) for c in zip(*counts.values(), strict=True))], ["term", *_COUNTS])


_COUNTS = [f"{label}{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)]


def _chance(toxic: int, clean: int, share: float) -> float:
    """A bound for the chance that of a term's texts so many are toxic, if a toxic text
    uses it as readily as any other. ``share``: toxic texts of all."""
    n = toxic + clean
    if not n or toxic / n <= share:
        return 1.0
    return exp(-sum(k * log(k / n / s) for k, s in ((toxic, share), (clean, 1 - share)) if k))


def _lexicon(counts: dict[str, tuple[int, int]], toxic_texts: int, clean_texts: int, most: float) -> dict[str, float]:
    """Terms and their worth, the log of how much more often toxic texts use them, from
    their numbers of ``(toxic, clean)`` texts. ``most``: highest chance of a mistake."""
    share = toxic_texts / max(1, toxic_texts + clean_texts)
    ratio = {t: (x + 0.5) / (toxic_texts + 1) / ((y + 0.5) / (clean_texts + 1)) for t, (x, y) in counts.items()}
    uses = {t: x for t, (x, y) in counts.items() if x >= TEXTS and ratio[t] > RATIO and _chance(x, y, share) <= most}
    # Of beginnings of one another, the longest that nearly all uses share.
    longer = Counter()
    for term, n in uses.items():
        longer[term[:-1]] = max(longer[term[:-1]], n)
    return {t: log(ratio[t]) for t, n in uses.items() if longer[t] < 0.8 * n}


def learn_lexicons(sample: DataFrame) -> list[list[dict[str, float]]]:
    """For each fold of ``sample`` (``text``, ``label``, ``fold``) the terms that the
    others teach, and last those that all of it does; each by all of ``CHANCES``."""
    sizes = Counter({(r.label, r.fold): r["count"] for r in sample.groupBy("label", "fold").count().collect()})
    counts = sample.select("text", "label", "fold").mapInArrow(_term_counts, "term string, " + ", ".join(f"{c} bigint" for c in _COUNTS))
    counts = counts.groupBy("term").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    clean, toxic = (sum((F.col(c) for c in half[1:]), F.col(half[0])) for half in (_COUNTS[:FOLDS], _COUNTS[FOLDS:]))
    all_clean, all_toxic = (sum(sizes[label, f] for f in range(FOLDS)) for label in (0, 1))
    # What can be in a lexicon: its number is bounded by the size of the sample.
    rows = counts.where((toxic >= TEXTS) & ((toxic + 0.5) * (all_clean + 1) > RATIO * (clean + 0.5) * (all_toxic + 1))).collect()
    lexicons = []
    for fold in range(FOLDS + 1):
        used = [f for f in range(FOLDS) if f != fold]
        of = {r.term: (sum(r[f"toxic{f}"] for f in used), sum(r[f"clean{f}"] for f in used)) for r in rows}
        lexicons.append([_lexicon(of, sum(sizes[1, f] for f in used), sum(sizes[0, f] for f in used), most) for most in CHANCES])
    return lexicons


def _innocent_words(sample: DataFrame, lexicons: list[dict[str, float]]) -> list[tuple[str, int]]:
    """Words that are an edit away from a term and used by clean texts, with the folds
    of these texts."""

    def near(batches):
        tries, seen = [Trie(t) for t in lexicons], [set() for _ in range(FOLDS)]
        for batch in batches:
            for text, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[fold].update(_LETTERS.findall((text or "").translate(_LOWER)))
        close = {w for w in set().union(*seen) if any(t.match(w)[0] == FUZZY for t in tries)}
        found = [(w, fold) for fold in range(FOLDS) for w in close & seen[fold]]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([f for _, f in found], pa.int32())], ["word", "fold"])

    return list(map(tuple, sample.where("label = 0").select("text", "fold").mapInArrow(near, "word string, fold int").distinct().collect()))


def _held_out_evidence(sample: DataFrame, models: list[list[ToxicityModel]]) -> DataFrame:
    """``label`` and a row of evidence by each model of the text's fold."""

    def describe(batches):
        evidence = [[m.evidence_of() for m in own] for own in models]
        for batch in text_blocks(batches, 0):
            folds = batch.column(2).to_numpy()
            for fold in np.unique(folds):
                part = batch.filter(pa.array(folds == fold))
                each = np.stack([e(part.column(0)) for e in evidence[fold]], axis=1)
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(each.tolist(), pa.list_(pa.list_(pa.float64())))], ["label", "evidence"])

    return sample.select("text", "label", "fold").mapInArrow(describe, "label int, evidence array<array<double>>")


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _sketches(batches):
    """``id``, ``text`` and ``label`` with three samples of the text's 5-word shingles.
    Texts that share 80 % of these agree in a sample four times out of five."""
    for batch in text_blocks(batches, 1):
        found = words(batch.column(1), lower=True)
        hashes, starts = shingles(found.hashes, found.first, 5)
        samples = []
        for k in range(3):
            least = np.zeros(batch.num_rows, np.uint64)
            if len(hashes):
                some = starts[:-1] < starts[1:]
                least[some] = np.minimum.reduceat(mix(hashes + np.uint64(k)), starts[:-1][some])
            samples.append(pa.array(least.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*batch.columns, *samples], [*batch.schema.names, "s0", "s1", "s2"])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``id``, ``text``) and ``labels`` (``id``, ``label`` 0 or
    1): at most ``SAMPLE_ROWS`` rows of each label, chosen by a hash of the id;
    equal and nearly equal texts count once. Weights come from evidence by lexicons that haven't seen the
    text, so that terms in one text alone don't look reliable."""
    chosen = [labels.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS) for k in (0, 1)]
    # At most twice SAMPLE_ROWS ids, so the broadcast is bounded.
    sample = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "text", "label")
    sample = sample.mapInArrow(_sketches, f"id {docs.schema['id'].dataType.simpleString()}, text string, label int, s0 bigint, s1 bigint, s2 bigint")
    for sketch in ("s0", "s1", "s2"):
        sample = sample.dropDuplicates(["label", sketch])
    sample = sample.withColumn("fold", F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(FOLDS)).cast("int"))
    sample = sample.repartition(SAMPLE_PARTS, "id").checkpoint()
    lexicons = learn_lexicons(sample)
    innocent = _innocent_words(sample, lexicons[-1])
    models = [[ToxicityModel(t, tuple(sorted({w for w, f in innocent if f != fold}))) for t in own] for fold, own in enumerate(lexicons)]
    rows = _held_out_evidence(sample, models[:-1]).collect()
    if not rows:
        return models[-1][0]._replace(weights=(0.0,) * models[-1][0].evidence_of()(pa.array([""])).shape[1])
    x, y = np.array([r.evidence for r in rows]), np.array([r.label for r in rows], float)
    fitted = [m._replace(weights=tuple(_logistic(x[:, k], y))) for k, m in enumerate(models[-1])]
    return min(zip(fitted, range(len(fitted)), strict=True), key=lambda m: -np.log(np.abs(1 - y - m[0].score(x[:, m[1]])) + 1e-9).mean())[0]


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``score`` (0 to 1, higher
    for toxic text) and ``predicted`` (1 from 0.5 on). ``held_out`` is an expression
    over ``id``; the labels of those rows, and labels other than 0 and 1, are not
    learnt from.

    A NULL or empty text has no evidence and gets the lowest score. Repeated rows
    come back repeated. Scores use the text alone; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)").filter(~held_out)
    model = train_toxicity(texts, known)

    def score(batches):
        evidence = model.evidence_of()
        for batch in text_blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(evidence(batch.column(1))))], ["id", "out"])

    scores = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, out double")
    return scores.select(
        F.col("id").alias(id_col), held_out.alias("held_out"), F.col("out").alias("score"), (F.col("out") >= 0.5).cast("int").alias("predicted")
    )
