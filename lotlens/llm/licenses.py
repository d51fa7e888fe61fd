"""License notices in texts, by templates with optional and replaceable parts.

A template is the wording of a notice. ``[[...]]`` may be missing, ``{{n}}`` stands
for up to n words of any kind, ``(a|b)`` for one of several words. Templates are
compiled into automata over words; one accepts where all mandatory words follow
each other exactly. Plain phrases are found besides.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import text_blocks, text_bytes

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of common notices, by label; several may share one.
TEMPLATES = (
    ("mit-notice", "(released|licensed|distributed|available) under the [[terms of the]] MIT License"),
    (
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of {{12}} to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 [[(the License); you may not use this file except in compliance with the License]]"),
    ("gpl-notice", "[[This {{3}} is]] (licensed|released|distributed) under the [[terms of the]] GNU General Public License [[version {{2}}]]"),
    (
        "gpl-text",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version {{1}} of the License, or (at your option) any later version",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    ("cc", "(licensed|released|available) under [[a]] CC BY [[NC]] [[SA]] [[ND]] [[4.0]]"),
    ("cc", "(licensed|released|available) under a Creative Commons {{6}} License"),
)

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_PLAIN = bytes(n + 32 if 65 <= n <= 90 else n if _WORD[n] else 32 for n in range(256))
_MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|\([a-z]+(?:\|[a-z]+)+\)|[a-z0-9]+", re.IGNORECASE)


class Automaton(NamedTuple):
    """``steps[s]``: from state s a word of the set (None: any) leads to the next
    state; ``skips[s]``: states reached without a word. The last state accepts."""

    label: str
    steps: list[frozenset[bytes] | None]
    skips: list[list[int]]
    mandatory: int

    def closure(self, states) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def longest(self, words: list[bytes], at: int) -> int:
        """Where the longest match that starts with word ``at`` ends, or -1."""
        states, end = self.closure({0}), -1
        while states:
            if len(self.steps) in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            states = self.closure({s + 1 for s in states if s < len(self.steps) and (self.steps[s] is None or word in self.steps[s])})
            at += 1
        return end


def compile_template(label: str, template: str) -> Automaton:
    steps: list[frozenset[bytes] | None] = []
    skips: dict[int, list[int]] = {}
    opened: list[int] = []
    mandatory = 0
    for token in _MARKUP.findall(template):
        if token == "[[":
            opened.append(len(steps))
        elif token == "]]":
            skips.setdefault(opened.pop(), []).append(len(steps))
        elif token.startswith("{{"):
            n = int(token[2:-2])
            for _ in range(n):
                skips.setdefault(len(steps), []).append(len(steps) + 1)
                steps.append(None)
        else:
            mandatory += not opened
            steps.append(frozenset(token.strip("()").lower().encode().split(b"|")))
    return Automaton(label, steps, [skips.get(n, []) for n in range(len(steps) + 1)], mandatory)


class LicenseMatcher:
    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        self.phrases = [(p.encode().split(), label) for p, label in phrases.items()]
        self.automata = [compile_template(*t) for t in templates]
        self.first: dict[bytes, list[Automaton]] = {}
        anchors = {max(words, key=len) for words, _ in self.phrases}
        for automaton in self.automata:
            for state in automaton.closure({0}):
                for word in automaton.steps[state] or ():
                    self.first.setdefault(word, []).append(automaton)
            # A mandatory word that few other texts hold.
            skipped = {s for a, ends in enumerate(automaton.skips) for b in ends for s in range(a, b)}
            sure = [step for n, step in enumerate(automaton.steps) if n not in skipped and step is not None and len(step) == 1]
            anchors.add(max((next(iter(s)) for s in sure), key=len))
        self.anchors = re.compile(b"|".join(sorted(anchors)))

    def scan(self, text: bytes):
        """For a text whose words are in lower case and parted by spaces: base
        places, the first and last of them, base labels, all labels and score."""
        if not self.anchors.search(text):
            return 0, None, None, "", "", 0.0
        words = text.split()
        places, base, labels, score = [], set(), set(), 0.0
        for n, word in enumerate(words):
            for phrase, label in self.phrases:
                if word == phrase[0] and words[n : n + len(phrase)] == phrase:
                    places.append(n)
                    base.add(label)
            for automaton in self.first.get(word, ()):
                end = automaton.longest(words, n)
                if end > n:
                    labels.add(automaton.label)
                    score = max(score, 1 - 0.5 ** (automaton.mandatory / 3))
        if places:
            score = max(score, 0.5)
        return len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_base`` (places of the
    plain phrases), ``first_word`` and ``last_word`` of them (from 0, else NULL),
    ``base_labels``, ``labels`` (those of matching templates too) and ``score``: 0
    without a license, near 1 for a long notice that matches word by word.

    Words are runs of ASCII letters and digits and of other characters outside
    ASCII; case A to Z doesn't count. A NULL or empty text has no words. Nothing is
    shuffled; repeated rows come back repeated.
    """

    def scan(batches):
        matcher = LicenseMatcher()
        for batch in text_blocks(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            inside = np.concatenate([[False], _WORD[data]])
            cut = np.zeros(len(data) + 1, bool)
            cut[offsets] = True
            start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[:-1]))
            plain = data.tobytes().translate(_PLAIN)
            found = [matcher.scan(plain[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(np.searchsorted(start, offsets))), *(pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True))],
                [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"`{id_col}` {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    )
