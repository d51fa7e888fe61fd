"""The toxicity classifier on made-up insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotlens.llm.toxicity import EXACT, FUZZY, Trie, quoted, toxicity_scores


def edited(draw, word):
    """``word`` with one letter behind the first dropped, doubled or changed."""
    k = draw.randrange(1, len(word))
    return draw.choice([word[:k] + word[k + 1 :], word[:k] + word[k] + word[k:], word[:k] + "q" + word[k + 1 :]])


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_terms_short_and_long():
    trie = Trie(["idiot", "moron", "loser", "trash", "scum", "disgusting", "pathetic"], innocent=["closer"])
    for word in ("idot", "morron", "looser", "thrash", "scumm", "disgustngly", "patheticly", "patthetic", "apathetic"):
        assert trie.match(word)[0] in (EXACT, FUZZY), word
    for word in ("idea", "more", "closer", "sympathetic", "slum" * 2, "", "i"):
        assert trie.match(word)[0] == 0, word


def test_the_trie_agrees_with_edit_distances():
    draw = random.Random(7)
    terms = sorted({"".join(draw.choices("abc", k=draw.randint(4, 8))) for _ in range(12)})
    trie = Trie(terms)
    for _ in range(4000):
        word = "".join(draw.choices("abc", k=draw.randint(1, 10)))
        exact = any(word.startswith(t) for t in terms)
        near = len(word) >= 4 and any(
            min(distance(t, word[:n]) for n in range(len(word) + 1)) <= 1 if len(t) >= 6 else t[0] == word[0] and distance(t, word) <= 1 for t in terms
        )
        assert trie.match(word)[0] == (EXACT if exact else FUZZY if near else 0), word


def test_quotations():
    for text in ('he said "you X" to me', "„du X“ rief er", "« espèce de X »", "“X”", '("X")'):
        assert quoted(*text.split("X")), text
    for text in ('"yes" you X "no"', "you X", '"yes" you X', "„ja“ du X „nein“", "« oui » X « non »"):
        assert not quoted(*text.split("X")), text


def test_many_rare_insults_are_learnt(spark):
    draw = random.Random(11)
    plain = ["".join(draw.choices("abdegiklmnoprstu", k=draw.randint(3, 9))) for _ in range(3000)]
    insults = ["".join(draw.choices("fghjkqvwxyz", k=draw.randint(5, 9))) for _ in range(100)]
    rows, labels = [], []
    for n in range(2400):
        text = draw.choices(plain, k=draw.randint(20, 80))
        if n % 2:
            insult = draw.choice(insults)
            text[draw.randrange(len(text))] = edited(draw, insult) if n % 5 == 0 and n % 3 == 0 else insult
        rows.append((n, " ".join(text), "x"))
        labels.append((n, n % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, fold string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(df, marks, F.col("id") % 5 == 0).collect()}
    held = range(0, 2400, 5)
    assert all(got[n].held_out for n in held)
    assert sum(got[n].predicted for n in held if n % 2 and n % 3) >= 0.9 * sum(1 for n in held if n % 2 and n % 3)
    assert sum(got[n].predicted for n in held if n % 2 and not n % 3) >= 0.6 * sum(1 for n in held if n % 2 and not n % 3)
    assert sum(got[n].predicted for n in held if not n % 2) <= 0.05 * len(held)


def test_no_rows_and_no_labels(spark):
    df = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, toxic int")
    assert {r.doc_id: r.score for r in toxicity_scores(df, marks, F.lit(False)).collect()} == {1: 0.5, 2: 0.5}
    assert toxicity_scores(df.limit(0), marks, F.lit(False)).count() == 0
