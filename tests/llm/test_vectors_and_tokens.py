"""Clusters, codes and token counts against plain Python. All vectors and texts are made
up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from lotlens.llm.hadamard_clusters import Clusters, HADAMARD, clustered
from lotlens.llm.token_counts import WordCounter, token_counts
from lotlens.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, id int, x string, cluster int, row int"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 64)) * draw.choice([0.05, 1.0, 20.0], size=(300, 1))
    x[200:230] = x[5]  # a group of copies
    x[230:240] = np.round(x[230:240], 1)
    rows = [(n * 7 % 1009, [float(v) for v in row], [None, "a", "a", "b"][n % 4]) for n, row in enumerate(x)]
    odd = [(2000, None, None), (2001, [], "a"), (2002, [1.0] * 63 + [None], "a"), (2003, [1.0] * 63 + [math.inf], "b"), (2004, [math.nan] * 64, "c"), (2005, [1.0] * 5, "a")]
    return rows + odd


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*v, 1, "x", 2, 3) for v in vectors], SCHEMA).repartition(5)


def integers(vectors):
    usable = [v for v in vectors if v[1] and len(v[1]) == 64 and all(x is not None and math.isfinite(x) for x in v[1])]
    return {v[0]: [math.floor(256 * x) for x in v[1]] for v in usable}


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def lloyd(points, centroids, rounds):
    """Plain k-means on a dict of integer points: (entry, distance) for each, and the centroids."""

    def assign():
        return {k: min((squared(p, c), n) for n, c in enumerate(centroids)) for k, p in points.items()}

    for _ in range(rounds):
        members = {}
        for k, (_, n) in assign().items():
            members.setdefault(n, []).append(points[k])
        centroids = [[sum(column) // len(column) for column in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centroids)]
    return assign(), centroids


def joined_hash(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_clusters(table, vectors):
    points = integers(vectors)
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    assigned, centroids = lloyd(points, [points[i] for i in order[:40]], 5)
    inertia = {}
    for distance, n in assigned.values():
        inertia[n] = inertia.get(n, 0) + distance
    expected = {i: (n, d, inertia[n], sum(inertia.values()), joined_hash(centroids[n])) for i, (d, n) in assigned.items()}
    assert {r[0]: tuple(r[1:]) for r in clustered(table).collect()} == expected


def test_the_first_of_equally_near_centroids_is_taken():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-2, 3, (30, 64))
    centroids[20:] = centroids[:10]
    x = np.concatenate([draw.integers(-2, 3, (500, 64)), centroids])
    cluster, distance = Clusters.of(centroids).nearest(x @ HADAMARD.T)
    plain = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def test_vector_codes(table, vectors):
    points = integers(vectors)
    first = sorted(points)[:64]
    codes, errors, numbers = {i: "" for i in points}, dict.fromkeys(points, 0), []
    for k in range(0, 64, 4):
        parts = {i: p[k : k + 4] for i, p in points.items()}
        assigned, book = lloyd(parts, [parts[i] for i in first], 2)
        numbers += [x for entry in book for x in entry]
        for i, (distance, n) in assigned.items():
            codes[i] += f"{n:02x}"
            errors[i] += distance
    label = {v[0]: v[2] for v in vectors}
    of_label = {a: sum(e for i, e in errors.items() if label[i] == a) for a in set(label.values())}
    expected = {i: (codes[i], errors[i], of_label[label[i]], joined_hash(numbers)) for i in points}
    assert {r[0]: tuple(r[1:]) for r in vector_codes(table).collect()} == expected


def test_copies_few_rows_and_no_rows(spark, table):
    few = spark.createDataFrame([(1, [0.5] * 64, None), (1, [0.5] * 64, None), (None, [9e9] * 64, "a")], "vec_id long, embedding array<double>, label string")
    assert sorted((r.cluster, r.distance) for r in clustered(few).collect()) == [(0, 0), (0, 0), (2, 0)]
    assert sorted((r.code, r.error) for r in vector_codes(few).collect()) == [("00" * 16, 0), ("00" * 16, 0), ("02" * 16, 0)]
    assert clustered(table.limit(0)).count() == vector_codes(table.limit(0)).count() == 0


def test_token_counts(spark):
    processor = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    draw = random.Random(3)
    bits = ["the", "Haus", " ", "  ", "   ", "\n", "\t", "▁", "▁▁", "<s>", "</s>", "<pad>", "<0x0A>", "\0", "é", "漢字かな", "🙂", "12345", "tion", "unbelievable", " ", "　", "x" * 30, "."]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(400)]
    texts += ["", " ", "  ", "a ", "a  ", "漢字かな交じり文" * 3000, "a" * 9000, "<>" * 5000 + " b", " " * 9000 + "x", "word " * 50_000]
    rows = [(n, t, "x", 1) for n, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (9000, None, "x", 1)], "doc_id long, text string, id string, n_tokens int").repartition(3)
    expected = {n: (len(t.encode()), len(i := processor.encode(t)), len(i) > 4096) for n, t in enumerate(texts)} | {9000: (0, 0, False)}
    assert {r[0]: tuple(r[1:]) for r in token_counts(table, MODEL).collect()} == expected
    assert token_counts(table.limit(0), MODEL).count() == 0


def test_models_that_need_whole_texts_get_them():
    with open(MODEL, "rb") as file:
        counter = WordCounter(file.read())
    texts = pa.array(["Wir sehen  uns ", "", "a b"])
    by_word = counter.count(texts).tolist()
    counter.by_word = False
    assert counter.count(texts).tolist() == by_word == [len(counter.processor.encode(t)) for t in texts.to_pylist()]
