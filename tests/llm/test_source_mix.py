"""The source mix against a plain Python one, on made-up texts."""

from __future__ import annotations

import random

import pytest

from lotlens.llm.source_mix import LONG, mix_documents, mixed

SCHEMA = "doc_id long, text string, source string, _finish int, row int, finish string, size int"


def plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Shares by weight; what a full source can't take goes to the others, until none is too full."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: repeats * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > repeats * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    rows = []
    for source in ("a", "b", "c", "d", None):
        rows += [(source, draw.randint(0, 40)) for _ in range(draw.randint(150, 300))]
        rows.append((source, draw.randint(2000, 9000)))  # one very long document in each source
    rows += [("tiny", 7), ("blank", 0)]
    draw.shuffle(rows)
    table = [(n, " ".join(["w"] * size) if n % 50 else f" \n{'w ' * size}", source, 1, 2, "x", 3) for n, (source, size) in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).repartition(4)


def test_every_source_comes_near_its_target(docs):
    got = mixed(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        assert r.taken in {k * r.size for k in range(4)} and len(r.finish) * r.size == r.taken
    targets = plain_targets(sizes)
    for r in got:
        assert (r.source_size, r.target) == (sizes[source[r.doc_id]], pytest.approx(targets[source[r.doc_id]]))
    for s, target in targets.items():
        rest = target % sizes[s] if sizes[s] else 0
        long = max(r.size for r in got if source[r.doc_id] == s)
        # With or without the long document, the short ones can only fill so much.
        least = min(max(0, rest - (sizes[s] - long)), max(0, long - rest)) if long > LONG * rest else 0
        assert abs(taken[s] - target) <= least + max(20, LONG * target), s
    assert sum(taken.values()) == pytest.approx(sum(targets.values()), rel=0.1)


def test_the_mix_repeats_rows_as_planned_and_mixes_sources(docs):
    plan = {r.doc_id: len(r.finish) for r in mixed(docs).collect()}
    rows = mix_documents(docs).collect()
    assert rows[0].asDict().keys() == set(docs.columns)
    times = {}
    for r in rows:
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    # Words taken of a source agree however rows are numbered; single documents may not.
    assert abs(sum(times.values()) - sum(plan.values())) <= 0.05 * len(rows)
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    for s in ("a", "b", "c", "d", None):
        halves = [sum(r.source == s for r in half) for half in (first, second)]
        assert min(halves) > 0.3 * sum(halves), s


def test_missing_and_repeated_ids(spark):
    rows = [(None, "one two", "a"), (None, "three", "a"), (5, "four five six", "b"), (5, "four five six", "b"), (5, None, "b"), (6, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    assert mixed(df).count() == 6
    assert {r.text for r in mix_documents(df).collect()} <= {"one two", "three", "four five six"}
    assert mix_documents(df.limit(0)).count() == 0 and mixed(df.filter("text is null")).first().taken == 0
