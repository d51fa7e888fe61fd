"""The stages from raw documents to a training mix, on made-up texts and credentials."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "bar den fil gol han jit".split()]
ITEM = " ".join(random.Random(1).choices(WORDS, k=30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with NULL and repeated ids and column names that stages could use."""
    draw = random.Random(2)
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for n in range(240):
        text = " ".join(draw.choices(WORDS, k=60))
        good = n % 4 > 0
        rows.append((n, text if good else text.upper().replace(" ", "!! "), "en", f"s{n % 3}", len(text), 1, 2, "x", "y"))
        labels.append((n, int(good), 0))
    text = " ".join(draw.choices(WORDS, k=80))
    rows += [
        (None, text, "en", "s1", 1, 1, 2, "x", "y"), (None, text + " more", "en", None, 1, 1, 2, "x", "y"), (1001, f"seen before {ITEM} and on", "en", "s1", 1, 1, 2, "x", "y"),
        (1002, " ".join(draw.choices(WORDS, k=60)) + " password = hunter22", "en", "s2", 1, 1, 2, "x", "y"), (1002, " ".join(draw.choices(WORDS, k=60)), "en", "s2", 1, 1, 2, "x", "y"),
        (1003, None, None, None, None, None, None, None, None), (1004, "", "en", "s1", 0, 1, 2, "x", "y"),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _finish int, row int, secrets string, component_id string"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Yes")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_bad_texts_are_dropped(spark, docs, folder):
    kept = {r.doc_id for r in STAGES["quality classifier"](spark, docs, folder).collect()}
    assert sum(n in kept for n in range(240) if n % 4) >= 175 and sum(n in kept for n in range(0, 240, 4)) <= 3


def test_one_of_each_group_stays(spark, docs, folder):
    kept = STAGES["near duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert [kept.where(c).count() for c in ("doc_id is null", "doc_id = 1002", "text is null")] == [1, 2, 1]


def test_benchmark_leaks_are_dropped(spark, docs, folder):
    kept = STAGES["benchmark decontamination"](spark, docs, folder)
    assert docs.exceptAll(kept).select("doc_id").collect() == [(1001,)]


def test_secrets_are_replaced(spark, docs, folder):
    changed = STAGES["secret scan"](spark, docs, folder).where("text like '%[secret]%'").collect()
    assert [(r.doc_id, r.secrets, r.n_chars == len(r.text)) for r in changed] == [(1002, "x", True)] and "hunter22" not in changed[0].text


def test_sources_are_mixed(spark, docs, folder):
    mix = STAGES["source mix"](spark, docs, folder)
    assert mix.columns == docs.columns and mix.where("trim(text) = '' or text is null").count() == 0
    assert mix.distinct().exceptAll(docs.distinct()).count() == 0


@pytest.mark.parametrize("name", STAGES)
def test_no_documents(spark, docs, folder, name):
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_all_stages(spark, folder):
    left = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in left.collect()}
    assert 1001 not in ids and 1002 in ids and len(ids) > 100
