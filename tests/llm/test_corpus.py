"""Corpus operators against plain Python on small tables. All texts, credentials
and pages here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotlens.llm import warc
from lotlens.llm.benchmark_overlap import BenchmarkIndex, banded_distance, benchmark_passages, without_benchmark
from lotlens.llm.components import connected_components
from lotlens.llm.licenses import license_notices
from lotlens.llm.near_vectors import _decode, near_vectors
from lotlens.llm.ngram_join import ngram_groups
from lotlens.llm.quality import quality_scores
from lotlens.llm.repeated_passages import without_repeats
from lotlens.llm.secrets import redacted, secret_report
from lotlens.llm.source_mix import mix_documents, mixed
from lotlens.llm.tiles import in_tiles
from lotlens.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, source string, id string, n int, secrets int"
WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "bar den fil gol han jit".split()]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    long = [" ".join(draw.choices(WORDS, k=draw.randint(20, 200))) for _ in range(25)]
    near = []
    for text in long[:8]:
        for _ in range(4):
            words = text.split()
            words[draw.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    odd = [None, "", "  \n", "one", "One", "a b c d e", "é à ß", " ".join(WORDS * 400), *long[:3], *long[:3]]
    return long + near + [long[3] + " " + long[9], *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns' names clash with ones that operators use.
    rows = [(n, t, [None, "a", "b", "b", "b"][n % 5], "x", 1, 2) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def smallest(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_ngram_groups(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest(range(len(sets)), linked)
    assert by_id(ngram_groups(docs)) == {n: (len(s), root[n]) for n, s in enumerate(sets)}


def test_large_groups_are_tiled_completely(spark):
    rows = [(1, n, 10 + n % 40) for n in range(300)] + [(2, 900, 5)]
    got = in_tiles(spark.createDataFrame(rows, "g int, k long, size long"), "g", "k", "size", 0.8, 16).collect()
    tiles = {}
    for r in got:
        tiles.setdefault(r.tile, []).append(r)
    met = [(a.k, b.k) for t in tiles.values() for a in t for b in t if a.k < b.k and (a.same or a.side != b.side)]
    assert len(met) == len(set(met))
    sizes = {k: s for _, k, s in rows}
    assert {(a, b) for a in range(300) for b in range(a + 1, 300) if min(sizes[a], sizes[b]) >= 0.8 * max(sizes[a], sizes[b])} <= set(met)
    assert 900 not in {r.k for r in got}


def test_components_of_a_path_and_a_star(spark):
    edges = [(n, n + 1) for n in range(20, 40)] + [(1, n) for n in range(50, 90)] + [(7, 7), (None, 3)]
    got = by_id(connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert got == {n: (20,) for n in range(20, 41)} | {n: (1,) for n in [1, *range(50, 90)]}


def test_repeated_passages(docs, texts):
    words = [(t or "").encode().split() for t in texts]
    first, expected = {}, {}
    for n, own in enumerate(words):
        gone = set()
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k : k + 13]), n) < n:
                gone.update(range(k, k + 13))
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[n] = (len(own), len(gone), hashlib.sha256(left).hexdigest())
    assert by_id(without_repeats(docs)) == expected


def test_source_mix(docs, texts):
    got = {r.doc_id: r for r in mixed(docs).collect()}
    assert {n: r.size for n, r in got.items()} == {n: len((t or "").encode().split()) for n, t in enumerate(texts)}
    total = sum(r.size for r in got.values())
    targets = {(r.source_size, r.target) for r in got.values()}
    assert sum(t for _, t in targets) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for s, t in targets)
    assert all(r.taken in {k * r.size for k in range(4)} for r in got.values())
    assert mix_documents(docs).count() == sum(len(r.finish) for r in got.values())
    assert {n: r.taken for n, r in got.items()} == {r.doc_id: r.taken for r in mixed(docs.repartition(2)).collect()}


def test_a_small_source_stops_at_three_times_its_size(spark):
    rows = [(n, "w " * 10, "a" if n == 0 else "b") for n in range(100)]
    got = {r.doc_id: r for r in mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (got[0].target, got[0].taken, got[1].target) == (30, 30, 970)
    assert sum(r.taken for r in got.values()) == pytest.approx(1000, abs=10)


def test_secrets(spark):
    key = "aB3" + "xY7z" * 9 + "q"
    rows = [
        (1, "é password = 'hunter22' token: abc AKIA" + "Z9" * 8), (2, "0123456789abcdef01234567 and 0123"), (3, None), (4, ""),
        (5, f"nothing near {key} here"), (6, f"AKIA{'Q' * 16} then {key}"), (7, "secret: token: abcdefgh"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in secret_report(df).collect()}
    spans = {n: r.spans for n, r in got.items()}
    assert spans == {1: "assign:2:22,access:35:55", 2: "hex:0:24", 3: "", 4: "", 5: "", 6: "access:0:20,key:26:66", 7: ""}
    assert got[6].base_sha256 == hashlib.sha256(b"access:0:20").hexdigest()
    clean = by_id(redacted(df))
    assert clean[1] == ("é [secret]' token: abc [secret]",) and clean[6] == ("[secret] then [secret]",) and clean[3] == (None,)


def test_texts_with_many_secrets(spark):
    # Made-up hexadecimal strings and overlapping parts, more than fit into one chunk.
    words = [["é" * (n % 5), f"{n:024x}", f"token={n:032x}"][n % 3] for n in range(3000)]
    df = spark.createDataFrame([(1, " ".join(words), 5)], "doc_id long, text string, secrets int")
    expected = " ".join([w, "[secret]", "[secret]"][n % 3] for n, w in enumerate(words))
    assert redacted(df).collect() == [(1, expected, 5)]
    report = secret_report(df).first()
    assert (report.n_assign, report.n_hex) == (1000, 2000)
    started = time.monotonic()
    many = spark.createDataFrame([(1, "0123456789abcdef0123456789abcdef " * 100_000)], "doc_id long, text string")
    assert secret_report(many).first().n_hex == 100_000 and redacted(many).first().text == "[secret] " * 100_000
    assert time.monotonic() - started < 60


def test_weak_parts_need_their_complement_nearby(spark):
    # Credentials made up for the test, at random distances from each other.
    draw = random.Random(4)
    made = ["AKIA" + "Q" * 16, "aB3" + "xY7z" * 9 + "q", "user=robin", "https://example.test", "token=abcdefgh", "f" * 24]
    texts = [" ".join(draw.choice([*made, *["." * draw.randint(1, 300)] * 8]) for _ in range(60)) for _ in range(30)]
    role = {"access": "id", "login": "id", "assign": "secret", "hex": "secret", "key": "secret", "endpoint": ""}
    needs = {"key": ["id"], "login": ["secret"], "endpoint": ["secret", "id"]}
    names = dict(zip(made, ["access", "key", "login", "endpoint", "assign", "hex"], strict=True))
    expected = {}
    for n, text in enumerate(texts):
        parts, at = [], 0
        for word in text.split(" "):
            if word in names:
                parts.append((at, at + len(word), names[word]))
            at += len(word) + 1
        near = {p: {role[q[2]] for q in parts if q[0] <= p[1] + 200 and q[1] >= p[0] - 200} for p in parts}
        expected[n] = ",".join(f"{k}:{a}:{b}" for a, b, k in parts if set(needs.get(k, [])) <= near[a, b, k])
    got = secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in got.collect()} == expected


def test_licenses(spark):
    rows = [(1, "Released under the MIT License."), (2, "the GNU General-Public License"), (3, None), (4, "Licensed under CC BY-NC 4.0 by all")]
    got = by_id(license_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1][:-1] == (5, 1, 3, 3, "mit", "mit,mit-notice") and got[2][:-1] == (5, 1, 2, 2, "gpl", "gpl")
    assert got[3] == (0, 0, None, None, "", "", 0.0) and got[4][4:6] == ("", "cc") and 0 < got[4][6] <= 1


def test_warc_round_trip(spark, scratch):
    # Longer than a segment, with text that looks like a record.
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "x", None), (4, "x", "WARC/1.1\r\n\r\n" + "é0\r\n" * 60_000), (5, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_warc(df, f"{scratch}/w")
    records = warc.read_warc(spark, f"{scratch}/w")
    assert {r.record_id: bytes(r.payload).decode() for r in records.filter("type = 'response'").collect()} == {
        f"<urn:page:{n}>": t or "" for n, _, t in pages if n in (2, 4, 5)
    }

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    refers = {1: 2, 3: 5}
    assert by_id(warc.archived_pages(records)) == {
        n: (len((t or "").encode()), digest(t or ""), "revisit" if n in refers else "response", refers.get(n)) for n, _, t in pages
    }


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 32))
    x = np.concatenate([base, base[:20] + 0.2 * draw.normal(size=(20, 32)), base[:5], 3 * base[:5]])
    rows = [(n, [float(v) for v in row]) for n, row in enumerate(x)] + [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, []), (204, [1.0, None])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = smallest(range(len(x)), list(zip(*np.nonzero(near), strict=True)))
    got = by_id(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert got == {n: (int(near[n].sum()), root[n], root[n] == n) for n in range(len(x))} | {n: (0, n, True) for n in range(200, 205)}


def test_vectors_that_are_zero_in_one_half_link(spark):
    x = np.random.default_rng(6).normal(size=(40, 64))
    x[:, 32:] = 0
    rows = [(n, [float(v) for v in row]) for n, row in enumerate(np.concatenate([x, 3 * x]))]
    got = by_id(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert got == {n: (1, n % 40, n < 40) for n in range(80)}


@pytest.mark.parametrize("rows", [100, 10_000, 1_000_000, 20_000_000])
@pytest.mark.parametrize("first_half", [0.5, 0.7, 1.0])
def test_near_pairs_share_caps_in_tables_of_any_size(rows, first_half):
    draw = np.random.default_rng(8)
    x, other = draw.normal(size=(2, 1500, 64))
    for v in (x, other):
        v[:, :32] *= np.sqrt(first_half) / np.linalg.norm(v[:, :32], axis=1, keepdims=True)
        v[:, 32:] *= np.sqrt(1 - first_half) / np.linalg.norm(v[:, 32:], axis=1, keepdims=True)
    other -= (other * x).sum(axis=1, keepdims=True) * x
    near = 0.9 * x + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)
    caps = []
    for vectors in (x, near):
        batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), pa.array(list(vectors))], ["id", "vector"])
        caps.append({(i, c) for out in _decode(rows)([batch]) for i, c in zip(*(v.to_pylist() for v in out.columns), strict=True)})
    assert len({i for i, _ in caps[0] & caps[1]}) >= 1498


def test_benchmark_passages(spark):
    draw = random.Random(2)
    items = [" ".join(draw.choices(WORDS, k=30)) for _ in range(6)]
    edited = items[1][:40] + "X" + items[1][41:90] + items[1][92:]
    rows = [(1, "before " + items[0].upper() + " after"), (2, edited), (3, None), (4, ""), (5, " ".join(draw.choices(WORDS, k=300))), (6, items[2][:60]), (7, items[2][:45])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None), (8, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_passages(df, bench).collect()}
    assert got == {(1, 0): 0, (2, 1): 3, (6, 2): 0}
    assert {r.doc_id for r in without_benchmark(df, bench).collect()} == {3, 4, 5, 7}
    assert benchmark_passages(df, bench.limit(0)).count() == 0


def test_parts_of_long_items_and_whole_short_items_are_found(spark):
    draw = random.Random(12)
    long = " ".join(draw.choices(WORDS, k=700))[:4000]
    # The third and fourth items have too few different words to be telling.
    items = [long, "How many moons has Mars?", "2 + 2 = ?", "Mars", "Which of the planets is closest to the Sun?", "  \n", long[::-1][:50]]
    rows = [
        (1, "before " + long[1000:2900] + " after"), (2, "Quiz: how many\nmoons has Mars? Two."), (3, "so 2 + 2 = ? is"), (4, "Marsh, Mars"), (5, "Marshes"),
        (6, "Whch of the planets is closest to the Sin? No"), (7, "Which of the planets is closest"), (8, items[6][:4] + "#" + items[6][5:45] + "#" + items[6][46:]),
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start_byte, r.end_byte, r.edits) for r in benchmark_passages(df, bench).collect()}
    assert got.pop((1, 0))[2] == 0
    assert got == {
        (2, 1): (6, 30, 0), (6, 4): (0, 42, 2), (8, 6): (0, 50, 2),
    }
    assert {r.doc_id for r in without_benchmark(df, bench).collect()} == {3, 4, 5, 7}


def test_a_replaced_phrase_does_not_split_a_passage(spark):
    item = " ".join(random.Random(13).choices(WORDS, k=120))[:600].strip()
    text = item[:286] + "0123456789" * 2 + "01234567" + item[314:]
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    (got,) = benchmark_passages(df, bench).collect()
    assert (got.start_byte, got.end_byte) == (0, len(item)) and got.edits <= 28


def test_ruled_lines_and_stock_answers_are_no_leaks(spark):
    draw = random.Random(14)
    question = " ".join(draw.choices(WORDS, k=12))
    ruled = question + "\n" + "-" * 60 + "\n" + " ".join(draw.choices(WORDS, k=12))
    bench = spark.createDataFrame([(1, ruled), (2, "Yes"), (3, "-" * 80), (4, "No no no no no no no no no no no no no no no no no no")], "item_id long, text string")
    rows = [
        (1, "Yes, this is a plain text."), (2, "A heading\n" + "-" * 60 + "\nand more"), (3, "-" * 1_000_000), (4, "é" * 200_000 + "- " * 200_000 + "no " * 50_000),
        (5, "before " + ruled.replace("-" * 60, "-" * 45) + " after"), (6, "\n".join(["=-" * 40, question] * 3)),
    ]
    got = {(r.doc_id, r.item_id): (r.start_byte, r.end_byte) for r in benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert got.keys() == {(5, 1), (6, 1)} and got[5, 1] == (7, 7 + len(ruled) - 15)


def test_long_repeated_texts_need_little_memory():
    # Two items that repeat one sentence, and a text that does so 20,000 times.
    sentence = "how many of the moons are red "
    index, text = BenchmarkIndex([sentence * 30, "so " + sentence * 20]), pa.array([sentence * 20_000])
    tracemalloc.start()
    found = index.find(text)
    assert {m.item for m in found} == {0, 1} and tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_edit_distance():
    assert [banded_distance(*p, 3) for p in [(b"kitten", b"sitting"), (b"abc", b"abc"), (b"", b"ab"), (b"aaaa", b"bbbb")]] == [3, 0, 2, 4]


def test_classifiers_on_held_out_rows(spark):
    draw = random.Random(9)
    rows, labels = [], []
    for n in range(600):
        words = draw.choices(WORDS, k=draw.randint(20, 60))
        good, toxic = n % 3 > 0, n % 4 == 0
        words = words if good else [w.upper() + "!!" for w in words]
        if toxic:
            words[5] = words[11] = "grumblewort"  # stands for an insult
        rows.append((n, " ".join(words)))
        labels.append((n, int(good), int(toxic)))
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column in ((quality_scores, 1), (toxicity_scores, 2)):
        got = by_id(scores(df, marks, F.col("id") % 5 == 0))
        held = [n for n in range(0, 600, 5)]
        assert sum(got[n][2] == labels[n][column] for n in held) >= 0.95 * len(held)
        assert len(got) == 602 and all(0 <= r[1] <= 1 for r in got.values())


@pytest.mark.parametrize("operator", [ngram_groups, without_repeats, mixed, secret_report, license_notices])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
