"""Shared lines, drawing by importance and vector codes against plain versions, on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentinela.llm import hot_keys, importance, vector_codes
from sentinela.llm.repeated_lines import drop_repeated_lines

WHITE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = "All Rights Reserved by the publisher"
TEXTS = [
    None, "", "\n\n", NOTICE, f"first\n  {NOTICE.upper()}\t\nlast", f"{NOTICE}\n{NOTICE}\n", "short\nshort", "short",
    "ÉCOLE NORMALE SUPÉRIEURE\nx", "École Normale Supérieure\nx", "École NORMALE supérieure", f"a\r\n{NOTICE}\r\nb", "\u0085 same line here \u0085",
    "\u0085 same line here \u0085 \n", "tenletters\n", "tenletters", "ninechars\nninechars", "ninechars",
    "\n".join(f"line number {i % 700}" for i in range(3000)), "\n".join(f"line number {i}" for i in range(0, 3000, 3)),
]


def without_shared_lines(rows, min_docs, min_chars):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        goes = [i is not None and len(h := holders.get(key(x), ())) >= min_docs and i > min(h) for x in lines]
        out.append((i, "\n".join(x for x, g in zip(lines, goes) if not g), len(lines), sum(goes)))
    return out


@pytest.mark.parametrize("min_docs,min_chars,share", [(2, 10, 10_000), (3, 1, 10_000), (2, 10, 3)])
def test_shared_lines(spark, monkeypatch, min_docs, min_chars, share):
    """Ids are null, repeated and not in order; some columns have the names of results.  A low share makes few lines hot."""
    monkeypatch.setattr(hot_keys, "SHARE", share)
    ids = [None, 4, 4, 30, *range(29, 13, -1)]
    rows = list(zip(ids, TEXTS))
    docs = spark.createDataFrame([(i, t, "old", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, n_lines string, at int")
    got = drop_repeated_lines(docs.repartition(3), min_docs, min_chars).orderBy("at").collect()
    assert [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got] == without_shared_lines(rows, min_docs, min_chars)


def test_shared_lines_of_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_lines_use_built_in_functions_only(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_checksums_of_spans():
    """Spans of every length around the block size, and some of many blocks."""
    data = np.random.default_rng(3).integers(0, 256, 40_000).astype(np.uint8)
    length = np.array([*range(1, 600), 1024, 1025, 10_000, 39_000])
    start = np.arange(len(length)) % 1000
    got = importance.span_checksums(data, start, start + length)
    assert got.tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(start, length)]


def drawn(docs, target, longest, buckets, percent, min_words, seed):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = lambda w: [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    counts = [Counter(bucket(f) for t in texts for f in runs(words(t))) for texts in ([t for _, t in docs], target)]
    s, t = (sum(c.values()) for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (s + buckets) / ((counts[0][b] + 1) * (t + buckets))))
    out = {}
    for i, text in docs:
        f = runs(words(text))
        weight = sum(gain(bucket(x)) for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[i] = [len(f), weight, weight + noise, None, len(words(text))]
    order = sorted((i for i in out if out[i][4] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[: percent * len(order) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v[:4]) for i, v in out.items()}


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 50)])
def test_drawing_by_importance(spark, longest, buckets):
    rng = np.random.default_rng(5)
    vocabulary = ["Ärger", "the", "OF", "naïve", "7", "x" * 700, "中文", "word's", "a-b"]
    prose = lambda n: " ".join(vocabulary[i] for i in rng.integers(0, len(vocabulary), n))
    texts = [None, "", "...", "one", *(prose(n) for n in (3, 25, 40, 5000)), *(prose(30) for _ in range(60))]
    docs, target = list(enumerate(texts)), [None, "the the naïve", prose(50)]
    table = spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, weight string").repartition(3)
    weighted = importance.with_weights(table, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets)
    got = importance.draw(weighted, percent=30, min_words=20).collect()
    expected = drawn(docs, target, longest, buckets, 30, 20, 2024)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == expected
    assert {r.doc_id: r.text for r in got} == dict(docs)


def test_drawing_from_odd_tables(spark):
    """No documents, no target, and rows that are repeated or lack an id."""
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], schema)
    assert importance.draw(importance.with_weights(none, rows)).count() == 0
    got = importance.draw(importance.with_weights(rows, none), percent=100, min_words=2).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]


def plain_codes(rows, parts, entries, rounds):
    kept = {i: np.floor(4096 * np.array(v, float)).astype(int) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    vectors = np.array([kept[i] for i in sorted(kept)])
    codes, errors, books = [], np.zeros(len(vectors), int), []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        nearest = lambda: ((part[:, None] - book[None]) ** 2).sum(2)
        for _ in range(rounds):
            entry = nearest().argmin(1)
            for e in set(entry.tolist()):
                book[e] = part[entry == e].sum(0) // (entry == e).sum()
        codes.append(nearest().argmin(1))
        errors += nearest().min(1)
        books.append(book)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), errors[k]) for k, i in enumerate(sorted(kept))}, books


def made_up_vectors(n, spread):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(9, 16))
    rows = [(i, (centres[i % 9] + spread * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(n)]
    odd = [None, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return [*rows, *((n + k, v) for k, v in enumerate(odd)), *((n + 10 + k, rows[20][1]) for k in range(50))]


@pytest.mark.parametrize("n,spread", [(1500, 0.3), (5, 1.0), (400, 0.0)])
def test_vector_codes(spark, n, spread):
    rows = made_up_vectors(n, spread) if n > 20 else made_up_vectors(30, spread)[:n]
    table = spark.createDataFrame([(i, v, "old", None if i % 3 else i % 2) for i, v in rows], "vec_id long, embedding array<float>, code string, label int")
    books = vector_codes.fit_codebooks(table.repartition(3))
    got = vector_codes.with_group_error(vector_codes.encode(table, books), "label").collect()
    expected, plain_books = plain_codes(rows, 8, 16, 6)
    assert [b.tolist() for b in books] == [b.tolist() for b in plain_books]
    assert {r.vec_id: (r.code, r.error) for r in got} == expected
    total = defaultdict(int)
    for r in got:
        total[r.label] += r.error
    assert all(r.group_error == total[r.label] for r in got)


def test_bounds_settle_most_parts():
    """Parts far from all but one entry are not compared again, and the result is that of comparing all."""
    rng = np.random.default_rng(2)
    vectors = (rng.integers(0, 4, (2000, 1)) * 10_000 + rng.integers(0, 500, (2000, 8))).astype(np.int64)
    history = [[np.array([[k * 10_000 + r] * 8 for k in range(4)])] for r in range(3)]
    state = np.zeros((2000, 1), vector_codes.STATE)
    for upto in range(1, 4):
        sums = vector_codes.assign(vectors, state, history[:upto])
    assert (state["round"] == 0).all()
    assert sums.tolist() == vector_codes.assign(vectors, np.zeros((2000, 1), vector_codes.STATE), history[-1:]).tolist()


def test_vector_codes_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    books = vector_codes.fit_codebooks(table)
    assert books == []
    assert vector_codes.with_group_error(vector_codes.encode(table, books), "label").count() == 0
