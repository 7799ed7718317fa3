"""Exact searches against brute force, on small rows that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np

from feedworks.llm import lexical_search, vector_search

VECTORS = "vec_id long, embedding array<float>, block string, query string, score string"


def made_up_vectors(n=300, dims=6):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(0, 0.2) for _ in range(dims)]) for i in range(n)]
    same = [(i, [0.5] * dims) for i in range(n, n + 60)]  # ties, among them queries
    odd = [(7, rows[7][1]), (50, [0.1] * dims), (None, [0.3] * dims), (1000, None), (1050, [None] * dims), (1100, [])]
    return rows + same + odd + [(1150, [float("nan")] * dims), (1200, [float("inf")] * dims), (1250, [0.2, 0.1]), (1300, [1.0, -2.0])]


def nearest_by_force(rows, best=5):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, vector in usable:
        if i % 50 == 0:
            scores = [(-sum(a * b for a, b in zip(vector, other)), j) for j, other in usable if j != i and len(other) == len(vector)]
            found += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:best])]
    return sorted(found)


def test_nearest_vectors_equal_brute_force(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame([(i, v, "b", "q", "s") for i, v in rows], VECTORS).repartition(3)
    vectors = vector_search.in_steps(table)
    queries = vectors.where("vec_id % 50 = 0")
    expected = nearest_by_force(rows)
    assert sorted(map(tuple, vector_search.nearest_vectors(queries, vectors).collect())) == expected
    assert sorted(map(tuple, vector_search.nearest_vectors(queries, vectors, block_values=20).collect())) == expected


def test_reading_stops_early_without_changing_the_result():
    rnd = np.random.default_rng(1)
    vectors, ids = rnd.integers(-90, 90, (3000, 8)), np.arange(3000)
    best = vector_search.Best(ids[:40], vectors[:40], 5)
    for start in range(0, 3000, 500):
        best.search(vector_search.SortedLists(ids[start : start + 500], vectors[start : start + 500]))
    scores = vectors[:40] @ vectors.T
    scores[np.arange(40), np.arange(40)] = -(10**9)
    assert best.found[2].tolist() == np.sort(scores, axis=1)[:, :-6:-1].reshape(-1).tolist()
    later = vector_search.SortedLists(ids[2500:], vectors[2500:])
    assert len(later.possible(ids[:40], vectors[:40], best.least, 5)[0]) < 0.05 * 40 * 500


def test_scores_beyond_the_precision_of_floats(spark):
    big = 2**30 + 1
    rows = [(0, [big, 1]), (1, [big, 0]), (2, [big, 1]), (3, [big, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest_vectors(vectors.where("vec_id = 0"), vectors).collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, big * big + 2), (0, 2, 2, big * big + 1), (0, 3, 1, big * big)]


def test_searches_of_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.nearest_vectors(none, none).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.best_documents(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def ranked_by_force(docs, items, best=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def counts(text):
        return Counter(term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    own = [(i, c, c.total()) for i, c in ((i, counts(text)) for i, text in docs) if c]
    n_docs, n_terms = len(own), sum(n for *_, n in own)
    holding = Counter(t for _, c, _ in own for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in own:
            m = 100 - 75 + 75 * n * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, times in counts(text).items()
                if t in c
            )
            scores += [(-score, i is None, i)] if score else []
        found += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best])]
    return found


def test_best_documents_equal_brute_force(spark):
    rnd = random.Random(8)
    words = ["Été", "x1", "über", *(a + b for a in "bdfgklmnprst" for b in "aeiou")]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ,".join(rnd.choices(words, weights, k=rnd.choice([1, 3, 20, 200]))) for _ in range(400)]
    texts += ["Ba be bi"] * 40 + ["", " .,", None, "word " * 5000, " ", "a" * 3_000_000 + " ba"]
    docs = list(enumerate(texts)) + [(None, texts[0]), (3, texts[3])]
    items = [(i, " ".join(rnd.choices(words, k=12))) for i in range(15)] + [(20, "ba BA be"), (21, None), (22, "unknown"), (23, "")]
    table = spark.createDataFrame([(i, t, "q", "b") for i, t in docs], "doc_id long, text string, query string, block string").repartition(4)
    queries = spark.createDataFrame(items, "item_id long, text string")

    def order(row):
        return row[0], row[1]

    expected = sorted(ranked_by_force(docs, items), key=order)
    assert sorted(map(tuple, lexical_search.best_documents(table, queries).collect()), key=order) == expected
    assert sorted(map(tuple, lexical_search.best_documents(table, queries, block_bytes=200).collect()), key=order) == expected
