"""Lexical and vector search against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barsight.llm import lexical_search, vantage_trees
from barsight.llm.lexical_search import search_documents
from barsight.llm.vantage_trees import nearest_vectors

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    filled = [(i, c) for i, c in counts if c]
    n_docs, length, having = len(filled), sum(sum(c.values()) for _, c in filled), Counter(t for _, c in filled for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c in filled:
            m = 10 + 90 * sum(c.values()) * n_docs // length
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c), i is not None, i or 0, i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("tiles", [(4096, 512, 256, 1 << 24), (3, 4, 2, 200)])
def test_ranked_documents(spark, monkeypatch, tiles):
    rng = random.Random(1)
    for name, size in zip(("TERMS", "DOCUMENTS", "QUERIES"), tiles):
        monkeypatch.setattr(lexical_search, name, size)
    word = lambda: rng.choice(["Alpha", "béta", "É", "c3", "the", "THE", "x_y", "z"]) + rng.choice(["", "", "a", "b"])
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 60])))) for i in range(60)]
    docs += [(100 + i % 3, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (7, None), (8, ""), (9, "--- ...")]
    items = [(i, " ".join(word() for _ in range(4))) for i in range(8)] + [(3, "zb, extra"), (20, None), (21, "unknown"), (None, "alpha c3")]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), query_bytes=tiles[3])
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 10)


def test_search_in_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, item_id long, text string, score int"), spark.createDataFrame([(1, 1, "a")], "doc_id long, item_id long, text string")
    assert [search_documents(*pair).count() for pair in ((none, one), (one, none), (none, none), (one, one))] == [0, 0, 0, 1]


def nearest(rows, asked, k):
    out = []
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    cosine = lambda a, b: float((np.array(a, float) * np.array(b, float)).sum() / (np.sqrt((np.array(a, float) ** 2).sum()) * np.sqrt((np.array(b, float) ** 2).sum())))
    for q in sorted({i for i, v in asked if i is not None and usable(v)}):
        scores = {}
        for own in (v for i, v in asked if i == q and usable(v)):
            for i, v in rows:
                if i is not None and i != q and usable(v) and len(v) == len(own):
                    scores[i] = max(scores.get(i, -2), cosine(own, v))
        out += [(q, rank, i, s) for rank, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]
    return out


@pytest.mark.parametrize("sizes", [(1 << 14, 256, 1 << 16), (40, 8, 7)])
def test_factor_one_is_exact(spark, monkeypatch, sizes):
    rng = random.Random(2)
    for name, size in zip(("SHARD", "LEAF", "BLOCK"), sizes):
        monkeypatch.setattr(vantage_trees, name, size)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(50)] + [(400, [2 * x for x in rows[0][1]]), (0, rows[0][1]), (1, rows[9][1])]
    rows += [(500, None), (501, []), (502, [0.0] * 4), (503, [1.0, None, 0.0, 0.0]), (504, [math.nan] * 4), (505, [math.inf, 0.0, 0.0, 0.0]), (None, rows[3][1]), (510, [1.0, 2.0]), (511, [2.0, 1.0]), (520, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 10 = 0 or vec_id > 300"), factor=1).orderBy("query_id", "rank").collect()
    want = nearest(rows, [r for r in rows if r[0] is not None and (r[0] % 10 == 0 or r[0] > 300)], 5)
    assert [tuple(r)[:3] for r in found] == [r[:3] for r in want]
    assert all(math.isclose(r.score, w[3], abs_tol=1e-12) for r, w in zip(found, want))


def test_relaxed_search_finds_nearly_all(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 64)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, exact = (set(nearest_vectors(table, table.where("vec_id % 50 = 0"), factor=f).select("query_id", "vec_id").collect()) for f in (vantage_trees.FACTOR, 1.0))
    assert len(found) == len(exact) == 300 and len(found & exact) >= 270


def test_vector_search_in_empty_tables(spark):
    none, one = spark.createDataFrame([], "vec_id long, embedding array<float>, rank int"), spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert [nearest_vectors(*pair).count() for pair in ((none, one), (one, none), (none, none), (one, one))] == [0, 0, 0, 0]
