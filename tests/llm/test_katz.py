"""The backoff model against a direct one in plain Python, on small made-up texts."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsight.llm.katz import discounted, discounts, distinct, katz_scores
from barsight.llm.queries import run_language_model_scores
from barsight.llm.rounds import in_stored_rounds, messages


class Direct:
    def __init__(self, rows, order):
        self.order, self.count = order, [Counter() for _ in range(order + 1)]
        self.past, self.follow = [Counter() for _ in range(order + 1)], [defaultdict(list) for _ in range(order + 1)]
        for text in rows:
            x = self.tokens(text)
            for p in range(1, len(x)):
                for n in range(1, order + 1):
                    self.count[n][tuple(x[max(0, p - n + 1) : p + 1])] += 1
        for n in range(1, order + 1):
            for gram, c in self.count[n].items():
                self.past[n][gram[:-1]] += c
                self.follow[n][gram[:-1]].append(gram[-1])
        self.factors = [discounts(np.array([Counter(c.values())[r] for r in range(1, 7)])) for c in self.count]

    def tokens(self, text):
        return ["<s>", *text.lower().split(), "</s>"]

    def star(self, n, c):
        return float(discounted(np.array([c]), self.factors[n])[0])

    def chance(self, word, history, n):
        total = sum(self.count[1].values())
        if n == 1:
            c = self.count[1][(word,)]
            return (self.star(1, c) if c else sum(c - self.star(1, c) for c in self.count[1].values())) / total
        h = history[-(n - 1) :]
        if not self.past[n][h]:
            return self.chance(word, history, n - 1)
        if c := self.count[n][(*h, word)]:
            return self.star(n, c) / self.past[n][h]
        left = sum(self.count[n][(*h, w)] - self.star(n, self.count[n][(*h, w)]) for w in self.follow[n][h]) / self.past[n][h]
        return left / (1 - sum(self.chance(w, history, n - 1) for w in self.follow[n][h])) * self.chance(word, history, n - 1)

    def score(self, text):
        x = self.tokens(text)
        return sum(math.log10(self.chance(x[p], tuple(x[max(0, p - self.order + 1) : p]), self.order)) for p in range(1, len(x)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") if rng.random() < 0.8 else rng.choice("KLMNOP") * rng.randrange(1, 4)
    rows = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 5, 40])))) for i in range(60)]
    direct = Direct([text for i, text in rows if i % 10], order)
    words = [w for (w,) in direct.count[1]] + ["never seen"]
    for history in (("<s>",), ("a",), ("b", "c")):
        assert math.isclose(sum(direct.chance(w, history, order) for w in words), 1, rel_tol=1e-9)
    for r in katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0, order=order).collect():
        assert math.isclose(r.score, direct.score(r.text), rel_tol=1e-9)
        assert r.n_tokens == len(r.text.split()) + 1
        assert r.n_known == sum(direct.count[1][(w,)] > 0 for w in direct.tokens(r.text)[1:])


def test_documents_are_scored_by_two_preceding_words(spark, tmp_path):
    # Made-up texts in which only the word before last tells what follows "x".
    rows = [(i, "a x b c x d " * (1 + i % 4)) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in run_language_model_scores(spark, str(tmp_path)).collect()}
    direct = Direct([text for i, text in rows if not found[i].held_out], 3)
    assert all(math.isclose(found[i].score, direct.score(text), rel_tol=1e-9) for i, text in rows)


def test_rounds_leave_no_shuffle_files(spark, tmp_path):
    rng = random.Random(3)
    # Made-up texts with about as many different pairs and triples as words.
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 9999}" for _ in range(3000))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folders = [Path(str(d)) for d in spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {f: f.stat().st_size for d in folders for f in d.glob("*/shuffle_*.data") if f.exists()}
    before = shuffled()
    katz_scores(docs, F.col("doc_id") % 10 == 0).write.parquet(str(tmp_path / "scores"))
    size = sum(len(text) for _, text in rows)
    for _ in range(100):  # files are removed in the background
        left = sum(n for f, n in shuffled().items() if f not in before)
        if left < 2 * size:
            break
        time.sleep(0.1)
    assert 0 < left < 2 * size


def test_rounds_that_need_no_answers_get_none(spark):
    def step(table, block, parts, number, replies):
        if number < 3:
            return messages(block, number, [[bytes([len(replies)])]] * parts)
        return pa.table({"heard": [[reply[0][0][0] for reply in replies]]})

    docs = spark.createDataFrame([(i,) for i in range(50)], "doc_id long")
    found = in_stored_rounds(docs, ["doc_id"], step, [list] * 3, "heard array<long>", unaided=2)
    assert {tuple(r.heard) for r in found.collect()} == {(0, 0, 2)}


def test_distinct():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**64, 500, np.uint64)
    for hashes in (keys[:0], keys, rng.choice(keys, 5000), rng.choice(keys, 5000) ^ rng.integers(0, 4, 5000, np.uint64)):
        unique, first, same = distinct(hashes)
        assert (unique == np.unique(hashes)).all()
        assert (hashes[first] == unique).all() and (unique[same] == hashes).all()
