"""Periodic runs of words against brute force, on small made-up texts."""

from __future__ import annotations

import random

from barsight.llm.periodic_runs import collapse_runs


def runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = []
        for _ in range(rng.randrange(5)):
            period = [rng.choice(rng.choice(["aé", "abc", "abcdefghijklmnopqrs"])) for _ in range(rng.choice([1, 2, 3, 8, 9, 16, 17, 33, 64, 65]))]
            words += (period * 9)[: rng.randrange(1, 400)]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(1, "a " * 6), (1, "a " * 5), (None, "a b " * 4), (None, None), (400, ""), (401, " \n"), (402, "x" * 200_000), (403, "very long text " * 100_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (r.text or "").split()
        want = runs(words) if len(words) < 10_000 else [(0, 300_000, 3)]
        assert [tuple(x) for x in r.runs] == want
        assert (r.n_words, r.collapsed) == (len(words), collapsed(words, want))
    assert collapse_runs(docs.limit(0)).count() == 0
