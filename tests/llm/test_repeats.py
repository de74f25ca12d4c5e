"""Removal of repeats against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barsight.llm.repeated_bytes import _strings, _told_apart, remove_repeated_bytes
from barsight.llm.repeated_passages import remove_repeated_passages
from barsight.llm.suffix_order import sort_suffixes


def repeats(rows, units, length):
    """For each document, which of its units lie in a stretch that starts in one with a smaller id."""
    first, out = {}, {}
    for number, text in sorted(rows, key=lambda r: r[0]):
        own = units(text or "")
        covered = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first.setdefault(tuple(own[i : i + length]), number) < number:
                covered[i : i + length] = [True] * length
        out[number] = (own, covered)
    return out


def texts(seed: int, pieces: list[str]) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.choice([0, 3, 40, 300])))) for i in range(40)]
    rows += [(40 + i, rows[rng.randrange(40)][1][rng.randrange(9) :][:200] + rows[rng.randrange(40)][1][5:]) for i in range(50)]
    return [*rows, (90, None), (-3, rows[7][1])]


def test_passages(spark):
    rows = texts(1, ["ab ", "é ", "xyz\n", "q \t", "A "])
    want = repeats(rows, lambda t: t.split(), 10)
    for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=10).collect():
        own, covered = want[r.doc_id]
        assert (r.n_words, r.n_removed) == (len(own), sum(covered))
        assert (r.text or "").split() == [w for w, c in zip(own, covered) if not c]


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_bytes(spark, common):
    rows = texts(2, ["ab", "é", "xyz ", "q"])
    want = repeats(rows, lambda t: t.encode(), 50)
    for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), common=common).collect():
        own, covered = want[r.doc_id]
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(own), sum(covered), spans)
        assert bytes(r.kept) == bytes(b for b, c in zip(own, covered) if not c)


def test_suffix_order():
    rng = random.Random(3)
    data = np.frombuffer(bytes(rng.choice(b"ab") for _ in range(1500)) * 2, np.uint8)
    order, rank = sort_suffixes(data, np.arange(len(data) - 50), 50)
    found = [data[i : i + 50].tobytes() for i in order]
    assert found == sorted(found)
    assert all((rank[i] == rank[i - 1]) == (found[i] == found[i - 1]) for i in range(1, len(found)))


def test_equal_hashes_of_different_bytes_are_told_apart():
    data = np.frombuffer(b"abcabdabcxyabcabd", np.uint8)
    start, size = np.array([0, 3, 6, 9, 11, 14]), np.array([3, 3, 3, 2, 3, 3])
    found = _told_apart(data, np.full(6, 7, np.uint64), start, size)
    texts = [data[a : a + n].tobytes() for a, n in zip(start, size)]
    assert all((found[i] == found[j]) == (texts[i] == texts[j]) for i in range(6) for j in range(6))


def test_strings_of_prose_travel_in_half_their_bytes():
    # Made-up prose: random words of a small vocabulary.
    rng = random.Random(4)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    data = np.frombuffer(" ".join(rng.choice(words) for _ in range(30000)).encode(), np.uint8)
    start = np.sort(np.array(rng.sample(range(len(data) - 80), 2000)))
    size = np.full(2000, 18)
    message = _strings(data, np.arange(2000, dtype=np.uint64), start, size, np.arange(2000), 50)
    assert sum(map(len, message)) < (size + 49).sum() / 2
