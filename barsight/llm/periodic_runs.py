"""Find stretches of words that repeat themselves at least four times, and collapse them.

A run is a stretch in which every word equals the one a period later.  Short
periods are found by comparing each word with the one so many places on.  For longer
ones, each scale takes the stretches of a power of two of words and keeps those
whose hash is the least of some window as wide.  Inside a run such minimizers come
back exactly one period later, so two that are equal and near each other are the
seed of a run, which is then extended word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsight.llm.frames import extend, extended
from barsight.llm.text_arrays import chunks, every, mix, running, utf8

#: A run is at least so many periods long, and at least so many words.
REPEATS, SHORTEST = 4, 6
#: Periods up to this power of two are found by direct comparison.
SHORT = 8
CHUNK_BYTES = 4 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add every periodic run of words in the texts, and the words that stay when each run keeps its first period.

    Words are runs without ASCII white space and are compared as they are.  A run
    is a stretch with smallest period q of at least 4 q words, and at least 6, that
    can't grow on either side.  Adds ``n_words``, ``runs`` (start, length and period
    in words, by start, then period) and ``collapsed`` (the words that are in no
    run beyond its first period, joined by one space); columns that have these names
    already give way.

    Null and empty texts have no words, no runs and an empty ``collapsed``.  Every row
    is judged by itself, so repeated rows and missing ids make no difference, and an
    empty table gives an empty result.  A text has to fit in a task's memory.
    """
    schema = extended(docs.schema, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(text_column))
            for a, b in chunks(bounds, CHUNK_BYTES):
                raw = data[bounds[a] : bounds[b]].tobytes()
                own = (bounds[a : b + 1] - bounds[a]).tolist()
                texts = [raw[s:e].split() for s, e in zip(own, own[1:], strict=False)]
                yield from extend(batch.slice(a, b - a), schema, _judged(texts)).to_batches()

    return docs.mapInArrow(run, schema)


def _judged(texts: list[list[bytes]]) -> dict[str, pa.Array]:
    runs = runs_of_texts(texts)
    collapsed = []
    for words, own in zip(texts, runs, strict=True):
        if len(own):
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        collapsed.append(b" ".join(words))
    flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    offsets = np.append(0, np.cumsum([len(own) for own in runs])).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(column) for column in np.ascontiguousarray(flat.T)], fields=list(_RUN))
    return {"n_words": pa.array([len(words) for words in texts], pa.int64()), "runs": pa.ListArray.from_arrays(pa.array(offsets), structs), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Each text's runs as rows of start, length and period."""
    by_size = sorted(range(len(texts)), key=lambda i: -len(texts[i]))  # so the texts that a scale needs come first
    sizes = np.array([len(texts[i]) for i in by_size], np.int64)
    numbers: defaultdict[bytes, int] = defaultdict(count(len(texts)).__next__)
    words = np.fromiter((n for k, i in enumerate(by_size) for n in (*[numbers[word] for word in texts[i]], k)), np.int64, int(sizes.sum()) + len(texts))
    ends = np.cumsum(sizes + 1)

    found = [_direct(words, period) for period in range(1, SHORT + 1)]
    scale = 2 * SHORT
    values = mix(words.view(np.uint64) + np.uint64(1))
    while n_texts := int(np.searchsorted(-sizes, -REPEATS * (scale // 2 + 1), "right")):
        end = int(ends[n_texts - 1])
        found.append(_extended(words, *_seeds(values[:end], scale)))
        scale *= 2
    runs = np.concatenate(found)

    # A run's multiples of its period span the same words; the least is the period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    of = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - sizes - 1)[of]
    out = [runs[:0]] * len(texts)
    for k in np.unique(of):
        out[by_size[k]] = runs[slice(*np.searchsorted(of, [k, k + 1]))]
    return out


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """All stretches with this period that are long enough."""
    same = np.flatnonzero(words[period:] == words[:-period])
    first = np.flatnonzero(np.diff(same, prepend=-2) != 1)
    length = np.diff(first, append=len(same)) + period
    long = length >= max(SHORTEST, REPEATS * period)
    return np.stack([same[first[long]], length[long], np.full(int(long.sum()), period)], axis=1)


def _seeds(values: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal minimizers that follow each other at more than half the scale and at most the scale, and how far."""
    hashes = every(running(values), scale)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.zeros(max(0, len(hashes) - scale + 1) + 2 * (scale - 1), np.uint64)
    least[scale - 1 : len(least) - scale + 1] = _sliding(np.minimum, hashes, scale)
    chosen = np.flatnonzero(_sliding(np.maximum, least, scale)[: len(hashes)] == hashes)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    lag = np.diff(chosen)
    pairs = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (2 * lag > scale) & (lag <= scale)
    return chosen[:-1][pairs], lag[pairs]


def _sliding(least, values: np.ndarray, width: int) -> np.ndarray:
    """The least (or greatest) of every window; the width is a power of two."""
    step = 1
    while step < width:
        values = least(values[:-step], values[step:]) if len(values) > step else values[:0]
        step *= 2
    return values


def _extended(words: np.ndarray, place: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """The longest stretch around each seed that keeps its period, where it is long enough."""
    by = np.lexsort((place, lag))
    place, lag = place[by], lag[by]
    back, n = words[::-1], len(words)
    runs, reached = [], (0, 0)
    for a, q in zip(place.tolist(), lag.tolist(), strict=True):
        if reached[0] == q and a < reached[1]:
            continue
        start, end = a - _alike(back, n - a - q, n - a), a + q + _alike(words, a, a + q)
        reached = (q, end - q)
        if end - start >= REPEATS * q:
            runs.append((start, end - start, q))
    return np.array(runs, np.int64).reshape(-1, 3)


def _alike(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from the later ``b`` on."""
    n, size = 0, 64
    while True:
        ahead = words[b + n : b + n + size]
        differ = np.flatnonzero(words[a + n : a + n + len(ahead)] != ahead)
        if len(differ) or len(ahead) < size:
            return n + int(differ[0] if len(differ) else len(ahead))
        n, size = n + size, 2 * size
