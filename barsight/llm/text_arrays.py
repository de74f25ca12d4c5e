"""Whole text columns as numpy arrays: bytes, word spans and hashes of any stretch.

Hashes come from one running sum per chunk of texts, so the hash of every word,
and of every run of words or bytes, costs a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 << 10
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C13
_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one more entry than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes together; a longer text is a range of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        base = _BASE if name == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def running(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``stretch`` takes the hash of any stretch of the 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return sums


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``start`` to before ``end``; equal stretches hash alike wherever they stand."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start])


def every(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of ``length`` values, by start."""
    n = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:n]) * _power("down", len(sums))[:n])


def byte_sums(data: np.ndarray) -> np.ndarray:
    return running(_VALUES[data])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without ASCII white space), and where each text's words start."""
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[data], out=word[1:-1])
    starts_here = word[1:-1] & ~word[:-2]
    ends_here = word[1:-1] & ~word[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts_here[inner] = word[1:-1][inner]
    ends_here[inner - 1] = word[1:-1][inner - 1]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, its first byte, and where each text's words start; ``lower`` puts A-Z in lower case."""
    hashes, starts, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for a, b in chunks(bounds):
        part = data[bounds[a] : bounds[b]]
        start, end, first = word_spans(part, bounds[a : b + 1] - bounds[a])
        hashes.append(stretch(byte_sums(LOWER[part] if lower else part), start, end))
        starts.append(start + bounds[a])
        firsts.append(first[1:] + firsts[-1][-1])
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(firsts)
