"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: plane b holds bit b of all fingerprints in
a row, so one XOR compares bit b of 64 pairs, carry-save counters add up 64
distances at once, and words whose pairs have all gone beyond the radius drop out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.components import component_roots
from barsight.llm.frames import extend, extended
from barsight.llm.text_arrays import LOWER, utf8
from barsight.sources.catalog import stage_table

#: Fingerprints that agree in one band are compared in groups of at most about this many.
GROUP = 20_000
#: About so many others each fingerprint is compared with for every set of bits.
CROWD = 16


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, radius: int = 3, group: int = GROUP, crowd: int = CROWD) -> DataFrame:
    """Per document its SimHash ``fingerprint`` (64 bits as a long) and ``component_id``.

    A document's component is the smallest id that it reaches over links between
    fingerprints that differ in ``radius`` bits or fewer.  Returns the id column
    and these two.  A text without words, null included, has fingerprint zero and
    links like any other.  Null ids get the component of their fingerprint and
    give none their name, unless no member has an id: then it is null.  Repeated
    rows are returned as often as they occur.
    """
    prints = stage_table(fingerprints(docs.select(id_column, text_column), text_column, words).drop(text_column), "fingerprints")
    kinds = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    roots = component_roots(near_fingerprints(kinds.select("fingerprint"), radius, group, crowd))
    linked = kinds.join(roots, kinds.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(linked.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(id_column, "fingerprint", "component_id")


def fingerprints(docs: DataFrame, text_column: str = "text", words: int = 3) -> DataFrame:
    """Add the SimHash of each text's word shingles, by their XXH64 with seed 42; A-Z count as lower case."""
    schema = extended(docs.schema, "fingerprint long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(text_column))
            data = LOWER[data].tobytes()
            values = [_simhash(data[a:b].split(), words) for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
            yield from extend(batch, schema, {"fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))}).to_batches()

    return docs.mapInArrow(run, schema)


def _simhash(tokens: list[bytes], words: int) -> int:
    if not tokens:
        return 0
    text = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], 42) for a, b in zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[a : a + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def band_masks(radius: int, bands: int) -> list[int]:
    """Sets of bits of which two fingerprints within the radius agree in one at least.

    The bits are cut into ``bands`` bands.  So many differing bits touch ``radius`` bands
    at most, and every choice of the others is a set.
    """
    edges = [64 * i // bands for i in range(bands + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(single, bands - radius)]


def enough_bands(radius: int, n: int, crowd: int = CROWD) -> int:
    """The fewest bands with which ``n`` evenly spread fingerprints come to ``crowd`` for each value of a set's bits."""
    bands = radius + 1
    while n > crowd << min(mask.bit_count() for mask in band_masks(radius, bands)):
        bands += 1
    return bands


def near_fingerprints(kinds: DataFrame, radius: int, group: int = GROUP, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the radius of each other, without every pair.

    Fingerprints are compared where they agree in a set of bits (``band_masks``).  The
    sets grow with the number of fingerprints, so each is compared with about as many
    others at any size.  A value that too many fingerprints have is split, and each
    pair of parts is compared in a task of its own.
    """
    masks = band_masks(radius, enough_bands(radius, kinds.count(), crowd))
    values = [F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))) for mask in masks]
    bands = kinds.select("fingerprint", F.posexplode(F.array(*values)).alias("band", "value"))
    crowds = bands.groupBy("band", "value").count().where(F.col("count") > group).select("band", "value", F.ceil(F.col("count") / group).cast("int").alias("split"))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("split"))
    cells = F.when(F.col("split").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(F.sequence(F.lit(0), F.col("split") - 1), lambda j: F.least(mine, j) * F.col("split") + F.greatest(mine, j)))
    dealt = bands.join(crowds, ["band", "value"], "left").select("band", "value", F.explode(cells).alias("cell"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _whole_groups(batches):
            a, b = bit_sliced_links(prints, keys, radius)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("band", "value", "cell").sortWithinPartitions("band", "value", "cell").mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], enough: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in pieces that part no group: the groups' numbers and the fingerprints."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)]))
        if sum(x.shape[1] for x in held) >= enough:
            rows = np.concatenate(held, axis=1)
            last = int(np.argmax((rows[:3] == rows[:3, -1:]).all(axis=0)))
            held = [rows[:, last:]]
            if last:
                yield _numbered(rows[:, :last])
    if held:
        yield _numbered(np.concatenate(held, axis=1))


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.zeros(rows.shape[1], np.int64)
    new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
    return np.cumsum(new), rows[3].view(np.uint64)


def bit_sliced_links(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the fingerprints of each group that lie within the radius: every one but a root gets one link.

    ``groups`` ascends.  Fingerprints k places apart are compared for k = 1, 2 ...,
    for all groups that are large enough at once.
    """
    n = len(prints)
    words = (n + 63) // 64
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(np.ascontiguousarray(prints).view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.zeros((64, 2 * words + 2), np.uint64)
    planes[:, :words] = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    del bits
    after = np.searchsorted(groups, groups, "right") - np.arange(n) - 1
    root = np.arange(n)
    alive = np.arange(n)
    counters = max(1, int(radius).bit_length())
    for k in range(1, int(after.max(initial=0)) + 1):
        alive = alive[after[alive] >= k]
        pairs = np.zeros(words * 64, np.uint8)
        pairs[alive] = 1
        within = np.packbits(pairs, bitorder="little").view(np.uint64)
        at = np.flatnonzero(within)
        within = within[at]
        step, shift = k // 64, np.uint64(k % 64)
        carry = [np.zeros(len(at), np.uint64) for _ in range(counters)]
        for b in range(64):
            plane = planes[b]
            other = plane[at + step]
            if shift:
                other = (other >> shift) | (plane[at + step + 1] << (np.uint64(64) - shift))
            differ = plane[at] ^ other
            for c in range(counters):
                carry[c], differ = carry[c] ^ differ, carry[c] & differ
            within &= ~differ
            if b % 8 == 7:
                over = _beyond(carry, radius)
                open_ = np.flatnonzero(within & ~over)
                if not len(open_):
                    at = at[:0]
                    break
                if len(open_) < len(at):
                    at, within, carry = at[open_], within[open_], [x[open_] for x in carry]
        if len(at):
            found = np.unpackbits((within & ~_beyond(carry, radius)).view(np.uint8), bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(found)
            first = at[word] * 64 + bit
            _unite(root, first, first + k)
    child = np.flatnonzero(root != np.arange(n))
    return prints[child], prints[root[child]]


def _beyond(carry: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the counted distances exceed the radius."""
    more, equal = np.zeros_like(carry[0]), ~np.zeros_like(carry[0])
    for c in reversed(range(len(carry))):
        if radius >> c & 1:
            equal &= carry[c]
        else:
            more |= equal & carry[c]
            equal &= ~carry[c]
    return more


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair; afterwards every entry is its tree's smallest member."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]
