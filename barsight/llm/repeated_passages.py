"""Remove word passages that an earlier document already has, by fixed-block anchors.

A passage of ``length`` words that two documents share holds a whole reference
block of half that length wherever the passage stands, if every document is cut
into such blocks end to end.  So the blocks are indexed, every rolling window of
a block's length probes the index, and only around the hits are full passages
compared.  Overlapping passages join up to maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsight.llm.frames import extend, extended
from barsight.llm.rounds import Replies, cuts, fold, in_rounds, messages, pack, pack_flags, pack_sorted, unfold, unpack, unpack_flags, unpack_sorted
from barsight.llm.text_arrays import every, running, utf8, word_hashes

#: Probes carry this many bits of their hash; what matches by chance goes when passages are compared.
PROBE_BITS = 48
_LAST = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Cut out every word inside a ``length``-word passage that also starts in a document with a smaller id.

    Words are runs without ASCII white space and are compared as they are.  All
    passages are judged on the texts as given.  The text column keeps what is
    left, with the white space before and after it; ``n_words`` and ``n_removed``
    are added (columns that have these names already give way).

    A null text stays null and has no words.  Ids are integers.  A document
    with a null id comes after all others, so it loses its repeats of them and
    takes none from anyone.  Documents that have the same id don't take from each
    other.  Empty texts and texts shorter than ``length`` words stay as they are,
    and an empty table gives an empty result.
    """
    schema = extended(docs.schema, "n_words long, n_removed long")

    def step(table: pa.Table, block: int, parts: int, replies: Replies) -> pa.Table:
        return _step(table, block, parts, replies, id_column, text_column, length, schema)

    return in_rounds(docs, [id_column, text_column], step, [_shared_blocks, _earlier_passages], schema)


def _step(table, block, parts, replies, id_column, text_column, length, schema) -> pa.Table:
    table = table.sort_by(id_column)
    ids = table[id_column].combine_chunks().cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)
    data, bounds = utf8(table[text_column])
    hashes, starts, firsts = word_hashes(data, bounds)
    doc = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(firsts))
    left = firsts[1:][doc] - np.arange(len(doc))
    sums = running(hashes)
    size = (length + 1) // 2

    at = np.flatnonzero(left >= size)
    probes = (every(sums, size) >> np.uint64(64 - PROBE_BITS))[at] if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(probes, kind="stable")
    probes, at = probes[order], at[order]
    runs = np.flatnonzero(np.diff(probes, prepend=~probes[:1]) != 0)
    keys = probes[runs]
    cut = cuts(keys, parts, PROBE_BITS)
    if not replies:
        lengths = np.diff(runs, append=len(at))
        reference = np.logical_or.reduceat((at - firsts[doc[at]]) % size == 0, runs) if len(runs) else np.zeros(0, bool)
        several = doc[at[runs]] != doc[at[runs + lengths - 1]]
        return messages(block, 0, [[pack_sorted(keys[a:b]), pack_flags(reference[a:b]), pack_flags(several[a:b])] for a, b in zip(cut, cut[1:], strict=False)])

    shared = np.concatenate([unpack_flags(r[0], b - a) for r, a, b in zip(replies[0], cut, cut[1:], strict=False)])
    hits = np.zeros(len(doc) + 1, np.int32)
    hits[at[np.repeat(shared, np.diff(runs, append=len(at)))] + 1] = 1
    hits = np.cumsum(hits, dtype=np.int32)
    inside = length - size + 1
    near = np.flatnonzero((left >= length) & (hits[np.minimum(np.arange(len(doc)) + inside, len(doc))] > hits[: len(doc)]))
    keys, first, inverse = np.unique(every(sums, length)[near] if len(near) else np.zeros(0, np.uint64), return_index=True, return_inverse=True)
    earliest = ids[doc[near[first]]]
    cut = cuts(keys, parts)
    if len(replies) == 1:
        return messages(block, 1, [[pack_sorted(keys[a:b]), pack(fold(earliest[a:b]))] for a, b in zip(cut, cut[1:], strict=False)])

    elsewhere = np.concatenate([unpack_flags(r[0], b - a) for r, a, b in zip(replies[1], cut, cut[1:], strict=False)])
    repeated = near[elsewhere[inverse] | (ids[doc[near]] > earliest[inverse])]
    edges = np.zeros(len(doc) + 1, np.int32)
    edges[repeated] += 1
    edges[repeated + length] -= 1
    removed = np.cumsum(edges[:-1]) > 0
    n_removed = np.bincount(doc[removed], minlength=len(ids))
    return extend(table, schema, {"n_words": pa.array(np.diff(firsts)), "n_removed": pa.array(n_removed), text_column: _without(table[text_column], data, bounds, starts, firsts, removed, n_removed)})


def _without(column, data, bounds, starts, firsts, removed, n_removed) -> pa.Array:
    """The texts without the removed words and the white space after each."""
    texts = column.cast(pa.binary()).to_pylist()
    for d in np.flatnonzero(n_removed):
        a, b = firsts[d], firsts[d + 1]
        lengths = np.diff(starts[a:b], prepend=bounds[d], append=bounds[d + 1])
        texts[d] = data[bounds[d] : bounds[d + 1]][~np.repeat(np.concatenate([[False], removed[a:b]]), lengths)].tobytes()
    return pa.array(texts, pa.binary()).cast(pa.string())


def _shared_blocks(asked: list[list[bytes]]) -> list[list[bytes]]:
    """Which probes match a reference block and come from more than one document."""
    keys = [unpack_sorted(k) for k, _, _ in asked]
    sizes = [len(k) for k in keys]
    _, inverse, blocks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    reference, several = np.zeros(len(blocks), bool), blocks > 1
    at = 0
    for (_, is_reference, in_several), n in zip(asked, sizes, strict=True):
        own = inverse[at : at + n]
        reference[own] |= unpack_flags(is_reference, n)
        several[own] |= unpack_flags(in_several, n)
        at += n
    return [[pack_flags(x)] for x in np.split((reference & several)[inverse], np.cumsum(sizes)[:-1])]


def _earlier_passages(asked: list[list[bytes]]) -> list[list[bytes]]:
    """Which passages a document of another block has that comes before the asking block's first."""
    keys = [unpack_sorted(k) for k, _ in asked]
    ids = np.concatenate([unfold(unpack(i)) for _, i in asked])
    unique, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    earliest = np.full(len(unique), _LAST)
    np.minimum.at(earliest, inverse, ids)
    return [[pack_flags(x)] for x in np.split(earliest[inverse] < ids, np.cumsum([len(k) for k in keys])[:-1])]
