"""Remove byte strings that an earlier document already has, by sorting suffixes.

Sorting the suffixes of a whole corpus would move far more than the corpus.  Two
equal strings of ``length`` bytes have the same smallest hashed gram, their
anchor.  So documents first ask which anchors other documents have as well.
Then only the surroundings of those anchors go to the task that has the anchor,
and there the suffixes that begin in them are put in order; equal neighbours
show which strings repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsight.llm.frames import extend, extended
from barsight.llm.rounds import Replies, cuts, fold, in_rounds, messages, pack, pack_flags, pack_sorted, pack_text, unfold, unpack, unpack_flags, unpack_sorted, unpack_text
from barsight.llm.suffix_order import sort_suffixes
from barsight.llm.text_arrays import byte_sums, chunks, every, mix, stretch, utf8

GRAM = 16
ANCHOR_BITS = 48
#: From so many documents on, an anchor's strings are dealt out by their first bytes as well, so no task gets them all.
COMMON = 1000
LEAD = 24
_LAST = np.iinfo(np.int64).max


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, common: int = COMMON) -> DataFrame:
    """Find every byte inside a string of ``length`` UTF-8 bytes that also starts in a document with a smaller id.

    Strings overlap freely, don't cross documents and are judged on the texts as
    given.  Adds ``kept`` (the other bytes, end to end, as binary since a cut can
    part a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    stretches); columns that have these names already give way.

    A null text has no bytes.  Ids are integers.  A document with a null id comes
    after all others, and documents that have the same id don't take from each
    other.  Texts shorter than ``length`` stay whole; an empty table gives an
    empty result.  ``length`` is 24 at least.
    """
    schema = extended(docs.schema, "kept binary, n_bytes long, n_removed long, n_spans long")

    def step(table: pa.Table, block: int, parts: int, replies: Replies) -> pa.Table:
        return _step(table, block, parts, replies, id_column, text_column, length, schema)

    return in_rounds(docs, [id_column, text_column], step, [lambda asked: _shared_anchors(asked, common), lambda asked: _earlier_strings(asked, length)], schema)


def _step(table, block, parts, replies, id_column, text_column, length, schema) -> pa.Table:
    table = table.sort_by(id_column)
    ids = table[id_column].combine_chunks().cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)
    data, bounds = utf8(table[text_column])
    start, size, doc, anchor = _anchored(data, bounds, length)

    order = np.argsort(anchor, kind="stable")
    runs = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]) != 0)
    keys = anchor[order[runs]]
    cut = cuts(keys, parts, ANCHOR_BITS)
    if not replies:
        new = np.diff(doc[order], prepend=-1) != 0
        new[runs] = True
        n_docs = np.add.reduceat(new.astype(np.int64), runs) if len(runs) else np.zeros(0, np.int64)
        return messages(block, 0, [[pack_sorted(keys[a:b]), pack(n_docs[a:b])] for a, b in zip(cut, cut[1:], strict=False)])

    level = np.concatenate([unpack(r[0]) for r in replies[0]])
    level = np.repeat(level, np.diff(runs, append=len(order)))
    order, level = order[level > 0], level[level > 0]
    start, size, doc, anchor = start[order], size[order], doc[order], anchor[order]
    single = level > 1
    if single.any():  # common anchors: every string by itself, sorted with those that begin alike
        apart = _ranges(start[single], size[single])
        owner = np.repeat(doc[single], size[single])
        start, size, doc = np.concatenate([start[~single], apart]), np.concatenate([size[~single], np.ones(len(apart), np.int64)]), np.concatenate([doc[~single], owner])
        lead = _hashes(data, bounds, owner, apart, apart + LEAD) >> np.uint64(64 - ANCHOR_BITS)
        anchor = np.concatenate([anchor[~single], lead])
    whole = _told_apart(data, _hashes(data, bounds, doc, start, start + size + length - 1), start, size + length - 1)
    by = np.lexsort((doc, whole, anchor))
    start, size, doc, anchor, whole = (x[by] for x in (start, size, doc, anchor, whole))
    first = np.ones(len(whole), bool)
    first[1:] = (whole[1:] != whole[:-1]) | (anchor[1:] != anchor[:-1])
    entry = np.cumsum(first) - 1
    sent = np.flatnonzero(first)
    cut = cuts(anchor[sent], parts, ANCHOR_BITS)
    if len(replies) == 1:
        return messages(block, 1, [_strings(data, anchor[x], start[x], size[x], ids[doc[x]], length) for x in np.split(sent, cut[1:-1])])

    n_strings = np.diff(np.append(0, np.cumsum(size[sent]))[cut])
    earlier = np.concatenate([unpack_flags(r[0], n) for r, n in zip(replies[1], n_strings, strict=True)])
    begins = np.cumsum(size[sent]) - size[sent]
    repeated = earlier[_ranges(begins[entry], size)] | np.repeat(ids[doc] > ids[doc[sent]][entry], size)
    at = _ranges(start, size)[repeated]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[at] += 1
    edges[at + length] -= 1
    removed = np.cumsum(edges[:-1], dtype=np.int32 if length > 2**15 else np.int16) > 0
    return extend(table, schema, _result(data, bounds, removed))


def _anchored(data: np.ndarray, bounds: np.ndarray, length: int):
    """Runs of neighbouring strings that have the same anchor: first string, how many, document, anchor."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for a, b in chunks(bounds):
        own = bounds[a : b + 1] - bounds[a]
        least = every(byte_sums(data[bounds[a] : bounds[b]]), GRAM)
        span, width = length - GRAM + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[: max(0, len(least) - width)], least[width:])
            width *= 2
        rest = span - width
        least = np.minimum(least[: max(0, len(least) - rest)], least[rest:])
        least = mix(least) >> np.uint64(64 - ANCHOR_BITS)  # smallest hashes are all small; spread them over the partitions
        inside = np.ones(len(least) + 1, bool)
        for s, e in zip(own.tolist(), own[1:].tolist(), strict=False):
            inside[max(s, e - length + 1) : e] = False
        inside[len(least)] = False
        inside, after = inside[:-1], inside[1:]
        change = np.ones(len(least) + 1, bool)
        np.not_equal(least[1:], least[:-1], out=change[1:-1])
        before = np.concatenate([[False], inside[:-1]])
        start = np.flatnonzero(inside & (~before | change[:-1]))
        end = np.flatnonzero(inside & (~after | change[1:])) + 1
        found.append((start + bounds[a], end - start, a + np.searchsorted(own, start, "right") - 1, least[start]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _hashes(data, bounds, doc, start, end) -> np.ndarray:
    """Hashes of stretches of bytes, each inside its document."""
    out = np.zeros(len(start), np.uint64)
    by = np.argsort(doc, kind="stable")
    for a, b in chunks(bounds):
        own = by[slice(*np.searchsorted(doc[by], [a, b]))]
        if len(own):
            out[own] = stretch(byte_sums(data[bounds[a] : bounds[b]]), start[own] - bounds[a], end[own] - bounds[a])
    return out


def _told_apart(data: np.ndarray, hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The hashes, changed where stretches have the same one by chance, so that equal ones mean equal bytes."""
    while len(hashes):
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        other = first[same]
        unlike = size != size[other]
        again = np.flatnonzero((other != np.arange(len(other))) & ~unlike)
        edges = np.append(0, np.cumsum(size[again]))
        for a, b in chunks(edges):
            rows = again[a:b]
            differ = data[_ranges(start[rows], size[rows])] != data[_ranges(start[other[rows]], size[rows])]
            unlike[rows] = np.logical_or.reduceat(differ, edges[a:b] - edges[a])
        if not unlike.any():
            break
        hashes = np.where(unlike, mix(hashes + np.uint64(1)), hashes)
    return hashes


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many for each."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _strings(data, anchor, start, size, ids, length) -> list[bytes]:
    return [pack_sorted(anchor), pack(size), pack(fold(ids)), pack_text(data[_ranges(start, size + length - 1)])]


def _result(data: np.ndarray, bounds: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    full = np.diff(bounds) > 0

    def count(flags: np.ndarray) -> np.ndarray:
        found = np.zeros(len(full), np.int64)
        if full.any():
            found[full] = np.add.reduceat(flags, bounds[:-1][full], dtype=np.int64)
        return found

    n_removed = count(removed)
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    opens[bounds[:-1][full]] = removed[bounds[:-1][full]]
    kept, ends = data[~removed], np.append(0, np.cumsum(np.diff(bounds) - n_removed)).tolist()
    texts = [kept[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
    return {"kept": pa.array(texts, pa.binary()), "n_bytes": pa.array(np.diff(bounds)), "n_removed": pa.array(n_removed), "n_spans": pa.array(count(opens))}


def _shared_anchors(asked: list[list[bytes]], common: int) -> list[list[bytes]]:
    """For each anchor 0 if a single document has it, 2 if ``common`` or more do, else 1."""
    keys = [unpack_sorted(k) for k, _ in asked]
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    n_docs = np.bincount(inverse, np.concatenate([unpack(n) for _, n in asked]))
    level = (n_docs > 1).astype(np.uint64) + (n_docs >= common)
    return [[pack(x)] for x in np.split(level[inverse], np.cumsum([len(k) for k in keys])[:-1])]


def _earlier_strings(asked: list[list[bytes]], length: int) -> list[list[bytes]]:
    """Which strings a document before the asking one has, by the order of all suffixes that begin near one anchor."""
    anchor = np.concatenate([unpack_sorted(m[0]) for m in asked])
    sizes = [unpack(m[1]).astype(np.int64) for m in asked]
    size = np.concatenate(sizes)
    ids = np.concatenate([unfold(unpack(m[2])) for m in asked])
    data = np.frombuffer(b"".join(unpack_text(m[3]) for m in asked), np.uint8)
    ends = np.cumsum(size + length - 1)
    starts = ends - (size + length - 1)
    whole = _told_apart(data, _hashes(data, np.append(0, ends), np.arange(len(size)), starts, ends), starts, size + length - 1)
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    earliest = np.full(len(first), _LAST)
    np.minimum.at(earliest, same, ids)

    # Only where surroundings of one anchor differ do their strings have to be put in order.
    _, kind, others = np.unique(anchor[first], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(others[kind] > 1)
    begins = np.cumsum(size[first]) - size[first]
    of_string = np.repeat(earliest, size[first])
    if len(mixed):
        where = _ranges(begins[mixed], size[first[mixed]])
        order, rank = sort_suffixes(data, _ranges(starts[first[mixed]], size[first[mixed]]), length)
        least = np.full(len(order), _LAST)
        np.minimum.at(least, rank, of_string[where[order]])
        of_string[where[order]] = least[rank]
    earlier = of_string[_ranges(begins[same], size)] < np.repeat(ids, size)
    return [[pack_flags(x)] for x in np.split(earlier, np.cumsum([int(s.sum()) for s in sizes])[:-1])]
