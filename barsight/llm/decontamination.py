"""Find benchmark passages in documents with an Aho-Corasick automaton over words.

Every passage of so many words holds a whole block of half as many, where each item is
cut into such blocks end to end.  So the automaton has a state for about each word of
the benchmark, however many passages overlap there.  It scans a text once, and around
the blocks that it finds, whole passages are looked up and compared word by word.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.frames import extend, extended
from barsight.llm.text_arrays import every, mix, running, utf8
from barsight.sources.catalog import stage_table

#: Bytes of benchmark text that are looked for in one scan; a worker takes about 50 times as many for them.
AUTOMATON_BYTES = 16 << 20

_SPAN = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
#: A-Z in lower case; 0-9, a-z and all beyond ASCII stay; the rest parts words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_built: dict[str, "Passages"] = {}


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = 10, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Find every run of ``window`` words of a benchmark item in the documents.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with
    A-Z in lower case.  An item of fewer words counts as one run; one without
    words is never found.  Adds ``n_words``, ``n_hit`` (words inside any run
    found), ``items`` (ids of the items found, as text, sorted), ``spans`` (the
    hit stretches: first and last word, and start and end character in the text as
    it is) and ``contaminated``; columns that have these names already give way.

    The items make one automaton, which scans each text once; only a benchmark of more
    than ``automaton_bytes`` is taken in several parts, with one scan for each.
    Null texts have no words.  Items with a null id are found but not listed, and
    items that share an id are listed once.  Empty tables are fine on either side.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / automaton_bytes))
    schema = extended(docs.schema, "n_words long, n_hit long, items array<string>, spans array<struct<first_word:long,last_word:long,start:long,end:long>>, contaminated boolean")
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        docs = docs.mapInArrow(_scanner([tuple(row) for row in mine], window, text_column, schema, part > 0), schema)
        if part < parts - 1:
            docs = stage_table(docs, "scanned")
    return docs


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class Passages:
    """The benchmark's runs of ``window`` words, and the automaton that leads to them."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self.window, self.block = window, (window + 1) // 2
        self.names = [name for name, _ in items]
        texts = [_words(text.encode()) for _, text in items]
        self.numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)), 1)}
        # What the automaton finds: the items that are this and no more, and for blocks None among them.
        patterns: dict[tuple[int, ...], set[int | None]] = {}
        self.words, starts, of = [], [], []
        for i, text in enumerate(texts):
            own = [self.numbers[word] for word in text]
            if len(own) >= window:
                for a in range(0, len(own) - self.block + 1, self.block):
                    patterns.setdefault(tuple(own[a : a + self.block]), set()).add(None)
                starts.append(np.arange(len(own) - window + 1) + len(self.words))
                of.append(np.full(len(own) - window + 1, i))
                self.words += own
            elif own:
                patterns.setdefault(tuple(own), set()).add(i)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, found in patterns.items():
            self.automaton.add_word(words, (len(words), None in found, found - {None}))
        self.automaton.make_automaton()
        self.empty = not patterns
        self.words = np.array(self.words, np.int64)
        self.starts, self.of = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, of))
        hashes = self._hashes(self.words)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)
        by = np.argsort(hashes, kind="stable")
        self.hashes, self.starts, self.of = hashes[by], self.starts[by], self.of[by]

    def _hashes(self, words: np.ndarray) -> np.ndarray:
        return every(running(mix(words.view(np.uint64))), self.window)

    def find(self, text: list[bytes]) -> tuple[np.ndarray, set[str]] | None:
        """Which of the text's words lie in runs of the benchmark, and of which items; None if none does."""
        numbers = tuple(map(self.numbers.get, text, repeat(0)))
        found = list(self.automaton.iter(numbers))
        if not found:
            return None
        edges, near, items = np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, np.int64), set()
        for end, (size, is_block, whole) in found:
            if is_block:  # runs around it start from here to the block's own start
                near[max(0, end + 1 - self.window)] += 1
                near[end + 2 - size] -= 1
            if whole:
                items |= whole
                edges[end + 1 - size] += 1
                edges[end + 1] -= 1
        at = np.flatnonzero(np.cumsum(near)[: max(0, len(text) - self.window + 1)])
        if len(at):
            words = np.array(numbers, np.int64)
            hashes = self._hashes(words)[at]
            first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
            at, first, last = at[last > first], first[last > first], last[last > first]
            step = np.arange(self.window)
            same = (words[at[:, None] + step] == self.words[self.starts[first][:, None] + step]).all(axis=1)
            at, first, last = at[same], first[same], last[same]
            for a, b in set(zip(first.tolist(), last.tolist(), strict=True)):
                items.update(self.of[a:b].tolist())
            edges[at] += 1
            edges[at + self.window] -= 1
        if not items:
            return None
        return np.cumsum(edges[:-1]) > 0, {self.names[i] for i in items} - {None}


def _scanner(items: list[tuple[str | None, str]], window: int, text_column: str, schema, again: bool):
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _built:
            _built.clear()
            _built[name] = Passages(items, window)
        for batch in batches:
            yield from _scanned(batch, _built[name], text_column, schema, again).to_batches()

    return run


def _scanned(batch, passages: Passages, text_column, schema, again) -> pa.Table:
    data, bounds = utf8(batch.column(text_column))
    raw = data.tobytes()
    n_words, n_hit, items, spans = [], [], [], []
    for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
        words = _words(raw[a:b])
        found = passages.find(words) if words and not passages.empty else None
        hit, names = found or (None, set())
        if again and (known := batch.column("spans")[i].as_py()):
            hit = np.zeros(len(words), bool) if hit is None else hit
            for span in known:
                hit[span["first_word"] : span["last_word"] + 1] = True
            names = names.union(batch.column("items")[i].as_py())
        n_words.append(len(words))
        n_hit.append(0 if hit is None else int(hit.sum()))
        items.append(sorted(names))
        spans.append([] if hit is None else _spans(hit, raw[a:b]))
    return extend(batch, schema, {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "items": pa.array(items, pa.list_(pa.string())), "spans": pa.array(spans, pa.list_(_SPAN)), "contaminated": pa.array([n > 0 for n in n_hit], pa.bool_())})


def _spans(hit: np.ndarray, text: bytes) -> list[dict[str, int]]:
    """Hit stretches of words, and where they stand in the text, counted in characters."""
    word = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    starts = np.flatnonzero(word & ~np.append(False, word[:-1]))
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    characters = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    first = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
    last = np.flatnonzero(hit & ~np.append(hit[1:], False))
    return [{"first_word": int(a), "last_word": int(b), "start": int(characters[starts[a]]), "end": int(characters[ends[b]])} for a, b in zip(first, last, strict=True)]
