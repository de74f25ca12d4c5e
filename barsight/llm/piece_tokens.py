"""Encode and decode texts with merge-type SentencePiece vocabularies.

A text starts as single characters.  An agenda holds the adjacent pairs that make
a piece of the vocabulary, best score first and then from the left; the first
pair is merged and its new neighbours join the agenda, until none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from barsight.llm.frames import extend, extended

SPACE = "▁"
#: Words whose pieces a task remembers at most.
MEMORY = 400_000

#: Words up to this length are encoded many at a time.
TOGETHER = 40
#: Symbols from here on are characters that are no piece.
BEYOND = 1 << 24
NONE = np.iinfo(np.int64).max

_loaded: dict[bytes, "PieceEncoder"] = {}


def encode_pieces(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Add each text's piece ids (``ids``) and what they decode to (``decoded``).

    ``model`` is the content of a SentencePiece model file of type BPE that
    leaves characters as they are.  No begin or end ids are set.  Every text is
    encoded by the sentencepiece library as well, and a difference is an error.
    Null and empty texts have no ids and decode to the empty text.  Columns called
    ``ids`` or ``decoded`` give way.
    """
    schema = extended(docs.schema, "ids array<int>, decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _loaded:
            _loaded.clear()
            _loaded[model] = PieceEncoder(model)
        encoder = _loaded[model]
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                rows = batch.slice(a, 500)
                texts = [text or "" for text in rows.column(text_column).to_pylist()]
                ids = encoder.encode_all(texts)
                if [x.tolist() for x in ids] != encoder.library.encode(texts, num_threads=1):
                    raise ValueError("the pieces differ from the sentencepiece library's")
                decoded = [encoder.library.decode(x.tolist()) if len(x) else "" for x in ids]
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield from extend(rows, schema, {"ids": lists, "decoded": pa.array(decoded, pa.string())}).to_batches()

    return docs.mapInArrow(run, schema)


class PieceEncoder:
    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i) for i in range(size)]
        pieces = self.library.id_to_piece(list(range(size)))
        self.ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = {i: self.library.get_score(i) for i in self.ids.values()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        # For each two pieces that join up to one: where it stands in the order of scores, and its id.
        self.joins = {(self._symbol(piece[:i]) << 32) + self._symbol(piece[i:]): (places[scores[own]] << 64) + own for piece, own in self.ids.items() for i in range(1, len(piece)) if self._symbol(piece[:i]) is not None and self._symbol(piece[i:]) is not None}
        pairs = sorted(self.joins)
        self.pairs = np.array(pairs, np.int64)
        self.places = np.array([self.joins[pair] >> 64 for pair in pairs], np.int64)
        self.joined = np.array([self.joins[pair] & 0xFFFFFFFF for pair in pairs], np.int64)
        self.characters = np.arange(0x110000) + BEYOND
        for piece, own in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = own
        self.words = re.compile(_word_pattern([piece for piece in self.ids if len(piece) > 1]))
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's piece ids."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > MEMORY:
            self.known.clear()
        self.learn(set().union(*split))
        return [np.frombuffer(b"".join([self.known[word] for word in words]), np.int32) for words in split]

    def learn(self, words: set[str]) -> None:
        new = list(words.difference(self.known))
        short = [word for word in new if len(word) <= TOGETHER]
        self.known.update(zip(short, self._merged_together(short), strict=True))
        for word in new:
            if len(word) > TOGETHER:
                self.known[word] = self._merged(word)

    def _symbol(self, part: str) -> int | None:
        """A piece's id; a character that is no piece has a number beyond all ids."""
        return self.ids.get(part, BEYOND + ord(part) if len(part) == 1 else None)

    def _merged(self, word: str) -> bytes:
        symbols = [self._symbol(c) for c in word]
        n, joins = len(symbols), self.joins
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            if join := joins.get((symbols[i] << 32) + symbols[i + 1]):
                agenda.append(join + (i << 32))
        heapify(agenda)
        while agenda:
            first = heappop(agenda)
            i = (first >> 32) & 0xFFFFFFFF
            j = after[i]
            if j >= n or joins.get((symbols[i] << 32) + symbols[j]) != first - (i << 32):
                continue
            symbols[i], symbols[j] = first & 0xFFFFFFFF, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if join := joins.get((symbols[i] << 32) + symbols[k]):
                    heappush(agenda, join + (i << 32))
            h = before[i]
            if h >= 0 and (join := joins.get((symbols[h] << 32) + symbols[i])):
                heappush(agenda, join + (h << 32))
        return self._ids(np.array([symbol for symbol in symbols if symbol >= 0])).tobytes()

    def _merged_together(self, words: list[str]) -> list[bytes]:
        """Many short words at once: each time, the first pair of every word's agenda is merged."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        place, join = self._agenda(symbols[:-1], symbols[1:], word[:-1] == word[1:])
        place, join = np.append(place, NONE), np.append(join, 0)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(place, starts), np.diff(starts, append=len(word)))
            ready = best == NONE
            if ready.any():
                done.append((word[ready], symbols[ready]))
                symbols, word, place, join, best = (x[~ready] for x in (symbols, word, place, join, best))
            at = np.flatnonzero(place == best)
            at = at[np.diff(word[at], prepend=-1) != 0]
            symbols[at] = join[at]
            rest = np.ones(len(symbols), bool)
            rest[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, place, join = (x[rest] for x in (symbols, word, place, join))
            for i in (at, at[at > 0] - 1):
                follows = np.minimum(i + 1, len(symbols) - 1)
                place[i], join[i] = self._agenda(symbols[i], symbols[follows], (word[i] == word[follows]) & (follows > i))
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        by = np.argsort(word, kind="stable")
        word, symbols = word[by], symbols[by]
        if (symbols >= BEYOND).any():
            return [self._ids(x).tobytes() for x in np.split(symbols, np.flatnonzero(np.diff(word)) + 1)]
        ends = (4 * np.cumsum(np.bincount(word))).tolist()
        ids = symbols.astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _agenda(self, left: np.ndarray, right: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each pair in the order of scores and the piece it makes; ``NONE`` where it makes none."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(same & (self.pairs[at] == pair), self.places[at], NONE), self.joined[at]

    def _ids(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols as ids, and characters that are no piece as their bytes' ids."""
        ids = []
        for symbol in symbols.tolist():
            ids += [symbol] if symbol < BEYOND else [self.bytes[b] for b in chr(symbol - BEYOND).encode()]
        return np.array(ids, np.int32)


def _word_pattern(pieces: list[str]) -> str:
    """Words that no piece reaches beyond, so each can be encoded by itself.

    Usually no piece has a space after another character or letters beside other
    characters, and some characters join no piece.
    """
    bare = [piece.lstrip(SPACE) for piece in pieces]
    if any(SPACE in piece for piece in bare):
        return "(?s).+"
    mixed = any(a.isalpha() != b.isalpha() for piece in bare for a, b in zip(piece, piece[1:], strict=False))
    joined = {c for piece in bare for c in piece}
    kinds = [joined] if mixed else [{c for c in joined if c.isalpha()}, {c for c in joined if not c.isalpha()}]
    return "(?s)" + "|".join([f"{SPACE}*[{re.escape(''.join(sorted(kind)))}]+" for kind in kinds if kind] + [f"{SPACE}+", "."])
