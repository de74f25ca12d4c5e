"""Score texts by a Katz backoff model of the corpus they come from.

Counts and backoff weights are partitioned by the hash of an n-gram.  Each block of
documents asks for the n-grams it holds, order by order.  The answers are stored as
tables, from which every token is evaluated by the model's recursion:

    P(w | h) = discounted(c(h w)) / c(h)    if h w was seen
               weight(h) * P(w | shorter h) otherwise

What was learned from has been seen, so weights are summed up only for histories
that occur in held-out documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsight.llm.frames import extend, extended
from barsight.llm.rounds import Replies, cuts, in_stored_rounds, messages, pack, pack_flags, pack_sorted, unpack, unpack_flags, unpack_sorted
from barsight.llm.text_arrays import mix, utf8, word_hashes

#: Counts up to this one are discounted by Good and Turing's estimate, larger ones by as much as this one.
GOOD_TURING = 5
_BEGIN, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def katz_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", order: int = 3) -> DataFrame:
    """The log10 probability of every text under an n-gram model learned from the documents that aren't held out.

    Each token is predicted from the ``order - 1`` tokens before it.

    Tokens are the words (runs without ASCII white space, A-Z in lower case) and
    one end of text; all words that were never learned count as one more word.
    Every distribution sums to one.  Adds ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in learning), ``train_tokens`` (their number in learning),
    ``base_score`` (by smoothed word frequencies alone) and ``score``; columns
    that have these names already give way.

    A null or empty text is only its end.  Where ``held_out`` is null the
    document is learned from.  Repeated rows count as often as they occur.  An
    empty table gives an empty result.

    The model is learned when this is called, and its tables are stored in the
    checkpoint folder; the scores are worked out when the result is read.
    """
    schema = extended(docs.schema, "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))

    def step(table: pa.Table, block: int, parts: int, number: int, replies: Replies) -> pa.Table:
        return _step(table, block, parts, number, replies, text_column, order, schema)

    counting = max(1, order - 1)
    answers = [_total_counts] * counting + [_total_masses] * (order > 1)
    return in_stored_rounds(docs, [id_column, text_column], step, answers, schema, unaided=counting)


def _step(table, block, parts, number, replies, text_column, order, schema) -> pa.Table:
    data, bounds = utf8(table[text_column])
    hashes, _, firsts = word_hashes(data, bounds, lower=True)
    del _, data
    texts = np.arange(len(bounds) - 1)
    begins, ends = firsts[:-1] + 2 * texts, firsts[1:] + 2 * texts + 1
    token = np.full(len(hashes) + 2 * len(texts), _BEGIN)
    inner = np.ones(len(token), bool)
    inner[begins] = False
    token[ends] = _END
    here = np.flatnonzero(inner)
    inner[ends] = False
    token[inner] = hashes
    del inner, hashes
    learn = np.repeat(~table["held_out"].to_numpy(), np.diff(firsts) + 1)
    questions: list[list[bytes]] = [[] for _ in range(parts)]

    # The first round counts single tokens and pairs, each later one the next longer n-grams.
    counted = min(order, number + 1) if number else 0
    gram = token.copy()
    if counted < order:
        for n in range(1, min(order, max(2, counted + 1)) + 1):
            if n > 1:
                gram[here] = _longer(gram[here - 1], token[here])
            if n > counted:
                keys, _, same = distinct(gram[here])
                own = np.bincount(same, learn, len(keys)).astype(np.int64)
                own = 2 * own + (own < np.bincount(same, minlength=len(keys)))
                _ask(questions, keys, (pack, own))
        return messages(block, number, questions)

    # The last round sums up the weights of all orders: what follows a history was seen
    # after the shorter one too, so its chance there needs no weight.
    told = [[r[:2] for r in replies[0]], [r[2:] for r in replies[0]], *replies[1:]]
    weights = replies[-1] if len(replies) == order > 1 else None
    for n in range(1, order + 1):
        if n > 1:
            history = gram[here - 1]
            gram[here] = _longer(history, token[here])
        keys, first, same = distinct(gram[here])
        count = np.concatenate([unpack(r[0]) for r in told[n - 1]])
        mine, scored, count = (count & np.uint64(1)).astype(bool), (count & np.uint64(2)).astype(bool), (count >> np.uint64(2)).astype(np.int64)
        stats = np.sum([unpack(r[1]) for r in told[n - 1]], axis=0).astype(np.int64)
        factors = discounts(stats[: GOOD_TURING + 1])
        rest = count - discounted(count, factors)

        if n == 1:
            n_train, n_types = int(stats[-2]), int(stats[-1])
            small = np.arange(1, GOOD_TURING + 1)
            unseen = ((small * (1 - factors) * stats[:GOOD_TURING]).sum() + (n_types - stats[:GOOD_TURING].sum()) * GOOD_TURING * (1 - factors[-1])) / max(n_train, 1)
            chance = np.where(count > 0, (count - rest) / max(n_train, 1), unseen if n_train else 1.0)[same]
            known = count[same]
            seen = np.zeros(len(token), np.int64)
            seen[begins] = known[-1]  # the last token is an end, and there are as many beginnings
            held = np.ones(len(token), bool)
        else:
            before = seen[here - 1]
            need = (count == 0) & (before[first] > 0)
            mine &= held[here - 1][first]
            used = np.flatnonzero(mine | need)
            past, _, of = distinct(history[first[used]])
            needed = np.bincount(of, need[used], len(past)) > 0
            share = np.zeros(len(keys))
            if weights is None:
                left = np.bincount(of, np.where(mine, rest, 0)[used], len(past))
                mass = np.bincount(of, np.where(mine, chance[first], 0)[used], len(past))
                _ask(questions, past, (pack_flags, needed), (np.ndarray.tobytes, left), (np.ndarray.tobytes, mass))
            else:
                left, mass = np.zeros(len(past)), np.zeros(len(past))
                left[needed], mass[needed] = (np.concatenate([np.frombuffer(r[2 * n - 4 + i]) for r in weights]) for i in (0, 1))
                share[used] = left[of] / np.maximum(1 - mass[of], 1e-12)
            seen_here = count[same]
            weight = np.where(before > 0, share[same] / np.maximum(before, 1), 1.0)
            chance = np.where(seen_here > 0, (seen_here - rest[same]) / np.maximum(before, 1), weight * chance)
        seen[here], held[here] = count[same], scored[same]
    if weights is None and order > 1:
        return messages(block, number, questions)

    starts = np.append(0, np.cumsum(np.diff(firsts) + 1)[:-1])
    total = lambda values: pa.array(np.add.reduceat(values, starts))
    base = np.log10((known + 0.1) / (n_train + 0.1 * (n_types + 1)))
    return extend(table, schema, {"n_tokens": pa.array(np.diff(firsts) + 1), "n_known": total((known > 0).astype(np.int64)), "train_tokens": pa.array(np.full(len(texts), n_train)), "base_score": total(base), "score": total(np.log10(chance))})


def _longer(history: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(history * np.uint64(0x2545F4914F6CDD1D) + token)


def _ask(questions: list[list[bytes]], keys: np.ndarray, *about: tuple[Callable[[np.ndarray], bytes], np.ndarray]) -> None:
    """Add the sorted keys, and values that go with them, to the questions to the keys' partitions."""
    cut = cuts(keys, len(questions))
    for question, a, b in zip(questions, cut, cut[1:], strict=False):
        question += [pack_sorted(keys[a:b]), *(packed(values[a:b]) for packed, values in about)]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, a place of each, and for every place which one stands there.

    Sorts the hashes' high bits with the place in the low ones, which takes a
    fraction of the time that sorting places by hash does.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    at = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ranked = keys[at]
    if (ranked[1:] < ranked[:-1]).any():  # some differ in the low bits only
        order = np.argsort(ranked, kind="stable")
        at, ranked = at[order], ranked[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    same = np.empty(len(keys), np.int32)
    same[at] = np.cumsum(new) - 1
    return ranked[new], at[new], same


def discounts(n: np.ndarray) -> np.ndarray:
    """Factors for the counts 1 to ``GOOD_TURING``, where ``n`` says how many n-grams occur once, twice and so on.

    Where these numbers are too few or too uneven for an estimate, half is taken off each count.
    """
    r = np.arange(1, GOOD_TURING + 1)
    if (n > 0).all():
        beyond = (GOOD_TURING + 1) * n[-1] / n[0]
        if beyond < 1:
            factors = ((r + 1) * n[1:] / (r * n[:-1]) - beyond) / (1 - beyond)
            if ((factors > 0) & (factors < 1)).all():
                return factors
    return (r - 0.5) / r


def discounted(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    small = np.minimum(count, GOOD_TURING)
    return np.where(count > GOOD_TURING, count, 0) + small * np.append(0, factors)[small] - np.where(count > GOOD_TURING, GOOD_TURING, 0)


def _total_counts(asked: list[list[bytes]]) -> list[list[bytes]]:
    """Each n-gram's count over all blocks, and in the lowest bits whether a held-out document has it and whether this block is the one to account for it."""
    replies: list[list[bytes]] = [[] for _ in asked]
    for i in range(0, len(asked[0]), 2):
        keys = [unpack_sorted(m[i]) for m in asked]
        own = np.concatenate([unpack(m[i + 1]) for m in asked]).astype(np.int64)
        unique, _, same = distinct(np.concatenate(keys))
        count = np.bincount(same, own >> 1, len(unique)).astype(np.int64)
        scored = np.bincount(same, own & 1, len(unique)) > 0
        teller = np.full(len(unique), -1)
        learned = np.flatnonzero(own > 1)[::-1]
        teller[same[learned]] = learned
        stats = pack(np.array([*np.bincount(np.minimum(count, GOOD_TURING + 2), minlength=GOOD_TURING + 3)[1 : GOOD_TURING + 2], count.sum(), (count > 0).sum()]))
        answer = (4 * count + 2 * scored)[same] + (teller[same] == np.arange(len(same)))
        for reply, values in zip(replies, np.split(answer, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
            reply += [pack(values), stats]
    return replies


def _total_masses(asked: list[list[bytes]]) -> list[list[bytes]]:
    """What discounting left over after each history, and the shorter model's mass of all that followed it, where needed."""
    replies: list[list[bytes]] = [[] for _ in asked]
    for i in range(0, len(asked[0]), 4):
        keys = [unpack_sorted(m[i]) for m in asked]
        unique, _, same = distinct(np.concatenate(keys))
        left, mass = (np.bincount(same, np.concatenate([np.frombuffer(m[i + j]) for m in asked]), len(unique)) for j in (2, 3))
        for reply, message, own in zip(replies, asked, np.split(same, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
            own = own[unpack_flags(message[i + 1], len(own))]
            reply += [left[own].tobytes(), mass[own].tobytes()]
    return replies
