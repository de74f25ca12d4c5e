"""Deep-shallow sorting of suffixes by their first bytes.

Multikey sorting goes to a shallow depth, eight bytes to a character, and looks
again only at suffixes that are still equal.  Groups with longer common prefixes
go into a blind trie, which compares each suffix with a single other one.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes by their first ``length`` bytes, and a number for each place that equal ones share.

    Every suffix has at least ``length`` bytes.
    """
    order = np.arange(len(starts))
    rank = np.zeros(len(starts), np.int64)
    depth = 0
    tied = np.arange(len(starts))
    while depth < min(SHALLOW, length) and len(tied):
        letters = _letters(data, starts[order[tied]], depth, min(8, length - depth))
        within = np.lexsort((letters, rank[tied]))
        order[tied], letters = order[tied][within], letters[within]
        new = np.ones(len(tied), bool)
        new[1:] = (letters[1:] != letters[:-1]) | (rank[tied][1:] != rank[tied][:-1])
        rank[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        depth += 8
        alone = np.bincount(rank, minlength=len(rank))[rank[tied]] == 1
        tied = tied[~alone]
    if depth < length and len(tied):
        text = data.tobytes()
        edges = np.flatnonzero(np.diff(rank[tied], prepend=-1, append=-1)).tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            at = int(tied[a])
            members = order[at : at + b - a].copy()
            tails = [text[s + depth : s + length] for s in starts[members].tolist()]
            for group in blind_trie(tails):
                order[at : at + len(group)] = members[group]
                rank[at : at + len(group)] = at
                at += len(group)
    return order, rank


def _letters(data: np.ndarray, starts: np.ndarray, depth: int, width: int) -> np.ndarray:
    """So many bytes of each suffix as one number that sorts alike."""
    value = np.zeros(len(starts), np.uint64)
    for i in range(width):
        value = (value << np.uint64(8)) | data[starts + (depth + i)]
    return value


def blind_trie(texts: list[bytes]) -> list[list[int]]:
    """The texts' indexes in sorted order, equal texts together; all have the same length.

    A node is a position and a branch for each byte found there; what lies
    between two nodes' positions isn't kept.  A text goes down blindly to some
    leaf, and comparing it with that leaf tells where it branches off.
    """
    leaves = {texts[0]: [0]}
    root: list | bytes = texts[0]
    size = len(texts[0])
    for i, text in enumerate(texts[1:], 1):
        if text in leaves:
            leaves[text].append(i)
            continue
        leaves[text] = [i]
        node = root
        while not isinstance(node, bytes):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(text, "big") ^ int.from_bytes(node, "big")
        at = size - (differ.bit_length() + 7) // 8
        above, here = None, root
        while not isinstance(here, bytes) and here[0] < at:
            above, here = here, here[1][text[here[0]]]
        if not isinstance(here, bytes) and here[0] == at:
            here[1][text[at]] = text
            continue
        branch = [at, {node[at]: here, text[at]: text}]
        if above is None:
            root = branch
        else:
            above[1][text[above[0]]] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, bytes):
            out.append(leaves[node])
        else:
            stack += [node[1][c] for c in sorted(node[1], reverse=True)]
    return out
