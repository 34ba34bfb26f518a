"""Tries over distinct words, walked level by level with NumPy.

``WordTrie`` holds sorted words, so that words with a common prefix are
neighbours and each prefix is worked on once. ``PieceAutomaton`` finds, at every
prefix, the vocabulary pieces that end there, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

END = 256  # the symbol that follows the last byte of a word


SLOTS = 1 << 20


def _slot(edge: np.ndarray) -> np.ndarray:
    return (edge * 0x9E3779B1 >> 9) & (SLOTS - 1)


class PieceAutomaton:
    """Transitions over the pieces' bytes that keep the longest piece ending at each position.

    ``pieces[i]`` is a tuple of symbols (bytes, perhaps closed by END) or None for an
    id that no text yields. ``size[i]`` counts its bytes.
    """

    def __init__(self, pieces: list[tuple[int, ...] | None]):
        self.size = np.array([sum(s != END for s in p or ()) for p in pieces], np.int32)
        child: dict[tuple[int, int], int] = {}
        parent, symbol, depth, piece_at = [0], [0], [0], [-1]
        for i, piece in enumerate(pieces):
            node = 0
            for s in piece or ():
                step = child.get((node, s))
                if step is None:
                    step = child[node, s] = len(parent)
                    parent.append(node)
                    symbol.append(s)
                    depth.append(depth[node] + 1)
                    piece_at.append(-1)
                node = step
            if node:
                piece_at[node] = i
        parent, symbol, depth = np.array(parent), np.array(symbol), np.array(depth)
        own = np.array(piece_at)
        edges = parent[1:] * (END + 1) + symbol[1:]
        order = np.argsort(edges)
        self.edges, self.below = np.append(edges[order], -1), np.append(order + 1, 0).astype(np.int32)
        # Most edges are found at their hash; the few that lost their place to another are searched.
        self.place = np.full(SLOTS, -1, np.int32)
        slot, number = _slot(self.edges[:-1]), np.arange(len(order), dtype=np.int32)
        self.place[slot] = number
        self.lost = number[self.place[slot] != number]
        self.lost_edges = self.edges[self.lost]
        self.fall = np.zeros(len(parent), np.int32)  # the longest proper suffix that is also a node
        self.longest = np.full(len(parent), -1, np.int32)
        self.shorter = np.full(len(pieces), -1, np.int32)
        level = np.flatnonzero(depth == 1)
        while len(level):
            self.longest[level] = np.where(own[level] >= 0, own[level], self.longest[self.fall[level]])
            held = level[own[level] >= 0]
            self.shorter[own[held]] = self.longest[self.fall[held]]
            below = np.flatnonzero(np.isin(parent, level) & (depth == depth[level[0]] + 1))
            self.fall[below] = self.step(self.fall[parent[below]], symbol[below])
            level = below

    def step(self, state: np.ndarray, symbol: np.ndarray | int) -> np.ndarray:
        """The node after each ``state`` once ``symbol`` is read.

        Only the tree's own edges are kept; a node without the edge asks its suffixes.
        """
        state, symbol = np.array(state, np.int64), np.broadcast_to(symbol, len(state)).astype(np.int64)
        result, left = np.zeros(len(state), np.int32), np.arange(len(state))
        while len(left):
            edge = state[left] * (END + 1) + symbol[left]
            at = self.place[_slot(edge)]
            found = self.edges[at] == edge
            if len(self.lost):
                other = np.flatnonzero(~found)
                near = np.minimum(np.searchsorted(self.lost_edges, edge[other]), len(self.lost) - 1)
                hit = self.lost_edges[near] == edge[other]
                at[other[hit]], found[other[hit]] = self.lost[near[hit]], True
            result[left[found]] = self.below[at[found]]
            left = left[~found & (state[left] > 0)]
            state[left] = self.fall[state[left]]
        return result


class WordTrie:
    """The trie of distinct, sorted byte strings of similar length."""

    def __init__(self, words: list[bytes]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.width = int(self.length.max(initial=0))
        padded = b"".join(w.ljust(self.width, b"\0") for w in words)
        self.byte = np.frombuffer(padded, np.uint8).reshape(len(words), self.width)
        same = np.ones((len(words), self.width), bool)
        same[0] = False
        same[1:] = self.byte[1:] == self.byte[:-1]
        first_change = np.where(same.all(1), self.width, (~same).argmax(1))
        before = np.concatenate([[0], self.length[:-1]])
        self.shared = np.minimum(first_change, np.minimum(self.length, before))

    def levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(depth, nodes, rows, node of each row): a node is the first row with its prefix."""
        rows = np.arange(len(self.length))
        for depth in range(1, self.width + 1):
            rows = rows[self.length[rows] >= depth]
            new = self.shared[rows] < depth
            first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
            yield depth, rows[new], rows, rows[first]


def by_length(words: list[bytes], cells: int = 1 << 19) -> Iterator[list[bytes]]:
    """Sorted words in groups of similar length, each small enough to walk in one table."""
    groups: dict[int, list[bytes]] = {}
    for word in words:
        groups.setdefault(max(4, (len(word) - 1).bit_length()), []).append(word)
    for bits, group in groups.items():
        group.sort()
        step = max(1, cells >> bits)
        for i in range(0, len(group), step):
            yield group[i:i + step]
