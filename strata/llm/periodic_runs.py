"""Periodic runs of words, found by uniting suffixes in order of their common prefixes.

A run is a stretch of words that repeats with some smallest period and that no
neighbouring word extends. Suffixes of the text are united from the longest common
prefix to the shortest, as Kruskal's algorithm joins edges, and each class keeps
its positions in order. Where a union makes two positions neighbours whose distance
is within the common prefix, the words from there on repeat: they seed a run.

The longest common prefix that matters is bounded below by the shortest run asked
for, so texts without a repeated stretch of that many words need no suffix order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>"


class Positions:
    """An ordered set of positions, in blocks that keep insertion cheap."""

    BLOCK = 1024

    def __init__(self, first: int):
        self.blocks, self.heads, self.size = [[first]], [first], 1

    def __iter__(self) -> Iterator[int]:
        return (p for block in self.blocks for p in block)

    def _block(self, position: int) -> int:
        return max(bisect_left(self.heads, position + 1) - 1, 0)

    def add(self, position: int) -> None:
        b = self._block(position)
        block = self.blocks[b]
        insort(block, position)
        if len(block) > 2 * self.BLOCK:
            self.blocks[b:b + 1] = block[:self.BLOCK], block[self.BLOCK:]
            self.heads.insert(b + 1, self.blocks[b + 1][0])
        self.heads[b] = self.blocks[b][0]
        self.size += 1

    def around(self, position: int) -> tuple[int | None, int | None]:
        """The members next to ``position``, itself a member."""
        b = self._block(position)
        block = self.blocks[b]
        i = bisect_left(block, position)
        before = block[i - 1] if i else self.blocks[b - 1][-1] if b else None
        after = block[i + 1] if i + 1 < len(block) else self.heads[b + 1] if b + 1 < len(self.blocks) else None
        return before, after


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the words that each has in common with the next.

    Ranks by 1, 2, 4, ... words are refined until no two suffixes tie; the same ranks
    then measure the common prefixes.
    """
    count, ranks, width = len(words), [np.append(words, -1)], 1
    while ranks[-1].max() < count - 1:
        rank = ranks[-1]
        after = np.zeros(count, np.int64)
        after[:max(count - width, 0)] = rank[width:count] + 1
        ranks.append(np.append(np.unique(rank[:count] * (count + 1) + after, return_inverse=True)[1], -1))
        width *= 2
    order = np.argsort(ranks[-1][:count])
    one, other, common = order[:-1], order[1:], np.zeros(count - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        common += (ranks[level][one + common] == ranks[level][other + common]) * (1 << level)
    return order, common


def seeds(words: np.ndarray, least: int, min_repeats: int) -> set[tuple[int, int]]:
    """(period, position) where words begin to repeat, for every run of at least ``min_repeats`` periods."""
    order, common = suffix_order(words)
    joins = np.flatnonzero(common >= least)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    found, classes, parent = set(), {}, {}

    def top(position: int) -> int:
        while (above := parent.get(position, position)) != position:
            parent[position] = position = parent.get(above, above)
        return position

    for one, other, prefix in zip(order[joins].tolist(), order[joins + 1].tolist(), common[joins].tolist()):
        one, other = top(one), top(other)
        large = classes.pop(one, None) or Positions(one)
        small = classes.pop(other, None) or Positions(other)
        if large.size < small.size:
            one, other, large, small = other, one, small, large
        parent[other], classes[one] = one, large
        for position in small:
            large.add(position)
        for position in small:
            before, after = large.around(position)
            if before is not None and (position - before) * (min_repeats - 1) <= prefix:
                found.add((position - before, before))
            if after is not None and (after - position) * (min_repeats - 1) <= prefix:
                found.add((after - position, position))
    return found


def _equal_until(words: np.ndarray, start: int, period: int, step: int) -> int:
    """First place from ``start`` on, in direction ``step``, whose word is not the one ``period`` later."""
    size, end = 64, len(words) - period
    while 0 <= start < end:
        places = np.arange(start, min(start + size, end) if step > 0 else max(start - size, -1), step)
        same = words[places] == words[places + period]
        if not same.all():
            return int(places[same.argmin()])
        start, size = int(places[-1]) + step, size * 2
    return start


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``min_words`` and ``min_repeats`` periods or more, by start, then period.

    ``words`` holds a number for each word, from 0 on without gaps; ``min_repeats`` is 2 or more.
    """
    least = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, max(min_words, 1) + 1))
    if len(words) <= least:
        return []
    windows = len(words) - least + 1
    mixed = np.zeros(windows, np.uint64)
    for i in range(least):  # equal stretches have equal sums; others may too, which costs time alone
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + windows].astype(np.uint64)
    if len(np.unique(mixed)) == windows:
        return []
    smallest: dict[tuple[int, int], int] = {}
    last, end = 0, 0
    for period, position in sorted(seeds(words, least, min_repeats)):
        if period == last and position < end:
            continue
        start = _equal_until(words, position, period, -1) + 1
        last, end = period, _equal_until(words, position, period, 1)
        length = end - start + period
        if length >= max(min_words, min_repeats * period):
            smallest.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in smallest.items())


def repeats(text: bytes | None, min_words: int, min_repeats: int) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Word count, runs, and the words left when each run keeps its first period alone."""
    words, numbers = (text or b"").split(), {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), min_words, min_repeats)
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [w for w, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]
        return len(dropped) - 1, runs, b" ".join(words)
    return len(words), [], b" ".join(words)


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """Runs of words in ``text``: a struct of ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` is ordered
    by start, then period. ``collapsed`` is the text, as UTF-8, without the repeated
    words: those inside a run after its first period; its words are joined by single
    spaces. A null or empty text has no words, no runs and an empty ``collapsed``.
    """
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repeats(t, min_words, min_repeats) for t in texts], columns=["n_words", "runs", "collapsed"])

    return search(text.cast("binary"))


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the first, then the one with the shortest period; null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)
