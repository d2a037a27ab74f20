"""Runs: stretches of words that repeat with a period, as in looping or templated texts.

A run of period p is a stretch that equals itself p words further on and that no neighbouring
word extends.  Its two copies, p apart, are a maximal pair: equal stretches with different words
before and different words behind.  So runs are read off the maximal pairs that overlap or
touch, which a bottom-up walk of the tree of common-prefix intervals lists:

1. A suffix array over the words, and the common prefix of neighbours in it.
2. Only places whose next or last occurrence is no further off than the longest repeat that
   starts there can be in such a pair.  The others leave the array.
3. Walking up, an interval joins its children's places, kept in one sorted list per word that
   stands before them.  Places from different children and different lists, no further apart
   than the interval's prefix is long, are maximal pairs.

Texts are worked on in packs, with an end mark of its own behind each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bibrank.llm.text import slices

SHORTEST = 12
PACK_WORDS = 200_000
ANALYSIS = "struct<runs:array<struct<start:int,length:int,period:int>>,collapsed:string>"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _Places:
    """Occurrences of a common prefix: all in order, and in order for each word before them."""

    __slots__ = ("all", "after")

    def __init__(self, place: int, before: int):
        self.all, self.after = [place], {before: [place]}

    def close_pairs(self, other: _Places, least: int, most: int, before: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a place here and one in ``other``, ``least`` to ``most`` apart, with different words before."""
        for word, places in other.after.items():
            for place in places:
                begin, end = bisect_left(self.all, place - most), bisect_right(self.all, place + most)
                if end - begin <= len(self.after):
                    near = [at for at in self.all[begin:end] if before[at] != word]
                else:
                    near = []
                    for left, listed in self.after.items():
                        if left != word:
                            near += listed[bisect_left(listed, place - most) : bisect_right(listed, place + most)]
                for at in near:
                    if abs(at - place) >= least:
                        yield (at, place) if at < place else (place, at)

    def take_in(self, other: _Places) -> None:
        _merge(self.all, other.all)
        for word, places in other.after.items():
            if word in self.after:
                _merge(self.after[word], places)
            else:
                self.after[word] = places


def _merge(into: list[int], places: list[int]) -> None:
    if len(places) == 1:
        insort(into, places[0])
    else:
        into += places
        into.sort()


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """The order of all stretches of 1, 2, 4, ... words, until no two are equal."""
    _, rank = np.unique(words, return_inverse=True)
    levels, size = [rank], 1
    while levels[-1].max() + 1 < len(words):
        rank = levels[-1].astype(np.int64)
        further = np.zeros_like(rank)
        further[:-size] = rank[size:] + 1
        _, rank = np.unique(rank * (len(words) + 1) + further, return_inverse=True)
        levels.append(rank.astype(np.int32))
        size *= 2
    return levels


def _common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it; none for the first."""
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(order), np.int64)
    last = len(order) - 1
    for k in range(len(levels) - 2, -1, -1):
        same = levels[k][np.minimum(left, last)] == levels[k][np.minimum(right, last)]
        step = same.astype(np.int64) << k
        left += step
        right += step
        shared[1:] += step
    return shared


def _pack_runs(words: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs in one array of numbered words."""
    window = -(-shortest // 2)
    levels = _ranks(words)
    order = np.argsort(levels[-1])
    shared = _common_prefixes(levels, order)
    longest = np.maximum(shared, np.append(shared[1:], 0))
    # How far it is to the nearest place where the same window of words begins.
    window_of = np.cumsum(shared < window)
    by_place = np.lexsort((order, window_of))
    gap = np.where(np.diff(window_of[by_place]) == 0, np.diff(order[by_place]), len(words))
    nearest = np.empty(len(order), np.int64)
    nearest[by_place] = np.minimum(np.append(gap, len(words)), np.insert(gap, 0, len(words)))
    kept = np.flatnonzero((nearest <= longest) & (longest >= window))
    if not len(kept):
        return []
    # What a kept suffix shares with the kept one before it is the least that is shared on the way.
    between = np.minimum.reduceat(shared[: kept[-1] + 1], np.insert(kept[:-1] + 1, 0, 0))
    between[0] = 0
    before = np.append(words[-1:], words[:-1])
    periods: dict[tuple[int, int], int] = {}

    def joined(one: _Places, two: _Places, depth: int) -> _Places:
        large, small = (one, two) if len(one.all) >= len(two.all) else (two, one)
        for start, again in large.close_pairs(small, max(1, shortest - depth), depth, before):
            stretch = start, again + depth
            periods[stretch] = min(periods.get(stretch, again - start), again - start)
        large.take_in(small)
        return large

    waiting: list[tuple[int, _Places]] = []
    last = None
    for place, depth in zip(order[kept].tolist(), between.tolist()):
        while waiting and waiting[-1][0] >= depth and last:
            deeper, places = waiting.pop()
            last = joined(places, last, deeper)
        if depth >= window:
            waiting.append((depth, last))
        last = _Places(place, int(before[place]))
    while waiting:
        deeper, places = waiting.pop()
        last = joined(places, last, deeper)
    return [(start, end, period) for (start, end), period in periods.items()]


def runs(texts: list[list[bytes]], shortest: int = SHORTEST) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs in each list of words, by start and period.

    ``period`` is a run's smallest, and a run has at least ``shortest`` words and two periods.
    """
    number = defaultdict(count(len(texts)).__next__)
    numbered = [np.array([number[word] for word in words], np.int64) for words in texts]
    window = -(-shortest // 2)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    pack, size = [], 0
    for i, words in enumerate(numbered):
        if len(words) >= shortest and _repeats(words, window):
            pack.append(i)
            size += len(words)
        if size > PACK_WORDS:
            _add_runs(pack, numbered, shortest, found)
            pack, size = [], 0
    if pack:
        _add_runs(pack, numbered, shortest, found)
    return found


def _repeats(words: np.ndarray, window: int) -> bool:
    """Whether any stretch of ``window`` words may occur twice; a mere clash of hashes does no harm."""
    mixed = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        mixed = (mixed ^ words[i : i + len(mixed)].astype(np.uint64)) * _SPREAD
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def _add_runs(pack: list[int], numbered: list[np.ndarray], shortest: int, found: list[list[tuple[int, int, int]]]) -> None:
    # Numbers below those of all words are the texts' end marks.
    words = np.concatenate([part for i in pack for part in (numbered[i], [i])])
    starts = np.cumsum([0, *(len(numbered[i]) + 1 for i in pack)])
    for start, end, period in _pack_runs(words, shortest):
        at = int(np.searchsorted(starts, start, "right")) - 1
        found[pack[at]].append((start - int(starts[at]), end - start, period))
    for i in pack:
        found[i].sort(key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single blanks, without those that any run holds after its first period."""
    if not found:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def analyse(text: str | Column, shortest: int = SHORTEST) -> Column:
    """The ``runs`` of a whole text, and the text ``collapsed`` to one period of each.

    Words are numbered from 0.  A null text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(ANALYSIS)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            texts = [(text.as_py() or "").encode().split() for text in batch]
            found = runs(texts, shortest)
            flat = np.array([run for each in found for run in each], np.int32).reshape(-1, 3)
            listed = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(column) for column in flat.T.copy()], names=["start", "length", "period"]),
            )
            left = pa.array([collapsed(words, each).decode() for words, each in zip(texts, found)], pa.string())
            yield pa.StructArray.from_arrays([listed, left], names=["runs", "collapsed"])

    return of(text)
