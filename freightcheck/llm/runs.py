"""Find stretches of words that repeat with a period, such as loops in generated text.

The words of a stretch are grouped as in the first phase of Baier's suffix
sorter. When a group is done, each of its words closes the longest Lyndon word
that starts there, so the phase gives the Lyndon array without sorting all
suffixes. Every maximal repetition has a Lyndon word as its period under the
order of the words or under the opposite one, so both arrays together hold a
start for each; equal words around it give the rest.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word from each place on; ``ranks`` are the numbers 0 to m, all of them used.

    Groups are taken from the highest down. Each of their places lengthens the
    Lyndon word of the last place before it that is in a lower group, which
    then moves to a new group just above its old one.
    """
    n = len(ranks)
    lengths, group = [1] * n, list(ranks)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, g in enumerate(ranks):
        members[g].append(i)
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    current = len(members) - 1
    while current >= 0:
        before = []
        size = 0
        for i in members[current]:
            if group[i] == current:
                a, b = left[i], right[i]
                size = lengths[i]
                if b < n:
                    left[b] = a
                if a >= 0:
                    right[a] = b
                    before.append(a)
        members[current] = []
        if before:
            moves: dict[tuple[int, int], list[int]] = {}
            for place, same in groupby(before):
                moves.setdefault((sum(1 for _ in same), group[place]), []).append(place)
            for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
                new, upper = len(members), above[old]
                members.append(moves[times, old])
                above.append(upper)
                below.append(old)
                above[old] = new
                below[upper] = new
                for place in members[new]:
                    group[place] = new
                    lengths[place] += times * size
        current = below[current]
    return lengths


def _repeating(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches outside which no repetition of ``least`` words or more can lie.

    Some ``least / 2`` words from each place of a repetition's first part stand
    again at most one period later. So the period is hardly longer than the
    unbroken row of such places, and the repetition ends within as many words.
    """
    width = least // 2
    n = len(words) - width + 1
    if len(words) < least:
        return []
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams = (grams ^ (grams >> np.uint64(29))) * BASE + words[k:n + k]
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    step = np.zeros(n + 1, np.int64)
    step[order[same]] = order[same + 1] - order[same]
    for _ in range(2):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], step > 0))))
        first, end = edges[::2], edges[1::2]
        row = np.repeat(end - first, end - first)
        places = np.flatnonzero(step)
        step[places[step[places] >= row + width]] = 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], step > 0))))
    found: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        b = min(len(words), 2 * b - a + 2 * width)
        if found and a <= found[-1][1]:
            found[-1] = found[-1][0], max(b, found[-1][1])
        else:
            found.append((a, b))
    return found


class _Common:
    """Lengths of equal stretches of one text, many at a time, by halving over running hashes."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, BASE)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.powers[1:])))

    def extend(self, i: np.ndarray, j: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words are equal from ``i`` and the later ``j`` on (``way`` 1) or before them (``way`` -1)."""
        length, shift = np.zeros(len(i), np.int64), self.powers[j - i]
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            some = np.flatnonzero(length + step <= most)
            a, b, far = i[some], j[some], way * (length[some] + step)
            equal = (self.sums[a + far] - self.sums[a]) * shift[some] == self.sums[b + far] - self.sums[b]
            length[some[equal]] += step
        return length


def repetitions(words: np.ndarray, least: int = 12) -> np.ndarray:
    """Start, length and smallest period of each maximal repetition in ``words``, unsigned 64-bit codes of words.

    A repetition has at least two periods and ``least`` words. Rows are in the
    order of start, then period.
    """
    found = []
    for first, end in _repeating(words, least):
        own = words[first:end]
        ranks = np.unique(own, return_inverse=True)[1]
        common, n = _Common(own), len(own)
        for order in (ranks, ranks.max() - ranks):
            period = np.array(lyndon_lengths(order.tolist()))
            # Most starts end here: the word before or after the first period isn't repeated.
            i = np.arange(n)
            after = own[i] == own[np.minimum(i + period, n - 1)]
            some = np.flatnonzero(((i + period < n) & after) | (own[i - 1] == own[i + period - 1]) & (i > 0))
            i, j, period = some, some + period[some], period[some]
            start = i - common.extend(i, j, i, -1)
            length = j + common.extend(i, j, n - j, 1) - start
            kept = length >= np.maximum(least, 2 * period)
            found.append(np.stack((start + first, length, period), axis=1)[kept])
    if not found:
        return np.empty((0, 3), np.int64)
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the repetitions of every text and write each text with one period of them.

    Adds to ``docs`` the columns ``n_words``, ``runs`` (start, length and period
    in words, by start and period) and ``collapsed``; columns with these names
    are replaced. Words end at ASCII white space and are compared as they stand.
    A repetition is a stretch of at least ``least`` words and two periods that
    no neighbouring word continues. ``collapsed`` has the words of the text
    without those that follow the first period of a repetition, with one space
    between them. Null and empty texts have no words and collapse to ''.
    """
    @F.pandas_udf(f"n_words bigint, runs {RUNS}, collapsed string")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
            found = repetitions(codes, least)
            if len(found):
                keep = np.ones(len(words), bool)
                for start, length, period in found:
                    keep[start + period:start + length] = False
                words = [w for w, k in zip(words, keep.tolist()) if k]
            rows.append((len(codes), [dict(zip(("start", "length", "period"), r)) for r in found.tolist()],
                         b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    found = docs.withColumn("runs", run("text"))
    return found.withColumns({name: F.col(f"runs.{name}") for name in ("n_words", "collapsed", "runs")})
