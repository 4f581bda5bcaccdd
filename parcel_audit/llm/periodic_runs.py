"""Stretches of a text that repeat one group of words over and over.

The words of a text are numbered, and a suffix automaton is built over them. Its
suffix links form a tree; the path from the state of a prefix to the root holds
all substrings that end there. Each appended word *accesses* that path as in a
link-cut tree: the path is gathered segment by segment, where a segment holds the
substrings that ended together last, and then takes the new word as its last end.
If a segment's strings ended ``p`` words before and the longest of them has at
least ``p`` words, then the last ``2 p`` words are a square of period ``p``, which is
extended both ways to the whole run. The latest end of a string makes ``p`` the
smallest period of its run.

A run of length ``L`` and period ``q`` agrees with itself, ``q`` words later, over
``L - q`` words, so it is covered by word groups of that length which occur twice.
Only the stretches of a text that such groups cover get an automaton.

Words are separated by ASCII white space and compared exactly. Defined results:
null, empty and short texts have no runs; texts are read whole, whatever their
length; repeated rows get a row each; all other columns are passed on unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixAutomaton:
    """States of all substrings of ``words``: length of the longest, and suffix link; state 0 is empty."""

    def __init__(self, words: list[int]):
        self.lengths, self.links, self.prefixes = [0], [-1], []
        steps: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            state, last = last, len(steps)
            self._add(steps, self.lengths[state] + 1, {})
            while state >= 0 and word not in steps[state]:
                steps[state][word] = last
                state = self.links[state]
            if state < 0:
                self.links[last] = 0
            else:
                longer = steps[state][word]
                if self.lengths[longer] == self.lengths[state] + 1:
                    self.links[last] = longer
                else:
                    copy = len(steps)
                    self._add(steps, self.lengths[state] + 1, dict(steps[longer]))
                    self.links[copy] = self.links[longer]
                    self.links[longer] = self.links[last] = copy
                    while state >= 0 and steps[state].get(word) == longer:
                        steps[state][word] = copy
                        state = self.links[state]
            self.prefixes.append(last)

    def _add(self, steps: list, length: int, following: dict[int, int]) -> None:
        steps.append(following)
        self.lengths.append(length)
        self.links.append(0)


class LastEnds:
    """Link-cut access to the suffix-link tree: where the strings of each path segment ended last.

    A segment is a splay tree ordered by depth. Its last end is kept at the root of that tree.
    """

    def __init__(self, links: list[int]):
        self.up = [max(link, 0) for link in links]
        self.shallower, self.deeper = [0] * len(links), [0] * len(links)
        self.end = [-1] * len(links)

    def _splay(self, x: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        while True:
            p = up[x]
            if not p or (shallower[p] != x and deeper[p] != x):
                return
            g = up[p]
            p_is_root = not g or (shallower[g] != p and deeper[g] != p)
            if p_is_root:
                turns = (x,)
            else:
                turns = (p, x) if (shallower[g] == p) == (shallower[p] == x) else (x, x)
            for y in turns:
                q = up[y]
                above = up[q]
                if shallower[above] == q and above:
                    shallower[above] = y
                elif deeper[above] == q and above:
                    deeper[above] = y
                else:                                   # q was the root of its segment
                    self.end[y] = self.end[q]
                if shallower[q] == y:
                    inner = shallower[q] = deeper[y]
                    deeper[y] = q
                else:
                    inner = deeper[q] = shallower[y]
                    shallower[y] = q
                if inner:
                    up[inner] = q
                up[q], up[y] = y, above

    def access(self, state: int, now: int) -> list[tuple[int, int]]:
        """``(deepest state, last end)`` of each segment above ``state``; all of them end ``now`` from here on."""
        segments, node, below = [], state, 0
        while node:
            self._splay(node)
            end = self.end[node]
            if end >= 0:
                segments.append((node, end))
            if self.deeper[node]:
                self.end[self.deeper[node]] = end
            self.deeper[node] = below
            below, node = node, self.up[node]
        self._splay(state)
        self.end[state] = now
        return segments


def squares_to_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal stretch that holds its period at least twice."""
    automaton = SuffixAutomaton(words)
    lengths, ends, n = automaton.lengths, LastEnds(automaton.links), len(words)
    runs, reached = [], {}
    for i, state in enumerate(automaton.prefixes):
        for node, end in ends.access(state, i):
            period = i - end
            if period > lengths[node] or reached.get(period, -1) >= i:
                continue
            start, stop = end - period + 1, i + 1
            while start > 0 and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop - 1
            runs.append((start, stop - start, period))
    return runs


def _covered(words: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a group of ``size`` words that occurs twice (groups are compared by a hash)."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    places = len(words) - size + 1
    if places > 1:
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        groups = np.zeros(places, dtype=np.uint64)
        for k in range(size):
            groups = groups * np.uint64(0x100000001B3) + mixed[k:k + places]
        order = np.argsort(groups, kind="stable")
        same = groups[order[1:]] == groups[order[:-1]]
        starts = np.union1d(order[1:][same], order[:-1][same])
        covered[starts] += 1
        np.subtract.at(covered, starts + size, 1)
    return np.cumsum(covered[:-1]) > 0


def _stretches(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches that word groups cover which occur twice in the same stretch."""
    todo, found = [(0, len(words))], []
    while todo:
        start, stop = todo.pop()
        edges = np.flatnonzero(np.diff(_covered(words[start:stop], size), prepend=False, append=False)) + start
        parts = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        if parts == [(start, stop)]:
            found += parts
        else:
            todo += parts
    return found


def find_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the maximal runs, by start, then period.

    A run has at least ``min_words`` words and holds its smallest period at least
    ``min_repeats`` times (two or more).
    """
    if len(words) < min_words:
        return []
    numbers: dict = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    group = max(1, min_words - min_words // min_repeats)
    return sorted((start + at, length, period)
                  for start, stop in _stretches(ids, group)
                  for at, length, period in squares_to_runs(ids[start:stop].tolist())
                  if length >= max(min_words, min_repeats * period))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that are left when each run keeps only its first period."""
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [word for word, dropped in zip(words, np.cumsum(drop)) if not dropped]


def with_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The rows with ``runs`` and ``collapsed``, the text's words without their repetitions, joined by spaces.

    The result has the columns ``row`` (a struct of all columns but the text), ``runs`` and ``collapsed``.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text).alias("text"))

    def search(batches):
        for batch in batches:
            runs, collapsed = [], []
            for value in batch.column("text"):
                words = value.as_py().encode("utf-8").split() if value.is_valid else []
                found = find_runs(words, min_words, min_repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(collapse(words, found) if found else words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                names=["row", "runs", "collapsed"])

    result = StructType([rows.schema["row"], *StructType.fromDDL("runs array<struct<start: long, length: long, "
                                                                "period: long>>, collapsed string")])
    return rows.mapInArrow(search, result)
