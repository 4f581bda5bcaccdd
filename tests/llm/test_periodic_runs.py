"""Periodic runs against a direct search over all periods, and rows that texts rarely hold."""

from __future__ import annotations

import random

import pytest

from parcel_audit.llm.periodic_runs import collapse, find_runs, with_runs


def runs_by_definition(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, kept where no smaller period fits it."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            stretch = words[start:start + length]
            smallest = next(q for q in range(1, period + 1) if stretch[q:] == stretch[:-q]) if stop > start else 0
            if smallest == period and length >= max(min_words, min_repeats * period):
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found)


@pytest.mark.parametrize("min_words,min_repeats", [(24, 3), (8, 3), (4, 2), (9, 2)])
def test_runs_match_their_definition(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(400):
        words = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 80))]
        start, period = rng.randint(0, len(words)), rng.randint(1, 20)
        words = words[:start] + [w for _ in range(rng.randint(0, 5)) for w in words[start:start + period]]
        assert find_runs(words, min_words, min_repeats) == runs_by_definition(words, min_words, min_repeats)


def test_collapse_keeps_the_first_period_of_each_run():
    words = ["a", *["b", "c"] * 12, "d"]
    assert collapse(words, find_runs(words)) == ["a", "b", "c", "d"]


def test_long_texts_of_one_word_and_of_long_periods():
    assert find_runs(["x"] * 100_000) == [(0, 100_000, 1)]
    group = [str(i) for i in range(9_000)]
    assert find_runs(group * 4) == [(0, 36_000, 9_000)]


def test_rows_keep_their_columns(spark):
    # made-up rows: null, empty and blank texts, a repeated row, columns named like the result's
    again = "go  on\n" * 12
    rows = [(1, None, 7, "r"), (2, "", 7, "r"), (3, " \t ", 7, None), (4, again, 7, "r"), (4, again, 7, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    got = [(r["row"]["doc_id"], r["row"]["runs"], r["row"]["collapsed"], [tuple(x) for x in r["runs"]], r["collapsed"])
           for r in with_runs(docs).collect()]
    one = (4, 7, "r", [(0, 24, 2)], "go on")
    assert sorted(got, key=lambda r: r[0]) == [(1, 7, "r", [], ""), (2, 7, "r", [], ""), (3, 7, None, [], ""), one, one]
    assert with_runs(docs.limit(0)).collect() == []
