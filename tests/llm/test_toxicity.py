"""The factorization machine on texts where only pairs of words tell the label."""

from __future__ import annotations

import random

import pytest

from parcel_audit.llm.toxicity import fit

LABELS = "doc_id long, toxic int"
DOCS = "doc_id long, text string"


def invented_texts(n: int, seed: int):
    """Made-up texts: toxic where both ``rotten`` and ``neighbours`` occur, harmless with one of them."""
    rng = random.Random(seed)
    filler = [a + b for a in ("lam", "sor", "tep", "wik", "dul") for b in ("en", "or", "ita", "us")]
    docs, labels = [], []
    for i in range(n):
        marks = [w for w in ("rotten", "neighbours") if rng.random() < 0.5]
        words = rng.choices(filler, k=rng.randint(3, 20)) + marks
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(len(marks) == 2)))
    return docs, labels


def test_pairs_of_words_are_learnt(spark):
    docs, labels = invented_texts(1200, 1)
    model = fit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    unseen, truth = invented_texts(400, 2)
    scores = {r["doc_id"]: r["score"] for r in model.score(spark.createDataFrame(unseen, DOCS)).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, toxic in truth)
    assert right >= 0.97 * len(truth)


def test_odd_rows(spark):
    # made-up rows: null, empty, blank and very long texts, repeated rows, columns named like the result's
    docs, labels = invented_texts(300, 3)
    rows = [(1, None), (2, ""), (3, "?! 12 \n"), (None, "rotten"), (5, "rotten " * 200_000), (5, "rotten " * 200_000),
            (6, "rotten " * 3)]
    known = spark.createDataFrame([*labels, (None, 1), (7, None), (8, 0)], LABELS)
    model = fit(spark.createDataFrame(docs, DOCS), known)
    table = spark.createDataFrame([(*r, 9, "z") for r in rows], DOCS + ", score int, terms string")
    scores = sorted(((r["doc_id"] is None, r["doc_id"]), r["score"]) for r in model.score(table).collect())
    assert len(scores) == 7 and all(0 <= s <= 1 for _, s in scores)
    by_id = dict(scores)
    assert by_id[(False, 1)] == by_id[(False, 2)] == by_id[(False, 3)]
    assert by_id[(False, 5)] == by_id[(False, 6)]             # a term counts once, however often it occurs


def test_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, None)], DOCS)
    for labels, expected in (([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)):
        model = fit(docs, spark.createDataFrame(labels, LABELS))
        assert [r["score"] for r in model.score(docs).collect()] == pytest.approx([expected] * 2)
    assert model.score(docs.limit(0)).collect() == []
