"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcel_audit.llm import hard_negatives
from parcel_audit.llm.hard_negatives import mine_negatives


def by_full_comparison(rows, positives, negatives):
    """``rows`` of ``(id, label, vector)``; every anchor (id divisible by 10) is scored with every row."""
    out = []
    for own, label, v in rows:
        if own % 10:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != own and len(w) == len(v))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(own, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [False, True])
def test_results_match_a_full_comparison(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 60)     # several shards in a bucket
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 15)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6)) * 40 if clustered else np.zeros((5, 6))
    rows = []
    for i in range(400):
        v = (centres[i % 5] + rng.normal(size=6) * 8) * rng.choice([1, 1, 1, 3, 20])
        rows.append((i, int(rng.integers(4)), [int(x) for x in v]))
    rows += [(1000, 1, [0] * 6), (1001, 1, [3, 4]), (1010, 2, [4, 3]), (1011, 2, [9, 9]), (1012, 1, [4, 2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<long>")
    got = mine_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in got.collect()) == by_full_comparison(rows, 3, 4)


def test_odd_rows(spark):
    # made-up rows: nulls in every column, an empty vector, a repeated id, equal scores, extra columns
    rows = [(0, 1, [10, 0]), (1, 1, [10, 1]), (3, 2, [7, 5]), (2, 2, [7, 5]), (2, 2, [7, 5]), (2, 3, [9, 9]),
            (None, 2, [7, 5]), (4, None, [7, 5]), (5, 2, None), (6, 2, [7, None]), (7, 2, [])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows],
                                  "vec_id long, label int, v array<long>, score int, bucket string")
    got = mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 1, 2, 100, 70), (0, 1, 2, 3, 100, 70)]
    assert mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
