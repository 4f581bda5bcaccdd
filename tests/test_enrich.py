"""Look-ups by key: one call for each key, paced retries, failures as rows."""

from __future__ import annotations

import os
import time

from parcel_audit.operators.enrich import enrich_by_key


def test_each_key_is_called_once_and_failures_are_rows(spark, tmp_dir):
    calls = os.path.join(tmp_dir, "calls")

    def fetch(key):
        with open(calls, "a") as f:
            f.write(f"{key} {time.time()}\n")
        if key == "bad":
            raise ValueError("no such key")
        return 200, key.upper()

    keys = spark.createDataFrame([("a",), ("a",), ("b",), ("bad",), (None,)], "k string")
    got = {r.key: r for r in enrich_by_key(keys, "k", fetch, retries=2, pause_s=0.2, partitions=1).collect()}
    assert {k: (r.status_code, r.body, r.attempts) for k, r in got.items()} == {
        "a": (200, "A", 1), "b": (200, "B", 1), "bad": (None, None, 3)}
    assert got["bad"].error == "ValueError: no such key"
    with open(calls) as f:
        made = [line.split() for line in f]
    assert sorted(key for key, _ in made) == ["a", "b", "bad", "bad", "bad"]
    times = [float(t) for _, t in made]
    assert all(later - earlier > 0.19 for earlier, later in zip(times, times[1:]))
