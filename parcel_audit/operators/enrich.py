"""Per-key enrichment through a caller-supplied look-up, paced and retried.

The only place rows cross into Python: distinct keys are spread over a fixed
number of partitions and each partition calls ``fetch`` once per key, pausing
between calls, so the whole job makes at most ``partitions / pause_s`` calls per
second. A failure becomes a row (status NULL, error text), never a failed job.
``fetch`` must be read-only: Spark may run a partition again after a lost
executor, so its results should be stored before they are reused.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENRICHED_SCHEMA = (
    "key string, status_code int, body string, error string, attempts int, latency_seconds double"
)


def _call(fetch: Callable, key: str, retries: int, pause_s: float, backoff_s: float):
    """Status, body, error and attempts of one key; a retry waits like any other call, or longer."""
    last_error = None
    for attempt in range(1, retries + 2):
        try:
            status, body = fetch(key)
            return status, body, None, attempt
        except Exception as exc:  # every failure becomes a row
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                time.sleep(max(pause_s, backoff_s * attempt))
    return None, None, last_error, retries + 1


def enrich_by_key(keys: DataFrame, key_col: str, fetch: Callable[[str], tuple[int, str | None]],
                  retries: int = 1, pause_s: float = 0.5, partitions: int = 8,
                  backoff_s: float = 0.0) -> DataFrame:
    """Call ``fetch(key) -> (status, body)`` once per distinct non-NULL key."""
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["key"]:
                start = time.monotonic()
                status, body, error, attempts = _call(fetch, key, retries, pause_s, backoff_s)
                out.append((key, status, body, error, attempts, time.monotonic() - start))
                if pause_s:
                    time.sleep(pause_s)
            yield pd.DataFrame(out, columns=["key", "status_code", "body", "error", "attempts",
                                             "latency_seconds"]).astype({"status_code": "Int32", "attempts": "int32"})

    return distinct.repartition(partitions, "key").mapInPandas(run, ENRICHED_SCHEMA)


def tracking_number_shape(number: str) -> tuple[int, str | None]:
    """Offline look-up of a tracking number's shape: 200 with a small JSON body, or 404.

    Stands in for a carrier call where no network is available: a carrier
    number is '1Z' plus 16 letters or digits.
    """
    if number != number.strip():
        raise ValueError("tracking number carries surrounding white space")
    ok = len(number) == 18 and number.startswith("1Z") and number[2:].isalnum()
    if not ok:
        return 404, None
    return 200, json.dumps({"trackingNumber": number, "shipper": number[2:8], "service": number[8:10]})
