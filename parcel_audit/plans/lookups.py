"""Look-ups with a memory: stored responses first, the carrier only for what they leave open."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.functions.text import strip_ws
from parcel_audit.functions.times import utc_instant
from parcel_audit.operators.tracking import OUTCOME_ERROR, latest_attempts, route_outcomes
from parcel_audit.session import materialize
from parcel_audit.sources.sinks import load_append

RESULT = ("tracking_number", "account_number", "outcome", "reason", "error_type")


@dataclass
class CompletedLookups:
    rows: DataFrame
    asked: int


def complete_lookups(spark: SparkSession, candidates: DataFrame, store: str, ask: Callable[[DataFrame], DataFrame],
                     run_ts: dt.datetime) -> CompletedLookups:
    """Every candidate pair with its look-up outcome, asking the carrier about open shipments only.

    ``store`` is the folder of stored responses. Where they leave a pair in error, its
    number is asked about, once however many pairs have it. ``ask`` takes the stripped
    numbers (``tracking_number``) and returns the carrier's responses in the store's
    columns, for instance through :func:`parcel_audit.operators.enrich.enrich_by_key`.
    Answers are added to the store, so the next run starts from them. ``asked`` counts
    the numbers.
    """
    responses = spark.read.parquet(store)
    known = materialize(route_outcomes(candidates, responses).select(*RESULT))
    still_open = known.where(F.col("outcome") == OUTCOME_ERROR).select("tracking_number", "account_number")
    numbers = materialize(still_open.select(strip_ws("tracking_number").alias("tracking_number")).distinct())
    answers = materialize(ask(numbers).withColumn("request_timestamp", utc_instant(run_ts)).select(*responses.columns))
    load_append(answers, store)
    rows = (
        known.where(F.col("outcome") != OUTCOME_ERROR).withColumn("source", F.lit("stored"))
        .unionByName(route_outcomes(still_open, answers).select(*RESULT).withColumn("source", F.lit("asked")))
    )
    return CompletedLookups(rows, numbers.count())


def from_table(answers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` that reads the last answer for each number from a table of responses."""
    def ask(numbers: DataFrame) -> DataFrame:
        return latest_attempts(answers).join(
            numbers.select(F.col("tracking_number").alias("lookup_key")), "lookup_key", "left_semi").drop("lookup_key")
    return ask
