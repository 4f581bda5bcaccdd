"""Audits whose result can be told again later from their archive alone.

A run archives every row of each step before the next step reads it. The trail says
where each window candidate ended; it reads the archive only, so it stays the same
when invoices, responses, logins or the processing state change afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.operators.accounts import login_directory, map_to_logins, skip_processed, unmapped_shipments
from parcel_audit.operators.reports import select_candidates
from parcel_audit.operators.tracking import OUTCOME_ERROR, OUTCOME_LABEL_ONLY, route_outcomes
from parcel_audit.sources.sinks import archive_step, read_step

PAIR = ("tracking_number", "account_number")


def archive_audit(spark: SparkSession, invoices: DataFrame, responses: DataFrame, logins: DataFrame,
                  state: DataFrame, archive: str, as_of, run_ts: dt.datetime, start: int = 89, end: int = 88,
                  retry_errors: bool = False) -> DataFrame:
    """Run the audit and archive its steps under ``run_ts``; returns :func:`audit_trail` of the run."""
    def keep(step: str, rows: DataFrame) -> DataFrame:
        return archive_step(rows, archive, run_ts, step)

    candidates = keep("candidates", select_candidates(invoices, as_of, start, end))
    lookups = keep("lookups", route_outcomes(candidates, responses).drop("response_body"))
    label_only = lookups.where(F.col("outcome") == OUTCOME_LABEL_ONLY).select(*PAIR)
    directory = login_directory(logins)
    mapping = keep("logins", map_to_logins(label_only, directory).unionByName(
        unmapped_shipments(label_only, directory), allowMissingColumns=True))
    mapped = mapping.where(F.col("reason").isNull()).drop("reason")
    history = keep("history", skip_processed(mapped, state, retry_errors))
    keep("worklist", history.where(~F.col("skip")).select(*mapped.columns))
    return audit_trail(spark, archive, run_ts)


def audit_trail(spark: SparkSession, archive: str, run_ts: dt.datetime) -> DataFrame:
    """Where each candidate of an archived run ended: ``outcome`` and its ``detail``.

    Every candidate leaves the run at exactly one step, so the trail is the union of
    what each step let go and the final worklist.
    """
    def ended(step: str, condition, outcome, detail=None) -> DataFrame:
        rows = read_step(spark, archive, run_ts, step).where(condition)
        return rows.select(*PAIR, outcome.alias("outcome"),
                           (F.lit(None) if detail is None else detail).cast("string").alias("detail"))

    failed = F.col("outcome") == OUTCOME_ERROR
    parts = (
        ended("lookups", F.col("outcome") != OUTCOME_LABEL_ONLY,
              F.when(failed, F.lit("lookup_error")).otherwise(F.col("outcome")),
              F.when(failed, F.col("error_type")).otherwise(F.col("reason"))),
        ended("logins", F.col("reason").isNotNull(), F.col("reason")),
        ended("history", F.col("skip"), F.lit("handled"), F.col("state_status")),
        ended("worklist", F.lit(True), F.lit("worklist")),
    )
    trail = parts[0]
    for part in parts[1:]:
        trail = trail.unionByName(part)
    return trail
