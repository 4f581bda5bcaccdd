"""Processing state per tracking number, and how dispute outcomes update it.

The state says what has already happened to a shipment (voided, no dispute
button, error) so a later run skips it. Last write wins per tracking number;
DataFrames have no order, so "last" is always an explicit (run time, id) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.times import utc_date, utc_text

STATE_COLUMNS = ("tracking_number", "status", "updated_at", "account_number", "error_message")

# Dispute results that are written to the state; anything else (unknown, NULL)
# leaves the shipment to be tried again.
WRITTEN_STATUSES = ("voided", "no_dispute_button", "error")

STATE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def failed_sessions(sessions: DataFrame) -> DataFrame:
    """One failing portal session per (account key, UTC day): the latest, then highest id."""
    return (
        sessions.where(F.col("success") == F.lit(False))
        .groupBy("account_key", utc_date("run_ts").alias("run_day"))
        .agg(F.max_by(F.col("message"), F.struct("run_ts", "session_id")).alias("session_message"),
             F.lit(True).alias("session_failed"))
    )


def fan_out_failures(outcomes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Outcomes with account-level session failures applied to every shipment of that account and day.

    Adds ``final_status`` and ``final_message``: a failed session turns the
    outcome into 'error' with the session's message.
    """
    failures = failed_sessions(sessions)   # one row per account and day
    joined = outcomes.withColumn("run_day", utc_date("run_ts")).join(
        failures, ["account_key", "run_day"], "left")
    has_failure = F.coalesce(F.col("session_failed"), F.lit(False))
    return joined.withColumns({
        "final_status": F.when(has_failure, F.lit("error")).otherwise(F.col("dispute_status")),
        "final_message": F.when(has_failure, F.col("session_message")).otherwise(F.col("message")),
    }).drop("run_day", "session_message", "session_failed")


def outcomes_to_state(outcomes: DataFrame, status: str = "dispute_status", message: str = "message",
                      order=("run_ts", "action_id")) -> DataFrame:
    """State rows for outcomes that are written, the latest per tracking number.

    ``updated_at`` is the outcome's run time as UTC text; the error message is
    kept only for errors ('' stays '').
    """
    s = F.col(status)
    written = outcomes.where(s.isin(*WRITTEN_STATUSES))
    record = F.struct(
        s.alias("status"),
        utc_text("run_ts", STATE_TIME_FORMAT).alias("updated_at"),
        F.col("account_number").alias("account_number"),
        F.when(s == "error", F.col(message)).alias("error_message"),
        *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)],
    )
    latest = written.groupBy("tracking_number").agg(
        F.max_by(record, F.struct(*[F.col(c) for c in order])).alias("r"))
    return latest.select("tracking_number", "r.*")


def upsert_state(state: DataFrame, updates: DataFrame, reset: bool = False) -> DataFrame:
    """Replace the whole record of every updated tracking number; keep the rest unchanged."""
    new = updates.select(*STATE_COLUMNS)
    if reset:
        return new
    return state.select(*STATE_COLUMNS).join(new.select("tracking_number"), "tracking_number", "left_anti") \
        .unionByName(new)


def record_dispute_outcomes(state: DataFrame, actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """The new processing state after one run's dispute outcomes."""
    disputes = actions.where(F.col("action") == "dispute")
    fanned = fan_out_failures(disputes, sessions)
    updates = outcomes_to_state(fanned, status="final_status", message="final_message")
    return upsert_state(state, updates)
