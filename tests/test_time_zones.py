"""Results that depend on UTC days and times are the same in a session with another time zone."""

from __future__ import annotations

import pytest

from parcel_audit.plans import queries


@pytest.mark.parametrize("name", [
    "daily_sales", "customer_analytics", "dispute_outcome_recording", "invoice_extract",
    "load_reconciliation", "invoice_merge", "run_archive", "invoice_period_backfill",
])
def test_same_result_in_another_session_zone(spark, odd, name):
    def run():
        return sorted(map(tuple, getattr(queries, name)(spark, odd).collect()), key=repr)

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
