"""Login directory, login mapping, skip decisions, listings and processing state.

Logins, passwords and account numbers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from parcel_audit.operators.state import outcomes_to_state, record_dispute_outcomes, upsert_state

LOGIN_SCHEMA = "seq long, account_number string, account_type string, carrier_login string, carrier_password string"


ACTIONS = ("action_id long, run_ts timestamp, action string, tracking_number string, account_number string, "
           "account_key string, dispute_status string, message string, success boolean")


def test_outcomes_last_write_wins_and_unknown_writes_nothing(spark):
    t = dt.datetime
    rows = [
        (1, t(2025, 9, 1, 8), "dispute", "1Z1", "0000AAAAAA", "AAAAAA", "error", "timeout", None),
        (2, t(2025, 9, 2, 8), "dispute", "1Z1", "0000AAAAAA", "AAAAAA", "voided", "", None),
        (3, t(2025, 9, 3, 8), "dispute", "1Z1", "0000AAAAAA", "AAAAAA", "unknown", "", None),
        (4, t(2025, 9, 2, 8), "dispute", "1Z2", "0000AAAAAA", "AAAAAA", "error", "", None),
        (5, t(2025, 9, 2, 8), "dispute", "1Z2", "0000AAAAAA", "AAAAAA", "no_dispute_button", "x", None),
        (6, t(2025, 9, 2, 8), "dispute", "1Z3", "0000BBBBBB", "BBBBBB", None, "", None),
    ]
    actions = spark.createDataFrame(rows, ACTIONS)
    got = {r["tracking_number"]: (r["status"], r["updated_at"], r["error_message"])
           for r in outcomes_to_state(actions).collect()}
    assert got == {"1Z1": ("voided", "2025-09-02T08:00:00.000000", None),
                   "1Z2": ("no_dispute_button", "2025-09-02T08:00:00.000000", None)}


def test_session_failures_fan_out_and_state_upsert(spark):
    t = dt.datetime
    state = spark.createDataFrame(
        [("1Z1", "error", "2025-08-01T00:00:00", "0000AAAAAA", "old"), ("1Z9", "voided", "2025-08-01T00:00:00", "X", None)],
        "tracking_number string, status string, updated_at string, account_number string, error_message string")
    actions = spark.createDataFrame([
        (1, t(2025, 9, 1, 8), "dispute", "1Z1", "0000AAAAAA", "AAAAAA", "voided", "", None),
        (2, t(2025, 9, 1, 9), "dispute", "1Z2", "0000BBBBBB", "BBBBBB", "voided", "", None),
        (3, t(2025, 9, 1, 9), "void", "1Z3", "0000BBBBBB", "BBBBBB", None, "", True),
    ], ACTIONS)
    sessions = spark.createDataFrame([
        (10, t(2025, 9, 1, 7), "login_a", "AAAAAA", "login", False, "bad password"),
        (11, t(2025, 9, 1, 10), "login_a", "AAAAAA", "navigation", False, "page missing"),
        (12, t(2025, 9, 2, 7), "login_b", "BBBBBB", "login", False, "other day"),
    ], "session_id long, run_ts timestamp, carrier_login string, account_key string, failed_stage string, "
       "success boolean, message string")
    new = {r["tracking_number"]: (r["status"], r["error_message"])
           for r in record_dispute_outcomes(state, actions, sessions).collect()}
    assert new == {"1Z1": ("error", "page missing"), "1Z2": ("voided", None), "1Z9": ("voided", None)}


def test_upsert_is_idempotent(spark):
    cols = "tracking_number string, status string, updated_at string, account_number string, error_message string"
    state = spark.createDataFrame([("1Z1", "error", "a", "A", "m"), ("1Z2", "voided", "b", "B", None)], cols)
    upd = spark.createDataFrame([("1Z1", "voided", "c", "A", None), ("1Z3", "error", "d", "C", "")], cols)
    once = upsert_state(state, upd)
    twice = upsert_state(once, upd)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [("1Z1", "voided", "c", "A", None), ("1Z2", "voided", "b", "B", None),
                                                   ("1Z3", "error", "d", "C", "")]
