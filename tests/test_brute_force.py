"""The Spark queries against plain-Python versions of the same rules, on whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from parcel_audit.plans import queries

from . import brute_force as bf
from .conftest import data_root

AS_OF = dt.date(2025, 10, 1)
FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_only_classification(spark, folder):
    root = _root(folder)
    expected = {r["lookup_id"]: bf.classify(r["response_body"])
                for r in bf.rows(root, "tracking_responses") if r["response_body"] is not None}
    got = {r["lookup_id"]: (r["is_label_only"], r["reason"])
           for r in queries.label_only_classification(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_activity_status(spark, folder):
    root = _root(folder)
    expected = {r["lookup_id"]: bf.first_activity(r["response_body"]) for r in bf.rows(root, "tracking_responses")}
    got = {r["lookup_id"]: (r["status_description"], r["status_code"], r["status_type"])
           for r in queries.first_activity_status(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_report_equals_the_single_profiles(spark, folder):
    root = _root(folder)
    report = {(r["check"], r["column_name"]): r["value"] for r in queries.quality_report(spark, root).collect()}
    for r in queries.identifier_cardinality(spark, root).collect():
        assert report[("distinct", r["column_name"])] == r["distinct_values"]
    for r in queries.column_completeness(spark, root).collect():
        c = r["column_name"]
        assert (report[("valid", c)], report[("null", c)], report[("empty", c)]) == (r["valid"], r["nulls"], r["empties"])
    assert report[("duplicated_keys", "invoice_number")] == queries.duplicate_keys(spark, root).first()["duplicated_keys"]
    assert report[("invalid_amount", "net_amount")] == queries.invalid_amounts(spark, root).first()["invalid"]
    assert report[("future_date", "transaction_date")] == queries.future_dates(spark, root).first()["future_rows"]
    assert len(report) == 5 + 27 + 1 + 2 + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts_are_close(spark, folder):
    root = _root(folder)
    exact = {r[0]: r[1] for r in queries.identifier_cardinality(spark, root).collect()}
    for r in queries.approx_identifier_cardinality(spark, root).collect():
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_census_examples(spark, folder):
    root = _root(folder)
    inv = bf.rows(root, "invoice_lines")
    got = {r["label"]: (r["dates"], r["examples"]) for r in queries.date_format_census(spark, root).collect()}
    assert sum(v[0] for v in got.values()) == len(inv)
    for label, (n, examples) in got.items():
        assert 1 <= len(examples) <= 5 and len(set(examples)) == len(examples)


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_only_csv_holds_the_label_only_pairs(spark, folder):
    root = _root(folder)
    inv, resp = bf.rows(root, "invoice_lines"), bf.rows(root, "tracking_responses")
    label_only = {k for k, v in bf.lookup(inv, resp, AS_OF).items() if v == "label_only"}
    latest = bf.latest_by_number(resp)
    got = queries.label_only_csv(spark, root).collect()
    assert {(r["tracking_number"], r["account_number"] or None) for r in got} == \
        {(t, a or None) for t, a in label_only}
    for r in got:
        desc, code, typ = bf.first_activity(latest[r["tracking_number"].strip(bf.WS)]["response_body"])
        assert (r["status_description"], r["status_code"], r["status_type"]) == (desc.replace(",", ";"), code, typ)
        assert r["date_processed"] == "20251001_060000"


@pytest.mark.parametrize("folder", FOLDERS)
def test_dispute_outcome_csv_has_eight_columns_and_keeps_messages(spark, folder):
    root = _root(folder)
    df = queries.dispute_outcome_csv(spark, root)
    assert df.columns == ["tracking_number", "account_number", "username", "login_success",
                          "billing_center_success", "billing_center_url", "search_success", "error"]
    actions = [r for r in bf.rows(root, "shipment_actions") if r["action"] == "dispute"]
    rows = df.collect()
    assert len(rows) == len(actions)
    failed = {(r["account_key"], r["run_ts"].date()): r for r in bf.rows(root, "login_sessions") if r["success"] is False}
    by_number = {}
    for r in rows:
        by_number.setdefault(r["tracking_number"], []).append(r["error"] or "")
    for a in actions:
        s = failed.get((a["account_key"], a["run_ts"].date()))
        if s is not None:
            assert any(e for e in by_number[a["tracking_number"]]), a["tracking_number"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dispute_outcome_recording_applies_outcomes_in_order(spark, folder):
    root = _root(folder)
    state = {r["tracking_number"]: (r["status"], r["updated_at"], r["account_number"], r["error_message"])
             for r in bf.rows(root, "void_state")}
    failed = {}
    for s in bf.rows(root, "login_sessions"):
        if s["success"] is False:
            k = (s["account_key"], s["run_ts"].date())
            if k not in failed or (s["run_ts"], s["session_id"]) > (failed[k]["run_ts"], failed[k]["session_id"]):
                failed[k] = s
    actions = sorted((a for a in bf.rows(root, "shipment_actions") if a["action"] == "dispute"),
                     key=lambda a: (a["run_ts"], a["action_id"]))
    for a in actions:
        s = failed.get((a["account_key"], a["run_ts"].date()))
        status, message = ("error", s["message"]) if s else (a["dispute_status"], a["message"])
        if status in ("voided", "no_dispute_button", "error"):
            state[a["tracking_number"]] = (status, a["run_ts"].strftime("%Y-%m-%dT%H:%M:%S.%f"),
                                           a["account_number"], message if status == "error" else None)
    got = {r["tracking_number"]: (r["status"], r["updated_at"], r["account_number"], r["error_message"])
           for r in queries.dispute_outcome_recording(spark, root).collect()}
    assert got == state


@pytest.mark.parametrize("folder", FOLDERS)
def test_capped_scan_takes_the_smallest_values(spark, folder):
    root = _root(folder)
    inv = bf.rows(root, "invoice_lines")
    got = queries.capped_scan(spark, root).collect()
    assert len(got) == min(1000, len(inv))
    values = sorted((r["recipient_number"] is None, r["recipient_number"] or "") for r in inv)
    cut = values[len(got) - 1]
    taken = sorted((r["recipient_number"] is None, r["recipient_number"] or "") for r in got)
    assert taken == values[:len(got)] or taken[-1] == cut
    assert all(v <= cut for v in taken)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_status(spark, folder):
    root = _root(folder)
    expected = {r["lookup_id"]: bf.current_status(r["response_status_code"], r["response_body"])
                for r in bf.rows(root, "tracking_responses")}
    got = {r["lookup_id"]: (r["state"], r["current_code"], r["current_description"])
           for r in queries.current_status(spark, root).collect()}
    assert got == expected
