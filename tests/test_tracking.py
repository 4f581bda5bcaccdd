"""Label-only classification, first-activity status, current status and outcome routing.

Every response body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from parcel_audit.operators.tracking import (
    LABEL_CREATED_DESCRIPTION,
    classify_label_only,
    current_status,
    explode_batches,
    first_activity_status,
    route_outcomes,
)

LABEL = {"description": LABEL_CREATED_DESCRIPTION, "code": "MP", "type": "M"}


def body(*activities, packages=None, shipments=None):
    if packages is None:
        packages = [{"trackingNumber": "1Z", "activity": list(activities)}]
    if shipments is None:
        shipments = [{"package": packages}]
    return json.dumps({"trackResponse": {"shipment": shipments}})


def responses(spark, bodies, codes=None):
    codes = codes or [200] * len(bodies)
    rows = [(i + 1, f"1ZTEST{i:012d}", dt.datetime(2025, 9, 1, 12, i % 60), codes[i], b, 0.5)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "lookup_id long, tracking_number string, request_timestamp timestamp, "
                                       "response_status_code int, response_body string, processing_time_seconds double")


def test_every_rule_of_the_classifier(spark):
    cases = [
        (body({"status": LABEL}), True, "Matches label-only criteria exactly"),
        (body({"status": {**LABEL, "description": "  " + LABEL_CREATED_DESCRIPTION + "\t"}}), True,
         "Matches label-only criteria exactly"),
        ('{"trackResponse": {"shipment": [', False, "Error parsing response"),
        ("[1, 2]", False, "Error parsing response"),
        ('{"trackResponse": null}', False, "Error parsing response"),
        ("{}", False, "No shipment data found"),
        (body(shipments=[]), False, "No shipment data found"),
        (body(packages=[]), False, "No package data found"),
        (json.dumps({"trackResponse": {"shipment": [{}]}}), False, "No package data found"),
        (body(), False, "No activity data found"),
        (body(*[{"status": LABEL}] * 5), False, "Has 5 activity records (expected exactly 1)"),
        (body({"status": {"description": "Package voided", "code": "VD", "type": "V"}}), False,
         "Different status description: 'Package voided'"),
        (body({"status": {"code": "MP", "type": "M"}}), False, "Different status description: ''"),
        (body({"status": {**LABEL, "code": "mp"}}), False, "Description matches but code/type differs: mp/M"),
        (body({"status": {"description": LABEL_CREATED_DESCRIPTION}}), False,
         "Description matches but code/type differs: /"),
    ]
    df = responses(spark, [c[0] for c in cases])
    got = {r["lookup_id"]: (r["is_label_only"], r["reason"]) for r in classify_label_only(df).collect()}
    for i, (_b, flag, reason) in enumerate(cases):
        assert got[i + 1] == (flag, reason), (i, got[i + 1])


def test_null_bodies_are_not_classified(spark):
    df = responses(spark, [None, body({"status": LABEL})], codes=[None, 200])
    assert [r["lookup_id"] for r in classify_label_only(df).collect()] == [2]


def test_first_activity_status_levels(spark):
    bodies = [
        body({"status": {"description": " Origin Scan ", "code": "OR", "type": "I"}}),
        json.dumps({"trackResponse": {}}),                      # shipment missing: one empty object
        json.dumps({"trackResponse": {"shipment": [{}]}}),      # package missing
        json.dumps({"trackResponse": {"shipment": [{"package": [{}]}]}}),  # activity missing
        body(shipments=[]),
        json.dumps({"trackResponse": {"shipment": None}}),
        body(packages=[]),
        body(),
        "not json",
        None,
        body({"date": "20250101"}),                               # status missing
        json.dumps({"x": 1}),                                    # trackResponse missing
    ]
    df = responses(spark, bodies)
    got = {r["lookup_id"]: (r["status_description"], r["status_code"], r["status_type"])
           for r in first_activity_status(df).collect()}
    unknown = ("Unknown", "Unknown", "Unknown")
    blank = ("", "", "")
    assert got[1] == ("Origin Scan", "OR", "I")
    assert got[2] == blank and got[3] == blank and got[4] == blank
    for i in (5, 6, 7, 8, 9, 10):
        assert got[i] == unknown, i
    assert got[11] == blank and got[12] == blank


def test_current_status_states(spark):
    ok = json.dumps({"trackResponse": {"shipment": [{"package": [
        {"currentStatus": {"code": "003", "description": "Shipment Ready"}}]}]}})
    no_desc = json.dumps({"trackResponse": {"shipment": [{"package": [{"currentStatus": {"code": "003"}}]}]}})
    df = responses(spark, [ok, no_desc, "{bad", ok, None], codes=[200, 200, 200, 500, None])
    got = {r["lookup_id"]: (r["state"], r["current_code"], r["current_description"])
           for r in current_status(df).collect()}
    assert got == {1: ("ok", "003", "Shipment Ready"), 2: ("unparseable", None, None),
                   3: ("unparseable", None, None), 4: ("http_error", None, None), 5: ("http_error", None, None)}


def test_route_outcomes_uses_the_last_attempt(spark):
    label = body({"status": LABEL})
    other = body({"status": {"description": "Delivered", "code": "KB", "type": "D"}})
    rows = [
        (1, "1ZAAA ", dt.datetime(2025, 9, 1), 429, None, 0.2),       # first attempt rate-limited
        (2, "1ZAAA", dt.datetime(2025, 9, 2), 200, label, 0.4),       # later attempt answers
        (3, "1ZBBB", dt.datetime(2025, 9, 3), 200, other, 0.3),
        (4, "1ZCCC", dt.datetime(2025, 9, 3), None, None, 1.0),
        (5, "1ZDDD", dt.datetime(2025, 9, 4), 200, label, 0.3),
        (6, "1ZDDD", dt.datetime(2025, 9, 4), 503, None, 0.3),        # same time, higher id wins
    ]
    resp = spark.createDataFrame(rows, "lookup_id long, tracking_number string, request_timestamp timestamp, "
                                       "response_status_code int, response_body string, processing_time_seconds double") \
        .selectExpr("*", "cast(null as string) as error_type", "cast(null as string) as error_message")
    cands = spark.createDataFrame(
        [("1ZAAA", "A"), ("1ZAAA ", "A"), ("1ZBBB", None), ("1ZCCC", "C"), ("1ZDDD", "D"), ("1ZEEE", "E")],
        "tracking_number string, account_number string")
    got = {(r["tracking_number"], r["account_number"]): (r["outcome"], r["error_type"])
           for r in route_outcomes(cands, resp).collect()}
    assert got == {
        ("1ZAAA", "A"): ("label_only", None), ("1ZAAA ", "A"): ("label_only", None),
        ("1ZBBB", None): ("excluded", None), ("1ZCCC", "C"): ("error", "request_exception"),
        ("1ZDDD", "D"): ("error", "http_error"), ("1ZEEE", "E"): ("error", "not_looked_up"),
    }


def test_explode_batches_defaults(spark):
    schema = ("batch_number long, result struct<data: struct<accepted: array<struct<number: string, "
              "track_info: struct<latest_status: struct<status: string>>>>, rejected: array<struct<number: string, "
              "error: struct<message: string>>>>>")
    rows = [
        (1, {"data": {"accepted": [{"number": "A1", "track_info": {"latest_status": {"status": "Delivered"}}},
                                   {"number": "A2", "track_info": None},
                                   {"number": "A3", "track_info": {"latest_status": {"status": None}}}],
                      "rejected": [{"number": "R1", "error": None}, {"number": "R2", "error": {"message": "Bad"}}]}}),
        (2, None),
        (3, {"data": None}),
        (4, {"data": {"accepted": None, "rejected": [{"number": "R3", "error": {"message": None}}]}}),
    ]
    out = explode_batches(spark.createDataFrame(rows, schema)).collect()
    got = sorted((r["batch_number"], r["kind"], r["number"], r["status"], r["message"],
                  r["accepted_in_batch"], r["rejected_in_batch"]) for r in out)
    assert got == [
        (1, "accepted", "A1", "Delivered", None, 3, 2), (1, "accepted", "A2", "Unknown", None, 3, 2),
        (1, "accepted", "A3", "Unknown", None, 3, 2), (1, "rejected", "R1", None, "Unknown error", 3, 2),
        (1, "rejected", "R2", None, "Bad", 3, 2), (4, "rejected", "R3", None, "Unknown error", 0, 1),
    ]


def test_a_body_must_be_one_json_object(spark):
    body = ('{"trackResponse":{"shipment":[{"package":[{"activity":[{"status":{"description":'
            '"Shipper created a label, UPS has not received the package yet.","code":"MP","type":"M"}}]}]}]}}')
    # deliberately corrupted bodies, made up for the test
    bodies = [body, body + "xx", body + "],[{}", body + '},"b":{', body.replace('[{"package"', '"x",[{"package"', 1),
              '{"trackResponse":{"shipment":"x"}}', '{"trackResponse":{"shipment":[{"package":"x"}]}}',
              '{"trackResponse":{"shipment":[{"package":[{"activity":{}}]}]}}']
    df = spark.createDataFrame(list(enumerate(bodies)), "lookup_id long, response_body string")
    got = {r["lookup_id"]: r["reason"] for r in classify_label_only(df).collect()}
    assert got.pop(0) == "Matches label-only criteria exactly"
    assert set(got.values()) == {"Error parsing response"}
