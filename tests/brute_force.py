"""Plain-Python versions of the audit rules, row by row, used to check the Spark queries.

They follow the rules as written, without Spark, on small tables read with pyarrow.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

WS = " \t\n\r\x0b\x0c"
LABEL_DESC = "Shipper created a label, UPS has not received the package yet."


def rows(root: str, table: str) -> list[dict]:
    out = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return out


def parse_date(s):
    if s is None:
        return None
    s = s.strip(WS)
    try:
        if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", s):
            y, m, d = s.split("-")
            return dt.date(int(y), int(m), int(d))
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", s):
            m, d, y = s.split("/")
            return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return None


def candidates(invoices, as_of, start=89, end=88):
    lo, hi = as_of - dt.timedelta(days=start), as_of - dt.timedelta(days=end)
    out = set()
    for r in invoices:
        t = r["tracking_number"]
        if t is None or not t.strip(WS) or not t.startswith("1Z"):
            continue
        d = parse_date(r["transaction_date"])
        if d is not None and lo <= d <= hi:
            out.add((t, r["account_number"]))
    return out


LEVELS = ("shipment", "package", "activity")


def classify(body):
    """(label-only?, reason) of a response: follow the first entry of each level's list, then judge the status."""
    broken = (False, "Error parsing response")
    try:
        entry = json.loads(body)
    except ValueError:
        return broken
    entry = entry.get("trackResponse", {}) if isinstance(entry, dict) else None
    for level in LEVELS:
        if not isinstance(entry, dict | None) or level == LEVELS[0] and entry is None:
            return broken
        found = (entry or {}).get(level)
        if not isinstance(found, list | None):
            return broken
        if not found:
            return False, f"No {level} data found"
        entry = found[0]
    if len(found) > 1:
        return False, f"Has {len(found)} activity records (expected exactly 1)"
    status = {k: v or "" for k, v in ((entry or {}).get("status") or {}).items()}
    text, kind = status.get("description", "").strip(WS), (status.get("code", ""), status.get("type", ""))
    if text == LABEL_DESC and kind == ("MP", "M"):
        return True, "Matches label-only criteria exactly"
    return False, ("Description matches but code/type differs: " + "/".join(kind) if text == LABEL_DESC
                   else f"Different status description: '{text}'")


def first_activity(body):
    unknown = ("Unknown", "Unknown", "Unknown")
    try:
        data = json.loads(body) if body is not None else None
    except ValueError:
        return unknown
    if not isinstance(data, dict):
        return unknown
    node = data.get("trackResponse", {})
    if not isinstance(node, dict):
        return unknown
    for key in ("shipment", "package", "activity"):
        if key not in node:
            node = {}
            continue
        arr = node[key]
        if not isinstance(arr, list) or not arr:
            return unknown
        node = arr[0]
        if not isinstance(node, dict):
            return unknown
    status = node.get("status") or {}
    if not isinstance(status, dict):
        status = {}
    return ((status.get("description") or "").strip(WS), status.get("code") or "", status.get("type") or "")


def latest_by_number(responses):
    best = {}
    for r in responses:
        if r["tracking_number"] is None:
            continue
        k = r["tracking_number"].strip(WS)
        if k not in best or (r["request_timestamp"], r["lookup_id"]) > (best[k]["request_timestamp"], best[k]["lookup_id"]):
            best[k] = r
    return best


def lookup(invoices, responses, as_of, start=89, end=88):
    latest = latest_by_number(responses)
    out = {}
    for t, a in candidates(invoices, as_of, start, end):
        r = latest.get(t.strip(WS))
        if r is None or r["response_status_code"] != 200 or r["response_body"] is None:
            out[(t, a)] = "error"
        else:
            out[(t, a)] = "label_only" if classify(r["response_body"])[0] else "excluded"
    return out


def directory(logins):
    best = {}
    for r in logins:
        if r["account_type"] is None or "Primary" not in r["account_type"]:
            continue
        if r["account_number"] is None or r["carrier_login"] is None or r["carrier_password"] is None:
            continue
        k = r["account_number"].strip(WS)
        if k not in best or r["seq"] > best[k]["seq"]:
            best[k] = r
    return best


def worklist(invoices, responses, logins, state, as_of, start=89, end=88, retry_errors=False):
    d = directory(logins)
    st = {r["tracking_number"]: r["status"] for r in state}
    out = set()
    for (t, a), o in lookup(invoices, responses, as_of, start, end).items():
        if o != "label_only" or not a:
            continue
        key = a[-6:]
        if key not in d:
            continue
        s = st.get(t)
        if s in ("voided", "already_voided", "no_dispute_button") or (s == "error" and not retry_errors):
            continue
        out.add((t, a, key, d[key]["carrier_login"], d[key]["seq"]))
    return out


def label_ages(responses, as_of):
    best = {}
    for r in responses:
        if r["response_status_code"] != 200 or r["response_body"] is None:
            continue
        try:
            data = json.loads(r["response_body"])
        except ValueError:
            continue
        if not isinstance(data, dict):
            continue
        k = r["tracking_number"].strip(WS)
        if k not in best or (r["request_timestamp"], r["lookup_id"]) > (best[k][0]["request_timestamp"], best[k][0]["lookup_id"]):
            best[k] = (r, data)
    out = {}
    for k, (r, data) in best.items():
        try:
            pkg = data["trackResponse"]["shipment"][0]["package"][0]
        except (KeyError, IndexError, TypeError):
            continue
        dates = []
        for a in pkg.get("activity") or []:
            s = (a or {}).get("status") or {}
            if s.get("code") == "MP" and s.get("type") == "M":
                try:
                    dates.append(dt.datetime.strptime(a.get("date") or "", "%Y%m%d").date())
                except ValueError:
                    pass
        if dates:
            label = min(dates)
            cur = (pkg.get("currentStatus") or {}).get("description")
            out[k] = (label, (as_of - label).days, cur, r["lookup_id"])
    return out


def current_status(code, body):
    if code != 200:
        return ("http_error", None, None)
    try:
        data = json.loads(body) if body is not None else None
    except ValueError:
        return ("unparseable", None, None)
    if not isinstance(data, dict) or "trackResponse" not in data:
        return ("unparseable", None, None)
    try:
        cur = data["trackResponse"]["shipment"][0]["package"][0]["currentStatus"]
        if cur.get("code") is not None and cur.get("description") is not None:
            return ("ok", cur["code"], cur["description"])
    except (KeyError, IndexError, TypeError, AttributeError):
        pass
    return ("unparseable", None, None)
