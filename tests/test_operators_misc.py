"""Operators the named queries do not call directly: filters, lineage, error classes, appends, runs."""

from __future__ import annotations

import datetime as dt
import os
import time

from parcel_audit.operators.filters import filter_carrier, filter_non_blank, stamp_lineage
from parcel_audit.operators.reports import page_rows
from parcel_audit.operators.tracking import classify_lookup_errors
from parcel_audit.sources import scans, sinks


def test_blank_and_carrier_filters(spark):
    df = spark.createDataFrame([(v,) for v in ["1Z12345678901234AB", " 1Z12345678901234AB ", "1z1234", "   ",
                                               "", None, "\t", "XX1Z"]], "tracking_number string")
    assert filter_non_blank(df, "tracking_number").count() == 4
    assert filter_non_blank(df, "tracking_number", trim=False).count() == 6
    assert [r[0] for r in filter_carrier(df).collect()] == ["1Z12345678901234AB"]
    assert filter_carrier(df, strict=True).count() == 2


def test_lineage_is_stamped_and_row_ids_follow_content(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "x string, y int")
    out = stamp_lineage(df, "invoices", dt.datetime(2025, 10, 1, 6), "load-1").collect()
    assert {r["_source_table"] for r in out} == {"invoices"} and {r["_load_id"] for r in out} == {"load-1"}
    assert {r["_extracted_at"] for r in out} == {dt.datetime(2025, 10, 1, 6)}
    ids = [r["_row_id"] for r in out]
    assert ids[0] == ids[1] != ids[2]


def test_lookup_error_classes(spark):
    df = spark.createDataFrame([(200,), (429,), (404,), (503,), (None,), (302,)], "response_status_code int")
    got = [r["lookup_error"] for r in classify_lookup_errors(df).collect()]
    assert got == [None, "rate_limit", "http_error", "http_error", "request_exception", "unexpected_error"]


def test_append_adds_rows(spark, tmp_dir):
    df = spark.createDataFrame([("a",)], "x string")
    path = os.path.join(tmp_dir, "t")
    sinks.load_append(df, path)
    sinks.load_append(df, path)
    assert spark.read.parquet(path).count() == 2
    sinks.load_replace(df, path)
    assert spark.read.parquet(path).count() == 1


def test_latest_run_by_name_and_by_modification_time(spark, tmp_dir):
    root = os.path.join(tmp_dir, "runs")
    for stamp, number in (("20251002_060000", "1ZNEWER"), ("20251001_060000", "1ZOLDER")):
        folder = os.path.join(root, f"run_ts={stamp}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.csv"), "w") as f:
            f.write(f"tracking_number,account_number\n{number},0000ABCDEF\n")
        time.sleep(0.05)
    assert scans.read_latest_run(spark, root).first()["tracking_number"] == "1ZNEWER"
    assert scans.read_latest_run(spark, root, by="mtime").first()["tracking_number"] == "1ZOLDER"


def test_archive_reader_types_partitions(spark, tmp_dir):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    root = os.path.join(tmp_dir, "archive")
    sinks.archive_run(df, root, dt.datetime(2025, 10, 1, 6), "step_a")
    back = sinks.read_archive(spark, root, "x string, y int, run_ts timestamp, step string")
    assert back.schema["run_ts"].dataType.simpleString() == "timestamp"
    assert [tuple(r) for r in back.collect()] == [("a", 1, dt.datetime(2025, 10, 1, 6), "step_a")]


def test_scan_table_reads_parquet(spark, sf0001):
    df = scans.scan_table(spark, os.path.join(sf0001, "void_state.parquet"))
    assert df.count() > 0 and "tracking_number" in df.columns


def test_pages_hold_every_row_once_in_order(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None if i % 10 == 0 else start + dt.timedelta(minutes=7 * (i % 60)), f"r{i % 40:02d}", i) for i in range(120)]
    df = spark.createDataFrame(rows, "import_time timestamp, _row_id string, n int")
    whole = sorted(rows, key=lambda r: (r[0] is None, r[0] or start, r[1], r[2]))
    paged = [r.n for offset in range(0, 140, 35) for r in page_rows(df, 35, offset).collect()]
    assert paged == [r[2] for r in whole]
    assert page_rows(df, 5, 1000).isEmpty() and page_rows(df.limit(0), 5).isEmpty()
