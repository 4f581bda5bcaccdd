"""Mixed-format dates, standardisation and amount parsing on small literal tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcel_audit.functions.amounts import is_amount, parse_amount
from parcel_audit.functions.dates import census_label, parse_any_date, parse_mixed_date, standardize_date
from parcel_audit.operators.filters import explain_exclusions, filter_days_ago
from parcel_audit.operators.quality import compare_date_parsers

AS_OF = dt.date(2025, 10, 1)


def test_mixed_window_keeps_five_of_nine(spark):
    # 89-to-70-day window from 2025-10-01 is 2025-07-04 .. 2025-07-23.
    rows = [
        ("1Z0000000000000001", "2025-07-08"),   # 85 days, ISO
        ("1Z0000000000000002", "7/13/2025"),    # 80 days, US unpadded
        ("1Z0000000000000003", "07/18/2025"),   # 75 days, US padded
        ("1Z0000000000000004", "2025-06-28"),   # 95 days: out
        ("1Z0000000000000005", "7/28/2025"),    # 65 days: out
        ("1Z0000000000000006", "07/04/2025"),   # 89 days: lower bound
        ("1Z0000000000000007", "2025-07-23"),   # 70 days: upper bound
        ("1Z0000000000000008", ""),
        ("1Z0000000000000009", None),
    ]
    df = spark.createDataFrame(rows, "tracking_number string, transaction_date string") \
        .withColumn("account_number", F.lit("0000ABCDEF"))
    kept = filter_days_ago(df, "transaction_date", AS_OF, 89, 70)
    assert sorted(r[0][-1] for r in kept.select("tracking_number").collect()) == ["1", "2", "3", "6", "7"]
    reasons = {r["tracking_number"][-1]: r["reason"] for r in explain_exclusions(df, AS_OF, 89, 70).collect()}
    assert reasons == {"4": "out_of_range", "5": "out_of_range", "8": "empty", "9": "null"}


def test_parser_comparison_on_ten_strings(spark):
    texts = ["2025-09-24", "09/24/2025", "9/24/2025", "2024-01-15", "01/15/2024", "1/15/2024",
             "8/5/2024", "12/27/2023", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "transaction_date string")
    out = compare_date_parsers(df).collect()
    assert sum(r["mixed_ok"] for r in out) == 8
    assert sum(r["cast_ok"] for r in out) == 2
    by_text = {r["date_text"]: r["mixed_result"] for r in out}
    assert by_text["8/5/2024"] == dt.date(2024, 8, 5)


def test_strict_parse(spark):
    cases = {
        " 7/8/2025 ": dt.date(2025, 7, 8), "\t2025-07-08\t": dt.date(2025, 7, 8),
        "2025-7-8": dt.date(2025, 7, 8), "2025-02-30": None, "7/8/25": None, "n/a": None,
        "2025/07/08": None, "20250708": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_mixed_date("s").alias("d")).collect()}
    assert got == cases


def test_standardize_forms_and_idempotence(spark):
    cases = {
        "2025-07-08": "2025-07-08", "7/8/2025": "2025-07-08", " 07/08/2025 ": "2025-07-08",
        "2025/07/08": "2025-07-08", "20250708": "2025-07-08", "2025-07-08T10:20:30Z": "2025-07-08",
        "2025-07-08 10:20:30.123": "2025-07-08", "Jul 8, 2025": "2025-07-08", "JUL 08, 2025": "2025-07-08",
        "7/8/25": "7/8/25", "n/a": "n/a", "": "", "2025-02-30": "2025-02-30", "12.3.4": "12.3.4",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    once = df.select("s", standardize_date("s").alias("once"))
    twice = once.select("s", "once", standardize_date("once").alias("twice")).collect()
    for r in twice:
        assert r["once"] == r["twice"]
        if r["s"] is None:
            assert r["once"] is None
        else:
            assert r["once"] == cases[r["s"]], r["s"]


def test_parse_any_date_rejects_partial_timestamps(spark):
    df = spark.createDataFrame([("2025",), ("2025-07",), ("2025-07-08T",)], "s string")
    assert all(r[0] is None for r in df.select(parse_any_date("s")).collect())


def test_census_labels(spark):
    cases = {"": "Empty String", None: "Empty String", " 7/8/2025": "M/D/YYYY or M/DD/YYYY",
             "07/8/2025": "MM/D/YYYY or MM/DD/YYYY", "2025-07-08": "YYYY-MM-DD", "20250708": "Unknown Format"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["label"] for r in df.select("s", census_label("s").alias("label")).collect()}
    assert got == cases


def test_amounts(spark):
    from decimal import Decimal

    cases = {
        "12.50": Decimal("12.500"), " 12.5 ": Decimal("12.500"), "-3.25": Decimal("-3.250"),
        "+4": Decimal("4.000"), ".5": Decimal("0.500"), "7.": Decimal("7.000"),
        "$12.50": None, "1,204.10": None, "12.3.4": None, "N/A": None, "": None, "1e5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["a"] for r in df.select("s", parse_amount("s").alias("a")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None
    flags = {r["s"]: r["ok"] for r in df.select("s", is_amount("s").alias("ok")).collect()}
    assert flags["$12.50"] is False and flags["12.50"] is True


def test_impossible_clock_times_and_trailing_breaks_are_left_alone(spark):
    from parcel_audit.functions.dates import ISO_SHAPE, standardize_date

    df = spark.createDataFrame([("2025-07-01T99:99",), ("2025-07-01T09:59",), ("2025-07-01\n",)], "d string")
    rows = df.select(standardize_date("d").alias("s"), df.d.rlike(ISO_SHAPE).alias("iso")).collect()
    assert [r["s"] for r in rows[:2]] == ["2025-07-01T99:99", "2025-07-01"]
    assert not rows[2]["iso"]


def test_means_are_rounded_once(spark):
    from parcel_audit.functions.amounts import mean_money, parse_amount

    # 0.00499996 is below half a cent; rounding it to seven places first would lift it
    df = spark.range(25_000).selectExpr("CASE WHEN id = 0 THEN '0.004' ELSE '0.005' END AS a")
    assert float(df.select(parse_amount("a").alias("x")).agg(mean_money("x")).first()[0]) == 0.0
