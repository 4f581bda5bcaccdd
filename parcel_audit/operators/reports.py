"""Invoice reports: candidate sets, spend breakdowns, top-k lists and pages.

Top-k lists aggregate first (partial aggregation before the shuffle) and then
take k with a ``TakeOrderedAndProject``, so no step holds more than k rows per
task beyond the aggregate itself. Ties are always broken on the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from parcel_audit.functions.amounts import mean_money, money, parse_amount
from parcel_audit.functions.text import is_non_blank, is_present
from parcel_audit.operators.filters import carrier_number, in_days_ago_window


def select_candidates(invoices: DataFrame, as_of, start: int = 89, end: int = 88,
                      limit: int = 0) -> DataFrame:
    """Distinct (tracking, account) pairs of carrier lines in the days-ago window.

    The prefix test reaches the file scan; raw values are kept untrimmed, and a
    NULL account is a value of its own. ``limit > 0`` keeps the first pairs by
    tracking number, then account (NULL last).
    """
    pairs = (
        invoices.where(carrier_number() & is_non_blank("tracking_number"))
        .where(in_days_ago_window("transaction_date", as_of, start, end))
        .select("tracking_number", "account_number")
        .distinct()
    )
    if limit and limit > 0:
        return pairs.orderBy(F.col("tracking_number").asc(), F.col("account_number").asc_nulls_last()).limit(limit)
    return pairs


def distinct_tracking(invoices: DataFrame) -> DataFrame:
    """Distinct non-blank tracking numbers as stored (no prefix or date test)."""
    return invoices.where(is_non_blank("tracking_number")).select("tracking_number").distinct()


def _net():
    return parse_amount("net_amount")


def dataset_overview(invoices: DataFrame) -> DataFrame:
    """One row over lines with a tracking number: rows, distinct identifiers and total net."""
    return invoices.where(is_present("tracking_number")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tracking_number").alias("tracking_numbers"),
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("sender_company_name").alias("senders"),
        F.count_distinct("receiver_company_name").alias("receivers"),
        money(F.sum(_net())).alias("total_net"),
    )


def top_senders(invoices: DataFrame, k: int = 15) -> DataFrame:
    """Senders with the most lines, with distinct packages and total net amount."""
    return (
        invoices.where(is_present("sender_company_name"))
        .groupBy("sender_company_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("tracking_number").alias("packages"),
            money(F.sum(_net())).alias("total_net"),
        )
        .orderBy(F.col("lines").desc(), F.col("sender_company_name").asc())
        .limit(k)
    )


def top_lanes(invoices: DataFrame, k: int = 20) -> DataFrame:
    """Busiest sender-state to receiver-state pairs by lines."""
    return (
        invoices.where(is_present("sender_state") & is_present("receiver_state"))
        .groupBy("sender_state", "receiver_state")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("sender_state").asc(), F.col("receiver_state").asc())
        .limit(k)
    )


def top_values(df: DataFrame, col: str, k: int | None = 10) -> DataFrame:
    """Most frequent values of one column; NULL and '' are values of their own."""
    counted = (
        df.groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    )
    return counted.limit(k) if k else counted


def charge_type_stats(invoices: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent charge descriptions with mean and total net amount."""
    return (
        invoices.where(is_present("charge_description"))
        .groupBy("charge_description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            mean_money(_net()).alias("mean_net"),
            money(F.sum(_net())).alias("total_net"),
        )
        .orderBy(F.col("lines").desc(), F.col("charge_description").asc())
        .limit(k)
    )


def amount_summary(df: DataFrame, col: str, non_negative: bool = False) -> DataFrame:
    """Sum, mean, min, max (rounded to cents) and count of readable amounts of ``col``."""
    x = parse_amount(col)
    if non_negative:
        x = F.when(x >= 0, x)
    return df.agg(
        money(F.sum(x)).alias("total"),
        mean_money(x).alias("mean"),
        money(F.min(x)).alias("min_amount"),
        money(F.max(x)).alias("max_amount"),
        F.count(x).alias("n"),
    )


def net_amount_summary(invoices: DataFrame) -> DataFrame:
    """Figures over every readable net amount, credits included."""
    return amount_summary(invoices, "net_amount")


def invoice_amount_stats(invoices: DataFrame) -> DataFrame:
    """Figures over readable invoice amounts that are zero or more."""
    return amount_summary(invoices, "invoice_amount", non_negative=True)


def amount_histogram(invoices: DataFrame, lo: float = 0, hi: float = 100, bins: int = 50,
                     col: str = "net_amount") -> DataFrame:
    """Counts of amounts in ``bins`` equal-width bins over the closed range [lo, hi].

    Every bin is returned, empty ones with 0; the bin table is generated from
    ``bins`` and joined (broadcast: exactly ``bins`` rows) to the counts.
    """
    spark = invoices.sparkSession
    x = parse_amount(col)
    lo_d, hi_d = F.lit(lo).cast("decimal(38,10)"), F.lit(hi).cast("decimal(38,10)")
    width = (hi_d - lo_d) / F.lit(bins)
    bucket = F.least(F.floor((x - lo_d) / width) + 1, F.lit(bins)).cast("int")
    counts = (
        invoices.where(x.between(lo_d, hi_d))
        .groupBy(bucket.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = (float(hi) - float(lo)) / bins
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(float(lo)) + (F.col("id") - 1) * F.lit(w)).alias("bin_lo"),
        (F.lit(float(lo)) + F.col("id") * F.lit(w)).alias("bin_hi"),
    )
    return (
        F.broadcast(edges).join(counts, "bin", "left")
        .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def top_accounts(invoices: DataFrame, k: int = 20) -> DataFrame:
    """Accounts with the most lines, with distinct tracking numbers ('' counts as one)."""
    return (
        invoices.where(is_present("account_number"))
        .groupBy("account_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("tracking_number").alias("tracking_numbers"),
        )
        .orderBy(F.col("lines").desc(), F.col("account_number").asc())
        .limit(k)
    )


def records_per_date(invoices: DataFrame, by_shipment: bool = False, k: int | None = None) -> DataFrame:
    """Lines and distinct tracking numbers per raw date text, by text descending."""
    keys = ["transaction_date"] + (["shipment_date"] if by_shipment else [])
    out = invoices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("tracking_number").alias("tracking_numbers"),
    )
    if not by_shipment:
        out = out.withColumn("shipment_date", F.lit(None).cast("string"))
    out = out.select("transaction_date", "shipment_date", "lines", "tracking_numbers").orderBy(
        F.col("transaction_date").desc_nulls_last(), F.col("shipment_date").desc_nulls_last())
    return out.limit(k) if k else out


def distinct_dates(invoices: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Distinct raw date texts, descending."""
    return invoices.select(col).distinct().orderBy(F.col(col).desc_nulls_last())


def currency_share(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Lines per currency code and its percent of all coded lines (total taken before the top k)."""
    per_code = (
        invoices.where(is_present("invoice_currency_code"))
        .groupBy("invoice_currency_code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = per_code.agg(F.sum("lines")).scalar()   # all coded lines, as a scalar subquery
    pct = F.round(F.col("lines").cast("decimal(20,0)") * 100 / total, 2).cast("decimal(5,2)")
    return (
        per_code.select("invoice_currency_code", "lines", pct.alias("pct"))
        .orderBy(F.col("lines").desc(), F.col("invoice_currency_code").asc())
        .limit(k)
    )


def latest_rows(df: DataFrame, k: int = 5, by: str = "import_time", tie: str = "_row_id") -> DataFrame:
    """The ``k`` newest rows by ``by``, ties broken by ``tie`` descending."""
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(tie).desc_nulls_last()).limit(k)


def page_rows(df: DataFrame, size: int = 100_000, offset: int = 0, cols: list[str] | None = None,
              order: list[str] | None = None) -> DataFrame:
    """One page of a total order: rows ``offset + 1`` to ``offset + size``.

    The order runs over ``order`` (default import time, row id) and then every
    other column, ascending with NULL last, so pages never overlap or skip rows.
    Where the first column is a timestamp, only the hours that the page touches
    are read and sorted, however deep the page lies.
    """
    order = order or ["import_time", "_row_id"]
    rest = [c for c in df.columns if c not in order]
    if isinstance(df.schema[order[0]].dataType, TimestampType):
        df, offset = _touched_hours(df, order[0], offset, size)
    page = df.orderBy(*[F.col(c).asc_nulls_last() for c in order + rest]).offset(offset).limit(size)
    return page.select(*cols) if cols else page


def _touched_hours(df: DataFrame, time: str, offset: int, size: int) -> tuple[DataFrame, int]:
    """The rows of the hours that hold places ``offset + 1`` to ``offset + size``, and the offset within them.

    The running total runs over one row for each hour.
    """
    hour_us = 3_600_000_000
    hours = df.groupBy(F.floor(F.unix_micros(time) / hour_us).alias("hour")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    found = (hours.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .where((F.col("before") < offset + size) & (F.col("before") + F.col("n") > offset))
             .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.min("before").alias("before"),
                  F.count_if(F.col("hour").isNull()).alias("untimed")).first())
    touched = F.lit(False)
    if found["first"] is not None:
        start, end = (F.timestamp_micros(F.lit(h * hour_us)) for h in (found["first"], found["last"] + 1))
        touched = (F.col(time) >= start) & (F.col(time) < end)
    if found["untimed"]:
        touched = touched | F.col(time).isNull()
    return df.where(touched), 0 if found["before"] is None else offset - found["before"]
