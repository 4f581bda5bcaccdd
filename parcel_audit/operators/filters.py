"""Row filters and row-level projections over invoice lines.

Every window is expressed in "days ago" from an explicit ``as_of`` date, never
from the clock, so a run can be repeated exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.dates import days_ago_bounds, in_date_range, parse_mixed_date
from parcel_audit.functions.text import is_non_blank, strip_ws
from parcel_audit.functions.times import utc_instant

CARRIER_PREFIX = "1Z"


def filter_non_blank(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    """Rows whose ``col`` is not NULL, not '' and (with ``trim``) not only white space."""
    c = F.col(col)
    return df.where(is_non_blank(c) if trim else (c.isNotNull() & (c != "")))


def carrier_number(col: str = "tracking_number", prefix: str = CARRIER_PREFIX, strict: bool = False):
    """Case-sensitive prefix test on the raw value; ``strict`` also needs 18 characters after stripping."""
    c = F.col(col)
    if strict:
        s = strip_ws(c)
        return s.startswith(prefix) & (F.length(s) == 18)
    return c.startswith(prefix)


def filter_carrier(df: DataFrame, col: str = "tracking_number", prefix: str = CARRIER_PREFIX,
                   strict: bool = False) -> DataFrame:
    """Rows whose tracking number belongs to the carrier (pushed to the file scan)."""
    return df.where(carrier_number(col, prefix, strict))


def in_days_ago_window(col: str, as_of, start: int, end: int):
    """Parsed ``col`` from ``as_of - start`` to ``as_of - end`` days, both inclusive."""
    lo, hi = days_ago_bounds(as_of, start, end)
    return in_date_range(parse_mixed_date(col), lo, hi)


def filter_days_ago(df: DataFrame, col: str, as_of, start: int, end: int) -> DataFrame:
    """Parsed ``col`` from ``as_of - start`` to ``as_of - end`` days, both inclusive."""
    return df.where(in_days_ago_window(col, as_of, start, end))


def filter_source_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Raw text within the ISO bounds, or parsed date within them (both inclusive)."""
    c = F.col(col)
    lo, hi = F.lit(start), F.lit(end)
    parsed = parse_mixed_date(c)
    return df.where(c.between(lo, hi) | in_date_range(parsed, lo.cast("date"), hi.cast("date")))


def filter_raw_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Raw text between two ISO strings by plain text order; US-format rows are missed."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def filter_recent(df: DataFrame, col: str, as_of, days: int, parsed_col: str = "parsed_date") -> DataFrame:
    """Rows dated on or after ``as_of - days`` (no upper bound), with the parsed date added."""
    lo = F.date_sub(F.lit(as_of).cast("date"), days)
    return df.withColumn(parsed_col, parse_mixed_date(col)).where(F.col(parsed_col) >= lo)


def filter_primary_logins(logins: DataFrame) -> DataFrame:
    """Usable primary logins: type contains 'Primary'; account, login and password set."""
    return logins.where(
        F.col("account_type").contains("Primary")
        & F.col("account_number").isNotNull()
        & F.col("carrier_login").isNotNull()
        & F.col("carrier_password").isNotNull()
    )


def stamp_lineage(df: DataFrame, source: str, run_ts, load_id: str) -> DataFrame:
    """Lineage columns: extraction time, source table, load id and a content row id."""
    content = [c for c in df.columns if not c.startswith("_")]
    return df.withColumns({
        "_extracted_at": utc_instant(run_ts),
        "_source_table": F.lit(source),
        "_load_id": F.lit(load_id),
        "_row_id": F.sha2(F.to_json(F.struct(*content)), 256),
    })


def lookup_shipment(df: DataFrame, number: str) -> DataFrame:
    """All lines of one tracking number (exact match), newest shipment date text first."""
    return df.where(F.col("tracking_number") == F.lit(number)).orderBy(F.col("shipment_date").desc_nulls_last())


def explain_exclusions(df: DataFrame, as_of, start: int, end: int) -> DataFrame:
    """Carrier lines outside the days-ago window, each with why: null, empty, unparseable, out of range."""
    raw = F.col("transaction_date")
    lo, hi = days_ago_bounds(as_of, start, end)
    parsed = F.col("parsed_date")
    reason = (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.length(strip_ws(raw)) == 0, F.lit("empty"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .otherwise(F.lit("out_of_range"))
    )
    return (
        df.where(carrier_number())
        .select("tracking_number", "account_number", "transaction_date",
                parse_mixed_date(raw).alias("parsed_date"))
        .where(~F.coalesce(in_date_range(parsed, lo, hi), F.lit(False)))
        .withColumn("reason", reason)
    )


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
