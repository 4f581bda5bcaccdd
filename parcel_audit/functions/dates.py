"""Mixed-format date text.

Invoice dates arrive as text in several shapes: ISO ``2025-07-08``, US
month-first ``7/8/2025`` or ``07/08/2025``, and junk. Parsing is strict: a form
counts only when it yields a real calendar date, and two-digit years are never
read. Month comes first in every slashed form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcel_audit.functions.text import col_of, strip_ws

# The two forms every window filter accepts, in the order they are tried.
ISO_DATE = "yyyy-M-d"
US_DATE = "M/d/yyyy"

# Extra forms the ingest standardisation also accepts, in the order tried.
SLASHED_ISO_DATE = "yyyy/M/d"
COMPACT_DATE = "yyyyMMdd"
MONTH_NAME_DATE = "MMM d, yyyy"

# An ISO timestamp: date, 'T' or space, then a clock time with optional
# fraction and zone.
ISO_TIMESTAMP_SHAPE = (r"^\d{4}-\d{1,2}-\d{1,2}[T ](?:[01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
                       r"(Z|[+-](?:0\d|1[0-8])(:?[0-5]\d)?)?\z")

# Exactly four digits, '-', two digits, '-', two digits.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"

OUTPUT_FORMAT = "yyyy-MM-dd"


def _try_date(c: Column, fmt: str) -> Column:
    return F.try_to_date(c, fmt)


# Shapes of the two forms every window filter reads (four-digit years from 0001).
ISO_DATE_SHAPE = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$"
US_DATE_SHAPE = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$"


def parse_mixed_date(c: str | Column) -> Column:
    """Stripped text read as ISO ``y-M-d``, else as month-first ``M/d/yyyy``; otherwise NULL.

    A shape test picks the form and Spark's date cast reads it (the cast
    rejects impossible dates such as 2025-02-30). This is several times
    cheaper per row than pattern-based parsing, which matters because every
    window filter evaluates it on every candidate line.
    """
    s = strip_ws(col_of(c))
    iso = F.when(s.rlike(ISO_DATE_SHAPE), s.try_cast("date"))
    # M/d/yyyy -> yyyy-M-d
    us_as_iso = F.concat_ws("-", F.substring_index(s, "/", -1), F.substring_index(s, "/", 2))
    us = F.when(s.rlike(US_DATE_SHAPE), F.regexp_replace(us_as_iso, "/", "-").try_cast("date"))
    return F.coalesce(iso, us)


def in_date_range(date: Column, lo: Column, hi: Column) -> Column:
    """``lo <= date <= hi`` with ``date`` referenced once.

    ``between`` expands into two comparisons, and Spark evaluates the parse
    under each; with ``d = date - lo`` and ``span = hi - lo`` the same test is
    ``|2d - span| <= span``, which needs ``date`` once. NULL stays NULL.
    """
    span = F.datediff(hi, lo)
    return F.abs(F.datediff(date, lo) * 2 - span) <= span


def parse_any_date(c: str | Column) -> Column:
    """The wider set of forms that ingest standardises.

    ISO and US dates, ``yyyy/M/d``, ``yyyyMMdd``, ISO timestamps (their date
    part) and ``MMM d, yyyy`` with an English month name in any case; years
    from 0001.
    """
    s = strip_ws(col_of(c))
    timestamp_date = F.when(
        s.rlike(ISO_TIMESTAMP_SHAPE),
        parse_mixed_date(F.regexp_extract(s, r"^(\d{4}-\d{1,2}-\d{1,2})", 1)),
    )
    compact = F.when(s.rlike(r"^\d{8}$"), _try_date(s, COMPACT_DATE))
    others = F.coalesce(_try_date(s, SLASHED_ISO_DATE), compact, _try_date(s, MONTH_NAME_DATE))
    return F.coalesce(parse_mixed_date(s), timestamp_date, F.when(F.year(others) >= 1, others))


def standardize_date(c: str | Column) -> Column:
    """Rewrite readable dates as ``yyyy-MM-dd``; leave everything else exactly as it was."""
    c = col_of(c)
    return F.coalesce(F.date_format(parse_any_date(c), OUTPUT_FORMAT), c)


def days_ago_bounds(as_of, start_days: int, end_days: int) -> tuple[Column, Column]:
    """``as_of - start_days`` and ``as_of - end_days`` as date literals."""
    as_of = F.lit(as_of).cast("date")
    return F.date_sub(as_of, start_days), F.date_sub(as_of, end_days)


def census_label(c: str | Column) -> Column:
    """Apparent format of a stripped date text, NULL counting as ''."""
    s = strip_ws(F.coalesce(col_of(c), F.lit("")))
    first = F.substring_index(s, "/", 1)
    return (
        F.when(s == "", F.lit("Empty String"))
        .when(s.contains("/") & (F.length(first) == 1), F.lit("M/D/YYYY or M/DD/YYYY"))
        .when(s.contains("/"), F.lit("MM/D/YYYY or MM/DD/YYYY"))
        .when(s.contains("-"), F.lit("YYYY-MM-DD"))
        .otherwise(F.lit("Unknown Format"))
    )
