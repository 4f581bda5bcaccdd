"""Timestamps in UTC, whatever the session or machine time zone.

Days, run stamps and cut-offs in this library are UTC. Spark renders and
truncates timestamps in the session time zone, and turns naive Python
datetimes into instants with the machine's zone, so these helpers pin both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcel_audit.functions.text import col_of

UTC = dt.timezone.utc


def as_utc(value) -> dt.datetime:
    """A date, ISO text or datetime as an aware UTC datetime (naive values are taken as UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time(0, 0))
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def utc_instant(value) -> Column:
    """A timestamp literal for ``value`` read as UTC."""
    return F.lit(as_utc(value)).cast("timestamp")


def utc_wall(ts: str | Column) -> Column:
    """``ts`` shifted so that the session renders its UTC wall-clock time."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(utc_wall(ts))


def utc_text(ts: str | Column, fmt: str) -> Column:
    """A timestamp formatted as UTC text."""
    return F.date_format(utc_wall(ts), fmt)


def collected_utc(value):
    """A timestamp collected to the driver (naive, in the machine's zone) as an aware UTC datetime."""
    if value is None or not isinstance(value, dt.datetime):
        return value
    return value.astimezone(UTC)
