"""Money text: plain decimals only, everything else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcel_audit.functions.text import col_of, strip_ws

AMOUNT_TYPE = "decimal(18,3)"
MONEY_TYPE = "decimal(18,2)"

# Optional sign, digits, optional fraction; nothing else (no '$', no thousands
# separators, no exponent).
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_amount(c: str | Column) -> Column:
    """Stripped text read as ``decimal(18,3)``; NULL unless it is a plain decimal."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(AMOUNT_TYPE))


def is_amount(c: str | Column) -> Column:
    return strip_ws(col_of(c)).rlike(PLAIN_DECIMAL)


def money(c: Column, places: int = 2, type_: str = MONEY_TYPE) -> Column:
    """Round half away from zero after aggregating, as a fixed-scale decimal."""
    return F.round(c, places).cast(type_)


def mean_money(c: str | Column) -> Column:
    """Mean of an amount column, rounded once; ``avg`` would round to its own scale first."""
    c = col_of(c)
    return money(F.try_divide(F.sum(c), F.count(c).cast("decimal(12,0)")))


def exact_decimal(c: str | Column, type_: str = "decimal(38,10)") -> Column:
    """A double as the exact decimal of its shortest text (19.99 stays 19.99)."""
    return col_of(c).try_cast("string").try_cast(type_)
