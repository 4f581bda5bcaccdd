"""Text tests used throughout: blank, missing and white-space stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends where values are "stripped": space, tab,
# line feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (tabs and line breaks too, unlike ``trim``)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_present(c: str | Column) -> Column:
    """Not NULL and not exactly ''. Spaces-only values count as present."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def is_non_blank(c: str | Column) -> Column:
    """Not NULL, not '' and not only white space."""
    c = col_of(c)
    return c.isNotNull() & (F.length(strip_ws(c)) > 0)


def empty_to_null(c: str | Column) -> Column:
    """NULL for '' so that distinct counts skip empty text."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def last_chars(c: str | Column, n: int) -> Column:
    """The last ``n`` characters; shorter values whole."""
    return F.right(col_of(c), F.lit(n))
