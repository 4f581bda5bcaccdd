"""User directory and forum text: flattening, e-mail domains and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.amounts import PLAIN_DECIMAL
from parcel_audit.functions.text import strip_ws
from parcel_audit.session import materialize

# A word is a maximal run of characters other than space, tab, line feed,
# carriage return, form feed and vertical tab.
WORD = r"[^ \t\n\r\f\x0B]+"


def text_metrics(posts: DataFrame) -> DataFrame:
    """Title length, body word count, and the mean word count over all posts.

    The mean is a scalar subquery over the per-post counts, not a window over
    all rows, which would gather every post into one task. The narrow per-post
    counts are stored once so the bodies are read only once.
    """
    counted = materialize(posts.select(
        "post_id",
        F.char_length("title").cast("int").alias("title_length"),
        F.coalesce(F.regexp_count(F.col("body"), F.lit(WORD)), F.lit(0)).cast("int").alias("word_count"),
    ))
    mean = counted.agg(F.avg("word_count")).scalar()
    return counted.withColumn("mean_word_count", mean)


def _coordinate(c: F.Column) -> F.Column:
    s = strip_ws(c)
    return F.coalesce(F.when(s.rlike(PLAIN_DECIMAL), s.cast("double")), F.lit(0.0))


def flatten_profiles(users: DataFrame) -> DataFrame:
    """Nested address, geo and company fields as prefixed top-level columns."""
    a, g, c = F.col("address"), F.col("address.geo"), F.col("company")
    return users.select(
        "user_id", "name", "username", "email",
        a.getField("street").alias("address_street"),
        a.getField("suite").alias("address_suite"),
        a.getField("city").alias("address_city"),
        a.getField("zipcode").alias("address_zipcode"),
        _coordinate(g.getField("lat")).alias("geo_lat"),
        _coordinate(g.getField("lng")).alias("geo_lng"),
        "phone", "website",
        c.getField("name").alias("company_name"),
        c.getField("catchPhrase").alias("company_catch_phrase"),
        c.getField("bs").alias("company_bs"),
    )


def email_domain(col: str = "email") -> F.Column:
    """Text between the first and second '@' (or to the end); NULL without '@'."""
    return F.get(F.split(F.col(col), "@", -1), 1)


def email_domains(users: DataFrame) -> DataFrame:
    """Users per e-mail domain, case and spaces kept; NULL is one group."""
    return users.groupBy(email_domain().alias("domain")).agg(F.count(F.lit(1)).alias("users"))
