"""Data-quality profiles of invoice lines.

Each profile is one aggregate over a single scan, turned long with ``stack``
afterwards, so adding a column to a profile adds an expression, not a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.amounts import is_amount
from parcel_audit.functions.dates import ISO_SHAPE, census_label, days_ago_bounds, in_date_range, parse_mixed_date
from parcel_audit.functions.text import empty_to_null, is_present, strip_ws
from parcel_audit.operators.filters import carrier_number
from parcel_audit.session import materialize

# The key invoice columns profiled for completeness.
KEY_COLUMNS = (
    "invoice_number", "invoice_date", "invoice_amount", "invoice_currency_code",
    "tracking_number", "sender_company_name", "receiver_company_name",
    "charge_description", "net_amount",
)

# The identifiers whose distinct values are counted.
IDENTIFIER_COLUMNS = (
    "invoice_number", "tracking_number", "account_number",
    "sender_company_name", "receiver_company_name",
)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _stack(one_row: DataFrame, names: list[str], fields: list[list[str]], out: list[str]) -> DataFrame:
    """Turn one wide row into one row per name: ``name, field1, field2, ...``."""
    args = ", ".join(
        ", ".join([f"'{n}'"] + [f"`{f}`" for f in fs]) for n, fs in zip(names, fields)
    )
    return one_row.selectExpr(f"stack({len(names)}, {args}) as ({', '.join(out)})")


def load_summary(invoices: DataFrame) -> DataFrame:
    """Rows, raw min and max transaction date text, and tracking-number totals.

    One scan feeds a ``GROUPING SETS`` aggregate keyed by the date text and by
    the tracking number (hash aggregation on the keys); the text minimum and
    maximum are then taken over the distinct dates only, so no step sorts every line.
    """
    keyed = invoices.select(
        F.when(is_present("transaction_date"), F.col("transaction_date")).alias("d"),
        F.when(is_present("tracking_number"), F.col("tracking_number")).alias("t"),
    )
    grouped = keyed.groupingSets([["d"], ["t"], []], "d", "t").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"))
    by_date, by_number, total = F.col("gid") == 1, F.col("gid") == 2, F.col("gid") == 3
    return grouped.agg(
        F.sum(F.when(total, F.col("n"))).cast("long").alias("rows"),
        F.min(F.when(by_date, F.col("d"))).alias("min_date"),
        F.max(F.when(by_date, F.col("d"))).alias("max_date"),
        F.coalesce(F.sum(F.when(by_number & F.col("t").isNotNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("tracking_rows"),
        _count_if(by_number & F.col("t").isNotNull()).alias("distinct_tracking"),
    ).select(F.coalesce("rows", F.lit(0)).alias("rows"), "min_date", "max_date", "tracking_rows",
             "distinct_tracking")


def raw_date_stats(invoices: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Text-order min and max, distinct values and rows of a raw date column.

    Values are grouped first (hash aggregation), so the text min and max run
    over the distinct values, not over a sort of every line.
    """
    per_value = invoices.where(is_present(col)).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.min("v").alias("min_text"), F.max("v").alias("max_text"),
        F.count(F.lit(1)).alias("distinct_values"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
    )


def date_coverage(invoices: DataFrame, as_of, start: int = 89, end: int = 88) -> DataFrame:
    """Parsed date range of carrier lines against the window, and the window that covers them."""
    as_of_d = F.lit(as_of).cast("date")
    lo, hi = days_ago_bounds(as_of, start, end)
    parsed = F.col("parsed")
    bounds = invoices.where(carrier_number()).select(parse_mixed_date("transaction_date").alias("parsed")).agg(
        F.min(parsed).alias("min_date"), F.max(parsed).alias("max_date"))
    oldest = F.datediff(as_of_d, F.col("min_date"))
    newest = F.datediff(as_of_d, F.col("max_date"))
    overlaps = F.coalesce((F.col("min_date") <= hi) & (F.col("max_date") >= lo), F.lit(False))
    return bounds.select(
        "min_date", "max_date", oldest.alias("oldest_age"), newest.alias("newest_age"),
        lo.alias("window_start"), hi.alias("window_end"), overlaps.alias("overlaps"),
        oldest.alias("cover_start"), newest.alias("cover_end"),
    )


def date_parse_rate(invoices: DataFrame) -> DataFrame:
    """Carrier lines with and without a readable transaction date, as counts and percent."""
    parsed = parse_mixed_date("transaction_date")
    agg = invoices.where(carrier_number()).agg(
        F.count(F.lit(1)).alias("total"), F.count(parsed).alias("parseable"))
    total = F.col("total")
    return agg.select(
        "total", "parseable", (total - F.col("parseable")).alias("unparseable"),
        F.try_divide(F.col("parseable") * 100.0, total).alias("parseable_pct"),
        F.try_divide((total - F.col("parseable")) * 100.0, total).alias("unparseable_pct"),
    )


def window_funnel(invoices: DataFrame, as_of, start: int = 89, end: int = 88) -> DataFrame:
    """From all lines to distinct carrier numbers in the window, in one pass."""
    lo, hi = days_ago_bounds(as_of, start, end)
    flags = invoices.select(
        "tracking_number",
        carrier_number().alias("carrier"),
        (carrier_number() & in_date_range(parse_mixed_date("transaction_date"), lo, hi)).alias("in_window"),
    )
    carrier, in_window = F.col("carrier"), F.coalesce(F.col("in_window"), F.lit(False))
    tn = F.col("tracking_number")
    return flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(tn).alias("tracking_numbers"),
        F.count_distinct(F.when(carrier, tn)).alias("carrier_numbers"),
        _count_if(in_window).alias("window_rows"),
        F.count_distinct(F.when(in_window, tn)).alias("window_numbers"),
    )


def iso_conformance(invoices: DataFrame, cols=("invoice_date", "transaction_date")) -> DataFrame:
    """Per column: non-NULL values and how many already have the ISO ``yyyy-MM-dd`` shape."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), _count_if(F.col(c).rlike(ISO_SHAPE)).alias(f"{c}__iso")]
    long = _stack(invoices.agg(*aggs), list(cols), [[f"{c}__n", f"{c}__iso"] for c in cols],
                  ["column_name", "non_null", "iso_like"])
    return long.withColumn("iso_pct", F.try_divide(F.col("iso_like") * 100.0, F.col("non_null")))


def identifier_cardinality(invoices: DataFrame, cols=IDENTIFIER_COLUMNS) -> DataFrame:
    """Exact distinct non-empty values per identifier column."""
    one = invoices.agg(*[F.count_distinct(empty_to_null(c)).alias(c) for c in cols])
    return _stack(one, list(cols), [[c] for c in cols], ["column_name", "distinct_values"])


def approx_identifier_cardinality(invoices: DataFrame, cols=IDENTIFIER_COLUMNS,
                                  lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct counts per identifier from HyperLogLog sketches, in one pass.

    Each task builds one small sketch per column (``2^lg_config_k`` slots,
    about 0.8% relative error at 14) and only the sketches are shuffled, never
    the values themselves.
    """
    one = invoices.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(empty_to_null(c), lg_config_k)).alias(c) for c in cols])
    return _stack(one, list(cols), [[c] for c in cols], ["column_name", "approx_distinct"]) \
        .withColumn("approx_distinct", F.col("approx_distinct").cast("double"))


def _grade(pct: F.Column) -> F.Column:
    return (F.when(pct >= 95, F.lit("Excellent")).when(pct >= 80, F.lit("Good"))
            .when(pct >= 50, F.lit("Fair")).otherwise(F.lit("Poor")))


def column_completeness(invoices: DataFrame, cols=KEY_COLUMNS) -> DataFrame:
    """Per column: valid, NULL, empty and missing counts, completeness percent and grade."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [_count_if(is_present(c)).alias(f"{c}__valid"),
                 _count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 _count_if(F.col(c) == "").alias(f"{c}__empties")]
    one = invoices.agg(*aggs)
    args = ", ".join(f"'{c}', `{c}__valid`, `{c}__nulls`, `{c}__empties`" for c in cols)
    long = one.selectExpr("__rows", f"stack({len(cols)}, {args}) as (column_name, valid, nulls, empties)")
    pct = F.try_divide(F.col("valid") * 100.0, F.col("__rows"))
    return long.select(
        "column_name", "valid", "nulls", "empties",
        (F.col("nulls") + F.col("empties")).alias("missing"),
        pct.alias("completeness_pct"), _grade(pct).alias("grade"),
    )


def completeness_summary(profile: DataFrame) -> DataFrame:
    """Mean completeness and the number of excellent (>= 95) and poor (< 50) columns."""
    pct = F.col("completeness_pct")
    return profile.agg(
        F.avg(pct).alias("mean_pct"),
        _count_if(pct >= 95).alias("excellent_columns"),
        _count_if(pct < 50).alias("poor_columns"),
    )


def missing_counts(invoices: DataFrame, cols=KEY_COLUMNS, empty_is_missing: bool = True) -> DataFrame:
    """Per column: total rows, missing (NULL, and '' when asked) and present."""
    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "") if empty_is_missing else F.col(c).isNull()
    one = invoices.agg(F.count(F.lit(1)).alias("__rows"),
                       *[_count_if(missing(c)).alias(f"{c}__missing") for c in cols])
    args = ", ".join(f"'{c}', `{c}__missing`" for c in cols)
    return one.selectExpr(f"stack({len(cols)}, {args}) as (column_name, missing)", "__rows as total") \
        .select("column_name", "total", "missing", (F.col("total") - F.col("missing")).alias("present"))


def duplicate_keys(invoices: DataFrame, key: str = "invoice_number") -> DataFrame:
    """Distinct non-empty key values on more than one line, and the lines carrying them."""
    per_key = invoices.where(is_present(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dup = F.col("n") > 1
    return per_key.agg(
        _count_if(dup).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def invalid_amounts(invoices: DataFrame, col: str = "net_amount") -> DataFrame:
    """Non-empty amount texts, and how many of them are not plain decimals."""
    present = is_present(col)
    return invoices.agg(
        _count_if(present).alias("checked"),
        _count_if(present & ~is_amount(col)).alias("invalid"),
    )


def future_dates(invoices: DataFrame, as_of, col: str = "transaction_date") -> DataFrame:
    """Lines whose parsed date is after ``as_of``, and lines with any parsed date."""
    parsed = F.col("parsed")
    return invoices.select(parse_mixed_date(col).alias("parsed")).agg(
        _count_if(parsed > F.lit(as_of).cast("date")).alias("future_rows"),
        F.count(parsed).alias("parsed_rows"),
    )


def load_audit(invoices: DataFrame) -> DataFrame:
    """Import and extraction time range, distinct loads, source tables and row ids."""
    return invoices.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("import_time").alias("min_import_time"), F.max("import_time").alias("max_import_time"),
        F.min("_extracted_at").alias("min_extracted_at"), F.max("_extracted_at").alias("max_extracted_at"),
        F.count_distinct("_load_id").alias("loads"),
        F.count_distinct("_source_table").alias("source_tables"),
        F.count_distinct("_row_id").alias("row_ids"),
    )


def quality_report(invoices: DataFrame, as_of) -> DataFrame:
    """Every data-quality count as (check, column_name, value), from one scan.

    One ``GROUPING SETS`` aggregate reads the lines once: the grand-total set
    carries the per-row counts, and one set per identifier yields its distinct
    values (and, for the invoice number, how often each occurs). A second, small
    aggregate over those groups finishes the counts.
    """
    parsed = parse_mixed_date("transaction_date")
    flag_cols = {}
    for c in KEY_COLUMNS:
        flag_cols[f"valid|{c}"] = is_present(c)
        flag_cols[f"null|{c}"] = F.col(c).isNull()
        flag_cols[f"empty|{c}"] = F.col(c) == ""
    for c in ("net_amount", "invoice_amount"):
        flag_cols[f"invalid_amount|{c}"] = is_present(c) & ~is_amount(c)
    flag_cols["future_date|transaction_date"] = parsed > F.lit(as_of).cast("date")

    keyed = invoices.select(
        *[empty_to_null(c).alias(f"k_{c}") for c in IDENTIFIER_COLUMNS],
        *[F.when(cond, F.lit(1)).otherwise(F.lit(0)).alias(name) for name, cond in flag_cols.items()],
    )
    keys = [f"k_{c}" for c in IDENTIFIER_COLUMNS]
    grouped = keyed.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f"`{n}`")).alias(n) for n in flag_cols],
    )
    # grouping_id() bit i (from the left) is 1 when key i is rolled up.
    width = len(keys)
    finals = []
    for i, c in enumerate(IDENTIFIER_COLUMNS):
        gid = (2 ** width - 1) ^ (1 << (width - 1 - i))
        is_set = (F.col("gid") == gid) & F.col(keys[i]).isNotNull()
        finals.append(_count_if(is_set).alias(f"distinct|{c}"))
        if c == "invoice_number":
            finals.append(_count_if(is_set & (F.col("n") > 1)).alias("duplicated_keys|invoice_number"))
    total_set = F.col("gid") == (2 ** width - 1)
    finals += [F.coalesce(F.sum(F.when(total_set, F.col(f"`{n}`"))), F.lit(0)).alias(n) for n in flag_cols]
    one = grouped.agg(*finals)
    names = [c for c in one.columns]
    args = ", ".join(f"'{n.split('|')[0]}', '{n.split('|')[1]}', cast(`{n}` as bigint)" for n in names)
    return one.selectExpr(f"stack({len(names)}, {args}) as (check, column_name, value)")


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts, coverage, missing rows and latest import times of a store against its source."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"), F.max("import_time").alias("source_max_import"))
    both = s.select(
        "source_rows", "source_max_import",
        target.agg(F.count(F.lit(1))).scalar().alias("target_rows"),
        target.agg(F.max("import_time")).scalar().alias("target_max_import"),
    )
    coverage = F.when(F.col("source_rows") == 0, F.lit(0.0)).otherwise(
        F.col("target_rows") * 100.0 / F.col("source_rows"))
    in_sync = F.coalesce(F.col("source_max_import") == F.col("target_max_import"), F.lit(False))
    return both.select(
        "source_rows", "target_rows", coverage.alias("coverage_pct"),
        (F.col("source_rows") - F.col("target_rows")).alias("missing_rows"),
        "source_max_import", "target_max_import", in_sync.alias("in_sync"),
    )


def date_format_census(invoices: DataFrame, col: str = "transaction_date", examples: int = 5) -> DataFrame:
    """Rows per apparent date format, with up to ``examples`` stripped values each.

    One aggregate per (label, value), stored once, feeds both the counts and the examples.
    Examples are the smallest values of each label; the ``row_number() <= examples``
    filter lets Spark keep only that many rows per label in every task before
    the shuffle, so no label is gathered whole.
    """
    from pyspark.sql import Window

    per_value = materialize(invoices.select(
        census_label(col).alias("label"),
        strip_ws(F.coalesce(F.col(col), F.lit(""))).alias("value"),
    ).groupBy("label", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = per_value.groupBy("label").agg(F.sum("n").cast("long").alias("dates"))
    w = Window.partitionBy("label").orderBy("value")
    picked = (
        per_value.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= examples)
        .groupBy("label")
        .agg(F.array_sort(F.collect_list("value")).alias("examples"))
    )
    return counts.join(picked, "label", "left").select("label", "dates", "examples")


def compare_date_parsers(invoices: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Per distinct date text: a plain date cast beside the mixed-format parse, with success flags."""
    texts = invoices.select(F.col(col).alias("date_text")).distinct()
    cast = F.col("date_text").try_cast("date")
    mixed = parse_mixed_date("date_text")
    return texts.select(
        "date_text",
        cast.alias("cast_result"), cast.isNotNull().alias("cast_ok"),
        mixed.alias("mixed_result"), mixed.isNotNull().alias("mixed_ok"),
    )


def date_ages(invoices: DataFrame, as_of) -> DataFrame:
    """Parsed transaction date of every line and its age in days at ``as_of``."""
    parsed = parse_mixed_date("transaction_date")
    return invoices.select(
        "_row_id", "transaction_date", parsed.alias("parsed_date"),
        F.datediff(F.lit(as_of).cast("date"), parsed).alias("age_days"),
    )
