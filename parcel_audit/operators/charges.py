"""Charges of an append-only invoice store: copies that loads left, credits and labels that never shipped.

Retried and overlapping loads store a charge again under new lineage values. Rows
that agree in every business column are copies of one charge; only those of the
newest load count. Every sum over the store starts from there, or a retried load
would double what the carrier seems to have billed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcel_audit.functions.amounts import money, parse_amount
from parcel_audit.functions.text import last_chars, strip_ws
from parcel_audit.operators.accounts import ACCOUNT_KEY_LENGTH
from parcel_audit.operators.filters import CARRIER_PREFIX
from parcel_audit.operators.tracking import label_only_numbers
from parcel_audit.sources.tables import INVOICE_COLUMNS

CHARGE_COLUMNS = tuple(c for c in INVOICE_COLUMNS if not c.startswith("_"))


CHARGE = "_charge"
LINEAGE = ("_extracted_at", "_load_id", "_row_id")


def charge_digest() -> Column:
    """A 128-bit digest of a line's business columns; NULL and '' give different ones."""
    texts = [F.unix_micros(c).cast("string") if c == "import_time" else F.col(c) for c in CHARGE_COLUMNS]
    return F.unhex(F.md5(F.to_json(F.array(*texts))))


def _without_copies(keyed: DataFrame, shared: str) -> DataFrame:
    """The rows of each ``CHARGE`` that its newest load stored, one per row id.

    All copies of a charge agree in the column ``shared``. Rows that are already
    partitioned by it, or by it and the charge, aren't shuffled again.
    """
    copies = Window.partitionBy(shared, CHARGE).orderBy("_row_id")
    last = F.max(F.struct("_extracted_at", "_load_id")).over(
        copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    newest = keyed.withColumn("_last", last).where(F.col("_load_id").eqNullSafe(F.col("_last._load_id")))
    stored_again = (F.row_number().over(copies) > 1) & F.col("_row_id").eqNullSafe(F.lag("_row_id").over(copies))
    return newest.withColumn("_again", stored_again).where(~F.col("_again")).drop("_last", "_again")


def newest_charges(lines: DataFrame) -> DataFrame:
    """The lines without copies: each charge as its newest load stored it.

    The newest load is that of the copy extracted last (ties: the greatest load
    id). Within it one line per row id stays, so a charge that was billed twice
    stays twice. The lines are shuffled once, however many copies there are, and
    come in ranges of their import time, ready to be stored by it.
    """
    ranges = lines.withColumn(CHARGE, charge_digest()).repartitionByRange("import_time", CHARGE)
    return _without_copies(ranges, "import_time").select(*lines.columns)


def _newest_amounts(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """The lines of the wanted ``number`` values without copies: ``number``, ``account_key`` and readable ``amount``.

    Only these and what tells copies apart are shuffled, by number, which copies share.
    """
    account = strip_ws("account_number")
    keyed = lines.select(
        strip_ws("tracking_number").alias("number"),
        F.when(account != "", last_chars(account, ACCOUNT_KEY_LENGTH)).alias("account_key"),
        parse_amount("net_amount").alias("amount"), charge_digest().alias(CHARGE), *LINEAGE)
    return _without_copies(keyed.join(numbers, "number", "left_semi"), "number").select(
        "number", "account_key", "amount")


def _billed() -> dict[str, Column]:
    """Sums of a group's ``amount`` (0 without any): charged, credited without its sign, and both together."""
    amount = F.col("amount")
    return {
        "charged": F.sum(F.when(amount > 0, amount).otherwise(0)),
        "credited": F.sum(F.when(amount < 0, -amount).otherwise(0)),
        "balance": F.sum(F.coalesce(amount, F.lit(0))),
    }


def reconcile_credits(state: DataFrame, lines: DataFrame) -> DataFrame:
    """What each shipment of the processing state was charged and credited.

    ``credit_due`` marks voided shipments that still have a positive balance: the
    carrier accepted the void but hasn't paid the label back. Numbers are compared
    stripped of white space; a blank one has no lines.
    """
    number = strip_ws("tracking_number")
    wanted = state.select(number.alias("number")).where(F.col("number") != "").distinct()
    sums = (
        _newest_amounts(lines, wanted).groupBy("number")
        .agg(F.count(F.lit(1)).alias("lines"), (F.count(F.lit(1)) - F.count("amount")).alias("unreadable"),
             *[total.alias(name) for name, total in _billed().items()])
    )
    joined = state.select("tracking_number", "status", number.alias("number")).join(sums, "number", "left")
    return joined.select(
        "tracking_number", "status",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "unreadable")],
        *[money(F.coalesce(c, F.lit(0))).alias(c) for c in ("charged", "credited", "balance")],
        F.coalesce((F.col("status") == "voided") & (F.col("balance") > 0), F.lit(False)).alias("credit_due"),
    )


def unshipped_label_charges(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Per account, what was billed and credited for labels that the carrier never received.

    A label is unshipped when the last stored response for its number holds only the
    label-created event. The whole invoice history counts. Accounts are keyed by
    their last six characters; blank ones share the key NULL.
    """
    unshipped = label_only_numbers(responses).where(F.col("number").startswith(CARRIER_PREFIX))
    carried = lines.where(strip_ws("tracking_number").startswith(CARRIER_PREFIX))
    per_number = (
        _newest_amounts(carried, unshipped).groupBy("account_key", "number")
        .agg(F.count(F.lit(1)).alias("lines"), *[total.alias(name) for name, total in _billed().items()])
    )
    return per_number.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("lines").alias("lines"),
        *[money(F.sum(c)).alias(c) for c in ("charged", "credited", "balance")])
