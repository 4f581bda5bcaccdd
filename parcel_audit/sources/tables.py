"""The audit's tables and how to read them from a folder of parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = (
    "version", "recipient_number", "account_number", "account_country_territory",
    "invoice_number", "invoice_date", "transaction_date", "shipment_date", "tracking_number",
    "invoice_amount", "net_amount", "invoice_currency_code", "charge_description",
    "sender_company_name", "receiver_company_name", "sender_state", "receiver_state",
    "import_time", "_extracted_at", "_source_table", "_load_id", "_row_id",
)

# The tables of one audit data set.
AUDIT_TABLES = (
    "invoice_lines", "account_logins", "tracking_responses", "batch_lookups", "void_state",
    "shipment_actions", "shipment_listings", "login_sessions", "shop_orders", "sensor_readings",
    "user_profiles", "forum_posts",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """The table as the source of a stream, whether it is one file or a folder of files.

    Streams read folders and patterns, but no single file, so this is a pattern that only the table matches.
    """
    return os.path.join(root, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data set folder (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))
