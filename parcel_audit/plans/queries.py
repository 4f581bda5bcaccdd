"""Named queries: each runs one job over a data-set folder with its default parameters.

A query takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per
table, and returns a DataFrame. Queries that write use a fresh folder under the
session's shared working folder (``spark.checkpoint.dir``).

Defaults: audits run as of 2025-10-01; the look-up window is 89 to 88 days
before it, as the daily job uses.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.operators import (
    charges,
    enrich,
    filters,
    orders,
    profiles,
    quality,
    reports,
    tracking,
)
from parcel_audit.plans import jobs, lookups, sliced_load, trail
from parcel_audit.session import materialize, new_run_dir
from parcel_audit.functions.times import utc_instant
from parcel_audit.sources import scans, sinks
from parcel_audit.sources.tables import read_table, stream_path
from parcel_audit.streaming import ingest, state_stream

AS_OF = dt.date(2025, 10, 1)
RUN_TS = dt.datetime(2025, 10, 1, 6, 0, 0)
LOOKUP_START, LOOKUP_END = 89, 88
PUBLISH_START, PUBLISH_END = 89, 79
EXCLUSION_START, EXCLUSION_END = 89, 70
BACKFILL_START, BACKFILL_END = "2025-07-01", "2025-12-31"
RAW_RANGE_START, RAW_RANGE_END = "2025-07-01", "2025-09-30"
MERGE_SPLIT = dt.datetime(2025, 10, 1)
RECONCILE_CUTOFF = dt.datetime(2025, 12, 1)
ASKED_AT = dt.datetime(2026, 6, 1)     # later than every stored look-up


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _inv(spark, root):
    return _t(spark, root, "invoice_lines")


# Tracking look-ups and the dispute flow -----------------------------------------

def candidate_shipments(spark, root):
    """Distinct carrier (tracking, account) pairs billed 89 to 88 days before the audit date."""
    return reports.select_candidates(_inv(spark, root), AS_OF, LOOKUP_START, LOOKUP_END)


def label_only_classification(spark, root):
    """Each stored tracking response classified by the label-only rule, with the reason."""
    return tracking.classify_label_only(_t(spark, root, "tracking_responses"))


def first_activity_status(spark, root):
    """First activity's description, code and type of each stored response."""
    return tracking.first_activity_status(_t(spark, root, "tracking_responses"))


def current_status(spark, root):
    """Current status of each stored response's first package, or why there is none."""
    return tracking.current_status(_t(spark, root, "tracking_responses"))


def lookup_enrichment(spark, root):
    """Each distinct non-blank tracking number checked once through the offline shape look-up."""
    from parcel_audit.functions.text import is_non_blank

    keys = _inv(spark, root).where(is_non_blank("tracking_number")).select("tracking_number")
    return enrich.enrich_by_key(keys, "tracking_number", enrich.tracking_number_shape,
                                retries=1, pause_s=0.0, partitions=8)


def lookup_completion(spark, root):
    """Window candidates looked up in the stored responses, the open ones in the carrier's present answers."""
    store = os.path.join(new_run_dir(spark, "lookup_completion"), "responses")
    sinks.load_append(_t(spark, root, "tracking_responses"), store)
    candidates = reports.select_candidates(_inv(spark, root), AS_OF, LOOKUP_START, LOOKUP_END)
    ask = lookups.from_table(_t(spark, root, "carrier_answers"))
    return lookups.complete_lookups(spark, candidates, store, ask, ASKED_AT).rows


def audit_trail(spark, root):
    """Where each window candidate ended, told from the archive of one audit run."""
    return trail.archive_audit(
        spark, _inv(spark, root), _t(spark, root, "tracking_responses"), _t(spark, root, "account_logins"),
        _t(spark, root, "void_state"), new_run_dir(spark, "audit_trail"), AS_OF, RUN_TS, LOOKUP_START, LOOKUP_END)


def dispute_worklist(spark, root):
    """The worklist built from the newest of two label-only CSV runs."""
    work = new_run_dir(spark, "dispute_worklist")
    inv, resp = _inv(spark, root), _t(spark, root, "tracking_responses")
    older = RUN_TS - dt.timedelta(days=1)
    jobs.write_label_only_run(spark, inv, resp, work, AS_OF - dt.timedelta(days=1), older,
                              LOOKUP_START, LOOKUP_END)
    jobs.write_label_only_run(spark, inv, resp, work, AS_OF, RUN_TS, LOOKUP_START, LOOKUP_END)
    return jobs.dispute_worklist(spark, os.path.join(work, "label_only"),
                                 _t(spark, root, "account_logins"), _t(spark, root, "void_state"),
                                 batches_root=os.path.join(work, "batches"))


def scheduled_audit_run(spark, root):
    """The scheduled run end to end; returns the final worklist."""
    work = new_run_dir(spark, "scheduled_audit_run")
    result = jobs.scheduled_audit_run(
        spark, _inv(spark, root), _t(spark, root, "tracking_responses"),
        _t(spark, root, "account_logins"), _t(spark, root, "void_state"), work, AS_OF, RUN_TS)
    return result.worklist


def dispute_outcome_recording(spark, root):
    """Processing state after the recorded dispute outcomes (session failures fanned out)."""
    work = new_run_dir(spark, "dispute_outcome_recording")
    new_state, _summary = jobs.record_outcomes(
        spark, _t(spark, root, "void_state"), _t(spark, root, "shipment_actions"),
        _t(spark, root, "login_sessions"), work)
    return new_state


def outcome_stream_state(spark, root):
    """Processing state after streaming every dispute outcome into it."""
    work = new_run_dir(spark, "outcome_stream_state")
    state_root = os.path.join(work, "state")
    state_stream.seed_state(spark, state_root, _t(spark, root, "void_state"))
    actions = _t(spark, root, "shipment_actions")
    state_stream.stream_outcomes_to_state(
        spark, stream_path(root, "shipment_actions"), actions.schema, state_root, os.path.join(work, "checkpoint"))
    return state_stream.read_state(spark, state_root)


def label_only_csv(spark, root):
    """The label-only CSV of one look-up run, read back: the dispute tool's input file."""
    work = new_run_dir(spark, "label_only_csv")
    path = jobs.write_label_only_run(spark, _inv(spark, root), _t(spark, root, "tracking_responses"), work,
                                     AS_OF, RUN_TS, LOOKUP_START, LOOKUP_END)
    return scans.read_worklist_csv(spark, path)


def lookup_results_export(spark, root):
    """Every look-up outcome with its payload, written as JSON lines by outcome and read back."""
    work = new_run_dir(spark, "lookup_results_export")
    jobs.write_label_only_run(spark, _inv(spark, root), _t(spark, root, "tracking_responses"), work,
                              AS_OF, RUN_TS, LOOKUP_START, LOOKUP_END)
    return spark.read.schema(jobs.LOOKUP_RESULT_SCHEMA).json(
        os.path.join(work, "lookup_results", f"run_ts={jobs.run_stamp(RUN_TS)}"))


def dispute_outcome_csv(spark, root):
    """The run's dispute outcomes as the eight-column CSV (session failures fanned out), read back."""
    work = new_run_dir(spark, "dispute_outcome_csv")
    jobs.record_outcomes(spark, _t(spark, root, "void_state"), _t(spark, root, "shipment_actions"),
                         _t(spark, root, "login_sessions"), work)
    from parcel_audit.sources.sinks import read_csv_text

    return read_csv_text(spark, os.path.join(work, "outcomes_csv"))


# Extraction, publishing and storage ------------------------------------------------

def invoice_extract(spark, root):
    """Lines imported in the 89 days before the audit date, dates standardised, appended to a store."""
    work = new_run_dir(spark, "invoice_extract")
    return jobs.invoice_extract(spark, _inv(spark, root), os.path.join(work, "store"), AS_OF,
                                cursor=None, start_days=89).rows


def invoice_store_compaction(spark, root):
    """The invoice store rewritten without the copies that retried and overlapping loads left."""
    store = new_run_dir(spark, "invoice_store_compaction")
    jobs.append_lines(spark, _inv(spark, root), store)
    return jobs.compact_store(spark, store).rows


def sliced_invoice_load(spark, root):
    """The log of the publishing window's lines, loaded in hourly slices of import time."""
    return sliced_load.load_slices(spark, _inv(spark, root), new_run_dir(spark, "sliced_invoice_load"), AS_OF, RUN_TS,
                                   PUBLISH_START, PUBLISH_END)


def invoice_window_publish(spark, root):
    """The serving table: lines dated 89 to 79 days before the audit date, by transaction date."""
    work = new_run_dir(spark, "invoice_window_publish")
    return jobs.window_publish(spark, _inv(spark, root), os.path.join(work, "serving"), AS_OF,
                               PUBLISH_START, PUBLISH_END)


def invoice_period_backfill(spark, root):
    """The second half of 2025 backfilled with fresh lineage, replacing the target."""
    work = new_run_dir(spark, "invoice_period_backfill")
    return jobs.period_backfill(spark, _inv(spark, root), os.path.join(work, "backfill"),
                                BACKFILL_START, BACKFILL_END, RUN_TS, "backfill-20251001")


def login_extract(spark, root):
    """Full refresh of the login table without password text, with its CSV export."""
    work = new_run_dir(spark, "login_extract")
    return jobs.login_refresh(spark, _t(spark, root, "account_logins"), work, os.path.join(work, "exports"), RUN_TS)


def multi_table_extract(spark, root):
    """Every table of the data set copied whole and tagged with its name."""
    work = new_run_dir(spark, "multi_table_extract")
    return jobs.multi_table_extract(spark, root, work)


def invoice_csv_export(spark, root):
    """Every invoice line exported as headered CSV, read back as text."""
    work = new_run_dir(spark, "invoice_csv_export")
    return jobs.invoice_csv_export(spark, _inv(spark, root), work, RUN_TS)


def invoice_merge(spark, root):
    """Lines imported from October 2025 on merged into the earlier ones by invoice number."""
    work = new_run_dir(spark, "invoice_merge")
    return jobs.invoice_merge(spark, _inv(spark, root), work, MERGE_SPLIT, ["invoice_number"])


def run_archive(spark, root):
    """The processing state archived under one run and step, read back."""
    work = new_run_dir(spark, "run_archive")
    return jobs.run_archive(spark, _t(spark, root, "void_state"), work, RUN_TS, "state")


def sensor_stream_ingest(spark, root):
    """Sensor readings ingested as a stream, one row per reading (earliest delivery)."""
    work = new_run_dir(spark, "sensor_stream_ingest")
    readings = _t(spark, root, "sensor_readings")
    target = os.path.join(work, "target")
    ingest.ingest_stream(spark, stream_path(root, "sensor_readings"), readings.schema, target,
                         os.path.join(work, "checkpoint"),
                         key="reading_id", event_time="reading_time", order_col="received_at")
    return ingest.read_ingested(spark, target, readings.columns)


def invoice_stream_ingest(spark, root):
    """Invoice lines ingested as a stream, one row per row id (watermark of 3 days)."""
    work = new_run_dir(spark, "invoice_stream_ingest")
    lines = _inv(spark, root)
    target = os.path.join(work, "target")
    ingest.ingest_stream_watermarked(spark, stream_path(root, "invoice_lines"), lines.schema, target,
                                     os.path.join(work, "checkpoint"),
                                     key="_row_id", event_time="import_time", delay="3 days")
    return ingest.read_ingested(spark, target, lines.columns)


def order_table_derivation(spark, root):
    """Priced orders, daily sales and customer analytics stored as tables; rows per table."""
    work = new_run_dir(spark, "order_table_derivation")
    return jobs.derive_order_tables(spark, _t(spark, root, "shop_orders"), work, AS_OF)


# Row-level invoice queries ----------------------------------------------------------

def distinct_tracking(spark, root):
    """Distinct non-blank tracking numbers as stored."""
    return reports.distinct_tracking(_inv(spark, root))


def capped_scan(spark, root):
    """The first 1000 invoice lines by their first id-like column."""
    return scans.scan_capped(_inv(spark, root), 1000)


def shipment_lookup(spark, root):
    """All lines of one tracking number (the smallest carrier number of the data set)."""
    inv = _inv(spark, root)
    number = inv.where(filters.carrier_number()).agg(F.min("tracking_number").alias("n")).first()["n"]
    return filters.lookup_shipment(inv, number or "")


def exclusion_reasons(spark, root):
    """Carrier lines outside the 89-to-70-day window, with the reason."""
    return filters.explain_exclusions(_inv(spark, root), AS_OF, EXCLUSION_START, EXCLUSION_END)


def raw_range_filter(spark, root):
    """Lines whose raw transaction date text falls in the third quarter of 2025 by text order."""
    return filters.filter_raw_range(_inv(spark, root), "transaction_date", RAW_RANGE_START, RAW_RANGE_END)


def recent_lines(spark, root):
    """Lines dated in the 7 days before the audit date or later."""
    return filters.filter_recent(_inv(spark, root), "transaction_date", AS_OF, 7)


def date_ages(spark, root):
    """Parsed transaction date and age in days of every line."""
    return quality.date_ages(_inv(spark, root), AS_OF)


def latest_rows(spark, root):
    """The 5 newest lines by import time."""
    return reports.latest_rows(_inv(spark, root), 5)


def page_rows(spark, root):
    """The first page of 100,000 lines in import order."""
    return reports.page_rows(_inv(spark, root), 100_000, 0)


# Reports ------------------------------------------------------------------------

def load_reconciliation(spark, root):
    """A store holding lines imported before December 2025 compared with the full source."""
    inv = _inv(spark, root)
    target = inv.where(F.col("import_time") < utc_instant(RECONCILE_CUTOFF))
    return quality.reconcile(inv, target)


def credit_reconciliation(spark, root):
    """Charges and credits of every shipment in the processing state, and voids without their credit."""
    return charges.reconcile_credits(_t(spark, root, "void_state"), _inv(spark, root))


def unshipped_label_charges(spark, root):
    """Per account, what was billed and credited for labels that never shipped."""
    return charges.unshipped_label_charges(_inv(spark, root), _t(spark, root, "tracking_responses"))


def dataset_overview(spark, root):
    """One row over lines with a tracking number: rows, distinct packages, invoices, senders, receivers, total net."""
    return reports.dataset_overview(_inv(spark, root))


def top_senders(spark, root):
    """The 15 senders with the most lines, with distinct packages and total net amount."""
    return reports.top_senders(_inv(spark, root), 15)


def top_lanes(spark, root):
    """The 20 busiest sender-state to receiver-state lanes."""
    return reports.top_lanes(_inv(spark, root), 20)


def value_frequencies(spark, root):
    """The 10 most frequent sender states."""
    return reports.top_values(_inv(spark, root), "sender_state", 10)


def charge_type_stats(spark, root):
    """The 15 most frequent charge descriptions with mean and total net amount."""
    return reports.charge_type_stats(_inv(spark, root), 15)


def net_amount_summary(spark, root):
    """Sum, mean, min, max and count of readable net amounts, credits included."""
    return reports.net_amount_summary(_inv(spark, root))


def invoice_amount_stats(spark, root):
    """Sum, mean, min, max and count of readable invoice amounts of zero or more."""
    return reports.invoice_amount_stats(_inv(spark, root))


def amount_histogram(spark, root):
    """Net amounts from 0 to 100 counted in 50 equal bins, empty bins included."""
    return reports.amount_histogram(_inv(spark, root), 0, 100, 50)


def top_accounts(spark, root):
    """The 20 accounts with the most lines, with distinct tracking numbers."""
    return reports.top_accounts(_inv(spark, root), 20)


def records_per_date(spark, root):
    """Lines and distinct tracking numbers per raw transaction date text, newest text first."""
    return reports.records_per_date(_inv(spark, root))


def records_per_shipment_date(spark, root):
    """Lines and distinct tracking numbers per raw (transaction date, shipment date) text pair."""
    return reports.records_per_date(_inv(spark, root), by_shipment=True)


def charge_type_frequencies(spark, root):
    """The 10 most frequent charge descriptions, '' and NULL included as values."""
    return reports.top_values(_inv(spark, root), "charge_description", 10)


def transaction_date_frequencies(spark, root):
    """The 10 most frequent raw transaction date texts."""
    return reports.top_values(_inv(spark, root), "transaction_date", 10)


def invoice_date_stats(spark, root):
    """Text-order range, distinct values and rows of the raw invoice date."""
    return quality.raw_date_stats(_inv(spark, root), "invoice_date")


def distinct_dates(spark, root):
    """Distinct raw transaction date texts, in descending text order."""
    return reports.distinct_dates(_inv(spark, root))


def currency_share(spark, root):
    """Lines per currency code and its share of all coded lines, top 10."""
    return reports.currency_share(_inv(spark, root), 10)


# Order analytics ------------------------------------------------------------------

def _priced(spark, root):
    return orders.price_orders(_t(spark, root, "shop_orders"))


def order_pricing(spark, root):
    """Each shop order priced: subtotal, discount, total, high-value flag and size class."""
    return _priced(spark, root)


def daily_sales(spark, root):
    """Per UTC order day: orders, revenue, mean order, items, discounts and high-value share."""
    return orders.daily_sales(_priced(spark, root))


def customer_analytics(spark, root):
    """Per customer: orders, spend, items, first and last order, recency, frequency, tier, activity."""
    return orders.customer_analytics(_priced(spark, root), AS_OF)


def tier_summary(spark, root):
    """Customers and mean spend per customer tier."""
    return orders.tier_summary(customer_analytics(spark, root))


def revenue_totals(spark, root):
    """Order count, revenue and revenue per order over all priced orders."""
    return orders.revenue_totals(_priced(spark, root))


def top_customers(spark, root):
    """The three highest-spending customers with order count and tier."""
    return orders.top_customers(customer_analytics(spark, root), 3)


def sensor_status_counts(spark, root):
    """Readings per sensor status, redelivered copies included."""
    return orders.sensor_status_counts(_t(spark, root, "sensor_readings"))


# Data quality -----------------------------------------------------------------------

def column_completeness(spark, root):
    """Valid, NULL, empty and missing counts, completeness and grade per key invoice column."""
    return quality.column_completeness(_inv(spark, root))


def completeness_summary(spark, root):
    """Mean completeness of the key invoice columns and how many are excellent or poor."""
    return quality.completeness_summary(quality.column_completeness(_inv(spark, root)))


def missing_counts(spark, root):
    """Total, missing and present counts per key invoice column."""
    return quality.missing_counts(_inv(spark, root))


def duplicate_keys(spark, root):
    """Invoice numbers found on more than one line, and the lines carrying them."""
    return quality.duplicate_keys(_inv(spark, root), "invoice_number")


def invalid_amounts(spark, root):
    """Non-empty net amount texts, and how many are not plain decimals."""
    return quality.invalid_amounts(_inv(spark, root), "net_amount")


def future_dates(spark, root):
    """Lines whose transaction date is after the audit date, and lines with a readable date."""
    return quality.future_dates(_inv(spark, root), AS_OF)


def load_audit(spark, root):
    """Import and extraction time range and distinct loads, source tables and row ids."""
    return quality.load_audit(_inv(spark, root))


def quality_report(spark, root):
    """Every data-quality count as (check, column, value), from one read of the lines."""
    return quality.quality_report(_inv(spark, root), AS_OF)


def load_summary(spark, root):
    """Rows, raw transaction date range and tracking-number totals of the lines."""
    return quality.load_summary(_inv(spark, root))


def raw_date_stats(spark, root):
    """Text-order range, distinct values and rows of the raw transaction date."""
    return quality.raw_date_stats(_inv(spark, root), "transaction_date")


def date_coverage(spark, root):
    """Parsed date range of carrier lines against the look-up window, and the window covering them."""
    return quality.date_coverage(_inv(spark, root), AS_OF, LOOKUP_START, LOOKUP_END)


def date_parse_rate(spark, root):
    """Carrier lines with and without a readable transaction date."""
    return quality.date_parse_rate(_inv(spark, root))


def window_funnel(spark, root):
    """From all lines to distinct carrier numbers in the look-up window, in one row."""
    return quality.window_funnel(_inv(spark, root), AS_OF, LOOKUP_START, LOOKUP_END)


def iso_conformance(spark, root):
    """How many invoice and transaction date values already have the ISO shape."""
    return quality.iso_conformance(_inv(spark, root))


def identifier_cardinality(spark, root):
    """Exact distinct non-empty values of the invoice identifiers."""
    return quality.identifier_cardinality(_inv(spark, root))


def approx_identifier_cardinality(spark, root):
    """Approximate distinct counts of the invoice identifiers from sketches."""
    return quality.approx_identifier_cardinality(_inv(spark, root))


def date_format_census(spark, root):
    """Rows per apparent transaction date format, with up to five examples each."""
    return quality.date_format_census(_inv(spark, root))


def date_parser_comparison(spark, root):
    """Per distinct transaction date text: a plain date cast beside the mixed-format parse."""
    return quality.compare_date_parsers(_inv(spark, root))


# Vendor batches and voids ---------------------------------------------------------------

def batch_explosion(spark, root):
    """Vendor batch replies as one row per accepted or rejected number, with defaults."""
    return tracking.explode_batches(_t(spark, root, "batch_lookups"))


# Tutorial tables ---------------------------------------------------------------------

def post_text_metrics(spark, root):
    """Title length and word count of each forum post, with the mean word count."""
    return profiles.text_metrics(_t(spark, root, "forum_posts"))


def profile_flattening(spark, root):
    """User profiles with address, geo and company fields as flat columns."""
    return profiles.flatten_profiles(_t(spark, root, "user_profiles"))


def email_domain_counts(spark, root):
    """Users per e-mail domain."""
    return profiles.email_domains(_t(spark, root, "user_profiles"))
