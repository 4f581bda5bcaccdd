"""Jobs that write: extracts, publishes, exports, merges, archives and the scheduled run.

Each job takes its inputs as DataFrames and the folders it may write to, writes
through the sinks and returns what it stored, read back from storage. Reading
back cuts the lineage: later steps start from files, not from a re-computation.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.functions.dates import standardize_date
from parcel_audit.functions.times import collected_utc, utc_date, utc_instant
from parcel_audit.operators.accounts import login_extract
from parcel_audit.operators.charges import newest_charges
from parcel_audit.operators.filters import as_date
from parcel_audit.operators.orders import customer_analytics, daily_sales, price_orders
from parcel_audit.operators.quality import load_summary
from parcel_audit.operators.runs import batch_by_login, dispute_summary, void_run_outcomes
from parcel_audit.operators.state import STATE_COLUMNS, record_dispute_outcomes
from parcel_audit.operators.voids import void_candidates
from parcel_audit.plans.audit import label_only_lookup, label_only_report_from, worklist_from_file
from parcel_audit.session import materialize
from parcel_audit.sources.scans import (
    incremental_floor,
    latest_run_path,
    list_saved_files,
    named_files,
    read_saved_responses,
    read_worklist_csv,
    saved_file_name,
    scan_incremental,
    scan_period,
    scan_slices,
    scan_tables,
)
from parcel_audit.sources.sinks import (
    archive_run,
    current_version,
    export_csv,
    export_label_only_csv,
    export_outcomes_csv,
    export_results_json,
    label_only_rows,
    load_append,
    load_replace,
    publish_window,
    read_csv_text,
    read_current,
    read_cursor,
    run_stamp,
    store_cursor,
    version_path,
    write_csv,
    write_version,
)

EXTRACT_RUN = "extract_run"
IMPORT_MONTH = "import_month"


# Invoice extraction --------------------------------------------------------

@dataclass
class ExtractResult:
    rows: DataFrame
    report: DataFrame
    cursor: object = None


def standardize_invoice_dates(df: DataFrame) -> DataFrame:
    """Invoice and transaction dates rewritten as ``yyyy-MM-dd`` where readable."""
    return df.withColumns({
        "invoice_date": standardize_date("invoice_date"),
        "transaction_date": standardize_date("transaction_date"),
    })


def raw_path(spark: SparkSession, store: str) -> str:
    """The folder of a store's current rows: ``raw``, until a compaction has published a rewritten version."""
    version = current_version(spark, store)
    return os.path.join(store, "raw") if version is None else version_path(store, version)


def read_store(spark: SparkSession, store: str, since=None) -> DataFrame | None:
    """Rows of a raw invoice store (optionally only months from ``since`` on), without its partition columns.

    The store is partitioned by UTC import month, then by extract run, so a
    read from a cursor on lists and opens only the months at or after it.
    """
    try:
        df = spark.read.parquet(raw_path(spark, store))
    except AnalysisException:
        return None
    if since is not None:
        df = df.where(F.col(IMPORT_MONTH) >= F.trunc(utc_date(utc_instant(since)), "month"))
    return df.drop(EXTRACT_RUN, IMPORT_MONTH)


def append_lines(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Append one load's lines to the raw store as they are; returns them read back."""
    run_id = "run-" + uuid.uuid4().hex[:12]   # never all digits, so it reads back as text
    path = raw_path(spark, store)
    load_append(
        lines.withColumns({IMPORT_MONTH: F.trunc(utc_date("import_time"), "month"), EXTRACT_RUN: F.lit(run_id)})
        .hint("rebalance", IMPORT_MONTH), path, [IMPORT_MONTH, EXTRACT_RUN])
    try:
        return spark.read.parquet(path).where(F.col(EXTRACT_RUN) == run_id).select(*lines.columns)
    except AnalysisException:  # nothing stored yet and nothing new
        return spark.createDataFrame([], lines.schema)


@dataclass
class CompactionResult:
    rows: DataFrame
    report: DataFrame


def compact_store(spark: SparkSession, store: str) -> CompactionResult:
    """Rewrite the raw store without the copies that retried and overlapping loads left.

    The rewritten store is published last: until then, and if the job breaks off,
    readers keep the old rows. Later extracts append to the new version. Run it
    when no extract is running, as lines appended meanwhile would stay behind.
    The report counts the lines read, kept and removed.
    """
    old = spark.read.parquet(raw_path(spark, store))
    write_version(newest_charges(old), store, [IMPORT_MONTH, EXTRACT_RUN])
    rows = read_store(spark, store)
    count = F.count(F.lit(1))
    report = old.agg(count.alias("rows_read")).withColumn("rows_kept", rows.agg(count).scalar())
    return CompactionResult(rows, report.withColumn("rows_removed", F.col("rows_read") - F.col("rows_kept")))


def invoice_extract(spark: SparkSession, source: DataFrame, store: str, as_of, cursor=None,
                    start_days: int = 89, force_full: bool = False,
                    use_stored_cursor: bool = True) -> ExtractResult:
    """Append invoice lines imported since the cursor to the raw store, dates standardised.

    With no cursor (argument or stored), or with ``force_full``, reads from
    ``as_of - start_days``. Rows whose ``_row_id`` is already stored are not
    added again. The next cursor is the greatest import time loaded.
    """
    cursor_root = os.path.join(store, "_cursor")
    if cursor is None and use_stored_cursor and not force_full:
        cursor = read_cursor(spark, cursor_root)
    lower = incremental_floor(as_of, start_days) if (cursor is None or force_full) else cursor
    stored = read_store(spark, store, since=lower)
    selected = scan_incremental(source, as_of, cursor, start_days, force_full, stored)
    loaded = append_lines(spark, standardize_invoice_dates(selected).select(*source.columns), store)
    new_cursor = collected_utc(loaded.agg(F.max("import_time").alias("c")).first()["c"])
    store_cursor(spark, cursor_root, new_cursor)
    return ExtractResult(rows=loaded, report=load_summary(loaded), cursor=new_cursor or cursor)


def window_publish(spark: SparkSession, lines: DataFrame, target: str, as_of, start: int = 89,
                   end: int = 79) -> DataFrame:
    """Replace the serving table with the window's lines; return it read back."""
    publish_window(lines, target, as_of, start, end)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema.fields)
    return spark.read.schema(f"{schema}, txn_date date").parquet(target).select(*lines.columns, "txn_date")


def period_backfill(spark: SparkSession, source: DataFrame, target: str, start: str, end: str,
                    run_ts, load_id: str, slice_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Backfill a transaction-date range into ``target`` (replaced), read as import-time slices."""
    kept = scan_period(scan_slices(source, slice_seconds), start, end, run_ts, load_id)
    load_replace(kept.select(*source.columns), target)
    return spark.read.parquet(target).select(*source.columns)


# Logins and tables ----------------------------------------------------------

def login_refresh(spark: SparkSession, logins: DataFrame, target: str, export_root: str,
                  run_ts: dt.datetime) -> DataFrame:
    """Replace the stored login table (no password text) and export it as CSV."""
    table = os.path.join(target, "logins")
    load_replace(login_extract(logins), table)
    stored = spark.read.parquet(table)
    export_csv(stored, export_root, run_ts, name="logins")
    return stored


def multi_table_extract(spark: SparkSession, root: str, target: str, names=None) -> DataFrame:
    """Copy every (requested, existing) table whole into ``target``; rows written per table."""
    tables = scan_tables(spark, root, names)
    counts = []
    for name, df in tables.items():
        out = os.path.join(target, name)
        df.write.mode("overwrite").parquet(out)
        counts.append(spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("source_table"), "rows_written"))
    if not counts:
        return spark.createDataFrame([], "source_table string, rows_written bigint")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def invoice_csv_export(spark: SparkSession, lines: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """Export every line as headered CSV under a run-stamped path; return the files read back."""
    path = export_csv(lines, root, run_ts, name="invoice_lines")
    if path is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in lines.columns))
    return read_csv_text(spark, path).select(*lines.columns)


def invoice_merge(spark: SparkSession, lines: DataFrame, root: str, split, keys=("invoice_number",)) -> DataFrame:
    """Seed a versioned store with lines imported before ``split``, then merge the rest by ``keys``."""
    from parcel_audit.sources.sinks import merge_rows

    split_ts = utc_instant(split)
    stored = lines.where(F.col("import_time") < split_ts)
    incoming = lines.where(F.col("import_time") >= split_ts)
    write_version(stored, root)
    current = read_current(spark, root)
    write_version(merge_rows(current, incoming, list(keys)), root)
    return read_current(spark, root).select(*lines.columns)


def run_archive(spark: SparkSession, df: DataFrame, root: str, run_ts: dt.datetime, step: str) -> DataFrame:
    """Archive ``df`` under (run_ts, step) and return that slice read back."""
    archive_run(df, root, run_ts, step)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    archived = spark.read.schema(f"{schema}, run_ts timestamp, step string").parquet(root)
    return archived.where((F.col("run_ts") == utc_instant(run_ts)) & (F.col("step") == step))


# Derived order tables ----------------------------------------------------------

def derive_tables(spark: SparkSession, parent: DataFrame, transforms: dict, target: str,
                  parent_name: str = "parent") -> DataFrame:
    """Store ``parent`` once, then feed that stored table to every transform and store each result.

    ``transforms`` maps a table name to a function of a DataFrame. Each table
    replaces its earlier version. Returns one row per stored table with its row count.
    """
    parent_path = os.path.join(target, parent_name)
    load_replace(parent, parent_path)
    stored = spark.read.parquet(parent_path)
    for name, fn in transforms.items():
        load_replace(stored.transform(fn), os.path.join(target, name))
    parts = [spark.read.parquet(os.path.join(target, n)).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows")
             for n in [parent_name, *transforms]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def derive_order_tables(spark: SparkSession, orders: DataFrame, target: str, as_of) -> DataFrame:
    """Price the orders once and derive the daily sales and customer tables from that result."""
    return derive_tables(
        spark, price_orders(orders),
        {"daily_sales_summary": daily_sales,
         "customer_analytics": lambda df: customer_analytics(df, as_of)},
        target, parent_name="priced_orders")


# Dispute outcomes -----------------------------------------------------------------

def record_outcomes(spark: SparkSession, state: DataFrame, actions: DataFrame, sessions: DataFrame,
                    root: str) -> tuple[DataFrame, DataFrame]:
    """Write the run's outcome CSV and the new state as a new version; return (state, summary)."""
    from parcel_audit.operators.state import fan_out_failures

    disputes = actions.where(F.col("action") == "dispute")
    fanned = fan_out_failures(disputes, sessions).withColumn("error", F.col("final_message"))
    export_outcomes_csv(fanned, os.path.join(root, "outcomes_csv"))
    state_root = os.path.join(root, "state")
    if read_current(spark, state_root) is None:
        write_version(state.select(*STATE_COLUMNS), state_root)
    current = read_current(spark, state_root)
    write_version(record_dispute_outcomes(current, actions, sessions), state_root)
    summary_path = os.path.join(root, "dispute_summary")
    load_replace(dispute_summary(actions), summary_path)
    return read_current(spark, state_root), spark.read.parquet(summary_path)


def record_void_run(spark: SparkSession, shipments: DataFrame, sessions: DataFrame, listings: DataFrame,
                    actions: DataFrame, path: str) -> DataFrame:
    """Write what a void run did with each shipment as headered CSV under ``path``; returns the same rows."""
    outcomes = materialize(void_run_outcomes(shipments, sessions, listings, actions))
    write_csv(outcomes, path)
    return outcomes


def void_candidates_by_file(spark: SparkSession, paths: str | list[str], root: str, as_of, min_days: int = 15,
                            max_days: int = 20, pattern: str = "*tracking*.json") -> DataFrame:
    """Responses and void candidates of each saved file; exports the candidates as CSV and JSON under ``root``.

    ``paths`` is a file, a list of files or a folder, of which the files that match
    ``pattern`` are read. All files are analysed together: a number that several
    files hold is a candidate once, in the file of the response that counts.
    """
    files = named_files(paths, pattern)
    responses = read_saved_responses(spark, files).withColumn("source_file", saved_file_name("source_file"))
    candidates = materialize(void_candidates(responses, as_of, min_days, max_days))
    write_csv(candidates, os.path.join(root, "candidates_csv"))
    candidates.write.mode("overwrite").json(os.path.join(root, "candidates_json"))
    count = F.count(F.lit(1))
    return (
        list_saved_files(spark, files)
        .join(responses.groupBy("source_file").agg(count.alias("responses")), "source_file", "left")
        .join(candidates.groupBy("source_file").agg(count.alias("candidates")), "source_file", "left")
        .select("source_file", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("responses", "candidates")])
    )


# The scheduled run -------------------------------------------------------------------

def _written_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of an export, or None if it had none and so wrote nothing; ``path`` may be a URI."""
    try:
        rows = read_csv_text(spark, path)
    except AnalysisException:
        return None
    return rows if rows.columns else None


class StepFailed(RuntimeError):
    """A step of the scheduled run failed; later steps did not run."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


@dataclass
class RunResult:
    worklist: DataFrame
    batches: DataFrame
    steps: list = field(default_factory=list)


def dispute_worklist(spark: SparkSession, label_only_root: str, logins: DataFrame, state: DataFrame,
                     retry_errors: bool = False, run_path: str | None = None,
                     batches_root: str | None = None) -> DataFrame:
    """The worklist from the newest label-only CSV run (or ``run_path``), batched by login.

    The worklist is stored once; its per-login batches are written under
    ``batches_root`` (when given) from that stored copy.
    """
    path = run_path or latest_run_path(spark, label_only_root)
    if path is None:
        raise FileNotFoundError(f"no label-only run under {label_only_root}")
    worklist = materialize(worklist_from_file(read_worklist_csv(spark, path), logins, state, retry_errors))
    if batches_root:
        stamp = os.path.basename(path.rstrip("/").split("/window=")[0].rstrip("/"))
        load_replace(batch_by_login(worklist), os.path.join(batches_root, stamp))
    return worklist


LOOKUP_RESULT_SCHEMA = (
    "tracking_number string, account_number string, lookup_id bigint, response_status_code int, "
    "reason string, error_type string, processing_time_seconds double, response_body string, outcome string"
)


def _results_path(root: str, run_ts: dt.datetime) -> str:
    return os.path.join(root, "lookup_results", f"run_ts={run_stamp(run_ts)}")


def write_label_only_run(spark: SparkSession, invoices: DataFrame, responses: DataFrame, root: str,
                         as_of, run_ts: dt.datetime, start: int = 89, end: int = 88) -> str:
    """Run the look-up step: the label-only CSV and all outcomes as JSON, under one run stamp.

    The outcomes (one row per candidate) are stored once and both files are
    written from them.
    """
    day = as_date(as_of)
    outcomes = materialize(label_only_lookup(invoices, responses, as_of, start, end))
    export_results_json(outcomes, _results_path(root, run_ts))
    report = label_only_report_from(outcomes)
    path = export_label_only_csv(label_only_rows(report, run_ts), os.path.join(root, "label_only"),
                                 run_ts, day - dt.timedelta(days=start), day - dt.timedelta(days=end))
    return path


def scheduled_audit_run(spark: SparkSession, invoices: DataFrame, responses: DataFrame, logins: DataFrame,
                        state: DataFrame, root: str, as_of, run_ts: dt.datetime) -> RunResult:
    """Extract, publish the window, look up and classify, then build the worklist.

    Each step reads what the one before wrote and archives its output under the
    run's timestamp. A failing step stops the run with :class:`StepFailed`.
    """
    archive = os.path.join(root, "archive")
    steps = []

    def report(failed: str | None = None, message: str | None = None) -> None:
        rows = [(name, "ok", None) for name in steps]
        if failed:
            rows.append((failed, "failed", message))
        archive_run(spark.createDataFrame(rows, "step_name string, status string, message string"),
                    archive, run_ts, "report")

    def step(name, fn):
        try:
            out = fn()
        except Exception as exc:
            report(name, f"{type(exc).__name__}: {exc}")
            raise StepFailed(name, exc) from exc
        steps.append(name)
        return out

    step("extract", lambda: invoice_extract(
        spark, invoices, os.path.join(root, "store"), as_of, cursor=None, start_days=89,
        use_stored_cursor=False))
    stored = read_store(spark, os.path.join(root, "store"))
    if stored is None:   # nothing was extracted: later steps run on empty input
        stored = spark.createDataFrame([], invoices.schema)
    step("archive_extract", lambda: archive_run(stored, archive, run_ts, "extract"))
    serving = step("publish", lambda: window_publish(
        spark, stored, os.path.join(root, "serving"), as_of, 89, 79))
    step("archive_publish", lambda: archive_run(serving, archive, run_ts, "publish"))
    path = step("lookup", lambda: write_label_only_run(
        spark, serving.drop("txn_date"), responses, root, as_of, run_ts, 89, 88))
    results = spark.read.schema(LOOKUP_RESULT_SCHEMA).json(_results_path(root, run_ts))
    step("archive_lookup", lambda: archive_run(results, archive, run_ts, "lookup"))
    label_only = _written_rows(spark, path)
    if label_only is not None:
        step("archive_label_only", lambda: archive_run(label_only, archive, run_ts, "label_only"))
    worklist = step("worklist", lambda: dispute_worklist(
        spark, os.path.join(root, "label_only"), logins, state, run_path=path,
        batches_root=os.path.join(root, "batches")))
    step("archive_worklist", lambda: archive_run(worklist, archive, run_ts, "worklist"))
    batches = batch_by_login(worklist)
    step("archive_batches", lambda: archive_run(batches, archive, run_ts, "batches"))
    report()
    return RunResult(worklist=worklist, batches=batches, steps=steps)
