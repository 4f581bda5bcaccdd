"""Sinks: append, replace, versioned merge, partitioned publish, exports and run archives.

Parquet has no transactions, so a job never overwrites a path it reads from:
merges and state updates write a new version folder and then record it in a
small commit log, which readers consult to find the current version.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.functions.dates import parse_mixed_date
from parcel_audit.functions.times import as_utc, collected_utc, utc_instant
from parcel_audit.operators.filters import in_days_ago_window

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def run_stamp(run_ts: dt.datetime) -> str:
    return run_ts.strftime(RUN_STAMP_FORMAT)


def load_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add the rows to the table at ``path``."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def load_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with the rows (the source must not be ``path`` itself)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# Versioned tables ---------------------------------------------------------

def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long, committed_at timestamp").json(os.path.join(root, "_commits"))
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version of a versioned table, or None."""
    log = _commits(spark, root)
    if log is None:
        return None
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"]


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"version={version}")


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The rows of the current version, or None when nothing is committed."""
    v = current_version(spark, root)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version, then commit it; the old version stays readable until then."""
    spark = df.sparkSession
    v = (current_version(spark, root) or 0) + 1
    load_replace(df, version_path(root, v), partition_by)
    spark.createDataFrame([(v, dt.datetime.now(dt.timezone.utc))],
                          "version long, committed_at timestamp") \
        .coalesce(1).write.mode("append").json(os.path.join(root, "_commits"))
    return v


def merge_rows(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows of keys absent from ``incoming``, plus all incoming rows.

    Keys compare exactly with NULL equal to NULL, so every incoming key ends
    with exactly its incoming rows. The distinct incoming keys are broadcast
    when their count allows, so the stored table is not shuffled by key (where
    a single key, NULL included, could hold a large share of the rows).
    """
    incoming_keys = incoming.select(*keys).distinct()
    cond = [stored[k].eqNullSafe(incoming_keys[k]) for k in keys]
    kept = stored.join(incoming_keys, cond, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def load_merge(incoming: DataFrame, root: str, keys: list[str], initial: DataFrame | None = None) -> int:
    """Upsert ``incoming`` into the versioned table at ``root`` by ``keys``; returns the new version."""
    spark = incoming.sparkSession
    stored = read_current(spark, root)
    if stored is None:
        stored = initial if initial is not None else incoming.limit(0)
    return write_version(merge_rows(stored, incoming, keys), root)


# Publishing and exports ---------------------------------------------------

def publish_window(df: DataFrame, target: str, as_of, start: int = 89, end: int = 79) -> None:
    """Replace the serving table with lines dated ``start`` to ``end`` days before ``as_of``.

    The table is partitioned by the parsed transaction date, so readers that
    filter on ``txn_date`` read only the matching folders.
    """
    window = df.where(in_days_ago_window("transaction_date", as_of, start, end)) \
        .withColumn("txn_date", parse_mixed_date("transaction_date"))
    # rebalance by date: AQE groups each date's rows, splits a large date and merges small ones
    window.hint("rebalance", "txn_date").write.mode("overwrite").partitionBy("txn_date").parquet(target)


def _csv_writer(df: DataFrame):
    return (
        df.write.option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("timeZone", "UTC").option("encoding", "UTF-8")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV of all columns, replacing what is at ``path``."""
    _csv_writer(df).mode("overwrite").csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV written by these sinks, every column as text, nothing trimmed."""
    return (
        spark.read.option("header", True).option("multiLine", True).option("quote", '"')
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def export_csv(df: DataFrame, root: str, run_ts: dt.datetime, name: str = "export") -> str | None:
    """Headered CSV under ``<root>/<name>/run_ts=<stamp>``; nothing is written for empty input."""
    if df.isEmpty():
        return None
    path = os.path.join(root, name, f"run_ts={run_stamp(run_ts)}")
    _csv_writer(df).mode("overwrite").csv(path)
    return path


LABEL_ONLY_CSV_COLUMNS = ("tracking_number", "account_number", "status_description",
                          "status_code", "status_type", "date_processed")


def label_only_rows(first_status: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows of the label-only CSV: commas in the description become ';' and the run stamp is added."""
    return first_status.select(
        "tracking_number", "account_number",
        F.translate(F.col("status_description"), ",", ";").alias("status_description"),
        "status_code", "status_type",
        F.lit(run_stamp(run_ts)).alias("date_processed"),
    )


def export_label_only_csv(rows: DataFrame, root: str, run_ts: dt.datetime, window_start: dt.date,
                          window_end: dt.date) -> str:
    """Write a run's label-only shipments as ``<root>/run_ts=<stamp>/window=<start>_to_<end>``."""
    path = os.path.join(root, f"run_ts={run_stamp(run_ts)}",
                        f"window={window_start:%Y%m%d}_to_{window_end:%Y%m%d}")
    _csv_writer(rows.select(*LABEL_ONLY_CSV_COLUMNS)).mode("overwrite").csv(path)
    return path


def export_results_json(results: DataFrame, path: str) -> None:
    """Every look-up outcome with its payload, as JSON lines partitioned by outcome."""
    results.write.mode("overwrite").partitionBy("outcome").json(path)


OUTCOME_CSV_COLUMNS = ("tracking_number", "account_number", "username", "login_success",
                       "billing_center_success", "billing_center_url", "search_success", "error")


def export_outcomes_csv(outcomes: DataFrame, path: str) -> None:
    """One line per attempted shipment, always the same eight columns, failure messages kept."""
    cols = [F.col(c) if c in outcomes.columns else F.lit(None).cast("string").alias(c)
            for c in OUTCOME_CSV_COLUMNS]
    _csv_writer(outcomes.select(*cols)).mode("overwrite").csv(path)


def archive_run(df: DataFrame, root: str, run_ts: dt.datetime, step: str) -> None:
    """Store a step's output under partitions (run_ts, step), replacing only that slice."""
    (
        df.withColumns({"run_ts": utc_instant(run_ts), "step": F.lit(step)})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_ts", "step").parquet(root)
    )


def read_archive(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """An archive with its partition columns typed by ``schema`` (which must include them)."""
    return spark.read.schema(schema).parquet(root)


def _step_path(root: str, run_ts: dt.datetime, step: str) -> str:
    return os.path.join(root, f"run_ts={run_stamp(run_ts)}", f"step={step}")


def archive_step(df: DataFrame, root: str, run_ts: dt.datetime, step: str) -> DataFrame:
    """Store a step's rows in a folder of their own, replacing what the same run and step left; returns them stored.

    An empty step replaces an earlier one too, and keeps its columns.
    """
    load_replace(df, _step_path(root, run_ts, step))
    return read_step(df.sparkSession, root, run_ts, step)


def read_step(spark: SparkSession, root: str, run_ts: dt.datetime, step: str) -> DataFrame:
    """The rows that :func:`archive_step` stored for a run and step."""
    return spark.read.parquet(_step_path(root, run_ts, step))


# Cursors ------------------------------------------------------------------

def read_cursor(spark: SparkSession, root: str):
    """The stored high-water mark, or None."""
    try:
        row = spark.read.schema("cursor timestamp, stored_at timestamp") \
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("timeZone", "UTC").json(root) \
            .agg(F.max_by("cursor", "stored_at").alias("c")).first()
    except AnalysisException:
        return None
    return collected_utc(row["c"])


def store_cursor(spark: SparkSession, root: str, value) -> None:
    """Record a new high-water mark (appended; the latest entry wins)."""
    if value is None:
        return
    spark.createDataFrame([(as_utc(value), dt.datetime.now(dt.timezone.utc))],
                          "cursor timestamp, stored_at timestamp").coalesce(1).write.mode("append") \
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("timeZone", "UTC").json(root)
