"""Scans: whole tables, capped previews, time slices, incremental reads and saved files."""

from __future__ import annotations

import datetime as dt
import os
import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.functions.times import collected_utc, utc_instant
from parcel_audit.operators.filters import filter_source_range
from parcel_audit.sources.tables import AUDIT_TABLES, read_table


def scan_table(spark: SparkSession, path: str | None = None, *, jdbc_url: str | None = None,
               table: str | None = None, properties: dict | None = None,
               fetchsize: int = 50_000) -> DataFrame:
    """Every row and column of a table: a parquet path, or a JDBC table read in batches."""
    if jdbc_url:
        props = dict(properties or {})
        props.setdefault("fetchsize", str(fetchsize))
        return spark.read.jdbc(jdbc_url, table, properties=props)
    return spark.read.parquet(path)


def default_order_column(columns: list[str]) -> str:
    """The first column whose lower-cased name contains 'id', 'key' or 'number', else the first."""
    for c in columns:
        low = c.lower()
        if "id" in low or "key" in low or "number" in low:
            return c
    return columns[0]


def scan_capped(df: DataFrame, limit: int = 1000, order_by: str | None = None) -> DataFrame:
    """The first ``limit`` rows by the order column ascending, NULL last (a top-k, not a sort)."""
    col = order_by or default_order_column(df.columns)
    return df.orderBy(F.col(col).asc_nulls_last()).limit(limit)


def time_slices(lo: dt.datetime, hi: dt.datetime, seconds: int = 3600) -> list[tuple[dt.datetime, dt.datetime, bool]]:
    """Half-open ``[start, end)`` slices from ``lo`` to ``hi``; the last one also holds ``hi``."""
    if lo is None or hi is None or hi < lo:
        return []
    step = dt.timedelta(seconds=seconds)
    out, start = [], lo
    while True:
        end = start + step
        if end > hi:
            out.append((start, hi, True))
            return out
        out.append((start, end, False))
        start = end


def slice_predicates(column: str, slices) -> list[str]:
    """SQL predicates, one per slice, that together hold every instant in range exactly once."""
    preds = []
    for start, end, last in slices:
        op = "<=" if last else "<"
        preds.append(f"{column} >= TIMESTAMP '{start.isoformat(sep=' ')}' AND {column} {op} TIMESTAMP '{end.isoformat(sep=' ')}'")
    return preds


def import_time_bounds(df: DataFrame, column: str = "import_time"):
    """(min, max) of the column: one single-row aggregate."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return collected_utc(row["lo"]), collected_utc(row["hi"])


def scan_time_sliced(spark: SparkSession, *, jdbc_url: str, table: str, where: str | None = None,
                     column: str = "import_time", seconds: int = 3600,
                     properties: dict | None = None) -> DataFrame:
    """A JDBC table read as parallel import-time slices, one partition per slice.

    The bounds come from one ``min``/``max`` query; each slice is a half-open
    range, so a row on a boundary is read once and no row is lost between pages.
    """
    bounds_sql = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}" + \
        (f" WHERE {where}" if where else "") + ") b"
    b = spark.read.jdbc(jdbc_url, bounds_sql, properties=properties or {}).first().asDict()
    lo = collected_utc(b.get("lo", b.get("LO")))
    hi = collected_utc(b.get("hi", b.get("HI")))
    preds = slice_predicates(column, time_slices(lo, hi, seconds))
    if where:
        preds = [f"({p}) AND ({where})" for p in preds]
    if not preds:
        return spark.read.jdbc(jdbc_url, table, properties=properties or {}).where(F.lit(False))
    return spark.read.jdbc(jdbc_url, table, predicates=preds, properties=properties or {})


def scan_slices(df: DataFrame, seconds: int, column: str = "import_time") -> DataFrame:
    """A file-backed table read as import-time slices, each a range filter that reaches the file scan.

    The slices are half-open, from the first time to the last, and rows without
    a time are a slice of their own, so every row is read exactly once.
    """
    lo, hi = import_time_bounds(df, column)
    time, parts = F.col(column), [df.where(F.col(column).isNull())]
    for start, end, last in time_slices(lo, hi, seconds):
        before_end = time <= utc_instant(end) if last else time < utc_instant(end)
        parts.append(df.where((time >= utc_instant(start)) & before_end))
    return reduce(DataFrame.unionAll, parts)


def incremental_floor(as_of, start_days: int) -> dt.datetime:
    """``as_of - start_days`` at 00:00 UTC."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    if isinstance(d, dt.datetime):
        d = d.date()
    return dt.datetime.combine(d - dt.timedelta(days=start_days), dt.time(0, 0), tzinfo=dt.timezone.utc)


def scan_incremental(source: DataFrame, as_of, cursor=None, start_days: int = 89,
                     force_full: bool = False, store: DataFrame | None = None) -> DataFrame:
    """Rows imported since the cursor (or since ``as_of - start_days``) not already stored.

    A row's ``_row_id`` fixes its content and import time, so only stored rows
    at or after the same lower bound can hold a copy: the anti join reads just
    that slice of the store. Repeats inside the selection are kept.
    """
    lower = incremental_floor(as_of, start_days) if (cursor is None or force_full) else cursor
    selected = source.where(F.col("import_time") >= utc_instant(lower))
    if store is not None:
        seen = store.where(F.col("import_time") >= utc_instant(lower)).select("_row_id").distinct()
        selected = selected.join(seen, "_row_id", "left_anti").select(*source.columns)
    return selected


def scan_period(source: DataFrame, start: str, end: str, run_ts, load_id: str) -> DataFrame:
    """Backfill rows of a transaction-date range; raw dates kept, lineage restamped."""
    return filter_source_range(source, "transaction_date", start, end).withColumns({
        "_extracted_at": utc_instant(run_ts),
        "_load_id": F.lit(load_id),
    })


def scan_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Every table of the data set, or the requested ones that exist, each tagged with its name.

    Unknown names are skipped; a name asked twice is read once.
    """
    wanted = list(dict.fromkeys(names)) if names else list(AUDIT_TABLES)
    found = {}
    for name in wanted:
        try:
            df = read_table(spark, root, name)
        except AnalysisException:
            continue
        found[name] = df.withColumn("_source_table", F.lit(name))
    return found


WORKLIST_REQUIRED = ("tracking_number", "account_number")
WORKLIST_STATUS = ("status_description", "status_code", "status_type")


def read_worklist_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered worklist CSV as untrimmed text; empty fields read as ''.

    Tracking and account columns are required; the three status columns
    default to ''.
    """
    df = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [c for c in WORKLIST_REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"worklist {path} lacks required columns: {', '.join(missing)}")
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in WORKLIST_REQUIRED]
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) if c in df.columns else F.lit("").alias(c)
             for c in WORKLIST_STATUS]
    rest = [c for c in df.columns if c not in WORKLIST_REQUIRED + WORKLIST_STATUS]
    return df.select(*cols, *rest)


RUN_DIR = re.compile(r"run_ts=([^/]+)")


def latest_run_path(spark: SparkSession, root: str, by: str = "name") -> str | None:
    """The ``run_ts=<stamp>`` folder under ``root`` of the newest run, or None.

    ``by="name"`` compares the stamps in the folder names (they sort in time
    order); ``by="mtime"`` takes the folder holding the most recently modified
    file. Both read only the file listing, never the rows.
    """
    if by == "mtime":
        try:
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
                     .select("path", "modificationTime"))
        except AnalysisException:
            return None
        newest = files.where(F.col("path").contains("run_ts=")).orderBy(F.col("modificationTime").desc()).first()
        if newest is None:
            return None
        return os.path.join(root, f"run_ts={RUN_DIR.search(newest['path']).group(1)}")
    try:
        files = spark.read.format("text").load(root).inputFiles()
    except AnalysisException:
        return None
    stamps = {m.group(1) for f in files for m in [RUN_DIR.search(f)] if m}
    if not stamps:
        return None
    return os.path.join(root, f"run_ts={max(stamps)}")


def read_latest_run(spark: SparkSession, root: str, by: str = "name") -> DataFrame:
    """The worklist of the newest run under ``root``; fails when there is none."""
    path = latest_run_path(spark, root, by)
    if path is None:
        raise FileNotFoundError(f"no run under {root}")
    return read_worklist_csv(spark, path)


SAVED_RESPONSE_SCHEMA = (
    "lookup_id bigint, tracking_number string, request_timestamp timestamp, "
    "response_status_code int, response_body string, error_type string, error_message string, "
    "processing_time_seconds double"
)


def read_saved_responses(spark: SparkSession, paths, pattern: str | None = None) -> DataFrame:
    """Saved tracking responses (JSON lines) from one file, a list of files or a folder.

    Folders are read whole (files starting with '_' or '.' are skipped), or
    only the files whose names match ``pattern``, searching sub-folders too.
    Each row keeps the file it came from in ``source_file``.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(SAVED_RESPONSE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    return reader.json(list(paths)).withColumn("source_file", F.col("_metadata.file_path"))


def saved_file_name(path: str) -> F.Column:
    """The name of the saved file at a row's ``path``: a file, or the folder that holds its parts."""
    return F.regexp_extract(path, r"([^/=]*\.json)(/[^/]*)?$", 1)


def list_saved_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The names of saved JSON files (``source_file``), files without rows too, from the file listing alone."""
    files = [(path,) for path in spark.read.text(paths).inputFiles()]
    return spark.createDataFrame(files, "path string").select(saved_file_name("path").alias("source_file")).distinct()


def named_files(paths: str | list[str], pattern: str) -> list[str]:
    """Files as they are given; for a folder, those in it whose names match ``pattern``."""
    given = [paths] if isinstance(paths, str) else list(paths)
    return [path if path.endswith(".json") else os.path.join(path, pattern) for path in given]
