"""Loading a window of invoice lines from a large source slice by slice, with a log to resume from.

The window's lines are cut by import time into slices of equal length. Several
slices are loaded by one job, whose range of import times reaches the source's scan,
so slices can be short without a scan for each. A job's lines go to a folder of their
own; one entry in the slice log then publishes all its slices. A load that broke off
goes on after the last logged slice, and lines of a job without an entry are never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcel_audit.functions.times import utc_instant
from parcel_audit.operators.filters import as_date, filter_source_range
from parcel_audit.plans.jobs import standardize_invoice_dates
from parcel_audit.sources.sinks import load_append

SLICE_SECONDS = 3600
SLICES_PER_JOB = 24 * 30
LOG_SCHEMA = "slice_start timestamp, slice_end timestamp, rows_loaded bigint, job string"
PLAN_SCHEMA = "first bigint, last bigint, seconds int"
JOB = "job"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:   # nothing written yet
        return None


def _load_plan(spark: SparkSession, window: DataFrame, root: str, seconds: int) -> tuple[int | None, int | None, int]:
    """First and last import time of the window in microseconds, as the load's first run found them."""
    path = os.path.join(root, "plan")
    plan = _stored(spark, path, PLAN_SCHEMA)
    if plan is None:
        found = window.agg(F.unix_micros(F.min("import_time")).alias("first"),
                           F.unix_micros(F.max("import_time")).alias("last"), F.lit(seconds).alias("seconds"))
        load_append(found.coalesce(1), path)
        plan = spark.read.schema(PLAN_SCHEMA).parquet(path)
    return tuple(plan.first())


def _log_job(rows: DataFrame, root: str, job: str, start: int, slices: int, step: int) -> None:
    """Publish a job's slices, empty ones included, by one file in the slice log."""
    number = F.floor((F.unix_micros("import_time") - start) / step)
    counts = rows.groupBy(number.alias("id")).agg(F.count(F.lit(1)).alias("n"))
    entries = rows.sparkSession.range(slices).join(counts, "id", "left").select(
        F.timestamp_micros(start + F.col("id") * step).alias("slice_start"),
        F.timestamp_micros(start + (F.col("id") + 1) * step).alias("slice_end"),
        F.coalesce("n", F.lit(0)).alias("rows_loaded"), F.lit(job).alias(JOB))
    load_append(entries.coalesce(1), os.path.join(root, "log"))


def load_slices(spark: SparkSession, source: DataFrame, root: str, as_of, run_ts: dt.datetime, start: int = 89,
                end: int = 79, seconds: int = SLICE_SECONDS, slices_per_job: int = SLICES_PER_JOB) -> DataFrame:
    """Load the lines dated ``start`` to ``end`` days before ``as_of`` into ``root``; returns the slice log.

    Call it again with the same arguments to resume a load that broke off. Dates are
    rewritten as ``yyyy-MM-dd`` where readable, and ``_extracted_at`` becomes ``run_ts``.
    """
    day = as_date(as_of)
    window = filter_source_range(source, "transaction_date", str(day - dt.timedelta(days=start)),
                                 str(day - dt.timedelta(days=end)))
    first, last, seconds = _load_plan(spark, window, root, seconds)
    if first is not None:
        step, time = seconds * 1_000_000, F.col("import_time")
        total = (last - first) // step + 1
        log = slice_log(spark, root)
        done = log.count()
        while done < total:
            slices, begin = min(slices_per_job, total - done), first + done * step
            job = f"job-{uuid.uuid4().hex[:12]}"
            lines = window.where((time >= F.timestamp_micros(F.lit(begin)))
                                 & (time < F.timestamp_micros(F.lit(begin + slices * step))))
            path = os.path.join(root, "lines", f"{JOB}={job}")
            standardize_invoice_dates(lines).withColumn("_extracted_at", utc_instant(run_ts)) \
                .select(*source.columns).write.parquet(path)
            _log_job(spark.read.schema(source.schema).parquet(path), root, job, begin, slices, step)
            done += slices
    return slice_log(spark, root)


def slice_log(spark: SparkSession, root: str) -> DataFrame:
    """The loaded slices: ``slice_start, slice_end, rows_loaded``."""
    log = _stored(spark, os.path.join(root, "log"), LOG_SCHEMA)
    return (spark.createDataFrame([], LOG_SCHEMA) if log is None else log).drop(JOB)


def loaded_lines(spark: SparkSession, root: str, schema) -> DataFrame:
    """The stored lines of all logged slices; ``schema`` is the source's."""
    log = _stored(spark, os.path.join(root, "log"), LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField(JOB, StringType())]))
    return stored.parquet(os.path.join(root, "lines")).join(log.select(JOB).distinct(), JOB, "left_semi").drop(JOB)
