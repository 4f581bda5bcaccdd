"""Keyed stream ingest: each run appends only what is new, exactly once per key.

The file source's checkpoint records which files were consumed, so a restart
continues where the last run stopped. Each micro-batch keeps one copy per key
(the earliest by ``order_col``) and drops keys the target already holds, so
replaying a batch after a failure writes nothing twice. Copies of a key can
differ in event time, so the target is partitioned by a hash of the key, and the
check reads the key column of the partitions that the batch touches. Rows without
a key can't be told apart; they go to a table of rejected rows beside the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_audit.functions.times import collected_utc, utc_date, utc_instant

EVENT_MONTH = "_event_month"
KEY_PART = "_key_part"
KEY_PARTS = 32
BATCH = "_batch"


def _earliest_per_key(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: a copy with the smallest ``order_col`` (tied copies are interchangeable).

    ``row_number() = 1`` lets Spark keep one row per key in each task before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def key_part(key: str) -> Column:
    """The target partition of a key, whatever else differs between its copies."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int")


def new_rows(batch: DataFrame, target: str, key: str, event_time: str, order_col: str,
             late_after: dt.timedelta | None = None) -> DataFrame:
    """The rows of one batch to append: one per key, none the target already has."""
    spark = batch.sparkSession
    rows = _earliest_per_key(batch.where(F.col(key).isNotNull()), key, order_col)
    try:
        stored = spark.read.parquet(target)
    except AnalysisException:   # nothing stored yet
        return rows
    touched = [r[0] for r in batch.select(key_part(key)).distinct().collect()]   # at most KEY_PARTS numbers
    rows = rows.join(stored.where(F.col(KEY_PART).isin(touched)).select(key), key, "left_anti")
    if late_after is not None:
        newest = stored.agg(F.max(event_time).alias("m")).first()["m"]
        if newest is not None:
            in_time = F.col(event_time) >= utc_instant(collected_utc(newest) - late_after)
            rows = rows.where(in_time | F.col(event_time).isNull())
    return rows


def append_rows(rows: DataFrame, target: str, key: str) -> None:
    """Append to the target's key partitions: few files for each, a large one split by adaptive execution."""
    (rows.withColumn(KEY_PART, key_part(key)).hint("rebalance", KEY_PART)
     .write.mode("append").partitionBy(KEY_PART).parquet(target))


def ingest_stream(spark: SparkSession, source: str, schema, target: str, checkpoint: str, *,
                  key: str, event_time: str, order_col: str | None = None, file_glob: str | None = None,
                  late_after: dt.timedelta | None = None, max_files_per_trigger: int | None = None):
    """Run the ingest until all available input is consumed, then stop.

    Keeps, per key, the copy with the smallest ``order_col``. ``source`` is a
    folder of parquet files (``file_glob`` picks some of them). ``late_after``
    optionally leaves out rows whose event time is more than that before the
    newest stored event time; by default every key is kept.
    Returns the finished streaming query.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    order_col = order_col or event_time

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_rows(new_rows(batch, target, key, event_time, order_col, late_after), target, key)
        rejected = batch.where(F.col(key).isNull())
        if not rejected.isEmpty():
            write_batch_once(rejected, batch_id, rejected_path(target), event_time)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def write_batch_once(batch: DataFrame, batch_id: int, target: str, event_time: str) -> None:
    """Write one micro-batch under its batch id; writing the same batch again replaces it."""
    month = F.trunc(utc_date(event_time), "month")
    (
        batch.withColumns({EVENT_MONTH: month, BATCH: F.lit(batch_id)})
        .hint("rebalance", EVENT_MONTH)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_MONTH, BATCH).parquet(target)
    )


def ingest_stream_watermarked(spark: SparkSession, source: str, schema, target: str, checkpoint: str, *,
                              key: str, event_time: str, delay: str, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None):
    """Stream ingest that drops copies of a key with a watermark, for copies that are identical.

    ``dropDuplicatesWithinWatermark`` keeps each key in the state store only
    until the watermark (newest event time seen, minus ``delay``) passes it,
    so the state stays bounded however long the stream runs and nothing stored is
    read again. Rows later than the watermark are left out; :func:`late_rows` counts
    them. Rows without a key or an event time can't be compared, so they go to a
    table of rejected rows beside the target. Each micro-batch is written under its own
    batch id with dynamic partition overwrite, so a batch replayed after a
    failure replaces its own files instead of adding them again.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(source)
    complete = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    unique = arriving.where(complete).withWatermark(event_time, delay).dropDuplicatesWithinWatermark([key])

    def write(stream: DataFrame, to: str, progress: str, keep_empty: bool):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if keep_empty or not batch.isEmpty():
                write_batch_once(batch, batch_id, to, event_time)

        return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", progress)
                .trigger(availableNow=True).start())

    query = write(unique, target, checkpoint, keep_empty=True)
    rejected = write(arriving.where(~complete), rejected_path(target), rejected_path(checkpoint), keep_empty=False)
    query.awaitTermination()
    rejected.awaitTermination()
    return query


def late_rows(query) -> int:
    """Rows that a finished watermarked ingest left out as later than its watermark, in the batches Spark reports on."""
    return sum(state["numRowsDroppedByWatermark"] for batch in query.recentProgress for state in batch["stateOperators"])


def rejected_path(target: str) -> str:
    """Where an ingest puts the rows that it can't tell apart."""
    return target.rstrip("/") + "_rejected"


def read_ingested(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The ingested rows with the source's columns."""
    return spark.read.parquet(target).select(*columns)
