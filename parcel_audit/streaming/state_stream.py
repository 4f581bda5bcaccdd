"""Streaming upsert of dispute outcomes into processing state.

Each micro-batch is merged into the parts of the state that hold its tracking
numbers; the others aren't read. The merge keeps, per tracking number, the outcome
with the latest (run time, action id), and the state remembers that order, so
batches may arrive in any order and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.operators.state import STATE_COLUMNS, outcomes_to_state
from parcel_audit.sources.parts import PARTS, merge_parts, read_parts

ORDER_COLUMNS = ("_order_0", "_order_1")
STATE_SCHEMA = (
    "tracking_number string, status string, updated_at string, account_number string, "
    "error_message string, _order_0 timestamp, _order_1 bigint"
)


def merge_outcomes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Per tracking number, the record with the greatest outcome order; original rows rank lowest."""
    both = state.select(*STATE_COLUMNS, *ORDER_COLUMNS).unionByName(
        updates.select(*STATE_COLUMNS, *ORDER_COLUMNS))
    rank = F.struct(F.col("_order_0").isNotNull(), F.col("_order_0"), F.col("_order_1"))
    record = F.struct(*[F.col(c) for c in STATE_COLUMNS[1:] + ORDER_COLUMNS])
    return both.groupBy("tracking_number").agg(F.max_by(record, rank).alias("r")).select("tracking_number", "r.*")


def merge_into_state(updates: DataFrame, state_root: str, parts: int = PARTS) -> list[int]:
    """Merge state rows into the stored state; returns the parts that were rewritten."""
    return merge_parts(updates, state_root, "tracking_number", STATE_SCHEMA, merge_outcomes, parts)


def seed_state(spark: SparkSession, state_root: str, initial: DataFrame, parts: int = PARTS) -> None:
    """Start the stored state from an existing state table."""
    merge_into_state(initial.select(*STATE_COLUMNS).withColumns({
        "_order_0": F.lit(None).cast("timestamp"), "_order_1": F.lit(None).cast("bigint")}), state_root, parts)


def stream_outcomes_to_state(spark: SparkSession, source: str, schema, state_root: str, checkpoint: str,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Merge dispute outcomes arriving as files into the state, one merge per micro-batch."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).where(F.col("action") == "dispute")

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_into_state(outcomes_to_state(batch), state_root)

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The current state without the order columns."""
    return read_parts(spark, state_root, STATE_SCHEMA).select(*STATE_COLUMNS)
