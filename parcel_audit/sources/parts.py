"""A keyed table that is merged part by part.

Rows lie in parts by a hash of their key. A log says which version of each part is
current, so a merge reads and writes only the parts that its keys fall into, and
publishes all of them with one log entry: readers see the whole merge or none of it.

Folders of replaced versions stay until someone removes them, so running readers
aren't cut off; :func:`replaced_paths` lists them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
PARTS = 32
LOG_SCHEMA = "version long, parts int, part int, folder string"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).json(os.path.join(root, "_parts"))
    except AnalysisException:   # nothing published yet
        return None


def current_parts(spark: SparkSession, root: str) -> tuple[int, int, dict[int, str]]:
    """``(last version, number of parts, folder of each part)``; at most one folder for each part is collected."""
    log = _log(spark, root)
    if log is None:
        return 0, 0, {}
    rows = log.groupBy("part").agg(F.max("version").alias("v"), F.max("parts").alias("n"),
                                   F.max_by("folder", "version").alias("folder")).collect()
    return (max((r["v"] for r in rows), default=0), max((r["n"] for r in rows), default=0),
            {r["part"]: r["folder"] for r in rows if r["part"] >= 0})


def part_of(key: str, parts: int) -> Column:
    """The part that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _read(spark: SparkSession, root: str, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, folder) for folder in folders])


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All current rows."""
    return _read(spark, root, sorted(current_parts(spark, root)[2].values()), schema)


def merge_parts(updates: DataFrame, root: str, key: str, schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame], parts: int = PARTS) -> list[int]:
    """Replace the parts that ``updates`` touch by ``merge(their current rows, updates)``; returns those parts.

    ``merge`` keeps the keys of ``updates``. ``parts`` counts only for the first merge; later ones keep its number.
    """
    spark = updates.sparkSession
    version, stored_parts, folders = current_parts(spark, root)
    parts = stored_parts or parts
    touched = sorted(r[0] for r in updates.select(part_of(key, parts)).distinct().collect())
    current = _read(spark, root, [folders[p] for p in touched if p in folders], schema)
    written = f"rows-{uuid.uuid4().hex[:12]}"    # a merge that was cut off left a folder that no entry names
    (merge(current, updates).withColumn(PART, part_of(key, parts)).hint("rebalance", PART)
     .write.partitionBy(PART).parquet(os.path.join(root, written)))
    entries = [(version + 1, parts, p, os.path.join(written, f"{PART}={p}")) for p in touched]
    if entries or not version:
        spark.createDataFrame(entries or [(1, parts, -1, "")], LOG_SCHEMA).coalesce(1) \
            .write.mode("append").json(os.path.join(root, "_parts"))
    return touched


def replaced_paths(spark: SparkSession, root: str) -> DataFrame:
    """Folders of part versions that a later merge replaced (``path``)."""
    log = _log(spark, root)
    if log is None:
        return spark.createDataFrame([], "path string")
    newest = log.groupBy("part").agg(F.max("version").alias("newest"))
    return log.join(newest, "part").where((F.col("version") < F.col("newest")) & (F.col("part") >= 0)).select(
        F.concat(F.lit(root.rstrip("/") + "/"), "folder").alias("path"))
