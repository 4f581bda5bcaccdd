"""Shared pieces of the corpus operators: word patterns, document identity, stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_audit.session import new_run_dir

SPACES = " \t\n\u000b\f\r"          # the ASCII white space that separates words
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, whatever executor is lost, read only the
    columns they need, and the planner knows the real size of the table, so it
    broadcasts a small one by its own threshold and shuffles a large one.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
