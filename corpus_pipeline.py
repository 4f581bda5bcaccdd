"""From raw documents to packed training sequences, one stage after the other.

``run`` applies the stages to the documents of a folder. Each stage is a function
of the session, the documents that the stage before left, and the folder with the
other tables; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcel_audit.llm.common import stored
from parcel_audit.llm.mixing import mix_documents
from parcel_audit.llm.near_duplicates import one_of_each_class
from parcel_audit.llm.packing import pack, read_tokenizer
from parcel_audit.llm.pseudonyms import pseudonymise, secret_key
from parcel_audit.llm.quality_rules import keep_good_documents
from parcel_audit.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base test or a risk-controlled rule rejects."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_class(docs)


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values in the texts by pseudonyms under the session's ``spark.pseudonyms.key``."""
    return pseudonymise(docs, secret_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights, some of them several times."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of at most 1,024 tokens."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal values", replace_personal_values),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
