"""Find known licences in a collection of files, as whole texts or as single notice lines.

Texts compare in plain form: lower case, with one space for each run of other
characters than letters and digits. Comment signs, line wrapping and punctuation
therefore don't matter, while one differing word does. Lines that start with the
word "copyright" name the holder, not the licence, and are left out of all texts.

Defined results: null texts and texts without letters or digits match nothing; a
licence text that is listed twice counts once; a text that belongs to several
licences is found for each; rows that share a ``doc_id`` are one document's parts,
whose lines add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.sources.tables import read_table

LICENCE_SCAN_SQL = r"""
WITH doc_lines AS (
    SELECT doc_id, row_id, line_no, trim(regexp_replace(lower(line), '[^\p{L}\p{N}]+', ' ', 'g')) AS plain
    FROM (SELECT doc_id, row_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM (SELECT doc_id, text, row_number() OVER () AS row_id FROM licensed_documents))
), licence_lines AS (
    SELECT licence_id, row_id, line_no, trim(regexp_replace(lower(line), '[^\p{L}\p{N}]+', ' ', 'g')) AS plain
    FROM (SELECT licence_id, row_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM (SELECT licence_id, text, row_number() OVER () AS row_id FROM licence_texts))
), known AS (
    SELECT DISTINCT licence_id, plain FROM (
        SELECT licence_id, string_agg(plain, ' ' ORDER BY line_no) AS plain FROM licence_lines
        WHERE plain <> '' AND split_part(plain, ' ', 1) <> 'copyright' GROUP BY licence_id, row_id)
), parts AS (
    SELECT doc_id, 'line' AS place, plain FROM doc_lines
    WHERE plain <> '' AND split_part(plain, ' ', 1) <> 'copyright'
    UNION ALL
    SELECT doc_id, 'document', string_agg(plain, ' ' ORDER BY line_no) FROM doc_lines
    WHERE plain <> '' AND split_part(plain, ' ', 1) <> 'copyright' GROUP BY doc_id, row_id
)
SELECT doc_id, licence_id, place, CASE place WHEN 'line' THEN count(*) ELSE 1 END AS matches
FROM parts JOIN known USING (plain) GROUP BY doc_id, licence_id, place
"""


def plain_lines(text: Column) -> Column:
    """The lines of a text in plain form, without empty and copyright lines."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)),
                    lambda line: (line != "") & (F.substring_index(line, " ", 1) != "copyright"))


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id, licence_id, place, matches`` for each licence of ``licences`` found in ``docs``.

    ``place`` is ``document`` where the whole text is the licence, and ``line`` where
    ``matches`` single lines are. Only digests are joined, each once per document.
    """
    known = (licences.select("licence_id", plain_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
             .select("licence_id", F.sha2(F.array_join("lines", " "), 256).alias("digest")).distinct())
    lines = docs.select("doc_id", plain_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    whole = F.struct(F.lit("document").alias("place"), F.sha2(F.array_join("lines", " "), 256).alias("digest"))
    each = F.transform("lines", lambda line: F.struct(F.lit("line").alias("place"), F.sha2(line, 256).alias("digest")))
    found = lines.select("doc_id", F.inline(F.concat(F.array(whole), each))).join(known, "digest")
    matches = F.when(F.col("place") == "line", F.count("*")).otherwise(F.lit(1)).cast("long")
    return found.groupBy("doc_id", "licence_id", "place").agg(matches.alias("matches"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences of ``licence_texts`` that the files in ``licensed_documents`` hold."""
    return scan_licences(read_table(spark, sf_dir, "licensed_documents"), read_table(spark, sf_dir, "licence_texts"))
