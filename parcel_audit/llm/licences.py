"""Find licence texts by the digest of their canonical form.

Texts that differ in letter case, punctuation, spacing, copyright lines, titles or
spelling variants have one canonical form. A whole document and each of its lines
are looked up, so a document that is a licence is found as well as a licence
notice within other text. The canonical form is made line by line, once for both.

The known digests are few and are joined by hash without moving the documents.

Defined results: null and empty texts, and lines without a letter or digit, match
nothing; a notice that a document repeats is counted; repeated rows give repeated
results.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.sources.tables import read_table

# Spellings that mean the same in a licence: variant, canonical form.
SPELLINGS = (
    ("licence", "license"), ("licencing", "licensing"), ("organisation", "organization"), ("favour", "favor"),
    ("acknowledgement", "acknowledgment"), ("authorised", "authorized"), ("judgement", "judgment"),
    ("copyright owner", "copyright holder"), ("per cent", "percent"), ("non commercial", "noncommercial"),
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence identifier and a text or notice that states it. Callers can pass their own table instead.
KNOWN_TEXTS = (
    ("MIT", "MIT License\n" + MIT_GRANT),
    ("MIT", MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", "ISC License\n" + ISC_GRANT + "\n" + ISC_WARRANTY),
    ("ISC", ISC_GRANT + "\n" + ISC_WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("all rights reserved", "All rights reserved."),
)


# Words after "copyright" where a line of a licence's own text starts with it, which isn't a copyright line.
WITHIN_SENTENCE = (r"holders?|owners?|notices?|laws?|licen[cs]es?|permissions?|disclaimers?|statements?|treaty|treaties|"
                   r"interests?|and|or|on|in|for|is|to|as|permits|protection|status|control|infringement")


END_OF_TERMS = "end of terms and conditions"
TITLE_LINES = 4     # a title and its version, date or address stand in the first lines


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text``: the notices and short licences above and the full texts in ``licence_texts``.

    A file is named by its licence, followed by ``_`` and a name if it is a variant.
    """
    full = [(f.name.removesuffix(".txt").split("_")[0], f.read_text(encoding="utf-8"))
            for f in files("parcel_audit.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return spark.createDataFrame([*KNOWN_TEXTS, *full], "licence string, text string")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines and lines that have no words."""
    flat = F.regexp_replace(F.lower(text), rf"(?m)^[^\w\n]*(?:copyright\b(?![^\w\n]*(?:$|(?:{WITHIN_SENTENCE})\b))|\(c\)|©).*"
                            r"(?:\n[^\w\n]*all rights reserved[^\w\n]*$)?", "")
    flat = F.regexp_replace(flat, r"[^\p{L}\p{N}\n]+", " ")
    for variant, form in SPELLINGS:
        flat = F.replace(flat, F.lit(variant), F.lit(form))
    return F.filter(F.transform(F.split(flat, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def without_title(lines: Column) -> Column:
    """Canonical lines without the title lines at the start, such as ``the mit license mit``."""
    title = r"^(?:the )?(?:[\p{L}\p{N}]+ ){0,6}license(?: [\p{L}\p{N}]+){0,4}$|^version [0-9 ]+[a-z]* ?[0-9]*$|^https? [a-z0-9 ]+$"
    rest = F.filter(lines, lambda line, i: (i >= TITLE_LINES) | ~F.rlike(line, F.lit(title)))
    return F.when(F.size(rest) > 0, rest).otherwise(lines)


def _digests(texts: DataFrame, *columns: str) -> DataFrame:
    """``whole`` and ``digest`` of each text as a whole and of each of its lines."""
    lines = texts.select(*columns, canonical_lines(F.col("text")).alias("_lines"))
    whole = F.array_join(without_title(F.col("_lines")), " ")
    one = F.struct(F.lit(True).alias("whole"), F.md5(whole).alias("digest"))
    each = F.transform("_lines", lambda line: F.struct(F.lit(False).alias("whole"), F.md5(line).alias("digest")))
    return lines.where(F.size("_lines") > 0).select(*columns, F.inline(F.concat(F.array(one), each)))


def known_digests(licences: DataFrame) -> DataFrame:
    """``licence, digest`` of the canonical whole texts of a table with ``licence, text``.

    A text with an appendix after the end of its terms is also known without it.
    """
    terms = F.regexp_extract("text", rf"(?is)^(.*{END_OF_TERMS})[^\n]*\n", 1)
    texts = licences.unionByName(licences.withColumn("text", terms).where("text <> ''"))
    return _digests(texts, "licence").where("whole").select("licence", "digest").distinct()


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id, licence, whole_text, notices`` for each document and licence found in it.

    ``whole_text`` tells that the document is nothing but the licence text,
    ``notices`` counts the lines that state the licence.
    """
    found = _digests(docs, "doc_id").join(known_digests(licences), "digest")
    return found.groupBy("doc_id", "licence").agg(
        F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("notices"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents consist of or state."""
    return find_licences(read_table(spark, sf_dir, "documents"), known_licences(spark))
