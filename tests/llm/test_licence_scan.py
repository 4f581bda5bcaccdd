"""The licence scan against its SQL statement and on small odd texts."""

from __future__ import annotations

import os

import duckdb
import pytest

from parcel_audit.llm.licence_scan import LICENCE_SCAN_SQL, licence_scan, scan_licences


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    db = duckdb.connect()
    for name in ("licensed_documents", "licence_texts"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(path, name)}.parquet'")
    got = sorted(map(tuple, licence_scan(spark, path).collect()))
    assert got and got == sorted(db.execute(LICENCE_SCAN_SQL).fetchall())


def test_small_texts(spark):
    known = [("A", "Use it.\nFreely!"), ("A", "use it freely"), ("B", "Use it freely"), ("C", "Copyright me"), ("D", None)]
    texts = [(1, "# Copyright 2020 X\n# use it\n# FREELY\n"), (2, "use it, freely\nx\nUse it freely"), (3, "use it freely"),
             (4, "use it very freely"), (5, None), (6, " \n--\n"), (7, "copyright me")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted(map(tuple, scan_licences(docs, spark.createDataFrame(known, "licence_id string, text string")).collect()))
    assert got == [(1, "A", "document", 1), (1, "B", "document", 1), (2, "A", "line", 2), (2, "B", "line", 2),
                   (3, "A", "document", 1), (3, "A", "line", 1), (3, "B", "document", 1), (3, "B", "line", 1)]
