"""Every query with reference SQL returns the same rows in Spark as the SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from parcel_audit.plans import queries
from parcel_audit.plans.reference_sql import REFERENCE_SQL
from parcel_audit.sources.tables import AUDIT_TABLES

from .conftest import assert_same_rows


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*AUDIT_TABLES, "carrier_answers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


ORDERED = {"latest_rows", "page_rows"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    from .conftest import data_root

    root = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, root)
    con = duck(root)
    res = con.execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
