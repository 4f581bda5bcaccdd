"""Physical-plan properties that matter at scale: pushdown, pruning, JVM-only work, bounded groups."""

from __future__ import annotations

import pytest

from parcel_audit.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_carrier_prefix_and_columns_reach_the_scan(spark, sf001):
    p = plan(queries.candidate_shipments(spark, sf001))
    pushed = p[p.index("PushedFilters: ["):].split("]")[0]
    assert "StringStartsWith(tracking_number,1Z)" in pushed
    assert "ReadSchema: struct<account_number:string,transaction_date:string,tracking_number:string>" in p


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", [
    "label_only_classification", "first_activity_status", "current_status",
    "quality_report", "column_completeness", "top_senders", "customer_analytics", "daily_sales",
    "batch_explosion", "date_format_census",
])
def test_no_python_in_the_plan(spark, sf001, name):
    p = plan(getattr(queries, name)(spark, sf001))
    assert not any(node in p for node in PYTHON_NODES), name


def test_quality_report_reads_the_table_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(queries.quality_report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("FileScan parquet") == 1
