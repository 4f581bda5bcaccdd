"""Sinks and sources: lossless CSV, versioned merges, partitioned publish, archives and slices."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from parcel_audit.functions.dates import parse_mixed_date
from parcel_audit.plans import jobs
from parcel_audit.sources import scans, sinks
from parcel_audit.sources.tables import read_table

RUN_TS = dt.datetime(2025, 10, 1, 6, 0, 0)


def test_csv_round_trip_keeps_every_character(spark, tmp_dir):
    texts = ["000123", "  padded  ", "comma, inside", 'quote " inside', "line\nbreak", "Zoë Ñandú 東京",
             "", "\ttab", "trailing  "]
    df = spark.createDataFrame([(i, t, dt.datetime(2025, 1, 2, 3, 4, 5, 678901)) for i, t in enumerate(texts)],
                               "id int, text string, ts timestamp")
    back = jobs.invoice_csv_export(spark, df, tmp_dir, RUN_TS)
    assert f"run_ts={sinks.run_stamp(RUN_TS)}" in os.listdir(os.path.join(tmp_dir, "invoice_lines"))[0]
    rows = {int(r["id"]): r for r in back.collect()}
    for i, t in enumerate(texts):
        assert (rows[i]["text"] or "") == t
        got = dt.datetime.fromisoformat(rows[i]["ts"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got == dt.datetime(2025, 1, 2, 3, 4, 5, 678901)


def test_empty_export_writes_nothing(spark, tmp_dir):
    df = spark.createDataFrame([], "a string")
    assert sinks.export_csv(df, tmp_dir, RUN_TS, "empty") is None
    assert not os.path.exists(os.path.join(tmp_dir, "empty"))


def test_versioned_merge(spark, tmp_dir):
    cols = "k string, v int"
    base = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], cols)
    incoming = spark.createDataFrame([("a", 10), (None, 40), ("c", 50), ("c", 50)], cols)
    root = os.path.join(tmp_dir, "store")
    sinks.write_version(base, root)
    v1 = sinks.current_version(spark, root)
    sinks.load_merge(incoming, root, ["k"])
    assert sinks.current_version(spark, root) == v1 + 1
    first = sorted(map(tuple, sinks.read_current(spark, root).collect()), key=repr)
    assert first == sorted([("a", 10), ("b", 3), (None, 40), ("c", 50), ("c", 50)], key=repr)
    # the previous version stays readable
    assert spark.read.parquet(sinks.version_path(root, v1)).count() == 4
    sinks.load_merge(incoming, root, ["k"])
    again = sorted(map(tuple, sinks.read_current(spark, root).collect()), key=repr)
    assert again == first


def test_publish_replaces_and_prunes(spark, sf001, tmp_dir):
    lines = read_table(spark, sf001, "invoice_lines")
    target = os.path.join(tmp_dir, "serving")
    as_of = dt.date(2025, 10, 1)
    first = jobs.window_publish(spark, lines, target, as_of)
    n = first.count()
    second = jobs.window_publish(spark, lines, target, as_of)
    assert second.count() == n
    plain = lines.where(F.col("transaction_date").isNotNull())
    from parcel_audit.operators.filters import filter_days_ago

    assert filter_days_ago(plain, "transaction_date", as_of, 89, 79).count() == n
    one_day = spark.read.parquet(target).where(F.col("txn_date") == F.lit("2025-07-05").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_date" in plan
    read = {r[0] for r in one_day.select("_metadata.file_path").distinct().collect()}
    assert read and all("txn_date=2025-07-05" in f for f in read)
    assert one_day.count() == lines.where(F.col("transaction_date").isNotNull()).where(
        parse_mixed_date("transaction_date") == F.lit("2025-07-05").cast("date")).count()


def test_archive_replaces_only_its_slice(spark, tmp_dir):
    df1 = spark.createDataFrame([("x", 1)], "a string, b int")
    df2 = spark.createDataFrame([("y", 2), ("z", 3)], "a string, b int")
    root = os.path.join(tmp_dir, "archive")
    other = RUN_TS + dt.timedelta(days=1)
    jobs.run_archive(spark, df1, root, RUN_TS, "state")
    jobs.run_archive(spark, df1, root, other, "state")
    jobs.run_archive(spark, df1, root, RUN_TS, "other_step")
    back = jobs.run_archive(spark, df2, root, RUN_TS, "state")
    assert sorted(r["a"] for r in back.collect()) == ["y", "z"]
    everything = spark.read.schema("a string, b int, run_ts timestamp, step string").parquet(root)
    assert everything.count() == 4


def test_time_slices_cover_each_row_once(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    week = 7 * 24 * 3600
    sliced = scans.scan_slices(lines, 10 * week)
    assert sliced.exceptAll(lines).isEmpty() and lines.exceptAll(sliced).isEmpty()
    # the JDBC form: half-open predicates between the bounds, the last one closed
    lo, hi = scans.import_time_bounds(lines)
    slices = scans.time_slices(lo, hi, week)
    preds = scans.slice_predicates("import_time", slices)
    assert len(preds) == len(slices) and preds[-1].count("<=") == 1
    lines.createOrReplaceTempView("slice_check")
    covered = sum(spark.sql(f"select count(*) from slice_check where {p}").first()[0] for p in preds)
    assert covered == lines.where(F.col("import_time").isNotNull()).count()


def test_slices_keep_rows_without_a_time(spark, tmp_dir):
    times = [None, None, *(dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 2, 9, 11))]
    spark.createDataFrame(list(enumerate(times)), "id int, import_time timestamp").write.parquet(f"{tmp_dir}/t")
    sliced = scans.scan_slices(spark.read.parquet(f"{tmp_dir}/t"), 24 * 3600)
    assert sorted(r.id for r in sliced.collect()) == list(range(7))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LessThan") >= 10 and "PushedFilters: [IsNotNull(import_time), GreaterThanOrEqual" in plan


def test_incremental_extract_adds_nothing_twice(spark, sf001, tmp_dir):
    lines = read_table(spark, sf001, "invoice_lines")
    store = os.path.join(tmp_dir, "store")
    as_of = dt.date(2025, 10, 1)
    first = jobs.invoice_extract(spark, lines, store, as_of)
    floor = dt.datetime(2025, 7, 4)
    assert first.rows.count() == lines.where(F.col("import_time") >= F.lit(floor)).count()
    again = jobs.invoice_extract(spark, lines, store, as_of)
    assert again.rows.count() == 0
    assert again.cursor == first.cursor
    forced = jobs.invoice_extract(spark, lines, store, as_of, force_full=True)
    assert forced.rows.count() == 0
    stored = jobs.read_store(spark, store)
    assert stored.count() == first.rows.count()
    report = first.report.first()
    assert report["rows"] == first.rows.count()


def test_worklist_csv_requires_columns(spark, tmp_dir):
    import pytest

    path = os.path.join(tmp_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("tracking_number,status_code\n1Z1,MP\n")
    with pytest.raises(ValueError):
        scans.read_worklist_csv(spark, path)
    good = os.path.join(tmp_dir, "good.csv")
    with open(good, "w") as f:
        f.write("tracking_number,account_number,status_code\n1Z1 ,,MP\n")
    row = scans.read_worklist_csv(spark, good).first()
    assert (row["tracking_number"], row["account_number"], row["status_code"], row["status_type"]) == ("1Z1 ", "", "MP", "")


def test_multi_table_extract_skips_unknown_names(spark, sf0001, tmp_dir):
    out = jobs.multi_table_extract(spark, sf0001, tmp_dir, ["void_state", "no_such_table", "void_state"])
    rows = [tuple(r) for r in out.collect()]
    assert rows == [("void_state", read_table(spark, sf0001, "void_state").count())]
    copied = spark.read.parquet(os.path.join(tmp_dir, "void_state"))
    assert "_source_table" in copied.columns


def test_scheduled_run_reports_steps_and_stops_on_failure(spark, sf001, tmp_dir):
    import pytest

    from parcel_audit.plans.jobs import StepFailed, scheduled_audit_run

    t = {n: read_table(spark, sf001, n) for n in ("invoice_lines", "tracking_responses", "account_logins", "void_state")}
    as_of = dt.date(2025, 10, 1)
    result = scheduled_audit_run(spark, t["invoice_lines"], t["tracking_responses"], t["account_logins"],
                                 t["void_state"], os.path.join(tmp_dir, "ok"), as_of, RUN_TS)
    assert result.steps[0] == "extract" and result.steps[-1] == "archive_batches"
    archive = spark.read.parquet(os.path.join(tmp_dir, "ok", "archive"))
    steps = {r["step"] for r in archive.select("step").distinct().collect()}
    assert {"extract", "publish", "worklist", "batches", "report"} <= steps
    # logins without the login column make the worklist step fail; later steps do not run
    broken = t["account_logins"].drop("carrier_login")
    root = os.path.join(tmp_dir, "broken")
    with pytest.raises(StepFailed) as err:
        scheduled_audit_run(spark, t["invoice_lines"], t["tracking_responses"], broken, t["void_state"],
                            root, as_of, RUN_TS)
    assert err.value.step == "worklist"
    report = spark.read.option("mergeSchema", True).parquet(os.path.join(root, "archive")) \
        .where(F.col("step") == "report").collect()
    assert [r["step_name"] for r in report if r["status"] == "failed"] == ["worklist"]
    assert not os.path.exists(os.path.join(root, "batches"))


def test_empty_input_ends_the_run_normally(spark, sf001, tmp_dir):
    from parcel_audit.plans.jobs import scheduled_audit_run

    t = {n: read_table(spark, sf001, n) for n in ("invoice_lines", "tracking_responses", "account_logins", "void_state")}
    empty = t["invoice_lines"].limit(0)
    result = scheduled_audit_run(spark, empty, t["tracking_responses"], t["account_logins"], t["void_state"],
                                 os.path.join(tmp_dir, "empty"), dt.date(2025, 10, 1), RUN_TS)
    assert result.worklist.count() == 0 and result.batches.count() == 0


def test_login_refresh_never_writes_password_text(spark, sf001, tmp_dir):
    logins = read_table(spark, sf001, "account_logins")
    passwords = {r[0] for r in logins.select("carrier_password").where(F.col("carrier_password").isNotNull()).collect()}
    stored = jobs.login_refresh(spark, logins, tmp_dir, os.path.join(tmp_dir, "exports"), RUN_TS)
    assert "carrier_password" not in stored.columns and stored.count() == logins.count()
    written = []
    for folder, _dirs, files in os.walk(tmp_dir):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    written.append(fh.read())
    assert written and not any(p in text for p in passwords for text in written)
    empty_root = os.path.join(tmp_dir, "empty")
    jobs.login_refresh(spark, logins.limit(0), empty_root, os.path.join(empty_root, "exports"), RUN_TS)
    assert not os.path.exists(os.path.join(empty_root, "exports"))
