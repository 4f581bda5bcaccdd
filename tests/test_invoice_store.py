"""The raw invoice store: compaction, sums over it, and sliced loads that break off."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parcel_audit.operators.charges import newest_charges, reconcile_credits, unshipped_label_charges
from parcel_audit.plans import jobs, sliced_load
from parcel_audit.sources.tables import read_table

AS_OF, RUN_TS = dt.date(2025, 10, 1), dt.datetime(2025, 10, 1, 6)


def same_rows(a, b) -> bool:
    columns = b.columns
    return a.select(columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(columns)).isEmpty()


def sent_again(lines, load: str, days: int):
    """The lines as a later load would store them again: new lineage, same charges."""
    return lines.withColumns({
        "_load_id": F.lit(load), "_extracted_at": F.col("_extracted_at") + F.expr(f"INTERVAL {days} DAYS"),
        "_row_id": F.concat("_row_id", F.lit("-" + load))})


def test_compaction_of_a_growing_store(spark, odd, tmp_dir):
    lines = read_table(spark, odd, "invoice_lines")
    jobs.append_lines(spark, lines, tmp_dir)
    first = jobs.compact_store(spark, tmp_dir)
    once = spark.createDataFrame(first.rows.collect(), lines.schema)
    report = first.report.first()
    assert report["rows_read"] == lines.count() and report["rows_kept"] == once.count() < report["rows_read"]
    assert report["rows_removed"] == report["rows_read"] - report["rows_kept"]
    # every charge is still there
    charge = [c for c in lines.columns if not c.startswith("_")]
    assert same_rows(once.select(charge).distinct(), lines.select(charge).distinct())
    # compacting again changes nothing, nor does storing old rows again before it
    again = jobs.compact_store(spark, tmp_dir)
    assert same_rows(again.rows, once) and again.report.first()["rows_removed"] == 0
    jobs.append_lines(spark, lines, tmp_dir)
    assert same_rows(jobs.compact_store(spark, tmp_dir).rows, once)
    # a retried load replaces the charges that it sent again
    retried = sent_again(once.where("account_number IS NULL"), "9999999999.9", 400)
    jobs.append_lines(spark, retried, tmp_dir)
    assert same_rows(jobs.compact_store(spark, tmp_dir).rows,
                     once.where("account_number IS NOT NULL").unionByName(retried))


def test_charges_billed_twice_in_one_load_stay(spark, sf0001):
    line = read_table(spark, sf0001, "invoice_lines").limit(1)
    older = line.withColumns({"_load_id": F.lit("1"), "_row_id": F.lit("a")})
    twice = [sent_again(line, "2", 1).withColumn("_row_id", F.lit(i)) for i in ("b", "c", "c")]
    blank = line.withColumns({"charge_description": F.lit(""), "_row_id": F.lit("d")})
    null = line.withColumns({"charge_description": F.lit(None).cast("string"), "_row_id": F.lit("e")})
    rows = older.unionByName(twice[0]).unionByName(twice[1]).unionByName(twice[2]).unionByName(blank).unionByName(null)
    assert sorted(r["_row_id"] for r in newest_charges(rows).collect()) == ["b", "c", "d", "e"]
    assert newest_charges(rows.limit(0)).collect() == []


def test_copies_are_found_in_one_shuffle(spark, sf0001, capsys):
    newest_charges(read_table(spark, sf0001, "invoice_lines")).explain()
    plan = capsys.readouterr().out
    assert plan.count("invoice_lines.parquet") == plan.count("Exchange ") == 1


def test_a_compaction_that_breaks_off_leaves_the_store(spark, sf0001, tmp_dir, monkeypatch):
    lines = read_table(spark, sf0001, "invoice_lines")
    jobs.append_lines(spark, lines, tmp_dir)
    broken = F.raise_error(F.lit("made up for the test")).cast("string")
    monkeypatch.setattr(jobs, "newest_charges", lambda df: df.withColumn("version", broken))
    with pytest.raises(Exception):
        jobs.compact_store(spark, tmp_dir)
    assert same_rows(jobs.read_store(spark, tmp_dir), lines)


def test_extracts_go_on_after_a_compaction(spark, sf001, tmp_dir):
    lines = read_table(spark, sf001, "invoice_lines")
    split = dt.datetime(2025, 9, 1)
    jobs.invoice_extract(spark, lines.where(F.col("import_time") < F.lit(split)), tmp_dir, AS_OF)
    jobs.compact_store(spark, tmp_dir)
    result = jobs.invoice_extract(spark, lines, tmp_dir, AS_OF)
    assert result.rows.where(F.col("import_time") < F.lit(split - dt.timedelta(days=1))).isEmpty()
    whole = os.path.join(tmp_dir, "whole")
    jobs.invoice_extract(spark, lines, whole, AS_OF)
    assert same_rows(jobs.compact_store(spark, tmp_dir).rows, jobs.compact_store(spark, whole).rows)


def test_sums_over_charges_shuffle_the_lines_once(spark, sf0001, capsys):
    lines = read_table(spark, sf0001, "invoice_lines")
    for sums in (unshipped_label_charges(lines, read_table(spark, sf0001, "tracking_responses")),
                 reconcile_credits(read_table(spark, sf0001, "void_state"), lines)):
        sums.explain()
        assert capsys.readouterr().out.count("invoice_lines.parquet") == 1


def test_lines_sent_again_change_no_credit(spark, sf001):
    lines, state = read_table(spark, sf001, "invoice_lines"), read_table(spark, sf001, "void_state")
    plain = reconcile_credits(state, lines)
    more = reconcile_credits(state, lines.unionByName(sent_again(lines.where("net_amount LIKE '1%'"), "9", 400)))
    assert same_rows(more, spark.createDataFrame(plain.collect(), plain.schema))
    assert plain.count() == state.count()


def test_a_broken_sliced_load_resumes(spark, sf001, tmp_dir, monkeypatch):
    lines = read_table(spark, sf001, "invoice_lines")
    whole, broken = os.path.join(tmp_dir, "whole"), os.path.join(tmp_dir, "broken")
    args = (AS_OF, RUN_TS)
    log = sliced_load.load_slices(spark, lines, whole, *args, slices_per_job=700)
    stored = sliced_load.loaded_lines(spark, whole, lines.schema)
    assert log.agg(F.sum("rows_loaded")).first()[0] == stored.count() > 0

    write_entry, calls = sliced_load._log_job, []

    def break_off(*job):
        calls.append(job)
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        write_entry(*job)

    monkeypatch.setattr(sliced_load, "_log_job", break_off)
    with pytest.raises(RuntimeError):
        sliced_load.load_slices(spark, lines, broken, *args, slices_per_job=700)
    part = sliced_load.slice_log(spark, broken)
    loaded_until = part.agg(F.max("slice_end")).first()[0]
    assert part.count() == 700
    # the restart doesn't read what is loaded: those lines are gone from its source
    later = lines.where(F.col("import_time") >= F.lit(loaded_until))
    resumed = sliced_load.load_slices(spark, later, broken, *args, slices_per_job=700)
    assert same_rows(resumed, log)
    assert same_rows(sliced_load.loaded_lines(spark, broken, lines.schema), stored)
    # a finished load has nothing left to do
    assert same_rows(sliced_load.load_slices(spark, lines, broken, *args), log)


def test_a_window_without_lines_has_no_slices(spark, sf0001, tmp_dir):
    lines = read_table(spark, sf0001, "invoice_lines")
    assert sliced_load.load_slices(spark, lines, tmp_dir, dt.date(1999, 1, 1), RUN_TS).collect() == []
    assert sliced_load.loaded_lines(spark, tmp_dir, lines.schema).collect() == []
