"""Runs told from their archive, look-ups with a memory, void runs and saved response files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from parcel_audit.operators.reports import select_candidates
from parcel_audit.operators.tracking import classify_label_only
from parcel_audit.plans import jobs, lookups
from parcel_audit.sources.tables import read_table

AS_OF, RUN_TS = dt.date(2025, 10, 1), dt.datetime(2025, 10, 1, 6)
START, END = 89, 30     # more shipments than the daily window


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_completion_asks_only_about_open_shipments(spark, sf001, tmp_dir):
    candidates = select_candidates(read_table(spark, sf001, "invoice_lines"), AS_OF, START, END)
    responses, answers = (read_table(spark, sf001, t) for t in ("tracking_responses", "carrier_answers"))
    store, asked = os.path.join(tmp_dir, "responses"), []
    responses.write.parquet(store)
    answer = lookups.from_table(answers)

    def ask(numbers):
        asked.append([r[0] for r in numbers.collect()])
        return answer(numbers)

    first = lookups.complete_lookups(spark, candidates, store, ask, dt.datetime(2026, 6, 1))
    before = {(r[0], r[1]): r for r in first.rows.collect()}
    assert len(asked[0]) == len(set(asked[0])) == first.asked > 0
    assert {r["source"] for r in before.values()} == {"stored", "asked"}
    second = lookups.complete_lookups(spark, candidates, store, ask, dt.datetime(2026, 6, 2))
    still_open = {key[0].strip() for key, r in before.items() if r["outcome"] == "error"}
    assert set(asked[1]) == still_open and second.asked == len(still_open) < first.asked
    for r in second.rows.collect():
        old = before[(r[0], r[1])]
        assert old["outcome"] == "error" or (r["outcome"], r["reason"]) == (old["outcome"], old["reason"])


def test_saved_files_are_counted_by_name(spark, sf0001, tmp_dir):
    responses = read_table(spark, sf0001, "tracking_responses")
    folder, out = os.path.join(tmp_dir, "saved"), os.path.join(tmp_dir, "out")
    for i, name in enumerate(("a_tracking_1.json", "tracking_2.json", "other.json")):
        responses.where(F.col("lookup_id") % 3 == i).write.json(os.path.join(folder, name))
    open(os.path.join(folder, "tracking_3.json"), "w").close()      # a file without rows

    def count(paths):
        return {r[0]: r[1:] for r in jobs.void_candidates_by_file(spark, paths, out, AS_OF, 0, 400).collect()}

    by_file = count(folder)
    assert sorted(by_file) == ["a_tracking_1.json", "tracking_2.json", "tracking_3.json"]
    assert by_file["tracking_3.json"] == (0, 0)
    assert sum(n for n, _ in by_file.values()) == responses.where("lookup_id % 3 < 2").count()
    exported = [json.loads(line) for line in spark.read.text(os.path.join(out, "candidates_json")).toPandas()["value"]]
    assert sum(c for _, c in by_file.values()) == len(exported) > 0
    assert {c["source_file"] for c in exported} <= set(by_file)
    one = os.path.join(folder, "tracking_2.json")
    assert list(count(one)) == ["tracking_2.json"] and count([one]) == count(one)


def test_a_status_of_another_shape_is_a_parsing_error(spark):
    # made-up responses
    bodies = ['"x"', "5", "[]", "{}", "null"]
    table = spark.createDataFrame([(i, '{"trackResponse":{"shipment":[{"package":[{"activity":[{"status":%s}]}]}]}}' % b)
                                   for i, b in enumerate(bodies)], "lookup_id int, response_body string")
    got = {r["lookup_id"]: r["reason"] for r in classify_label_only(table).collect()}
    assert [got[i] for i in range(3)] == ["Error parsing response"] * 3
    assert [got[i] for i in (3, 4)] == ["Different status description: ''"] * 2


def test_a_scheduled_run_archives_all_lookups(spark, sf001, tmp_dir):
    names = ("invoice_lines", "tracking_responses", "account_logins", "void_state")
    jobs.scheduled_audit_run(spark, *[read_table(spark, sf001, n) for n in names], tmp_dir, AS_OF, RUN_TS)
    archive = spark.read.schema("tracking_number string, account_number string, outcome string, run_ts timestamp, "
                                "step string").parquet(os.path.join(tmp_dir, "archive"))
    archived = archive.where("step = 'lookup'")
    assert {r[0] for r in archived.select("outcome").distinct().collect()} == {"label_only", "excluded", "error"}
    window = spark.read.parquet(os.path.join(tmp_dir, "serving"))
    assert archived.count() == select_candidates(window, AS_OF, 89, 88).count()
