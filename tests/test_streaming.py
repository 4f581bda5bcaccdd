"""Streaming ingest and state merge: restarts, replays and arrival order do not change the result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from parcel_audit.operators.state import outcomes_to_state, upsert_state
from parcel_audit.plans import queries
from parcel_audit.sources.parts import current_parts, merge_parts, read_parts, replaced_paths
from parcel_audit.sources.tables import read_table
from parcel_audit.streaming import ingest, state_stream


def _split_into_files(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_parts(spark, paths, dest):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dest)


def test_sensor_ingest_survives_restart(spark, odd, tmp_dir):
    readings = read_table(spark, odd, "sensor_readings")
    parts = _split_into_files(readings, os.path.join(tmp_dir, "parts"), "received_at", 4)
    source = os.path.join(tmp_dir, "source")
    target, ckpt = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ckpt")
    kw = dict(key="reading_id", event_time="reading_time", order_col="received_at", max_files_per_trigger=1)
    _copy_parts(spark, parts[:2], source)
    ingest.ingest_stream(spark, source, readings.schema, target, ckpt, **kw)
    first = ingest.read_ingested(spark, target, readings.columns).count()
    _copy_parts(spark, parts[2:], source)
    ingest.ingest_stream(spark, source, readings.schema, target, ckpt, **kw)     # restart
    done = ingest.read_ingested(spark, target, readings.columns)
    n = done.count()
    ingest.ingest_stream(spark, source, readings.schema, target, ckpt, **kw)     # nothing new
    assert ingest.read_ingested(spark, target, readings.columns).count() == n
    assert first <= n
    keys = readings.select("reading_id").distinct().count()
    assert n == keys == done.select("reading_id").distinct().count()
    earliest = readings.groupBy("reading_id").agg(F.min("received_at").alias("received_at"))
    assert done.join(earliest, ["reading_id", "received_at"], "left_anti").count() == 0


def _as_folders(spark, root, folder, *names):
    """The named tables with each one a folder of several files."""
    for name in names:
        read_table(spark, root, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_sensor_table_in_several_files_is_ingested(spark, sf0001, tmp_dir):
    _as_folders(spark, sf0001, tmp_dir, "sensor_readings")
    keys = read_table(spark, sf0001, "sensor_readings").select("reading_id").distinct().count()
    assert queries.sensor_stream_ingest(spark, tmp_dir).count() == keys > 0


def test_invoice_table_in_several_files_is_ingested(spark, sf0001, tmp_dir):
    _as_folders(spark, sf0001, tmp_dir, "invoice_lines")
    keys = read_table(spark, sf0001, "invoice_lines").select("_row_id").distinct().count()
    assert queries.invoice_stream_ingest(spark, tmp_dir).count() == keys > 0


def test_outcomes_in_several_files_reach_the_state(spark, sf0001, tmp_dir):
    _as_folders(spark, sf0001, tmp_dir, "shipment_actions", "void_state")
    got, expected = (queries.outcome_stream_state(spark, root) for root in (tmp_dir, sf0001))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert got.count() > read_table(spark, sf0001, "void_state").count()


def test_copies_with_other_event_times_are_stored_once(spark, tmp_dir):
    schema = "id string, at timestamp, arrived int"
    source, target = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "target")
    runs = [[("a", dt.datetime(2025, 1, 31), 1), (None, dt.datetime(2025, 1, 31), 2)],
            [("a", dt.datetime(2025, 2, 1), 3), ("b", None, 4)]]
    for rows in runs:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        ingest.ingest_stream(spark, source, schema, target, os.path.join(tmp_dir, "ckpt"),
                             key="id", event_time="at", order_col="arrived")
    assert sorted((r.id, r.arrived) for r in spark.read.parquet(target).collect()) == [("a", 1), ("b", 4)]
    assert [r.arrived for r in spark.read.parquet(ingest.rejected_path(target)).collect()] == [2]


def test_replayed_batch_adds_nothing(spark, odd, tmp_dir):
    lines = read_table(spark, odd, "invoice_lines")
    target = os.path.join(tmp_dir, "target")
    rows = ingest.new_rows(lines, target, "_row_id", "import_time", "import_time")
    ingest.append_rows(rows, target, "_row_id")
    again = ingest.new_rows(lines, target, "_row_id", "import_time", "import_time")
    assert again.count() == 0
    assert spark.read.parquet(target).count() == lines.select("_row_id").distinct().count()


def test_outcome_stream_is_order_independent(spark, odd, tmp_dir):
    actions = read_table(spark, odd, "shipment_actions")
    state = read_table(spark, odd, "void_state")
    parts = _split_into_files(actions, os.path.join(tmp_dir, "parts"), F.col("run_ts").desc(), 3)
    source = os.path.join(tmp_dir, "source")
    state_root, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    state_stream.seed_state(spark, state_root, state)
    _copy_parts(spark, parts[:1], source)
    state_stream.stream_outcomes_to_state(spark, source, actions.schema, state_root, ckpt, max_files_per_trigger=1)
    _copy_parts(spark, parts[1:], source)
    state_stream.stream_outcomes_to_state(spark, source, actions.schema, state_root, ckpt, max_files_per_trigger=1)
    got = state_stream.read_state(spark, state_root)
    expected = upsert_state(state, outcomes_to_state(actions.where(F.col("action") == "dispute")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    # merging a batch again changes nothing
    current = read_parts(spark, state_root, state_stream.STATE_SCHEMA)
    replay = state_stream.merge_outcomes(current, outcomes_to_state(actions.where(F.col("action") == "dispute")))
    assert sorted(map(tuple, replay.select(*got.columns).collect()), key=repr) == \
        sorted(map(tuple, got.collect()), key=repr)


def test_merge_rewrites_only_the_parts_it_touches(spark, tmp_dir):
    schema = "id string, v int"

    def newest(stored, updates):
        return stored.join(updates, "id", "left_anti").unionByName(updates)

    def merge(rows):
        return merge_parts(spark.createDataFrame(rows, schema), tmp_dir, "id", schema, newest, parts=8)

    merge([(f"k{i}", 0) for i in range(200)] + [(None, 0)])
    before = current_parts(spark, tmp_dir)[2]
    assert len(before) == 8
    touched = merge([("k1", 1), ("new", 1)])
    after = current_parts(spark, tmp_dir)[2]
    assert 1 <= len(touched) <= 2 and {p for p in after if after[p] != before[p]} == set(touched)
    stored = {r["id"]: r["v"] for r in read_parts(spark, tmp_dir, schema).collect()}
    assert stored == {f"k{i}": int(i == 1) for i in range(200)} | {None: 0, "new": 1}
    # replaced folders are listed and still there for readers that started before the merge
    replaced = [r["path"] for r in replaced_paths(spark, tmp_dir).collect()]
    assert sorted(replaced) == sorted(os.path.join(tmp_dir, before[p]) for p in touched)
    assert all(os.path.isdir(path) for path in replaced)
    assert merge([]) == [] and current_parts(spark, tmp_dir)[2] == after


def test_a_merge_that_breaks_off_changes_nothing(spark, tmp_dir):
    schema = "id string, v int"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    merge_parts(rows, tmp_dir, "id", schema, lambda stored, updates: updates)
    broken = F.raise_error(F.lit("made up for the test")).cast("int")
    try:
        merge_parts(rows, tmp_dir, "id", schema, lambda stored, updates: updates.withColumn("v", broken))
    except Exception:
        pass
    assert sorted(map(tuple, read_parts(spark, tmp_dir, schema).collect())) == [("a", 1), ("b", 2)]


def test_watermarked_invoice_ingest_restarts_and_replays(spark, odd, tmp_dir):
    lines = read_table(spark, odd, "invoice_lines")
    parts = _split_into_files(lines, os.path.join(tmp_dir, "parts"), "import_time", 4)
    source = os.path.join(tmp_dir, "source")
    target, ckpt = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ckpt")
    kw = dict(key="_row_id", event_time="import_time", delay="3 days", max_files_per_trigger=1)
    _copy_parts(spark, parts[:2], source)
    ingest.ingest_stream_watermarked(spark, source, lines.schema, target, ckpt, **kw)
    _copy_parts(spark, parts[2:], source)
    ingest.ingest_stream_watermarked(spark, source, lines.schema, target, ckpt, **kw)
    done = ingest.read_ingested(spark, target, lines.columns)
    n = done.count()
    assert n == done.select("_row_id").distinct().count()
    # rows may be left out only when later than the watermark; files arrive in import order
    assert n == lines.select("_row_id").distinct().count()
    ingest.ingest_stream_watermarked(spark, source, lines.schema, target, ckpt, **kw)
    assert ingest.read_ingested(spark, target, lines.columns).count() == n


def test_batch_written_twice_is_stored_once(spark, odd, tmp_dir):
    lines = read_table(spark, odd, "invoice_lines").limit(500)
    target = os.path.join(tmp_dir, "target")
    ingest.write_batch_once(lines, 7, target, "import_time")
    ingest.write_batch_once(lines.limit(100), 8, target, "import_time")
    ingest.write_batch_once(lines, 7, target, "import_time")     # replay of batch 7
    assert spark.read.parquet(target).count() == 600


def test_watermarked_ingest_reports_what_it_leaves_out(spark, tmp_dir):
    schema = "id string, at timestamp, n int"
    source, target = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "target")
    day = dt.datetime(2025, 3, 1)
    runs = [[("a", day, 1), ("b", day + dt.timedelta(days=9), 2), (None, day, 3), ("c", None, 4)],
            [("d", day, 5), ("b", day + dt.timedelta(days=9), 6), ("e", day + dt.timedelta(days=9), 7)]]
    late = []
    for rows in runs:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        query = ingest.ingest_stream_watermarked(spark, source, schema, target, os.path.join(tmp_dir, "ckpt"),
                                                 key="id", event_time="at", delay="2 days")
        late.append(ingest.late_rows(query))
    assert sorted(r.n for r in spark.read.parquet(target).collect()) == [1, 2, 7] and late == [0, 1]
    assert sorted(r.n for r in spark.read.parquet(ingest.rejected_path(target)).collect()) == [3, 4]
