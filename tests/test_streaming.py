"""Streams equal their batch forms, across several micro-batches and a restart."""

from __future__ import annotations

import datetime
import json
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_close_rows, assert_same_bag, bag, spark_bag
from marten.plans import app_logs, devices, hot_items
from marten.plans import sensors as s
from marten.streaming import hot_items_stream, jobs
from marten.streaming import sensor_streams as ss
from marten.streaming.hot_items_stream import HotItemsStream
from marten.streaming.log_stream import run_intake
from marten.streaming.runner import CarriedState, read_batches, run_until_caught_up, start_batches, stateful_batches
from marten.streaming.settled import SettledStream
from marten.streaming.topic_pipe import check_topics, filter_pipe


def _split_into_files(df, folder, n_parts, order_col):
    """Write ``df`` as ``n_parts`` files in ``order_col`` order, each its own micro-batch."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, n_parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _with_neg(schema):
    """A copy of ``schema`` with the ordering column added (``StructType.add`` would change it in place)."""
    from pyspark.sql import types as T

    return T.StructType([*schema.fields, T.StructField("_neg", T.LongType())])


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


@pytest.fixture(scope="module")
def raw_readings(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "sensor_readings.parquet"))


def _arrivals(df, scratch, n_parts, order_col):
    """Let ``df`` arrive file by file; yields the source folder after each arrival."""
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i, part in enumerate(_split_into_files(df, os.path.join(scratch, "parts"), n_parts, order_col)):
        os.symlink(part, os.path.join(src, f"f{i}"))
        yield src


def test_count_changelog_survives_restarts(spark, raw_readings, scratch):
    root = os.path.join(scratch, "count")
    for src in _arrivals(raw_readings, scratch, 3, "temperature"):
        process = stateful_batches(CarriedState(spark, f"{root}/state"), f"{root}/out", ss.count_changelog_step)
        run_until_caught_up(_stream_of(spark, src, raw_readings.schema), process, f"{root}/ckpt")
    want = s.count_changelog(s.readings(raw_readings))
    assert_same_bag(spark_bag(read_batches(spark, f"{root}/out", want.schema), want.columns), spark_bag(want), "count")


SETTLED = {
    "avg": (s.readings, s.avg_changelog),
    "top2": (s.readings, s.top2_changelog),
    "rows": (s.readings, s.rows_count_avg),
    "hop": (lambda batch: ss.window_partial_counts(batch, 10, 4), ss.final_window_counts),
}


def test_settled_streams_take_late_rows_in_event_order(spark, raw_readings, scratch):
    # Files in reverse time order: every file is late relative to the ones before it, with a restart after each.
    late = raw_readings.withColumn("_neg", -F.col("ts"))
    schema = _with_neg(raw_readings.schema)
    results = {}
    for src in _arrivals(late, scratch, 3, "_neg"):
        for name, (gather, settle) in SETTLED.items():
            stream = SettledStream(spark, os.path.join(scratch, name), schema, gather, settle)
            run_until_caught_up(_stream_of(spark, src, schema), stream.process, os.path.join(scratch, name, "ckpt"))
            # Finished after every file, so each time there is more input after the end.
            results[name] = stream.finish()
    whole = s.readings(raw_readings)
    for name, want in {
        "avg": s.avg_changelog(whole), "top2": s.top2_changelog(whole), "rows": s.rows_count_avg(whole),
        "hop": s.hop_counts(whole).select("id", "count", "window_end"),
    }.items():
        got = results[name].select(*want.columns)
        assert_close_rows([tuple(r) for r in got.na.fill(-1e9).collect()],
                          [tuple(r) for r in want.na.fill(-1e9).collect()], name)


def test_streams_without_rows(spark, raw_readings, scratch):
    stream = SettledStream(spark, scratch, raw_readings.schema, *SETTLED["avg"])
    assert stream.finish().columns == ["is_add", "id", "avg_temp"]
    stream.process(raw_readings.limit(0), 0)
    assert stream.finish().count() == 0
    hot = HotItemsStream(spark, os.path.join(scratch, "hot"))
    hot.process(spark.createDataFrame([], "user_id long, item_id long, behavior string, ts long"), 0)
    hot.flush()
    assert hot.rankings().count() == 0


def _active_devices(rows):
    days = {}
    for r in rows:
        try:
            log = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(log, dict) and log.get("en") == "start" and log.get("mid"):
            days.setdefault((r.received_at.date(), log["mid"]), []).append((r.received_at, r.body, log))
    for (day, mid), starts in days.items():
        first = min(starts, key=lambda x: x[:2])
        yield (day, mid, first[0], max(x[0] for x in starts), len(starts),
               *[first[2].get(k) for k in ("os", "area", "channel", "version")])


def test_active_devices_stay_current_until_stopped(spark, odd_dir, scratch):
    raw = spark.read.parquet(os.path.join(odd_dir, "app_log_lines.parquet"))
    for src in _arrivals(raw, scratch, 2, "body"):
        live = SettledStream(spark, os.path.join(scratch, "live"), raw.schema, devices.device_days, devices.active_devices)
        query = start_batches(
            _stream_of(spark, src, raw.schema), live.process, os.path.join(scratch, "ckpt"), every="1 second"
        )
        query.processAllAvailable()
        assert query.isActive and live.current().count() > 0
        query.stop()
    assert_same_bag(spark_bag(live.current()), bag(_active_devices(raw.collect())), "devices")


def test_jobs_go_on_under_a_run_name(spark, odd_dir):
    first = jobs.sensor_hop_count_job(spark, odd_dir, run="nightly")
    again = jobs.sensor_hop_count_job(spark, odd_dir, run="nightly")
    assert_same_bag(spark_bag(again), spark_bag(first), "run")


def test_processing_time_is_the_clock(spark, odd_dir, raw_readings):
    before = datetime.datetime.now().timestamp()
    rows = jobs.sensor_processing_time_job(spark, odd_dir)
    assert rows.count() == raw_readings.count()
    assert rows.where(F.unix_micros("pt") < int((before - 1) * 1e6)).count() == 0


def test_tasks_that_rank_hot_items_grow_with_the_clicks(spark, scratch, monkeypatch):
    # Clicks made up for the test: one item has half of them, some have no item or come twice, and each batch has all times.
    rows = [(i, None if i % 97 == 0 else 1 if i % 2 else i % 60, "pv", 60 * (i % 200) - 3000) for i in range(1200)]
    schema = "user_id long, item_id long, behavior string, ts long"
    ranked, tasks = hot_items.rank_items, []

    def rank(counts, n):
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        tasks.append(int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]))
        return ranked(counts, n)

    monkeypatch.setattr(hot_items_stream, "_WINDOWS_PER_TASK", 1000)
    monkeypatch.setattr(hot_items_stream, "rank_items", rank)
    for batches in (1, 3):
        hot = HotItemsStream(spark, os.path.join(scratch, str(batches)))
        for k in range(batches):
            hot.process(spark.createDataFrame(rows[400 * k : 400 * (k + 1)], schema), k)
        hot.flush()
        want = hot_items.hot_items_topn(hot_items.clicks(spark.createDataFrame(rows[: 400 * batches], schema)))
        assert_same_bag(spark_bag(hot.rankings()), spark_bag(want.select(*hot.rankings().columns)))
    assert 2 * tasks[0] < tasks[1] < 4 * tasks[0]


def test_hot_items_stream_emits_each_window_once(spark, odd_dir, scratch):
    raw = spark.read.parquet(os.path.join(odd_dir, "user_behavior.parquet"))
    parts = _split_into_files(raw, os.path.join(scratch, "parts"), 3, "ts")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    root = os.path.join(scratch, "hot")
    for i, part in enumerate(parts):
        os.symlink(part, os.path.join(src, f"f{i}"))
        hot = HotItemsStream(spark, root, lateness=7200)
        run_until_caught_up(_stream_of(spark, src, raw.schema), hot.process, os.path.join(scratch, "ck"))
    hot.flush()
    hot.flush()
    got = hot.rankings()
    assert got.groupBy("window_end", "rank").count().where("count > 1").count() == 0
    want = hot_items.hot_items_topn(hot_items.clicks(raw))
    assert_same_bag(spark_bag(got), spark_bag(want), "hot items")


def test_log_intake_stream_restart(spark, odd_dir, scratch):
    raw = spark.read.parquet(os.path.join(odd_dir, "app_log_lines.parquet"))
    parts = _split_into_files(raw, os.path.join(scratch, "parts"), 2, "received_at")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, part in enumerate(parts):
        os.symlink(part, os.path.join(src, f"f{i}"))
        run_intake(_stream_of(spark, src, raw.schema), out, ck)
    got = spark.read.parquet(out).select("body", "agent", "received_at", "topic")
    assert_same_bag(spark_bag(got), spark_bag(app_logs.log_intake(raw)), "intake")
    assert {p for p in os.listdir(out) if p.startswith("topic=")} <= {"topic=topic_start", "topic=topic_event"}


def test_topic_pipe_messages(spark):
    # Messages made up for the test.
    msgs = spark.createDataFrame(
        [("probe_a,100,10.0",), ("probe_b,101,5.5",), ("probe_a,110,39.0",), ("probe_a,111,39",)], "value string"
    )
    assert [r.value for r in filter_pipe(msgs, "probe_a").collect()] == ["probe_a,10.0", "probe_a,39.0", "probe_a,39.0"]
    bad = spark.createDataFrame([("probe_a,xx,1.0",)], "value string")
    with pytest.raises(Exception):
        filter_pipe(bad, "probe_a").collect()
    with pytest.raises(ValueError):
        check_topics("t", "t")


def test_csv_file_pipe_restart(spark, scratch):
    from marten.streaming.topic_pipe import csv_file_pipe

    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    # Readings made up for the test.
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("probe_a,100,10.0\nprobe_b,101,5.5\nprobe_a,103,39\n")
    csv_file_pipe(spark, src, out, ck, "probe_a")
    with open(os.path.join(src, "b.csv"), "w") as f:
        f.write("probe_a,108,20.5\nprobe_c,111,-2.0\n")
    csv_file_pipe(spark, src, out, ck, "probe_a")
    lines = sorted(r.value for r in spark.read.text(os.path.join(out, "*.csv")).collect())
    assert lines == ["probe_a,10.0", "probe_a,20.5", "probe_a,39.0"]
