"""Hot items and log intake on small built rows and on the odd-rows tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from helpers import spark_bag
from marten.operators.windows import sliding_counts
from marten.plans import app_logs, hot_items


def test_item_counts_and_unique_visitors(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "user_behavior.parquet"))
    c = hot_items.clicks(raw)
    rows = c.collect()
    want = brute.sliding_counts([(r.item_id, r.ts) for r in rows], 3600, 300)
    got = Counter(
        {(r.item_id, int(r.window_end.timestamp())): r["count"] for r in hot_items.item_window_counts(c).collect()}
    )
    assert got == want
    users = {}
    for r in rows:
        k = -(-(r.ts - 3599) // 300)
        while k * 300 <= r.ts:
            users.setdefault(k * 300 + 3600, set()).add(r.user_id)
            k += 1
    est = {int(r.window_end.timestamp()): r.users for r in hot_items.window_unique_visitors_approx(c).collect()}
    assert est.keys() == users.keys()
    for end, us in users.items():
        n = len(us)
        assert (est[end] == n) if n < 100 else abs(est[end] - n) <= 0.05 * n


def test_report_format(spark):
    # Clicks made up for the test: item 5 twice and item 9 once in one window.
    df = spark.createDataFrame(
        [(1, 5, 1, "pv", 7200), (2, 5, 1, "pv", 7201), (3, 9, 1, "pv", 7202), (4, 9, 1, "PV", 7203), (5, 7, 1, " pv", 7204)],
        "user_id long, item_id long, category_id long, behavior string, ts long",
    )
    ranked = hot_items.hot_items_topn(hot_items.clicks(df), n=3, size=3600, slide=3600)
    report = hot_items.hot_items_report(ranked).collect()
    assert len(report) == 1
    assert report[0].report == "\n".join(
        ["Window end: 1970-01-01 03:00:00", "Item ID: 5, clicks: 2", "Item ID: 9, clicks: 1", "=" * 22]
    )
    approx = hot_items.hot_items_approx_topn(hot_items.clicks(df), size=3600, slide=3600).collect()
    assert [(r.rank, r.item_id, r.est_count) for r in approx] == [(1, 5, 2), (2, 9, 1)]


def test_clean_and_route_cases(spark):
    # Log lines made up for the test.
    t = dt.datetime(2024, 3, 1, 10, 30)
    lines = [
        ('{"en":"start","n":1}', True, "topic_start"),
        ('\t{"en":"start","n":1}', True, "topic_start"),
        ('{"en":"start","n":1', False, "topic_start"),
        ('{"en":"start" oops}', True, "topic_start"),
        ('{"en":"click"}', True, "topic_event"),
        ('{"en":"restart"}', True, "topic_start"),
        ('{"en":"START"}', True, "topic_event"),
        ("   ", False, "topic_event"),
        ("", False, "topic_event"),
    ]
    df = spark.createDataFrame([(b, "agent-1", t) for b, _, _ in lines], "body string, agent string, received_at timestamp")
    kept = [r.body for r in app_logs.log_clean(df).collect()]
    assert kept == [b for b, k, _ in lines if k]
    strict = [r.body for r in app_logs.log_clean(df, other_rule=lambda body: F.lit(False)).collect()]
    assert strict == ['{"en":"start","n":1}', '\t{"en":"start","n":1}', '{"en":"start" oops}']
    routed = [r.topic for r in app_logs.log_route_topic(df).collect()]
    assert routed == [tp for _, _, tp in lines]
    hourly = app_logs.log_topic_hourly_counts(df).collect()
    assert sum(r.lines for r in hourly) == len(lines)
    assert sum(r.kept for r in hourly) == sum(k for _, k, _ in lines)
    assert all(r.hour_start == dt.datetime(2024, 3, 1, 10, 0) for r in hourly)


def test_intake_is_clean_then_route(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "app_log_lines.parquet"))
    got = spark_bag(app_logs.log_intake(raw))
    want = spark_bag(app_logs.log_route_topic(app_logs.log_clean(raw)))
    assert got == want
    counts = app_logs.log_topic_hourly_counts(raw).agg(F.sum("lines"), F.sum("kept")).collect()[0]
    assert counts[0] == raw.count() and counts[1] == app_logs.log_clean(raw).count()


def _check_bounds(c, error, n=3):
    """Estimates near the truth, no clear favourite missing, nothing listed that is clearly no favourite."""
    true = {}
    for r in hot_items.item_window_counts(c).collect():
        true.setdefault(r.window_end, {})[r.item_id] = r["count"]
    listed = {}
    for r in hot_items.hot_items_approx_topn(c, n, error=error).orderBy("window_end", "rank").collect():
        found = listed.setdefault(r.window_end, {})
        found[r.item_id] = r.est_count
        assert r.rank == len(found) and r.est_count == min(found.values())
    for end, counts in true.items():
        e = error * sum(counts.values())
        nth = sorted(counts.values(), reverse=True)[:n][-1]
        found = listed.get(end, {})
        assert len(found) <= n
        assert all(abs(estimate - counts[item]) <= e for item, estimate in found.items())
        assert all(counts[item] >= nth - 2 * e for item in found)
        assert {item for item, count in counts.items() if count > nth + 2 * e} <= set(found)
    return listed


def test_approx_topn_error_bounds(spark, odd_dir):
    c = hot_items.clicks(spark.read.parquet(os.path.join(odd_dir, "user_behavior.parquet")))
    windows = {r.window_end for r in hot_items.item_window_counts(c).collect()}
    assert _check_bounds(c, 0.001).keys() == windows
    _check_bounds(c, 0.1)


def test_approx_topn_with_far_more_items_than_counters(spark):
    # Clicks made up for the test: a few favourites among tens of thousands of items clicked once or twice.
    i = F.col("id")
    favourite = F.when(i % 10 == 0, 1).when(i % 10 == 1, F.when(i % 3 == 0, 2).otherwise(3)).when(i % 50 == 2, 4)
    c = spark.range(0, 60_000, 1, 16).select(
        F.coalesce(favourite, 100 + i % 40_000).cast("long").alias("item_id"), (i % 7200).alias("ts")
    )
    for error in (0.001, 0.01):
        listed = _check_bounds(c, error)
        assert all({1, 3} <= set(found) for found in listed.values())


@pytest.mark.parametrize("size, slide", [(3600, 300), (10, 4), (900, 7), (5, 5)])
def test_window_counts_are_shuffled_once(spark, size, slide):
    # Times made up for the test: window edges, times before 1970 and a repeated row.
    rows = [(k, t) for k in (1, 2, None) for t in (-3601, -1, 0, 4, 5, 299, 300, 300, 3599, 3600, 70_000 + (k or 0))]
    df = spark.createDataFrame(rows, "k long, ts long")
    counts = sliding_counts(df, ["k"], "ts", size, slide)
    got = [((r.k, r.end), r["count"]) for r in counts.withColumn("end", F.unix_timestamp("window_end")).collect()]
    want = brute.sliding_counts(rows, size, slide)
    assert len(got) == len(want) and dict(got) == want
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
