"""Click floods, late readings and member reports against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_bag
from marten.plans import click_floods
from marten.plans import warehouse_reports as reports
from marten.plans.detail import detail_tables
from marten.sources import read_table
from marten.streaming.closing_windows import ClosingWindows
from marten.streaming.hot_items_stream import HotItemsStream


@pytest.mark.parametrize("most", [1, 5])
def test_click_floods_and_clean_clicks(spark, odd_dir, most):
    # Two users made up for the test, who click one item often, partly within one second.
    columns = "user_id long, item_id long, category_id long, behavior string, ts long"
    made_up = [(-1, 1, 1, "pv", 86_390 + i // 4) for i in range(60)] + [(-2, 1, None, "pv", 5)] * 7
    behavior = read_table(spark, odd_dir, "user_behavior")
    behavior = behavior.unionByName(spark.createDataFrame(made_up, columns).select(*behavior.columns))
    groups = defaultdict(list)
    for r in behavior.where("behavior = 'pv'").collect():
        groups[r.ts // 86400, r.user_id, r.item_id].append(r.ts)
    floods, kept = Counter(), Counter()
    for (day, user, item), times in groups.items():
        times.sort()
        kept.update((user, item, t) for t in times[:most])
        if len(times) > most:
            blocked = dt.datetime.fromtimestamp(times[most], dt.timezone.utc).replace(tzinfo=None)
            floods[dt.date(1970, 1, 1) + dt.timedelta(days=day), user, item, len(times), len(times) - most, blocked] += 1
    assert_same_bag(spark_bag(click_floods.click_floods(behavior, most)), floods, "floods")
    clean = click_floods.without_surplus(behavior, most)
    assert clean.columns == behavior.columns and len(floods) >= 2
    assert_same_bag(spark_bag(clean, ["user_id", "item_id", "ts"]), kept, "clean clicks")


def test_windows_close_once_while_late_readings_are_kept(spark, scratch):
    # Readings made up for the test: mostly in order, some late by up to two minutes.
    pick = random.Random(3)
    rows = [(pick.choice("ab"), max(0, i - pick.choice([0, 0, 0, 3, 120])), 1.0) for i in range(600)]
    windows = ClosingWindows(spark, scratch)
    greatest, closed, want = -(10**9), -(10**9), defaultdict(lambda: [0, 0])
    for batch_id in range(6):
        part = rows[batch_id * 100 : (batch_id + 1) * 100]
        for key, ts, _ in part:
            end = ts // 10 * 10 + 10
            want[key, end][end <= closed] += 1
        greatest = max(greatest, *(ts for _, ts, _ in part))
        closed = greatest - 10
        batch = spark.createDataFrame(part, "id string, ts long, temperature double")
        windows.process(batch, batch_id)
        windows.process(batch, batch_id)  # a replay changes nothing
        ends = [r.window_end for r in windows.emitted().collect()]
        assert ends and max(ends) <= closed
        assert len(ends) == windows.emitted().select("id", "window_end").distinct().count()
    windows.finish()
    windows.finish()
    got = {(r.id, r.end): (r["count"], r.on_time, r.late) for r in windows.report().withColumn("end", F.unix_timestamp("window_end")).collect()}
    assert got == {k: (a + b, a, b) for k, (a, b) in want.items()}
    assert sum(late for _, _, late in got.values()) > 20


def test_clicks_later_than_the_allowed_lateness_are_kept_apart(spark, scratch):
    hot = HotItemsStream(spark, scratch, size=100, slide=50, lateness=20)
    columns = "user_id long, item_id long, category_id long, behavior string, ts long"
    # At second 225 the windows that end by 205 are ranked: clicks before second 200 are too late for one of theirs.
    for batch_id, times in enumerate([[10, 120, 225], [149, 150, 224, 226]]):
        hot.process(spark.createDataFrame([(1, 7, None, "pv", t) for t in times], columns), batch_id)
    assert [r.ts for r in hot.late_clicks().collect()] == [149, 150]
    hot.flush()
    counts = {int(r.window_end.timestamp()): r["count"] for r in hot.rankings().collect()}
    assert counts == {50: 1, 100: 1, 150: 1, 200: 1, 250: 4, 300: 3}
