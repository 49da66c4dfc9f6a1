"""Versioned payment history: rebuild, daily merge and replay agree."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_bag
from marten.plans import detail
from marten.plans import payment_history as ph


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return detail.detail_tables(spark, sf001)


def test_one_open_version_per_member_and_no_overlap(tables):
    h = ph.payment_history(tables)
    open_counts = h.groupBy("uid", "dn").agg(
        F.count_if(F.col("end_time") == ph.OPEN_END).alias("o"), F.count(F.lit(1)).alias("n")
    )
    assert open_counts.where("o != 1").count() == 0
    assert h.where(F.col("start_time") >= F.col("end_time")).count() == 0


def test_replay_equals_rebuild_and_resumes(spark, tables, scratch):
    rebuilt = spark_bag(ph.payment_history(tables))
    store = ph.HistoryStore(spark, os.path.join(scratch, "history"))
    days = ph.business_days("20240101", "20240131")
    # Stop after the first ten days, then resume with the whole range.
    ph.replay(store, tables, days[:10])
    assert store.last_day() == days[9]
    assert_same_bag(spark_bag(store.read()), spark_bag(ph.payment_history(tables, before_day=days[10])), "part")
    final = ph.replay(store, tables, days)
    assert_same_bag(spark_bag(final), rebuilt, "replay")
    assert store.last_day() == days[-1]


def test_merge_equals_rebuild_through_day_and_is_idempotent(spark, tables, scratch):
    day = "20240120"
    store = ph.HistoryStore(spark, os.path.join(scratch, "merge"))
    store.commit_history(ph.payment_history(tables, before_day=day), "20240119")
    totals = ph.daily_totals(tables)
    store.merge(totals, day)
    want = spark_bag(ph.payment_history(tables, before_day="20240121"))
    assert_same_bag(spark_bag(store.read()), want, "merge")
    store.merge(totals, day)
    assert_same_bag(spark_bag(store.read()), want, "repeat")
    with pytest.raises(ph.DayRefused):
        store.merge(totals, "20240110")


def test_merge_makes_up_for_days_without_a_run(spark, tables, scratch):
    store = ph.HistoryStore(spark, os.path.join(scratch, "gaps"))
    totals = ph.daily_totals(tables)
    for day in ("20240115", "20240120", "20240131"):
        store.merge(totals, day)
        want = ph.rebuild_from_totals(totals.where(F.col("dt") <= day))
        assert_same_bag(spark_bag(store.read()), spark_bag(want), day)


TOTALS = "uid int, dn string, dt string, paymoney decimal(20,4), vip_level string"


def test_late_payments_in_any_order_equal_a_rebuild(spark, scratch):
    # Daily totals made up for the test: members without money, site or id, and days before, between and after the known ones.
    pick = random.Random(7)
    members = [(1, "a"), (1, "b"), (2, "a"), (3, None), (None, "a"), (4, "a")]
    rows = {}
    for _ in range(120):
        money = pick.choice([None, Decimal("0.0000"), Decimal(pick.randrange(1, 9999)) / 100])
        rows[(*pick.choice(members), f"202401{pick.randrange(1, 26):02d}")] = (money, pick.choice([None, "9", "10"]))
    rows = [(*key, *value) for key, value in rows.items() if key[0] != 4 or key[2] > "20240110"]
    pick.shuffle(rows)
    known, first, second = rows[:40], rows[40:60], rows[60:]
    whole = ph.rebuild_from_totals(spark.createDataFrame(rows, TOTALS).where("dt <= '20240120'"))
    late = lambda part: spark.createDataFrame([r for r in part if r[2] <= "20240120"], TOTALS)
    for order in ([first, second], [second, first]):
        store = ph.HistoryStore(spark, os.path.join(scratch, ph.run_id()))
        store.merge(spark.createDataFrame(known, TOTALS), "20240120")
        for part in order:
            before = {tuple(r[:2]) + (r.start_time,): r for r in by_member(store.read())}
            lot = f"lot-{len(part)}"
            changes = store.correct(late(part), lot).collect()
            after = {tuple(r[:2]) + (r.start_time,): r for r in by_member(store.read())}
            want = {k: ("changed" if k in before else "added") for k, r in after.items() if before.get(k) != r}
            assert {(r.uid, r.dn, r.start_time): r.change for r in changes} == want
            for r in changes:
                assert (r.new_paymoney, r.new_vip_level, r.new_end_time) == tuple(after[r.uid, r.dn, r.start_time])[3:]
            assert store.correct(late(part), lot).isEmpty()
        assert_same_bag(spark_bag(store.read()), spark_bag(whole), "corrected")
        # A merge after corrections goes on from the corrected versions.
        store.merge(spark.createDataFrame(rows, TOTALS), "20240125")
        assert_same_bag(spark_bag(store.read()), spark_bag(ph.rebuild_from_totals(spark.createDataFrame(rows, TOTALS))), "merged")


def by_member(history):
    return history.select("uid", "dn", "start_time", "paymoney", "vip_level", "end_time").collect()


def test_a_malformed_payment_day_belongs_to_no_day(tables):
    odd = tables.payments.withColumn("dt", F.when(F.col("uid") % 2 == 0, "2024-1-5").otherwise(F.col("dt")))
    days = {r.start_time for r in ph.payment_history(replace(tables, payments=odd)).select("start_time").distinct().collect()}
    assert None not in days and len(days) > 5


def test_correction_job_lists_what_a_rebuild_changes(spark, sf001, tables):
    changes = ph.payment_history_correction_job(spark, sf001)
    others = replace(tables, payments=tables.payments.where("siteid is null or siteid != 3"))
    want = ph.version_changes(ph.payment_history(others), ph.payment_history(tables))
    assert changes.count() > 10
    assert_same_bag(spark_bag(changes), spark_bag(want), "changes")


def test_as_of_picks_the_valid_version(tables):
    x = "2024-01-15"
    got = ph.member_history_as_of(tables, x)
    h = ph.payment_history(tables)
    latest = (
        h.where(F.col("start_time") <= x)
        .groupBy("uid", "dn")
        .agg(F.max("start_time").alias("start_time"))
        .join(h, ["uid", "dn", "start_time"])
        .select("uid", "dn", "paymoney", "vip_level", "start_time")
    )
    assert_same_bag(spark_bag(got), spark_bag(latest), "as_of")


def test_worked_example_history(spark):
    # Payments and levels made up for the test.
    pays = spark.createDataFrame(
        [(1, "A", "20240101", "10.50", 1), (1, "A", "20240102", "4.25", 2), (3, "A", "20240102", "5", 1), (1, "B", "20240102", "7", 1)],
        "uid int, dn string, dt string, paymoney string, vip_id int",
    ).withColumn("siteid", F.lit(None).cast("int"))
    vips = spark.createDataFrame([(1, "A", "9"), (2, "A", "10")], "vip_id int, dn string, vip_level string")
    for c in detail.VIP_LEVELS.columns:
        if c not in vips.columns:
            vips = vips.withColumn(c, F.lit(None).cast("string"))
    empty = spark.createDataFrame([], "x int")
    t = detail.DetailTables(empty, empty, vips.select(*detail.VIP_LEVELS.columns), empty, empty,
                            pays.select(*detail.PAYMENTS.columns))
    got = {(r.uid, r.dn, r.start_time): (float(r.paymoney), r.vip_level, r.end_time) for r in ph.payment_history(t).collect()}
    assert got == {
        (1, "A", "2024-01-01"): (10.5, "9", "2024-01-02"),
        (1, "A", "2024-01-02"): (14.75, "10", "9999-12-31"),
        (3, "A", "2024-01-02"): (5.0, "9", "9999-12-31"),
        (1, "B", "2024-01-02"): (7.0, None, "9999-12-31"),
    }
