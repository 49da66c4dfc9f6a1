"""Reports, category rankings, visits and gap alerts against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from helpers import assert_same_bag, bag, spark_bag
from marten.plans import hot_items, sensors, visits
from marten.plans import warehouse_reports as reports
from marten.plans.detail import detail_tables
from marten.plans.payment_history import payment_history
from marten.sources import read_table


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def actions(spark, folder):
    return read_table(spark, folder, "user_behavior")


@pytest.fixture(scope="module")
def details(spark, folder):
    return detail_tables(spark, folder)


def _utc(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_hot_categories(actions):
    windows = defaultdict(Counter)
    for r in actions.collect():
        if r.behavior == "pv" and r.category_id is not None:
            start = r.ts // 300 * 300
            for k in range(12):
                windows[start - 300 * k + 3600][r.category_id] += 1
    want = [
        (_utc(end), rank, category, count)
        for end, counts in windows.items()
        for rank, (category, count) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3], 1)
    ]
    assert_same_bag(spark_bag(hot_items.hot_category_topn(actions)), bag(want), "categories")


def _visits(rows, gap):
    by_user = defaultdict(list)
    for r in rows:
        if r.behavior in ("pv", "cart", "fav", "buy"):
            by_user[r.user_id].append((r.ts, r.behavior))
    for user, acts in by_user.items():
        current = []
        for ts, what in sorted(acts):
            if current and ts - current[-1][0] > gap:
                yield user, current
                current = []
            current.append((ts, what))
        yield user, current


def _funnel(acts):
    since = -math.inf
    for step, what in enumerate(("pv", "cart", "buy")):
        times = [ts for ts, w in acts if w == what and ts >= since]
        if not times:
            return step
        since = min(times)
    return 3


@pytest.mark.parametrize("gap", [30, 1800])
def test_visit_funnel(actions, gap):
    hours = defaultdict(lambda: [0, 0, 0, 0])
    for _, acts in _visits(actions.collect(), gap):
        for step in range(_funnel(acts) + 1):
            hours[acts[0][0] // 3600 * 3600][step] += 1
    want = [(_utc(h), *counts) for h, counts in hours.items()]
    assert_same_bag(spark_bag(visits.visit_funnel(visits.visits(actions, gap))), bag(want), "funnel")


def test_visit_steps_in_order(spark):
    # Actions made up for the test: cart before view; all at one moment; buy before cart; a pause of exactly the gap.
    rows = [(1, "cart", 0), (1, "pv", 5), (2, "buy", 9), (2, "cart", 9), (2, "pv", 9), (3, "pv", 0), (3, "buy", 1),
            (3, "cart", 2), (4, "pv", 3590), (4, "cart", 5390), (4, "buy", 7191)]
    df = spark.createDataFrame(rows, "user_id long, behavior string, ts long")
    found = visits.visits(df.union(df)).orderBy("user_id", "visit_start").collect()
    assert [(r.user_id, r.viewed, r.carted, r.bought) for r in found] == [
        (1, True, False, False), (2, True, True, True), (3, True, True, False), (4, True, True, False),
        (4, False, False, False),
    ]


def test_visit_funnel_of_a_stored_click_log(spark, scratch):
    # Actions made up for the test: one visit across midnight, one on the day after.
    rows = [(1, 5, None, "pv", 86_000), (1, 5, None, "cart", 86_500), (1, 5, None, "buy", 86_600), (2, 6, None, "pv", 90_000)]
    log = spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string, ts long")
    log.write.parquet(f"{scratch}/user_behavior.parquet")
    found = visits.shop_visit_funnel_job(spark, scratch)
    assert_same_bag(spark_bag(found), bag([(_utc(82_800), 1, 1, 1, 1), (_utc(90_000), 1, 1, 0, 0)]), "funnel")


@pytest.mark.parametrize("gap", [0, 600])
def test_gap_alerts(spark, folder, gap):
    r = sensors.readings(read_table(spark, folder, "sensor_readings"))
    by_id = defaultdict(list)
    for row in r.collect():
        t = row.temperature
        by_id[row.id].append((row.ts, (0, 0.0) if t is None else (2, 0.0) if math.isnan(t) else (1, t), t))
    want = []
    for sensor, rows in by_id.items():
        rows.sort(key=lambda x: x[:2])
        want += [(sensor, b[0], b[2], a[0], b[0] - a[0]) for a, b in zip(rows, rows[1:]) if b[0] - a[0] > gap]
    assert want
    assert_same_bag(spark_bag(sensors.gap_alerts(r, gap)), bag(want), "gaps")


def test_churned_members(details):
    history = payment_history(details)
    last = {}
    for v in history.collect():
        if v.start_time is not None and v.start_time <= "2024-01-20":
            key = (v.uid, v.dn)
            if key not in last or v.start_time > last[key].start_time:
                last[key] = v
    want = []
    for (uid, dn), v in last.items():
        since = (dt.date(2024, 1, 20) - dt.date.fromisoformat(v.start_time)).days
        if since > 5:
            want.append((uid, dn, v.start_time, since, v.paymoney, v.vip_level))
    assert_same_bag(spark_bag(reports.member_churn_days(history, "2024-01-20", 5)), bag(want), "churn")


def _day(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 else None
    except ValueError:
        return None


def _money(text):
    try:
        value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    except (InvalidOperation, TypeError):
        return None
    return value if abs(value) < 10**6 else None


def test_channel_conversion(details):
    first = {}
    for r in details.registrations.collect():
        if r.uid is not None and r.dn is not None and _day(r.dt):
            order = (r.dt, r.createtime is None, r.createtime or "", r.regsourcename)
            first[r.uid, r.dn] = min(first.get((r.uid, r.dn), order), order)
    early = defaultdict(list)
    for p in details.payments.collect():
        member = first.get((p.uid, p.dn))
        if member and _day(p.dt) and 0 <= (_day(p.dt) - _day(member[0])).days < 7:
            early[p.uid, p.dn].append(_money(p.paymoney))
    groups = defaultdict(lambda: [0, 0, None])
    for member, (day, _, _, channel) in first.items():
        g = groups[member[1], day, channel]
        g[0] += 1
        g[1] += member in early
        for m in early.get(member, ()):
            g[2] = g[2] if m is None else (g[2] or 0) + m
    want = [(*k, *g) for k, g in groups.items()]
    assert_same_bag(spark_bag(reports.registration_channel_conversion(details)), bag(want), "conversion")


def test_reference_audit(details):
    rows = {t: getattr(details, t).collect() for t in ("members", "registrations", "payments", "ads", "websites", "vip_levels")}
    want = []
    for table, column, target, key in [
        ("members", "ad_id", "ads", "adid"), ("registrations", "websiteid", "websites", "siteid"),
        ("registrations", "uid", "members", "uid"), ("payments", "siteid", "websites", "siteid"),
        ("payments", "uid", "members", "uid"), ("payments", "vip_id", "vip_levels", "vip_id"),
    ]:
        targets = Counter((r[key], r.dn) for r in rows[target] if r[key] is not None and r.dn is not None)
        sites = defaultdict(list)
        for r in rows[table]:
            sites[r.dn].append((r[column], targets[r[column], r.dn]))
        for dn, found in sites.items():
            orphans = [i for i, n in found if n == 0]
            multiplied = sum(n > 1 for _, n in found)
            want.append((f"{table}.{column}", dn, len(found), len(orphans), multiplied, len(set(orphans) - {None})))
    assert_same_bag(spark_bag(reports.detail_reference_audit(details)), bag(want), "audit")
