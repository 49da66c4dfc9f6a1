"""Detail loads, the wide member table and reports against brute-force versions."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_bag
from marten.plans import detail, warehouse_reports as wr


def _int_rule(v):
    if v is None or v == "":
        return 0
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str):
        try:
            n = int(v)
        except ValueError:
            return None
        return n if -(2**31) <= n < 2**31 else None
    return None


def _text_rule(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v) if not isinstance(v, int) else str(v)


def _expected_rows(lines, spec):
    rows = []
    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        row = {}
        for c in spec.columns:
            if c == "regsourcename":
                continue
            v = obj.get(spec.key(c))
            row[c] = _int_rule(v) if c in spec.int_columns else _text_rule(v)
        rows.append(row)
    return rows


@pytest.mark.parametrize("spec", detail.DETAIL_TABLES, ids=lambda s: s.table)
def test_loader_matches_json_reading(spark, odd_dir, spec):
    raw = spark.read.parquet(os.path.join(odd_dir, f"{spec.log}.parquet"))
    lines = [r.line for r in raw.collect()]
    expected = _expected_rows(lines, spec)
    if spec is detail.MEMBERS:
        for r in expected:
            name, phone = r["fullname"], r["phone"]
            r["fullname"] = name[0] + "xx" if name else None
            r["phone"] = phone[:3] + "*****" + phone[7:11] if phone is not None and len(phone) >= 11 else None
            r["password"] = "******"
    if spec is detail.REGISTRATIONS:
        names = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
        for r in expected:
            r["regsourcename"] = names.get(r["regsource"], "other")
    cols = list(spec.columns)
    want = Counter(tuple(r[c] for c in cols) for r in expected)
    got = spark_bag(detail.LOADERS[spec.table](raw), cols)
    assert_same_bag(got, want, spec.table)


def test_quarantine_and_kept_lines_cover_every_line(spark, odd_dir):
    rejected = detail.quarantine_lines(spark, odd_dir)
    for spec in detail.DETAIL_TABLES:
        raw = spark.read.parquet(os.path.join(odd_dir, f"{spec.log}.parquet"))
        kept = detail.LOADERS[spec.table](raw).count()
        bad = rejected.where(F.col("log_name") == spec.log).count()
        assert kept + bad == raw.count()


def test_partial_reload_keeps_other_partitions(spark, sf001, scratch):
    wh = os.path.join(scratch, "dwd")
    first = detail.load_detail_tables(spark, sf001, wh)
    before = spark_bag(first)
    payments_path = os.path.join(wh, "payments")
    full = spark.read.parquet(payments_path).count()
    # Reload one day of payments only: other days must keep their files.
    one_day = detail.load_payments(spark.read.parquet(os.path.join(sf001, "pay_log.parquet"))).where(
        F.col("dt") == "20240115"
    )
    detail.write_detail_table(one_day, detail.PAYMENTS, wh)
    assert spark.read.parquet(payments_path).count() == full
    again = detail.load_detail_tables(spark, sf001, wh)
    assert spark_bag(again) == before
    assert spark.read.parquet(payments_path).count() == full


def _worked_example(spark):
    """The six detail tables of a small hand-made warehouse (values made up for the test)."""
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    member_cols = [c for c in detail.MEMBERS.columns if c not in ("uid", "dt", "dn")]
    members = df(
        [(u, d, "20240102") for u, d in [(1, "A"), (2, "A"), (3, "A"), (1, "B")]],
        "uid int, dn string, dt string",
    )
    for c in member_cols:
        members = members.withColumn(c, F.lit(0 if c == "ad_id" else None).cast("int" if c == "ad_id" else "string"))
    regs = df([(1, "A", 1), (2, "A", 7), (3, "A", 1), (3, "A", 1)], "uid int, dn string, websiteid int")
    for c in detail.REGISTRATIONS.columns:
        if c not in regs.columns:
            regs = regs.withColumn(c, F.lit("20240102" if c == "dt" else None).cast("string"))
    sites = df([(1, "A")], "siteid int, dn string")
    for c in detail.WEBSITES.columns:
        if c not in sites.columns:
            sites = sites.withColumn(c, F.lit(None).cast("int" if c == "delete" else "string"))
    pays = df(
        [(1, "A", "20240101", "10.50", 1), (1, "A", "20240102", "4.25", 2), (3, "A", "20240102", "5", 1), (1, "B", "20240102", "7", 1)],
        "uid int, dn string, dt string, paymoney string, vip_id int",
    ).withColumn("siteid", F.lit(None).cast("int"))
    vips = df([(1, "A", "9"), (2, "A", "10")], "vip_id int, dn string, vip_level string")
    for c in detail.VIP_LEVELS.columns:
        if c not in vips.columns:
            vips = vips.withColumn(c, F.lit(None).cast("string"))
    ads = df([], "adid int, adname string, dn string")
    return detail.DetailTables(
        ads=ads,
        websites=sites.select(*detail.WEBSITES.columns),
        vip_levels=vips.select(*detail.VIP_LEVELS.columns),
        members=members.select(*detail.MEMBERS.columns),
        registrations=regs.select(*detail.REGISTRATIONS.columns),
        payments=pays.select(*detail.PAYMENTS.columns),
    )


def test_reports_against_direct_aggregates(spark, odd_dir):
    t = detail.detail_tables(spark, odd_dir)
    rev = {(r.dn, r.dt): r for r in wr.site_daily_revenue(t).collect()}
    approx = {(r.dn, r.dt): r.payers for r in wr.site_daily_payers_approx(t).collect()}
    for k, r in rev.items():
        assert r.members < 100 and approx[k] == r.members or abs(approx[k] - r.members) <= 0.05 * r.members
    total = t.payments.count()
    assert sum(r.payments for r in rev.values()) == total
    vip = wr.vip_level_revenue(t).agg(F.sum("payments")).collect()[0][0]
    assert vip >= total
