"""Sensor queries against straightforward Python versions, on rows with NULLs, NaN and repeats."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from helpers import assert_close_rows, assert_same_bag, bag, spark_bag
from marten.plans import sensors as s


@pytest.fixture(scope="module")
def readings(spark, odd_dir):
    return s.readings(spark.read.parquet(os.path.join(odd_dir, "sensor_readings.parquet"))).cache()


@pytest.fixture(scope="module")
def rows(readings):
    return [(r.id, r.ts, r.temperature) for r in readings.collect()]


@pytest.mark.parametrize("bucket", [3600, 30])
def test_rows_count_avg(readings, rows, bucket):
    got = spark_bag(s.rows_count_avg(readings, bucket_seconds=bucket), ["id", "ts", "temperature", "cnt", "avg_temp"])
    assert_same_bag(got, bag(brute.rows_count_avg(rows)), "rows frame")


@pytest.mark.parametrize("bucket", [3600, 30])
def test_changelogs(readings, rows, bucket):
    counts, avgs, tops = brute.changelogs(rows)
    assert_same_bag(spark_bag(s.count_changelog(readings, block=5)), bag(counts), "count")
    got_avg = [tuple(r) for r in s.avg_changelog(readings, bucket_seconds=bucket).collect()]
    assert_close_rows(got_avg, avgs, "avg")
    assert_same_bag(spark_bag(s.top2_changelog(readings, bucket_seconds=bucket)), bag(tops), "top2")


def test_count_changelog_continues(spark, readings):
    first = readings.where(F.col("ts") < 1709272800)
    second = readings.where(F.col("ts") >= 1709272800)
    whole = spark_bag(s.count_changelog(readings))
    split = spark_bag(s.count_changelog(first)) + spark_bag(
        s.count_changelog(second, carry=s.running_counts(first))
    )
    assert split == whole


def test_small_changes_of_a_long_average_show(spark):
    # Readings made up for the test: a long steady run, then a slightly warmer one.
    steady = spark.range(200_000).select(F.lit("probe").alias("id"), F.col("id").alias("ts"), F.lit(20.0).alias("temperature"))
    warmer = spark.createDataFrame([("probe", 200_000, 20.0001)], steady.schema)
    got = sorted((r.is_add, r.avg_temp) for r in s.avg_changelog(steady.union(warmer)).collect())
    assert got == [(False, 20.0), (True, 20.0), (True, pytest.approx(20 + 0.0001 / 200_001, abs=1e-14))]
    assert got[2][1] > 20.0


def test_top2_and_quantiles(readings, rows):
    per = brute.by_sensor(rows)
    top = Counter()
    for k, lst in per.items():
        vals = sorted((r[2] for r in lst if brute.valid(r[2])), reverse=True)[:2]
        for i, v in enumerate(vals):
            top[(k, v, i + 1)] += 1
    assert spark_bag(s.top2_temperature(readings)) == top
    for r in s.quantiles_approx(readings).collect():
        vals = sorted(x[2] for x in per[r.id] if brute.valid(x[2]))
        n = len(vals)
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n


def test_hop_counts_and_top_sensor(readings, rows):
    want = brute.sliding_counts([(r[0], r[1]) for r in rows], 10, 4)
    got = Counter({(r.id, int(r.window_end.timestamp())): r["count"] for r in s.hop_counts(readings).collect()})
    assert got == want
    best = {}
    for (k, end), c in want.items():
        cur = best.get(end)
        if cur is None or (-c, k) < (-cur[1], cur[0]):
            best[end] = (k, c)
    top = {int(r.window_end.timestamp()): (r.id, r["count"]) for r in s.hop_top_sensor(readings).collect()}
    assert top == best


def test_filter_select_api_and_sql_agree(spark, readings):
    api = spark_bag(s.filter_select(readings, "hall_main_1"))
    sql = spark_bag(s.filter_select_sql(spark, readings, "hall_main_1"))
    expr = spark_bag(s.filter_select_expr(readings, "hall_main_1"))
    assert api == sql == expr and sum(api.values()) > 0


def test_headerless_csv_round_trip(spark, readings, scratch):
    df = s.filter_select(readings, "hall_main_1")
    path = os.path.join(scratch, "csv")
    s.write_headerless_csv(df, path)
    s.write_headerless_csv(df, path)
    back = spark.read.schema("id string, temperature double").csv(path)
    assert spark_bag(back) == spark_bag(df)
    text = "".join(r.value + "\n" for r in spark.read.text(path).collect())
    assert ",39\n" not in text


def test_sensor_csv_reader(spark, scratch):
    from marten.sources import read_sensor_csv

    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        f.write("probe_a,100,10.0\nprobe_b,101,5.5,extra\nprobe_a,110,30\n")
    got = [tuple(r) for r in read_sensor_csv(spark, good).collect()]
    assert got == [("probe_a", 100, 10.0), ("probe_b", 101, 5.5), ("probe_a", 110, 30.0)]
    for bad_line in ("probe_a,100\n", "probe_a,x,1.0\n", "probe_a,100,warm\n"):
        bad = os.path.join(scratch, f"bad{abs(hash(bad_line))}.csv")
        with open(bad, "w") as f:
            f.write("probe_a,100,10.0\n" + bad_line)
        with pytest.raises(Exception):
            read_sensor_csv(spark, bad).collect()
