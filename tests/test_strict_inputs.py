"""Malformed input is rejected, and reruns leave no stale output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marten.functions.json_fields import int_field, is_json_object
from marten.operators.writers import write_partitions
from marten.plans import sensors
from marten.sources.delimited import parse_sensor_lines
from marten.streaming.hot_items_stream import HotItemsStream


def test_exactly_one_json_object_per_line(spark):
    # Lines made up for the test.
    good = ['{"a":1}', ' {"a": {"b":[1,2]}} \n', "{}", '{"a":"}, {"}', '{"a":"it\'s"}', '{"a":1,"a":2}']
    bad = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1}x}', "{'a':1}", '{"a":1}],[{"b":2}', '{"a":1},{"b":2}', '{"a":1},"c":{}', '[{"a":1}]', "null", "", None, '{"a":1']
    df = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert [r[0] for r in df.select(is_json_object(F.col("line"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_integers_are_not_trimmed(spark):
    want = {"7": 7, "-7": -7, " 7": None, "7 ": None, "7.0": None, "x7": None, "7\n": None, "+7": 7, "": 0, None: 0, "99999999999": None}
    df = spark.createDataFrame([(x,) for x in want], "x string")
    assert {r[0]: r[1] for r in df.select("x", int_field(F.col("x"))).collect()} == want


@pytest.mark.parametrize("line", ["s1,5", "s1,five,1.0", "s1,5,warm", "s1,5,30d", "s1, 5 ,1.0", "s1,5, 1.0", "s1,5L,1.0", "s1,5,1.5f"])
def test_malformed_sensor_lines_fail_a_count(spark, line):
    good = spark.createDataFrame([("s1,5,1.5,more",)], "value string")
    assert parse_sensor_lines(good).count() == 1
    with pytest.raises(Exception, match="malformed sensor line"):
        parse_sensor_lines(good.union(spark.createDataFrame([(line,)], "value string"))).count()


def test_small_changes_of_an_average_are_kept(spark):
    rows = [("s", i, 20.0) for i in range(20_000)] + [("s", 20_000, 20.0001)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double")
    got = [tuple(r) for r in sensors.avg_changelog(df).collect()]
    assert sorted(got) == [(False, "s", 20.0), (True, "s", 20.0), (True, "s", pytest.approx(20 + 0.0001 / 20_001, abs=1e-12))]


def test_averages_of_huge_tiny_and_infinite_readings(spark):
    inf = float("inf")
    readings = {
        "huge": [1e16, 1.0, 1e308, 1e308], "tiny": [1.0, 1 + 1e-11, 5e-324], "same": [0.1, 0.3, 0.2, 0.2],
        "hot": [1.0, inf, 5.0, -inf, 7.0], "cold": [-inf, -inf],
    }
    means = {
        "huge": [1e16, (10**16 + 1) / 2, 1e308 / 3, 5e307], "tiny": [1.0, 1 + 5e-12, (2 + 1e-11) / 3], "same": [0.1, 0.2],
        "hot": [1.0, inf, float("nan")], "cold": [-inf],
    }
    df = spark.createDataFrame([(k, i * 1800, x) for k, xs in readings.items() for i, x in enumerate(xs)], "id string, ts long, temperature double")
    want = [(True, k, xs[0]) for k, xs in means.items()]
    want += [row for k, xs in means.items() for a, b in zip(xs, xs[1:]) for row in ((False, k, a), (True, k, b))]
    rows = lambda found: sorted((k, is_add, f"{x:.13g}") for is_add, k, x in found)
    assert rows(map(tuple, sensors.avg_changelog(df).collect())) == rows(want)
    assert sensors.avg_changelog(df.limit(0)).isEmpty()


def test_dates_and_numbers_name_their_folders(spark, scratch):
    path = os.path.join(scratch, "visits")
    rows = spark.sql("select 1L as id, date'2024-03-01' as day, 7 as hour union all select 2L, null, -3")
    write_partitions(rows, path, ("day", "hour"))
    found = spark.read.schema(rows.schema).parquet(path)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in rows.collect()}


def test_clicks_after_the_end_are_refused(spark, scratch):
    clicks = "user_id long, item_id long, category_id long, behavior string, ts long"
    first = spark.createDataFrame([(1, 1, 1, "pv", 100_000), (2, 2, 1, "pv", 10)], clicks)
    hot = HotItemsStream(spark, scratch)
    hot.process(first.where("ts > 10"), 0)
    hot.process(first.where("ts = 10"), 1)  # a day late
    hot.flush()
    assert {r["item_id"] for r in hot.rankings().collect()} == {1, 2}
    with pytest.raises(RuntimeError, match="final"):
        hot.process(first, 2)
