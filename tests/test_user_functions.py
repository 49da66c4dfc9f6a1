"""User-function extension points equal their native twins."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from helpers import assert_close_rows, spark_bag
from marten.functions import scaled_string_hash, split_pieces, utf16_length
from marten.functions import user
from marten.plans import sensors


def _readings(spark, odd_dir):
    return sensors.readings(spark.read.parquet(os.path.join(odd_dir, "sensor_readings.parquet")))


def test_scalar_udf_and_sql_registration(spark, odd_dir):
    r = _readings(spark, odd_dir)
    udf = user.scaled_hash_udf(1.23)
    got = r.select("id", udf("id").alias("h"), scaled_string_hash(F.col("id"), 1.23).alias("n"))
    assert got.where(~F.col("h").eqNullSafe(F.col("n"))).count() == 0
    user.register(spark)
    r.createOrReplaceTempView("readings_udf")
    via_sql = spark.sql("SELECT id, scaled_hash(id) AS h FROM readings_udf")
    assert spark_bag(via_sql) == spark_bag(r.select("id", scaled_string_hash(F.col("id"), 1.23).alias("h")))


def test_table_function_lateral(spark, odd_dir):
    r = _readings(spark, odd_dir)
    user.register(spark)
    r.createOrReplaceTempView("readings_udtf")
    lateral = spark.sql(
        "SELECT r.id, r.ts, s.word, s.length FROM readings_udtf r, LATERAL split_words(r.id) s"
    )
    native = sensors.id_split(r)
    assert spark_bag(lateral) == spark_bag(native)
    # Edge ids made up for the test.
    edge = spark.createDataFrame([("a__b_",), ("__",), ("",), ("x😀",)], "id string")
    edge.createOrReplaceTempView("edge_ids")
    got = spark.sql("SELECT e.id, s.word, s.length FROM edge_ids e, LATERAL split_words(e.id) s").collect()
    want = edge.select("id", F.explode(split_pieces(F.col("id"))).alias("word")).select(
        "id", "word", utf16_length(F.col("word")).alias("length")
    ).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_grouped_aggregate_udf(spark, odd_dir):
    r = _readings(spark, odd_dir)
    got = [tuple(x) for x in r.groupBy("id").agg(user.mean_of_valid("temperature").alias("a")).collect()]
    want = [tuple(x) for x in sensors.avg_temperature(r).collect()]
    assert_close_rows([g for g in got if g[1] is not None], [w for w in want if w[1] is not None], "udaf")


def test_table_aggregate(spark, odd_dir):
    r = _readings(spark, odd_dir)
    got = user.top2_table_aggregate(r, "id", "temperature", buckets=4)
    assert spark_bag(got) == spark_bag(sensors.top2_temperature(r))


def test_aggregate_in_phases(spark, odd_dir):
    # Beside the readings: a key that is null, a sensor without values, and values far from zero.
    more = [(None, 1, 5.0), (None, 2, 7.0), ("silent", 1, None), ("far", 1, 1e9 + 1), ("far", 2, 1e9 + 2), ("far", 3, 1e9 + 3)]
    r = _readings(spark, odd_dir).union(spark.createDataFrame(more, "id string, ts long, temperature double")).repartition(7)
    valid = F.when(~F.isnan("temperature"), F.col("temperature"))
    want = r.groupBy("id").agg(F.count(valid).alias("n"), F.avg(valid).alias("mean"), F.stddev_samp(valid).alias("deviation"))
    got = sensors.temperature_spread(r)
    assert_close_rows([tuple(x) for x in got.collect()], [tuple(x) for x in want.collect()], "spread", rel=1e-7)
    assert sensors.temperature_spread(r.limit(0)).isEmpty()


def test_group_and_partition_maps(spark, odd_dir):
    r = _readings(spark, odd_dir)
    counts = sensors.count_per_id(r)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": [pdf["id"].iloc[0]], "count": [int(pdf["count"].sum())]})

    grouped = user.map_groups(counts, ["id"], per_group, "id string, count long")
    assert spark_bag(grouped) == spark_bag(counts)

    def upper(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(id=pdf["id"].str.upper())

    mapped = user.map_partitions(r.select("id", "ts"), upper, "id string, ts long")
    assert spark_bag(mapped) == spark_bag(r.select(F.upper("id").alias("id"), "ts"))
