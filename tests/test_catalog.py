"""Catalog tables: positional insert by name that replaces only the partitions present."""

from __future__ import annotations

from pyspark.sql import functions as F

from marten.functions.keys import key_concat, key_split
from marten.sources.catalog import create_table, insert_overwrite, read_catalog_table


def test_insert_overwrite_replaces_only_present_partitions(spark):
    spark.sql("DROP TABLE IF EXISTS pays_catalog_test")
    first = spark.createDataFrame(
        [(1, "10.0", "20240101", "A"), (2, "5.0", "20240102", "A"), (3, "7.0", "20240102", "B")],
        "uid int, paymoney string, dt string, dn string",
    )
    create_table(first, "pays_catalog_test", ("dt", "dn"))
    # Columns arrive in another order; one partition is replaced.
    update = spark.createDataFrame([("A", "20240102", "9.0", 4)], "dn string, dt string, paymoney string, uid int")
    insert_overwrite(update, "pays_catalog_test")
    rows = sorted(tuple(r) for r in read_catalog_table(spark, "pays_catalog_test").collect())
    assert rows == [(1, "10.0", "20240101", "A"), (3, "7.0", "20240102", "B"), (4, "9.0", "20240102", "A")]
    pruned = read_catalog_table(spark, "pays_catalog_test").where("dt = '20240101'")
    assert "PartitionFilters" in pruned._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE pays_catalog_test")


def test_member_key_round_trip(spark):
    df = spark.createDataFrame([(7, "ws01"), (8, "site_b")], "uid int, dn string")
    back = df.select(key_split(key_concat(F.col("uid"), F.col("dn"))).alias("k")).select("k.*")
    assert [tuple(r) for r in back.collect()] == [(7, "ws01"), (8, "site_b")]
