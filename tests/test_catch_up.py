"""Runs over newly arrived log files give the same warehouse as one load of everything."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_bag
from marten.plans import catch_up, detail
from marten.plans.payment_history import payment_history


def files(folder: str) -> dict:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_three_deliveries_equal_one_load(spark, odd_dir, scratch):
    logs, warehouse = os.path.join(scratch, "logs"), os.path.join(scratch, "warehouse")

    def deliver(part: int) -> None:
        # Any line may come in any delivery, so payments also arrive for days long past.
        for spec in detail.DETAIL_TABLES:
            lines = spark.read.parquet(os.path.join(odd_dir, f"{spec.log}.parquet")).select("line")
            last_part = F.pmod(F.hash("line"), F.lit(3)) if spec.is_fact else F.lit(0)
            lines.where(last_part == part).write.mode("append").parquet(os.path.join(logs, f"{spec.log}.parquet"))

    for part in range(3):
        deliver(part)
        before = files(os.path.join(warehouse, "dwd"))
        catch_up.catch_up(spark, logs, warehouse)
        assert before.items() <= files(os.path.join(warehouse, "dwd")).items()

    raw = detail.detail_tables(spark, odd_dir)
    stored = detail.stored_detail_tables(spark, os.path.join(warehouse, "dwd"))
    for spec in detail.DETAIL_TABLES:
        assert_same_bag(spark_bag(getattr(stored, spec.table)), spark_bag(getattr(raw, spec.table)), spec.table)
    store = catch_up.payment_store(spark, warehouse)
    assert_same_bag(spark_bag(store.read()), spark_bag(payment_history(raw)), "history")

    label, before = store.open.current().label, files(warehouse)
    again = catch_up.catch_up(spark, logs, warehouse)
    assert store.open.current().label == label
    assert files(warehouse) == before
    assert {r.table_name for r in again.collect()} == {"payment_history"}


def test_empty_and_missing_sites_stay_apart(spark, scratch):
    rows = [(1, "a", "ws01"), (2, "b", ""), (3, "c", None), (4, "d", "~"), (5, "e", "~x")]
    detail.write_detail_table(spark.createDataFrame(rows, "adid int, adname string, dn string"), detail.ADS, scratch)
    assert sorted(map(tuple, detail.stored_table(spark, scratch, detail.ADS).collect())) == rows
