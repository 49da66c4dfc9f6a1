"""Physical plans: pushed-down filters, pruned columns, no Python in built-in operators."""

from __future__ import annotations

import os

from marten.plans import detail, hot_items, sensors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001, scratch):
    wh = os.path.join(scratch, "dwd")
    t = detail.detail_tables(spark, sf001)
    detail.write_detail_table(t.payments, detail.PAYMENTS, wh)
    day = spark.read.parquet(os.path.join(wh, "payments")).where("dt = '20240115'").select("uid", "paymoney")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(dt" in plan and "20240115" in plan
    assert "ReadSchema: struct<uid:int,paymoney:string>" in plan
    r = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    sel = sensors.filter_select(sensors.readings(r))
    plan = _plan(sel)
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,hall_main_1)]" in plan
    assert "ReadSchema: struct<sensor_id:string,temperature:double>" in plan


def test_top_n_keeps_n_rows_per_task_before_shuffle(spark, sf001):
    c = hot_items.clicks(spark.read.parquet(os.path.join(sf001, "user_behavior.parquet")))
    plan = hot_items.hot_items_topn(c)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
