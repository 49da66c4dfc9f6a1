"""One business day of the warehouse, from raw logs to wide table and payment history.

The raw logs are parsed once, into the stored detail tables; everything after
that reads the stored tables.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.functions import MONEY_SUM_TYPE
from marten.plans.detail import DETAIL_TABLES, load_detail_tables, stored_detail_tables
from marten.plans.member_wide import DEFAULT_DAY, member_wide, read_member_wide, write_member_wide
from marten.plans.payment_history import (
    OPEN_END,
    HistoryStore,
    daily_totals,
)
from marten.session import configure, output_path, run_id


def _receipt(table: str, rows: DataFrame, paymoney=None) -> DataFrame:
    summed = F.lit(None) if paymoney is None else F.sum(paymoney)
    return rows.groupBy("dn").agg(F.count(F.lit(1)).alias("row_count"), summed.cast(MONEY_SUM_TYPE).alias("paymoney")).select(
        F.lit(table).alias("table_name"), "dn", "row_count", "paymoney"
    )


def run_day(spark: SparkSession, raw_dir: str, warehouse_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load, build and merge ``day`` (``yyyyMMdd``) in the warehouse under ``warehouse_dir``.

    The history takes in all payment days since the last run, or from the start.
    Running a day again replaces its partition of the wide table and leaves the
    history as it is; a day before the history's last is refused before anything
    is written. Returns rows and money per table and site.
    """
    configure(spark)
    store = HistoryStore(spark, posixpath.join(warehouse_dir, "dws", "payment_history"))
    store.check_day(day)
    detail_dir = posixpath.join(warehouse_dir, "dwd")
    load_detail_tables(spark, raw_dir, detail_dir)
    t = stored_detail_tables(spark, detail_dir)

    wide_dir = posixpath.join(warehouse_dir, "dws", "member_wide")
    wide = member_wide(t, day)
    write_member_wide(wide, wide_dir, day)

    store.merge(daily_totals(t), day)

    receipts = []
    for spec in DETAIL_TABLES:
        rows = getattr(t, spec.table)
        receipts.append(_receipt(spec.table, rows.where(F.col("dt") == F.lit(day)) if spec.is_fact else rows))
    receipts.append(_receipt("member_wide", read_member_wide(spark, wide_dir, day, wide.schema), F.col("paymoney")))
    open_money = F.when(F.col("end_time") == F.lit(OPEN_END), F.col("paymoney"))
    receipts.append(_receipt("payment_history", store.read(), open_money))
    return reduce(DataFrame.unionByName, receipts)


def warehouse_day_run_job(spark: SparkSession, raw_dir: str, day: str = DEFAULT_DAY, run: str | None = None) -> DataFrame:
    """Run ``day`` in a new warehouse, or in that of an earlier ``run``."""
    return run_day(spark, raw_dir, output_path(spark, "warehouses", run or run_id()), day)
