"""Nightly runs that load only new log files, and make up for missed nights.

Each raw log is a folder that files keep arriving in. A streaming checkpoint
records which files are loaded, and the file sink appends their rows to the
stored detail tables exactly once. Wide tables and history are then built from
the stored tables, for the days after the last run. Payments that arrive for
earlier days are worked into the history's past versions.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.functions import MONEY_SUM_TYPE
from marten.operators.writers import folder_value, write_partitions
from marten.plans.detail import DETAIL_TABLES, LOADERS, PAYMENTS, stored_detail_tables, stored_table
from marten.plans.member_wide import member_wide_all_days, read_member_wide
from marten.plans.payment_history import OPEN_END, HistoryStore, daily_totals
from marten.session import configure
from marten.sources import stream_table
from marten.streaming.runner import run_file_sink

#: Column of the stored detail tables that names the run which loaded a row. Later runs have greater names.
LOAD = "load_id"
#: Most files a load adds to one day and site; a large day is written by as many tasks.
FILES = 8


def new_load_id() -> str:
    """A name for one run, greater than those of earlier runs."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def load_new_files(spark: SparkSession, logs_dir: str, warehouse_dir: str, load: str) -> None:
    """Append the rows of log files not loaded before to the detail tables, marked ``load``."""
    for spec in DETAIL_TABLES:
        rows = LOADERS[spec.table](stream_table(spark, logs_dir, spec.log)).withColumn(LOAD, F.lit(load))
        rows = rows.withColumns({c: folder_value(F.col(c)) for c in spec.partition_by})
        share = F.pmod(F.xxhash64(*[c for c in spec.columns if c not in spec.partition_by]), F.lit(FILES))
        run_file_sink(
            rows.repartition(*spec.partition_by, share),
            posixpath.join(warehouse_dir, "dwd", spec.table),
            posixpath.join(warehouse_dir, "_loaded", spec.table),
            spec.partition_by,
        )


def payment_store(spark: SparkSession, warehouse_dir: str) -> HistoryStore:
    """The payment history of the warehouse."""
    return HistoryStore(spark, posixpath.join(warehouse_dir, "dws", "payment_history"))


def update_history(spark: SparkSession, warehouse_dir: str, load: str) -> None:
    """Bring the payment history up to the latest payment day of the stored tables.

    Covers every row loaded since the history last changed, also those of runs
    that ended before they got here.
    """
    store, detail_dir = payment_store(spark, warehouse_dir), posixpath.join(warehouse_dir, "dwd")
    t = stored_detail_tables(spark, detail_dir)
    payments, last = stored_table(spark, detail_dir, PAYMENTS, LOAD), store.last_day()
    if last is not None:
        late = payments.where((F.col("dt") <= F.lit(last)) & (F.col(LOAD) > F.lit(max(store.lots(), default=""))))
        late = daily_totals(replace(t, payments=late))
        if not late.isEmpty():
            store.correct(late, load)
        payments = payments.where(F.col("dt") > F.lit(last))
    totals = daily_totals(replace(t, payments=payments))
    day = totals.agg(F.max("dt")).first()[0]
    if day is not None:
        store.merge(totals, day, load)


def _receipt(table: str, rows: DataFrame, dt, paymoney=None) -> DataFrame:
    summed = F.lit(None) if paymoney is None else F.sum(paymoney)
    return rows.groupBy(dt.alias("dt"), "dn").agg(
        F.count("*").alias("row_count"), summed.cast(MONEY_SUM_TYPE).alias("paymoney")
    ).select(F.lit(table).alias("table_name"), F.col("dt").cast("string").alias("dt"), "dn", "row_count", "paymoney")


def catch_up(spark: SparkSession, logs_dir: str, warehouse_dir: str) -> DataFrame:
    """Load new log files, then build the wide table of every day after the history's last, and the history.

    ``logs_dir`` has a folder ``<log>.parquet`` for each raw log. Returns rows
    and money per table, day and site: the rows added to the fact tables, the
    wide rows built, and the whole history. A run that was stopped is made up
    for by the next one; a run without new files changes nothing.
    """
    configure(spark)
    load, last = new_load_id(), payment_store(spark, warehouse_dir).last_day()
    load_new_files(spark, logs_dir, warehouse_dir, load)
    detail_dir, wide_dir = posixpath.join(warehouse_dir, "dwd"), posixpath.join(warehouse_dir, "dws", "member_wide")
    t = stored_detail_tables(spark, detail_dir)
    later = F.col("dt") > F.lit(last or "")
    wide = member_wide_all_days(replace(t, members=t.members.where(later)))
    write_partitions(wide, wide_dir, ("dt",))
    # The history comes last: its day tells the next run which days are complete.
    update_history(spark, warehouse_dir, load)

    receipts = [
        _receipt(spec.table, stored_table(spark, detail_dir, spec, LOAD).where(F.col(LOAD) == F.lit(load)), F.col("dt"))
        for spec in DETAIL_TABLES if spec.is_fact
    ]
    built = read_member_wide(spark, wide_dir, schema=wide.schema).where(later)
    receipts.append(_receipt("member_wide", built, F.col("dt"), F.col("paymoney")))
    history = payment_store(spark, warehouse_dir).read()
    if history is not None:
        open_money = F.when(F.col("end_time") == F.lit(OPEN_END), F.col("paymoney"))
        receipts.append(_receipt("payment_history", history, F.lit(None), open_money))
    return reduce(DataFrame.unionByName, receipts)
