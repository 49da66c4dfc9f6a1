"""A whole business day over stored detail tables equals the jobs over raw logs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marten.plans import day_run
from marten.plans.detail import detail_tables, stored_detail_tables
from marten.plans.payment_history import DayRefused, HistoryStore, payment_history

DAY = "20240115"


def test_stored_tables_are_pruned_by_day(spark, odd_dir, scratch):
    day_run.load_detail_tables(spark, odd_dir, scratch)
    members = stored_detail_tables(spark, scratch).members.where(F.col("dt") == DAY)
    plan = members._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):]
    assert DAY in filters[: filters.index("]")]
