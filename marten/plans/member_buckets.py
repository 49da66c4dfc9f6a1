"""Detail facts stored by member, so that wide tables are built without moving them.

Members, registrations and payments are catalog tables in as many buckets each,
by ``(uid, dn)``. Their rows are shuffled once, when stored. Every wide table
built from them afterwards groups and joins bucket by bucket; only the small
dimension tables travel.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marten.plans.detail import DetailTables, detail_tables
from marten.plans.member_wide import DEFAULT_DAY, member_wide
from marten.session import configure, output_path, run_id

FACTS = ("members", "registrations", "payments")
#: Columns that place a row.
MEMBER_KEY = ("uid", "dn")


def store_by_member(t: DetailTables, folder: str, prefix: str, buckets: int | None = None) -> None:
    """Create the catalog tables ``<prefix>_members`` and so on from ``t``, with their files under ``folder``.

    ``buckets`` defaults to the session's number of shuffle partitions; choose it
    so that a bucket of payments fits a task. Fails if a table exists.
    """
    spark = t.members.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in FACTS:
        # Dealt by bucket first, so that each bucket is one file.
        rows = getattr(t, name).repartition(buckets, *MEMBER_KEY)
        writer = rows.write.format("parquet").option("compression", "zstd").option("path", f"{folder}/{name}")
        writer.bucketBy(buckets, *MEMBER_KEY).sortBy(*MEMBER_KEY).saveAsTable(f"{prefix}_{name}")


def tables_by_member(t: DetailTables, prefix: str) -> DetailTables:
    """``t`` with its facts read from the catalog tables that :func:`store_by_member` made."""
    spark = t.members.sparkSession
    return replace(t, **{name: spark.table(f"{prefix}_{name}") for name in FACTS})


def member_wide_bucketed_job(spark: SparkSession, raw_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Store the facts by member, then build day ``day`` of the wide table from them without a shuffle of facts."""
    configure(spark)
    t, run = detail_tables(spark, raw_dir), run_id()
    store_by_member(t, output_path(spark, "warehouse", "by_member", run), f"by_member_{run}")
    return member_wide(tables_by_member(t, f"by_member_{run}"), day)
