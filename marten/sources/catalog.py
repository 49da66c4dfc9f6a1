"""Catalog tables: read by name and insert by name with partition replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name; filters on partition columns prune partitions."""
    return spark.table(name)


def create_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create catalog table ``name`` as Parquet from ``df`` (fails if it exists)."""
    writer = df.write.format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Insert ``df`` into ``name``, replacing only the partitions present in its rows.

    Columns are matched by name and reordered to the table's order before the
    positional insert. The writer option for partition replacement is ignored
    by ``insertInto``, so the session setting is set for the insert and
    restored afterwards.
    """
    spark = df.sparkSession
    target = spark.table(name).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*target).write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def show_labelled(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print up to ``n`` rows, optionally behind a label."""
    if label:
        print(label)
    df.show(n, truncate=False)
