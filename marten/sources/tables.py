"""Raw tables stored as one Parquet dataset per name under a base folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from marten.sources.fs import is_dir


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return posixpath.join(base.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of table ``name``: new files of the dataset arrive as micro-batches.

    The schema is declared from the dataset's footer, never inferred per batch.
    A dataset stored as a single file is streamed through its folder with a
    file-name filter, since a file source needs a folder.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    # Files count however old they are, such as one that is delivered weeks late.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(
        posixpath.dirname(path)
    )
