"""Writers that replace only the partitions present in the new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_COMPRESSION = "zstd"


def folder_value(value: Column) -> Column:
    """A partition value as its folder names it. Spark gives empty and missing text one folder; this keeps them apart."""
    marked = (value == F.lit("")) | value.startswith("~")
    return F.when(marked, F.concat(F.lit("~"), value)).otherwise(value)


def partition_value(folder: Column) -> Column:
    """The value that :func:`folder_value` named ``folder``; filters on it still prune folders."""
    return F.regexp_replace(folder, "^~", "")


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = DEFAULT_COMPRESSION,
    whole: bool = False,
) -> None:
    """Write ``df`` as compressed Parquet under ``path``, partitioned by ``partition_by``.

    Partition values come from the rows; only those partitions are replaced
    (dynamic overwrite), others keep their files. Rows are rebalanced on the
    partition columns first: adaptive execution merges small partitions into
    few files and splits a skewed partition over several writers. Readers turn
    folder names back into text with :func:`partition_value`; dates and numbers
    name their folders as they are.

    With ``whole``, the rows replace the table: partitions without new rows go.
    """
    cols = list(partition_by)
    df = df.withColumns({c: folder_value(F.col(c)) for c in cols if isinstance(df.schema[c].dataType, T.StringType)})
    staged = df.hint("rebalance", *cols) if cols else df.hint("rebalance")
    writer = (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .option("compression", compression)
    )
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
