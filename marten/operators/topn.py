"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..n`` within each group by ``order_by``; equal rows take separate ranks.

    ``row_number`` filtered by a constant plans as a window group limit, which
    keeps only ``n`` rows per group in each task before the shuffle, so a
    group's size never reaches a single task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))
