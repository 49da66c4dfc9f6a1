"""Event-time window aggregates over epoch-seconds columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.operators.panes import pane_of, seconds_to_timestamp, windows_of_pane

#: Consecutive windows that are counted together.
_BLOCK = 16


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts_seconds: str,
    size: int,
    slide: int,
    count_col: str = "count",
    weight: str | None = None,
) -> DataFrame:
    """Rows per key and sliding window ``[k*slide, k*slide+size)``; ``window_end`` as a timestamp.

    With ``weight``, a row stands for as many rows as that column says.

    Windows are counted in blocks of consecutive ones, with a counter for each
    window of a block. So a row meets one or two groups per block length, not one
    for every window it falls in, and only the counters are shuffled, once.
    """
    first, last = windows_of_pane(pane_of(F.col(ts_seconds), size, slide), size, slide)
    block_of = lambda k: F.floor(k / F.lit(_BLOCK)).cast("bigint")
    weights = [] if weight is None else [F.col(weight).alias("_weight")]
    placed = df.select(*keys, *weights, first.alias("_first"), last.alias("_last")).select(
        "*", F.explode(F.sequence(block_of(F.col("_first")), block_of(F.col("_last")))).alias("_block")
    )
    windows = [F.col("_block") * F.lit(_BLOCK) + F.lit(i) for i in range(_BLOCK)]
    inside = [k.between(F.col("_first"), F.col("_last")) for k in windows]
    counts = [F.count_if(x) if weight is None else F.sum(F.when(x, F.col("_weight")).otherwise(F.lit(0))) for x in inside]
    counted = placed.groupBy(*keys, "_block").agg(*[c.alias(f"_n{i}") for i, c in enumerate(counts)])
    return (
        counted.select(*keys, "_block", F.posexplode(F.array(*[f"_n{i}" for i in range(_BLOCK)])).alias("_i", count_col))
        .where(F.col(count_col) > F.lit(0))
        .select(
            *keys,
            count_col,
            seconds_to_timestamp((F.col("_block") * F.lit(_BLOCK) + F.col("_i")) * F.lit(slide) + F.lit(size)).alias("window_end"),
        )
    )
