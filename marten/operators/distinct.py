"""Approximate distinct counts from mergeable HyperLogLog sketches.

A sketch holds at most ``2 ** lg_k`` small registers whatever the number of
values, partial sketches merge across tasks, and sketches of disjoint slices
(time panes, partitions) union into the sketch of the whole. For small
cardinalities the sketch keeps its values as a list of coupons, which makes
counts of a few hundred values exact in practice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the register count; 14 gives a relative standard error near 0.8%.
DEFAULT_LG_K = 14


def sketch(value: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: HLL sketch of the non-NULL values."""
    return F.hll_sketch_agg(value, lg_k)


def union_sketches(sketches: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: union of sketches."""
    return F.hll_union_agg(sketches, True)


def estimate(sketch_col: Column) -> Column:
    """Estimated distinct count of a sketch."""
    return F.hll_sketch_estimate(sketch_col)


def approx_distinct(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    out: str,
    lg_k: int = DEFAULT_LG_K,
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group."""
    return df.groupBy(*group_by).agg(estimate(sketch(F.col(value), lg_k)).alias(out))
