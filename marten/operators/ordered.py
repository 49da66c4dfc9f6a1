"""Ordered scans per key that stay parallel when one key holds much of the data.

A window ``partitionBy(key).orderBy(...)`` sends all rows of a key to one
task. When a single sensor, item or member holds a large share of all rows
that task becomes the job. The scans here cut each key's ordered rows into
buckets of a leading, monotone sort column (event time), work per
``(key, bucket)`` in parallel and stitch the buckets together with a small
amount of carried state:

* :func:`rows_frame` -- a frame of the current row and ``n`` rows before it;
  each bucket receives the last ``n`` rows before it as halo rows.
* :func:`prefix_aggregates` -- running sums, counts and maxima, inclusive or
  exclusive of the current row; each bucket starts from the combined totals
  of the buckets before it.

The per-bucket tables are one or a few rows per ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One ordering column. Ascending order puts NULL first unless told otherwise."""

    column: str
    ascending: bool = True
    nulls_first: bool = True

    def forward(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()

    def backward(self) -> Column:
        return SortKey(self.column, not self.ascending, not self.nulls_first).forward()


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_b", bucket)


def rows_frame(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    bucket: Column,
    preceding: int,
    aggregates: Mapping[str, Callable[[WindowSpec], Column]],
) -> DataFrame:
    """Add one column per aggregate over the current row and ``preceding`` rows before it.

    ``bucket`` must not decrease along ``order`` within a key (for example
    the event hour when ``order`` starts with the event time).
    """
    cols = df.columns
    base = _with_bucket(df, bucket).withColumn("_halo", F.lit(False))
    if preceding > 0:
        tail_w = Window.partitionBy(*keys, "_b").orderBy(*[k.backward() for k in order])
        tails = (
            base.withColumn("_r", F.row_number().over(tail_w))
            .where(F.col("_r") <= F.lit(preceding))
            .drop("_r")
        )
        seq_w = Window.partitionBy(*keys).orderBy("_b", *[k.forward() for k in order])
        tails = tails.withColumn("_s", F.row_number().over(seq_w))
        firsts = tails.groupBy(*keys, "_b").agg(F.min("_s").alias("_first"))
        next_w = Window.partitionBy(*keys).orderBy("_b")
        nexts = firsts.select(
            *keys,
            "_b",
            F.array(
                *[
                    F.struct(
                        F.lead("_b", j).over(next_w).alias("b"),
                        F.lead("_first", j).over(next_w).alias("f"),
                    )
                    for j in range(1, preceding + 1)
                ]
            ).alias("_next"),
        )
        halo = (
            tails.join(nexts, [*keys, "_b"])
            .select(*cols, "_s", F.explode("_next").alias("_t"))
            .where(
                F.col("_t.b").isNotNull()
                & (F.col("_t.f") - F.lit(preceding) <= F.col("_s"))
            )
            .select(*cols, F.col("_t.b").alias("_b"), F.lit(True).alias("_halo"))
        )
        base = base.unionByName(halo)
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(*[k.forward() for k in order])
        .rowsBetween(-preceding, Window.currentRow)
    )
    return (
        base.select(*cols, "_halo", *[fn(w).alias(name) for name, fn in aggregates.items()])
        .where(~F.col("_halo"))
        .drop("_halo")
    )


@dataclass(frozen=True)
class Prefix:
    """A running aggregate: ``kind`` is ``sum``, ``count`` or ``max``."""

    kind: str
    column: str
    inclusive: bool = True


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max}[kind](c)


def _combine(kind: str, local: Column, before: Column) -> Column:
    if kind == "count":
        return local + F.coalesce(before, F.lit(0))
    if kind == "sum":
        return F.coalesce(local + before, local, before)
    return F.greatest(local, before)


def prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    bucket: Column,
    prefixes: Mapping[str, Prefix],
) -> DataFrame:
    """Add running aggregates per key in ``order``, computed bucket by bucket.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    cols = df.columns
    base = _with_bucket(df, bucket)
    local_w = Window.partitionBy(*keys, "_b").orderBy(*[k.forward() for k in order])
    inc = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exc = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local = base.select(
        *cols,
        "_b",
        *[
            _agg(p.kind, F.col(p.column)).over(inc if p.inclusive else exc).alias(f"_l_{name}")
            for name, p in prefixes.items()
        ],
    )
    sources = list(dict.fromkeys((p.column, p.kind) for p in prefixes.values()))
    totals = base.groupBy(*keys, "_b").agg(
        *[_agg(kind, F.col(col)).alias(f"_t_{kind}_{col}") for col, kind in sources]
    )
    before_w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys,
        "_b",
        *[
            _agg("sum" if kind == "count" else kind, F.col(f"_t_{kind}_{col}")).over(before_w).alias(
                f"_p_{kind}_{col}"
            )
            for col, kind in sources
        ],
    )
    joined = local.join(before, [*keys, "_b"], "left")
    return joined.select(
        *cols,
        *[
            _combine(p.kind, F.col(f"_l_{name}"), F.col(f"_p_{p.kind}_{p.column}")).alias(name)
            for name, p in prefixes.items()
        ],
    )
