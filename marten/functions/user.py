"""User-function extension points, through Spark's own APIs.

The built-in jobs use native column expressions. These show how to plug in
custom code when no expression fits, each on the fast path Spark offers:
Arrow-batched pandas functions, Python table functions, and grouped or
per-partition pandas maps. Each has a native twin in this package that the
tests compare it with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.operators.topn import top_n


def _jvm_string_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def scaled_hash_udf(factor: float):
    """Scalar pandas function: JVM string hash times ``factor``, cut toward zero, clamped.

    The factor is bound when the function is made, like a constructor
    parameter; register it with ``spark.udf.register`` to call it from SQL.
    """

    @F.pandas_udf(T.IntegerType())
    def scaled_hash(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return None
            v = _jvm_string_hash(t) * factor
            return int(max(min(v, 2147483647.0), -2147483648.0))

        return texts.map(one).astype("Int32")

    return scaled_hash


@F.udtf(
    returnType=T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("length", T.IntegerType())]
    )
)
class SplitWords:
    """Table function: the pieces of a text split at a regex, trailing empty pieces dropped."""

    def eval(self, text: str | None, pattern: str = "_"):
        import re

        if text is None:
            return
        pieces = re.split(pattern, text) if text else [""]
        while len(pieces) > 1 and pieces[-1] == "":
            pieces.pop()
        if pieces == [""] and text:
            return
        for p in pieces:
            yield p, len(p.encode("utf-16-be")) // 2


def register(spark: SparkSession, factor: float = 1.23) -> None:
    """Register ``scaled_hash`` and ``split_words`` for SQL."""
    spark.udf.register("scaled_hash", scaled_hash_udf(factor))
    spark.udtf.register("split_words", SplitWords)


@F.pandas_udf(T.DoubleType())
def mean_of_valid(values: pd.Series) -> float:
    """Grouped aggregate: mean of the values that are neither NULL nor NaN."""
    v = values.dropna()
    return float(v.mean()) if len(v) else None


class Spread:
    """Count, mean and standard deviation of a column, as an aggregate for :func:`aggregate_in_phases`.

    The state is the count, the mean and the summed squared distance from it,
    which stay accurate where a sum of squares would not.
    """

    schema = "n long, mean double, deviation double"

    def __init__(self, column: str):
        self.column = column

    def accumulate(self, rows: pd.DataFrame) -> list[float]:
        values = rows[self.column].dropna()
        return [float(len(values)), float(values.mean()), float(((values - values.mean()) ** 2).sum())] if len(values) else [0.0] * 3

    def merge(self, a: list[float], b: list[float]) -> list[float]:
        n = a[0] + b[0]
        if n == 0:
            return [0.0] * 3
        apart = b[1] - a[1]
        return [n, a[1] + apart * b[0] / n, a[2] + b[2] + apart * apart * a[0] * b[0] / n]

    def finish(self, state: list[float]) -> tuple:
        n, mean, squares = state
        return int(n), mean if n else None, (squares / (n - 1)) ** 0.5 if n > 1 else None


def aggregate_in_phases(df: DataFrame, key: str, aggregate) -> DataFrame:
    """A user-defined aggregate of the rows of each text ``key``, of which no task receives a whole group.

    Every task turns its rows of a group into one state (``accumulate``, then
    ``merge``, both lists of numbers). Only states are shuffled, one per task
    and group; they are merged in turn, and ``finish`` gives the columns of
    ``aggregate.schema``.
    """

    def accumulate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for frame in frames:
            for name, rows in frame.groupby(key, dropna=False, sort=False):
                name, state = None if pd.isna(name) else name, aggregate.accumulate(rows)
                states[name] = aggregate.merge(states[name], state) if name in states else state
        yield pd.DataFrame({key: pd.Series(list(states), dtype=object), "state": list(states.values())})

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(aggregate.merge, states["state"])
        names = [field.split()[0] for field in aggregate.schema.split(",")]
        return pd.DataFrame([(states[key].iloc[0], *aggregate.finish(merged))], columns=[key, *names])

    states = df.mapInPandas(accumulate, f"`{key}` string, state array<double>")
    return states.groupBy(key).applyInPandas(finish, f"`{key}` string, {aggregate.schema}")


def top2_table_aggregate(df: DataFrame, key: str, value: str, buckets: int = 64) -> DataFrame:
    """Table aggregate: the two largest values per key, ranked, computed in pandas.

    Each key's rows are first cut to two candidates per hash bucket with a
    native limit, so the pandas function sees at most ``2 * buckets`` rows
    per key however large the key is.
    """
    valid = df.select(key, value).where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    bucketed = valid.withColumn("_bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)))
    candidates = top_n(bucketed, [key, "_bucket"], [F.col(value).desc()], 2).select(key, value)

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        top = pdf.sort_values(value, ascending=False).head(2).reset_index(drop=True)
        top["rank"] = range(1, len(top) + 1)
        return top[[key, value, "rank"]]

    schema = f"{key} string, {value} double, rank int"
    return candidates.groupBy(key).applyInPandas(emit, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Arbitrary pandas code per group. Use on groups of bounded size (pre-aggregate first)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_partitions(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Arbitrary pandas code per Arrow batch of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)

