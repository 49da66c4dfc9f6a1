"""Exact top-k inner-product search by a three-phase uniform threshold.

The components of a vector are split into groups, each of which gives every
candidate a partial score. First, each group's best partial scores are
gathered and completed: the k-th best complete score is a safe cutoff. Next, a
candidate can only reach the cutoff if some group gives it at least an equal
share of it, so only such entries are collected. Their scores are then
resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marten.sources.tables import read_table

#: Queries and candidates that meet in one task at most, about: hashing spreads rows over blocks of half this size.
QUERY_BLOCK, ROW_BLOCK = 2048, 16384

#: Groups the components of a vector are split into.
PARTS = 4


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.vstack(vectors.to_numpy()).astype(np.int64)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; through floats where every sum stays below 2^53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, ids and exact scores of its best rows in this block. Uses the cutoff of a query that has one."""
    ids = rows["id"].to_numpy()
    left, right = _matrix(queries["vector"]), _matrix(rows["vector"])
    groups = np.array_split(np.arange(left.shape[1]), min(parts, left.shape[1]))
    partial = [_product(left[:, g], right[:, g]) for g in groups]
    cutoffs = queries["cutoff"].to_numpy(dtype=np.float64)
    for n, query in enumerate(queries["id"].to_numpy()):
        if np.isnan(cutoffs[n]):
            lists = [_best(p[n], ids, k + 1) for p in partial]
            entries = np.unique(np.concatenate(lists))
        else:
            share = cutoffs[n] / len(groups)
            entries = np.flatnonzero(np.logical_or.reduce([p[n] >= share for p in partial]))
        entries = entries[ids[entries] != query]
        scores = sum(p[n][entries] for p in partial)
        best = _best(scores, ids[entries], k)
        yield query, ids[entries][best], scores[best]


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, parts: int = PARTS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``id`` (long) and ``vector`` (array of long, no nulls).
    A query's own id is no candidate. Ties go to smaller ids. Vectors of other
    lengths than the query's are no candidates, and empty vectors take no part.
    An id that occurs again keeps its smallest vector.
    """

    def single(df: DataFrame) -> DataFrame:
        return df.where(F.size("vector") > 0).groupBy("id").agg(F.min("vector").alias("vector"))

    rows, queries = single(rows), single(queries)
    counts = [df.count() for df in (queries, rows)]
    query_blocks, row_blocks = (1 + 2 * n // size for n, size in zip(counts, (QUERY_BLOCK, ROW_BLOCK)))

    def blocked(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (
            df.withColumn("length", F.size("vector"))
            .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
        )

    keys = ["length", "query_block", "row_block"]
    right = blocked(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)

    def searched(asked: DataFrame) -> DataFrame:
        def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            found = [] if left.empty or right.empty else [
                pd.DataFrame({"query_id": q, "vec_id": i, "score": s}) for q, i, s in _search(left, right, k, parts)
            ]
            return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

        # Renaming gives the columns an identity of their own where both sides come from one table.
        asked = asked.toDF("id", "vector", "cutoff")
        left = blocked(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
        return left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = searched(queries.withColumn("cutoff", F.lit(None).cast("double")))
    cutoffs = (
        gathered.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
        .select(F.col("query_id").alias("asked"), F.col("score").cast("double").alias("least"))
    )
    known = queries.join(cutoffs, F.col("id") == F.col("asked"), "left")
    resolved = searched(known.select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("cutoff")))
    return (
        resolved.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def scaled_vectors(df: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """``id`` and whole-number ``vector`` (floor of ``scale`` times each component); leaves out null vectors and those with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors, by whole-number inner product, of every embedding whose id ``every`` divides."""
    vectors = scaled_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
