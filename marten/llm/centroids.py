"""Centroid clustering with progressive search over Walsh-Hadamard coefficients.

The transform keeps distances (times the number of components) in whole
numbers and moves most of a vector's energy into few coarse coefficients.
Squared differences are added from coarse to fine. They only grow, so a
centroid whose partial sum exceeds the full distance of another is out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.session import checkpoint_root
from marten.sources.tables import read_table

#: Scaled components are held within this bound, so that every sum is exact in 64 bits.
LARGEST = 1 << 20


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The whole-number transform of each row; the row length is a power of two."""
    rows, size = vectors.shape
    width = 1
    while width < size:
        pairs = vectors.reshape(rows, size // (2 * width), 2, width)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([first + second, first - second], axis=2).reshape(rows, size)
        width *= 2
    return vectors


def coarse_to_fine(size: int) -> np.ndarray:
    """Positions of the coefficients by the number of sign changes of their pattern."""
    patterns = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=0) != 0).sum(axis=0), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; ties go to the smaller number."""
    size = vectors.shape[1]
    order = coarse_to_fine(size)
    a, b = walsh_hadamard(vectors)[:, order], walsh_hadamard(centroids)[:, order]

    def added(row: np.ndarray, centre: np.ndarray, first: int, last: int) -> np.ndarray:
        return ((a[row, first:last] - b[centre, first:last]) ** 2).sum(axis=1)

    done = max(1, size // 8)
    partial = ((a[:, None, :done] - b[None, :, :done]) ** 2).sum(axis=2)
    every, leader = np.arange(len(a)), partial.argmin(axis=1)
    limit = partial[every, leader] + added(every, leader, done, size)
    row, centre = np.nonzero(partial <= limit[:, None])
    total = partial[row, centre]
    while done < size:
        total = total + added(row, centre, done, 2 * done)
        done *= 2
        alive = total <= limit[row]
        row, centre, total = row[alive], centre[alive], total[alive]
    best = np.lexsort((centre, total, row))
    first = best[np.searchsorted(row[best], every)]
    return centre[first], total[first] // size


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.clip(values, -LARGEST, LARGEST)


def whole_vectors(df: DataFrame, key: str, vector: str, size: int = 64, scale: int = 64) -> DataFrame:
    """``id`` and ``vector`` (floor of ``scale`` times each component) of the vectors with ``size`` finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where((F.size(vector) == size) & finite).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256, in that order; rows without an id come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    return np.clip(np.array([r["vector"] for r in rows], dtype=np.int64), -LARGEST, LARGEST)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of the vectors nearest to it; those without vectors stay."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            if len(rows):
                cluster, _ = nearest(rows, centroids)
                np.add.at(sums, cluster, rows)
                counts += np.bincount(cluster, minlength=k)
        cluster, place = np.divmod(np.arange(k * size), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (cluster, place, sums.ravel(), counts[cluster])], names=["cluster", "place", "total", "n"]
        )

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, place long, total long, n long")
    out = centroids.copy()
    # One row for each component of each centroid, whatever the size of the table.
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r["n"]:
            out[r["cluster"], r["place"]] = r["total"] // r["n"]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of every row of ``vectors`` (``id``, and ``vector`` of whole numbers, all of one power-of-two length).

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid`` (its components). Fewer than ``k`` rows give
    as many clusters, repeated rows count each, and an empty table gives no
    rows. Components beyond 2^20 count as 2^20.
    """
    checkpoint_root(vectors.sparkSession)
    centroids = starting_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch.column(1), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    kind = vectors.schema["id"].dataType.simpleString()
    placed = vectors.select("id", "vector").mapInArrow(assign, f"id {kind}, cluster int, distance long").checkpoint()
    sums = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = vectors.sparkSession.createDataFrame(
        [(n, sums[n], sum(sums.values()), centroids[n].tolist()) for n in sorted(sums)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # At most k rows.
    return placed.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str, k: int = 16, rounds: int = 3) -> DataFrame:
    """Every embedding with its cluster, its distance and the checksum of the cluster's centroid."""
    found = cluster_vectors(whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), k, rounds)
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"),
    )
