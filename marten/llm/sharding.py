"""Jump consistent hashing of stable keys to shards.

The shard follows from the key and the shard count alone, so there is no ring
table to keep, and appending a shard moves rows only into the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marten.sources.tables import read_table

#: Rows of a shard are numbered in this many parts, so that no task holds a whole shard.
SLOT_PARTS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard number (0 to ``shards - 1``) of each 64-bit key."""
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), dtype=np.int64)
    jump = np.zeros(len(key), dtype=np.int64)
    live = np.arange(len(key))
    while len(live):
        shard[live] = jump[live]
        key[live] = key[live] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (1 << 31) / ((key[live] >> np.uint64(33)).astype(np.float64) + 1)
        jump[live] = ((shard[live] + 1) * step).astype(np.int64)
        live = live[jump[live] < shards]
    return shard.astype(np.int32)


def shard_column(keys: Sequence[str], shards: int):
    """Column with the shard of a row. Null keys take part as nulls: rows whose keys are all null share a shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(key.to_numpy(dtype=np.int64).view(np.uint64), shards))

    return shard_of(F.xxhash64(*[F.col(k) for k in keys]))


def assign_shards(df: DataFrame, keys: Sequence[str], shards: int, name: str = "shard") -> DataFrame:
    """``df`` with the column ``name`` (replaced if present) holding each row's shard; no shuffle."""
    return df.withColumn(name, shard_column(keys, shards))


def number_slots(df: DataFrame, order: Sequence[str], shard: str = "shard", parts: int = SLOT_PARTS) -> DataFrame:
    """``df`` with ``slot``: gapless numbers from 0 within each shard.

    Each shard is cut into ``parts`` by a hash of ``order``. Parts are numbered
    on their own and moved up by the sizes of the parts before them, a table of
    at most shards x ``parts`` rows. Equal rows get neighbouring slots.
    """
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(parts)).cast("int"))
    sizes = keyed.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy(*[F.col(c) for c in order])
    numbered = keyed.withColumn("_row", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(starts), [shard, "_part"])
        .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_part", "_start", "_row")
    )


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder per shard under the new folder ``path``; a large shard is several files."""
    df.write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document by its id, and its shard after one more shard is appended."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, ["doc_id"], shards)
    placed = assign_shards(placed, ["doc_id"], shards + 1, "grown_shard")
    return number_slots(placed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
