"""Exact duplicates: texts grouped by a 128-bit content hash and compared byte by byte within each group.

Equal texts collapse inside every task before anything is shuffled, so a text
with a million copies moves as a handful of rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.session import checkpoint_root
from marten.sources.tables import read_table


def plain_case(text: str) -> Column:
    """The text with only A-Z in lower case; null is empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    return F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, string.ascii_uppercase, string.ascii_lowercase))


def hash_128(text: Column) -> Column:
    """The 16 bytes of the text's MD5."""
    return F.unhex(F.md5(text))


def _groups(df: DataFrame, key: str, text: str, content_hash: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Rows with the hash of their text, one row per distinct text, and the columns that connect both."""
    checkpoint_root(df.sparkSession)
    rows = df.withColumn("_text", plain_case(text)).withColumn("_hash", content_hash(F.col("_text")))
    groups = (
        # The text is a grouping key, so different texts of one hash stay apart.
        rows.groupBy("_hash", "_text").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
        .checkpoint()
    )
    if groups.groupBy("_hash").count().where("count > 1").isEmpty():
        return rows, groups, ["_hash"]
    return rows.withColumn("text_sha256", F.sha2("_text", 256)), groups, ["_hash", "text_sha256"]


def mark_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = hash_128
) -> DataFrame:
    """For every row its ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ at most in the case of A-Z; null counts as
    empty. The row with the largest ``key`` stays (``kept``), and ``keep_id``
    names it. Exactly one row of a group stays: one of those with the largest
    ``key`` where it repeats, and one of all where every ``key`` is null.
    """
    rows, groups, on = _groups(df.select(key, text), key, text, content_hash)
    placed = (
        rows.select(F.col(key).alias("_key"), *on).join(groups, on)
        .select("_key", "_hash", "keep_id", "group_size", "text_sha256", F.monotonically_increasing_id().alias("_row"))
        .checkpoint()
    )
    stays = placed.where(F.col("_key").eqNullSafe(F.col("keep_id"))).groupBy("_hash", "text_sha256").agg(F.min("_row").alias("_row"))
    return placed.join(stays.select("_row", F.lit(True).alias("kept")), "_row", "left").select(
        F.col("_key").alias(key), "keep_id", "group_size", F.coalesce("kept", F.lit(False)).alias("kept"), "text_sha256"
    )


def drop_duplicate_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``df``, with all its columns, for each distinct text: the one :func:`mark_duplicates` keeps.

    Where rows repeat both text and ``key``, any one of them stays.
    """
    rows, groups, on = _groups(df, key, text, hash_128)
    best = groups.select(*on, F.col("keep_id").alias("_keep"))
    same = [rows[c] == best[c] for c in on] + [rows[key].eqNullSafe(best["_keep"])]
    return rows.join(best, same, "left_semi").dropDuplicates([*on, key]).select(*df.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to, and whether it is the one that stays."""
    return mark_duplicates(read_table(spark, folder, "documents"))
