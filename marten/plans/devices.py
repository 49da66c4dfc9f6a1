"""Devices active each day, from the start-up logs of the app.

Device clocks are not trusted: a start belongs to the UTC day of its receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.functions import is_json_object, json_text_fields

#: Event name of a start-up log, compared exactly.
START = "start"
#: What a device reports about itself when it starts.
ATTRIBUTES = ("os", "area", "channel", "version")


def merge_device_days(parts: DataFrame) -> DataFrame:
    """Combine partial device days into one row per day and device."""
    return parts.groupBy("day", "mid").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("starts").alias("starts"),
        F.min("first_log").alias("first_log"),
    )


def device_days(lines: DataFrame) -> DataFrame:
    """Starts per day and device in ``lines``, with the first start's log (least body of several at that moment)."""
    log = json_text_fields(F.col("body"), ["en", "mid", *ATTRIBUTES])
    starts = (
        lines.where(is_json_object(F.col("body")))
        .select("received_at", "body", log.alias("_log"))
        .where((F.col("_log.en") == F.lit(START)) & (F.col("_log.mid") != F.lit("")))
    )
    first_log = F.struct("received_at", "body", *[F.col(f"_log.{a}").alias(a) for a in ATTRIBUTES])
    return merge_device_days(
        starts.select(
            F.to_date("received_at").alias("day"),
            F.col("_log.mid").alias("mid"),
            F.col("received_at").alias("first_start"),
            F.col("received_at").alias("last_start"),
            F.lit(1).cast("bigint").alias("starts"),
            first_log.alias("first_log"),
        )
    )


def active_devices(parts: DataFrame) -> DataFrame:
    """One row per day and device from partial device days."""
    return merge_device_days(parts).select(
        "day", "mid", "first_start", "last_start", "starts", *[F.col(f"first_log.{a}").alias(a) for a in ATTRIBUTES]
    )
