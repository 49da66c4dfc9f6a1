"""Time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Event time from epoch seconds."""
    return F.timestamp_seconds(seconds)


def epoch_millis_to_ts(millis: Column) -> Column:
    """Event time from epoch milliseconds."""
    return F.timestamp_millis(millis)


def day_to_iso(day: Column) -> Column:
    """``yyyyMMdd`` text to ``yyyy-MM-dd`` text; NULL for anything else."""
    return F.date_format(parse_day(day), "yyyy-MM-dd")


def parse_day(day: Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL for anything else."""
    return F.when(day.rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(day, F.lit("yyyyMMdd"))).cast("date")
