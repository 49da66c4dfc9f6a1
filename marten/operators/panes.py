"""Sliding event-time windows computed from panes.

Windows of ``size`` seconds starting every ``slide`` seconds, aligned to the
epoch, are unions of panes of ``gcd(size, slide)`` seconds. Aggregating per
pane first and then combining panes into windows touches each row once,
instead of once per window it falls in, and the pane aggregate is partially
combined in every task before the shuffle.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F


def pane_seconds(size: int, slide: int) -> int:
    """Pane length for windows of ``size`` every ``slide`` seconds."""
    return gcd(int(size), int(slide))


def pane_of(ts_seconds: Column, size: int, slide: int) -> Column:
    """Pane number of an epoch-seconds time."""
    g = pane_seconds(size, slide)
    return F.floor(ts_seconds / F.lit(g)).cast("bigint")


def windows_of_pane(pane: Column, size: int, slide: int) -> tuple[Column, Column]:
    """Numbers of the first and last window containing ``pane``; window ``k`` starts at ``k * slide``."""
    g = pane_seconds(size, slide)
    start = pane * F.lit(g)
    first = F.ceil((start + F.lit(g - size)) / F.lit(slide)).cast("bigint")
    return first, F.floor(start / F.lit(slide)).cast("bigint")


def window_ends_of_pane(pane: Column, size: int, slide: int) -> Column:
    """Array of the end times (epoch seconds) of all windows containing ``pane``."""
    return F.transform(F.sequence(*windows_of_pane(pane, size, slide)), lambda k: k * F.lit(slide) + F.lit(size))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Timestamp of an epoch-seconds value."""
    return F.timestamp_seconds(seconds)
