"""Spark's own event-time streaming aggregation, for inputs with bounded lateness.

These keep window state in Spark's state store and emit each window once,
in append mode, when the watermark passes its end; rows later than the
watermark delay are dropped by Spark. Use them when lateness is bounded;
the per-micro-batch jobs elsewhere in this package count rows however late
they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(stream: DataFrame, seconds_col: str, delay: str, out: str = "event_time") -> DataFrame:
    """Add an event-time column from epoch seconds and a watermark ``delay`` behind it."""
    return stream.withColumn(out, F.timestamp_seconds(F.col(seconds_col))).withWatermark(out, delay)


def window_counts(
    stream: DataFrame, key: str, seconds_col: str, size: int, slide: int, delay: str
) -> DataFrame:
    """Rows per key and sliding window, emitted once per window: ``key, count, window_end``."""
    timed = with_event_time(stream, seconds_col, delay)
    w = F.window("event_time", f"{size} seconds", f"{slide} seconds")
    return timed.groupBy(F.col(key), w.alias("w")).agg(F.count(F.lit(1)).alias("count")).select(
        key, "count", F.col("w.end").alias("window_end")
    )


def top_n_per_window(
    stream: DataFrame, key: str, seconds_col: str, n: int, size: int, slide: int, delay: str
) -> DataFrame:
    """The ``n`` keys with most rows per sliding window, ties by smaller key, emitted once per window.

    Two chained aggregations: counts per ``(window, key)``, then per window
    the ``n`` largest counts. The second keeps one entry per key of a window.
    """
    timed = with_event_time(stream, seconds_col, delay)
    w = F.window("event_time", f"{size} seconds", f"{slide} seconds")
    counts = timed.groupBy(w.alias("w"), F.col(key)).agg(F.count(F.lit(1)).alias("count"))
    best = counts.groupBy("w").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col(key).alias("k")))), 1, n).alias("top")
    )
    return best.select(F.col("w.end").alias("window_end"), F.posexplode("top").alias("pos", "t")).select(
        "window_end",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.k").alias(key),
        (-F.col("t.neg")).alias("count"),
    )
