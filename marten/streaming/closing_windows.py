"""Counts per key and window that are emitted as soon as the window closes, and rows that come too late for it.

The stream's clock is the greatest event time of earlier micro-batches less an
allowed delay. A window closes when the clock reaches its end: its count is
emitted once, and its state goes. Rows for a closed window are kept in a table
of their own. State is one row per key and open window, whatever the length of
the stream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.streaming.runner import CarriedState, read_batches, write_batch

_STATE = "id string, window_end long, n long"
_NEVER = -(2**62)


class ClosingWindows:
    """Counts of rows ``(id, ts)`` in windows of ``size`` seconds, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, size: int = 10, delay: int = 10):
        self.spark, self.size, self.delay = spark, size, delay
        self.emitted_path, self.late_path = posixpath.join(root, "emitted"), posixpath.join(root, "late")
        self.state = CarriedState(spark, posixpath.join(root, "state"))

    def _carried(self) -> tuple[DataFrame, int]:
        """Open windows, and the end of the last closed one: a state row without a count."""
        carried = self.state.read()
        if carried is None:
            return self.spark.createDataFrame([], _STATE), _NEVER
        return carried.where("n is not null"), carried.where("n is null").first()["window_end"]

    def _commit(self, open_windows: DataFrame, closed: int, batch_id: int) -> None:
        clock = self.spark.createDataFrame([(None, closed, None)], _STATE)
        self.state.commit(open_windows.unionByName(clock), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function. A micro-batch replayed after a failure replaces its earlier attempt."""
        if batch_id <= self.state.last_batch():
            return
        open_windows, closed = self._carried()
        rows = batch.withColumn("window_end", (F.floor(F.col("ts") / self.size) + 1) * self.size)
        write_batch(rows.where(F.col("window_end") <= closed), self.late_path, batch_id)
        counts = (
            rows.where(F.col("window_end") > closed).groupBy("id", "window_end").agg(F.count("*").alias("n"))
            .unionByName(open_windows).groupBy("id", "window_end").agg(F.sum("n").alias("n"))
        )
        latest = batch.agg(F.max("ts")).first()[0]
        clock = closed if latest is None else max(closed, latest - self.delay)
        write_batch(counts.where(F.col("window_end") <= clock), self.emitted_path, batch_id)
        self._commit(counts.where(F.col("window_end") > clock), clock, batch_id)

    def finish(self) -> None:
        """Close all open windows; call when the input has ended. Rows for them that come after all are late."""
        open_windows, closed = self._carried()
        latest = open_windows.agg(F.max("window_end")).first()[0]
        if latest is not None:
            last = self.state.last_batch()
            write_batch(open_windows, self.emitted_path, -(last + 2))
            self._commit(open_windows.limit(0), max(closed, latest), last)

    def emitted(self) -> DataFrame:
        """``id, window_end, n`` of the windows closed so far."""
        return read_batches(self.spark, self.emitted_path, _STATE)

    def late(self) -> DataFrame:
        """The rows that came after their window had closed."""
        return read_batches(self.spark, self.late_path, "id string, ts long, temperature double, window_end long")

    def report(self) -> DataFrame:
        """``id, window_end, count, on_time, late`` for every window closed so far."""
        on_time = self.emitted().select("id", "window_end", F.col("n").alias("on_time"), F.lit(0).cast("long").alias("late"))
        late = self.late().select("id", "window_end", F.lit(0).cast("long").alias("on_time"), F.lit(1).cast("long").alias("late"))
        return on_time.unionByName(late).groupBy("id", "window_end").agg(
            F.sum(F.col("on_time") + F.col("late")).alias("count"), F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
        ).withColumn("window_end", F.timestamp_seconds("window_end"))
