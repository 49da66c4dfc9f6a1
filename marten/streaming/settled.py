"""Streams whose result depends on all rows, however late some arrive.

A running average in event order, or a window's final count, is settled only
when the input ends. Until then each micro-batch is kept as it came, or as its
own partial aggregate, and nothing kept is written again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marten.operators.snapshots import SnapshotStore
from marten.streaming.runner import read_batches, write_batch


class SettledStream:
    """What a stream has brought so far under ``root``, and the result over it.

    ``gather`` turns a micro-batch of rows of ``schema`` into the rows to keep;
    ``settle`` turns everything kept into the result. A micro-batch replayed
    after a failure replaces its earlier attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        gather: Callable[[DataFrame], DataFrame],
        settle: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.gather, self.settle = gather, settle
        self.kept_path = posixpath.join(root, "kept")
        self.kept_schema = gather(spark.createDataFrame([], schema)).schema
        self.results = SnapshotStore(spark, posixpath.join(root, "results"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function."""
        write_batch(self.gather(batch), self.kept_path, batch_id)

    def current(self) -> DataFrame:
        """The result over all micro-batches so far; may be read while the stream runs."""
        return self.settle(read_batches(self.spark, self.kept_path, self.kept_schema))

    def finish(self) -> DataFrame:
        """Emit the final result; call when the input has ended.

        Readers switch to it at once. If the input goes on after all, the next
        call replaces the result with one over all rows.
        """
        snapshot = self.results.commit(self.current())
        return self.spark.read.parquet(snapshot.path)
