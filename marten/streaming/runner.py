"""Micro-batch plumbing: idempotent per-batch output and carried state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marten.operators.snapshots import SnapshotStore
from marten.sources.fs import exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing an earlier attempt of it.

    ``partition_by`` adds partition columns after the batch id, for readers
    that prune by them.
    """
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(BATCH_COL, *partition_by)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All micro-batch rows written under ``path``; none if nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop(BATCH_COL)


class CarriedState:
    """Per-key state handed from one micro-batch to the next, as snapshots labelled by batch id.

    The last two stay, so a stream's state does not grow with its running time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = SnapshotStore(spark, root, keep=2)

    def last_batch(self) -> int:
        snap = self.store.current()
        return -1 if snap is None or snap.label is None else int(snap.label)

    def read(self) -> DataFrame | None:
        return self.store.read()

    def commit(self, df: DataFrame, batch_id: int) -> None:
        self.store.commit(df, label=str(int(batch_id)))


def stateful_batches(
    state: CarriedState,
    out_path: str,
    step: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying ``step(batch, carry) -> (output, new_state)``.

    Output is written before the new state is committed. A micro-batch whose
    state is already committed was fully processed and is skipped on replay;
    one whose output was written but whose state was not is recomputed from
    the previous state and overwrites its output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        carry = state.read()
        output, new_state = step(batch, carry)
        write_batch(output, out_path, batch_id)
        state.commit(new_state, batch_id)

    return process


def start_batches(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start ``process`` over the micro-batches of ``stream``.

    With ``every`` (such as ``"10 seconds"``) the query looks for new data at
    that interval until it is stopped; without, it ends with the data present.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``process`` over every micro-batch of the data available now, then stop."""
    start_batches(stream, process, checkpoint).awaitTermination()


def run_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Append ``stream`` to a Parquet folder with Spark's exactly-once file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()
