"""Pipe CSV sensor messages from one topic to another, keeping one sensor.

Messages are topic-shaped rows with a ``value`` column holding one CSV
record ``id,timestamp,temperature``. The pipe parses them under a declared
schema, failing on a malformed record, keeps one sensor and writes
``id,temperature`` records. :func:`read_topic` and :func:`write_topic`
connect the pipe to a Kafka cluster; any other streaming source and sink of
``value`` rows works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Declared schema of an input record.
SENSOR_RECORD_DDL = "id STRING, timestamp BIGINT, temperature DOUBLE"


def parse_records(messages: DataFrame) -> DataFrame:
    """``id, timestamp, temperature`` from CSV message values; a malformed record fails."""
    parsed = F.from_csv(F.col("value").cast("string"), SENSOR_RECORD_DDL, {"mode": "FAILFAST"})
    return messages.select(parsed.alias("r")).select("r.*")


def filter_pipe(messages: DataFrame, sensor: str) -> DataFrame:
    """Output message values ``id,temperature`` for records of ``sensor``."""
    kept = parse_records(messages).where(F.col("id") == F.lit(sensor))
    return kept.select(F.to_csv(F.struct("id", "temperature")).alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream of a Kafka topic's messages (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def write_topic(values: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start appending ``values`` to a Kafka topic (needs the Kafka connector)."""
    return (
        values.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def check_topics(source: str, sink: str) -> None:
    """A pipe must not write to the topic it reads."""
    if source == sink:
        raise ValueError(f"input and output topic are both {source!r}")


def csv_file_pipe(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, sensor: str
) -> None:
    """Stream CSV reading files from ``source_dir`` to headerless CSV ``id,temperature`` files.

    New files in the source folder are picked up on each run; the checkpoint
    and the file sink's log make a restarted run neither skip nor repeat one.
    A malformed line fails the run.
    """
    from marten.sources.delimited import parse_sensor_lines

    rows = parse_sensor_lines(spark.readStream.text(source_dir))
    kept = rows.where(F.col("id") == F.lit(sensor)).select("id", "temperature")
    (
        kept.writeStream.format("csv")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .option("header", False)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
