"""Log intake: clean app log lines and route them to start and event topics.

Cleaning works on the trimmed body, where trimming removes characters up to
U+0020 at both ends. A start log -- a body containing ``"en":"start"``
exactly -- is kept when its trimmed body is non-empty and starts with ``{``
and ends with ``}``; it is not parsed. Any other log is kept when its trimmed
body is non-empty. Routing sends a body containing ``start`` anywhere to the
start topic, all others to the event topic. Both markers are parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.functions import java_trim
from marten.operators.writers import write_partitions
from marten.session import configure, output_path
from marten.sources import read_table

#: Exact text that marks a start log for cleaning.
START_MARKER = '"en":"start"'
#: Text whose presence routes a line to the start topic.
ROUTE_MARKER = "start"
TOPIC_START = "topic_start"
TOPIC_EVENT = "topic_event"


def start_rule(body: Column) -> Column:
    """A start log looks like a JSON object once trimmed."""
    t = java_trim(body)
    return (F.length(t) > 0) & t.startswith("{") & t.endswith("}")


def event_rule(body: Column) -> Column:
    """Any other log is non-blank once trimmed."""
    return F.length(java_trim(body)) > 0


def is_kept(
    body: Column,
    start_marker: str = START_MARKER,
    other_rule: Callable[[Column], Column] = event_rule,
) -> Column:
    """True for lines cleaning keeps; false for NULL or rejected bodies.

    ``other_rule`` decides lines that are not start logs; passing
    ``lambda body: F.lit(False)`` rejects every such line.
    """
    rule = F.when(body.contains(start_marker), start_rule(body)).otherwise(other_rule(body))
    return F.coalesce(body.isNotNull() & rule, F.lit(False))


def topic(body: Column, marker: str = ROUTE_MARKER) -> Column:
    """Destination topic of a line."""
    return F.when(body.contains(marker), F.lit(TOPIC_START)).otherwise(F.lit(TOPIC_EVENT))


def log_clean(
    lines: DataFrame,
    start_marker: str = START_MARKER,
    other_rule: Callable[[Column], Column] = event_rule,
) -> DataFrame:
    """Kept lines, unchanged."""
    kept = is_kept(F.col("body"), start_marker, other_rule)
    return lines.where(kept).select("body", "agent", "received_at")


def log_route_topic(lines: DataFrame, marker: str = ROUTE_MARKER) -> DataFrame:
    """Every line with its topic; nothing is filtered."""
    return lines.select("body", "agent", "received_at", topic(F.col("body"), marker).alias("topic"))


def log_intake(lines: DataFrame) -> DataFrame:
    """Clean, then route the kept lines."""
    return log_route_topic(log_clean(lines))


def log_topic_hourly_counts(lines: DataFrame) -> DataFrame:
    """Per UTC hour of receipt and topic: lines, kept and dropped."""
    kept = is_kept(F.col("body"))
    return (
        lines.groupBy(
            F.date_trunc("hour", F.col("received_at")).alias("hour_start"),
            topic(F.col("body")).alias("topic"),
        )
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(kept).alias("kept"))
        .withColumn("dropped", F.col("lines") - F.col("kept"))
    )


def write_by_topic(df: DataFrame, path: str) -> None:
    """Write routed lines with one folder per topic, in place of all earlier ones."""
    write_partitions(df, path, ("topic",), whole=True)


# Jobs over a folder of raw tables -------------------------------------------


def _lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, raw_dir, "app_log_lines")


def log_clean_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kept app log lines."""
    return log_clean(_lines(spark, raw_dir))


def log_route_topic_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All app log lines with their topic."""
    return log_route_topic(_lines(spark, raw_dir))


def log_intake_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and route app log lines; write the kept lines one folder per topic."""
    df = log_intake(_lines(spark, raw_dir))
    write_by_topic(df, output_path(spark, "intake", "batch"))
    return df


def log_topic_hourly_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly kept and dropped lines per topic."""
    return log_topic_hourly_counts(_lines(spark, raw_dir))
