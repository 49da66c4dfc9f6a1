"""Steps of the streaming sensor queries: running counts, window counts, processing time.

Counts do not depend on the order of readings, so a micro-batch can add its own
to what earlier ones counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.operators.windows import sliding_counts
from marten.plans import sensors


def count_changelog_step(batch: DataFrame, carry: DataFrame | None):
    """A micro-batch's count changes after the counts carried over, and the counts to carry on."""
    r = sensors.readings(batch)
    return sensors.count_changelog(r, carry=carry), sensors.running_counts(r, carry)


def window_partial_counts(batch: DataFrame, size: int, slide: int) -> DataFrame:
    """One micro-batch's readings per sensor and window, to be summed across micro-batches."""
    return sliding_counts(sensors.readings(batch), ["id"], "ts", size, slide)


def final_window_counts(partials: DataFrame) -> DataFrame:
    """Window counts from all micro-batches' partial counts; late rows count however late."""
    return partials.groupBy("id", "window_end").agg(F.sum("count").alias("count")).select(
        "id", "count", "window_end"
    )


def with_processing_time(stream: DataFrame) -> DataFrame:
    """Readings stamped with the wall-clock time of the micro-batch that processes them."""
    return sensors.readings(stream).withColumn("pt", F.current_timestamp())
