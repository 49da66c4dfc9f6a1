"""Continuous log intake: clean and route app log lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marten.plans.app_logs import log_intake
from marten.streaming.runner import run_file_sink


def intake_stream(lines: DataFrame) -> DataFrame:
    """Kept lines with their topic; stateless, so each line is handled once."""
    return log_intake(lines)


def run_intake(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Append kept lines to ``path``, one folder per topic, until caught up."""
    run_file_sink(intake_stream(lines), path, checkpoint, partition_by=("topic",))
