"""Streaming jobs over a folder of raw tables.

Each job streams its table, runs until it has caught up with the data present
and returns the rows its sink holds. A job called with the name of an earlier
``run`` goes on where that one stopped; without a name it starts afresh.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from marten.plans import devices, sensors
from marten.session import configure, output_path, run_id, stream_checkpoint
from marten.sources import stream_table
from marten.streaming import sensor_streams as ss
from marten.streaming.closing_windows import ClosingWindows
from marten.streaming.hot_items_stream import HotItemsStream
from marten.streaming.log_stream import run_intake
from marten.streaming.runner import CarriedState, read_batches, run_file_sink, run_until_caught_up, stateful_batches
from marten.streaming.settled import SettledStream


def _folders(spark: SparkSession, name: str, run: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of one run of job ``name``."""
    run = run or run_id()
    return output_path(spark, "streams", name, run), stream_checkpoint(spark, posixpath.join(name, run))


def _settled_job(table: str, name: str, gather, settle, doc: str):
    """A job that streams ``table`` and emits the result once its input has ended."""

    def job(spark: SparkSession, raw_dir: str, run: str | None = None) -> DataFrame:
        configure(spark)
        root, checkpoint = _folders(spark, name, run)
        stream = stream_table(spark, raw_dir, table)
        settled = SettledStream(spark, root, stream.schema, gather, settle)
        run_until_caught_up(stream, settled.process, checkpoint)
        return settled.finish()

    job.__name__ = f"{name}_job"
    job.__doc__ = doc
    return job


def _window_counts_job(name: str, size: int, slide: int, doc: str):
    def partial_counts(batch: DataFrame) -> DataFrame:
        return ss.window_partial_counts(batch, size, slide)

    return _settled_job("sensor_readings", name, partial_counts, ss.final_window_counts, doc)


def sensor_count_changelog_job(spark: SparkSession, raw_dir: str, run: str | None = None) -> DataFrame:
    """Running count per sensor as a changelog, over the readings stream."""
    configure(spark)
    root, checkpoint = _folders(spark, "sensor_count_changelog", run)
    out, state = posixpath.join(root, "output"), CarriedState(spark, posixpath.join(root, "state"))
    stream = stream_table(spark, raw_dir, "sensor_readings")
    run_until_caught_up(stream, stateful_batches(state, out, ss.count_changelog_step), checkpoint)
    return read_batches(spark, out, "is_add boolean, id string, count bigint")


sensor_avg_changelog_job = _settled_job(
    "sensor_readings", "sensor_avg_changelog", sensors.readings, sensors.avg_changelog,
    "Running average per sensor as a changelog in event order, over the readings stream.",
)
sensor_top2_changelog_job = _settled_job(
    "sensor_readings", "sensor_top2_changelog", sensors.readings, sensors.top2_changelog,
    "Top two temperatures per sensor as a changelog in event order, over the readings stream.",
)
sensor_rows_count_avg_stream_job = _settled_job(
    "sensor_readings", "sensor_rows_count_avg_stream", sensors.readings, sensors.rows_count_avg,
    "Per-reading count and mean over it and the two before it, over the readings stream.",
)
sensor_tumble_count_job = _window_counts_job(
    "sensor_tumble_count", 10, 10, "Readings per sensor in tumbling 10-second windows, over the readings stream."
)
sensor_hop_count_job = _window_counts_job(
    "sensor_hop_count", 10, 4, "Readings per sensor in 10-second windows every 4 seconds, over the readings stream."
)
active_devices_live_job = _settled_job(
    "app_log_lines", "active_devices_live", devices.device_days, devices.active_devices,
    "Devices active each day, over the stream of app log lines.",
)


def sensor_late_readings_job(spark: SparkSession, raw_dir: str, run: str | None = None, delay: int = 10) -> DataFrame:
    """Readings per sensor and 10-second window, emitted as windows close, and how many came too late for that."""
    configure(spark)
    root, checkpoint = _folders(spark, "sensor_late_readings", run)
    windows = ClosingWindows(spark, root, delay=delay)
    stream = sensors.readings(stream_table(spark, raw_dir, "sensor_readings", max_files_per_trigger=8))
    run_until_caught_up(stream, windows.process, checkpoint)
    windows.finish()
    return windows.report()


def sensor_processing_time_job(spark: SparkSession, raw_dir: str, run: str | None = None) -> DataFrame:
    """Readings stamped with their processing time, through the file sink."""
    configure(spark)
    out, checkpoint = _folders(spark, "sensor_processing_time", run)
    run_file_sink(ss.with_processing_time(stream_table(spark, raw_dir, "sensor_readings")), out, checkpoint)
    return spark.read.parquet(out)


def log_intake_stream_job(spark: SparkSession, raw_dir: str, run: str | None = None) -> DataFrame:
    """Clean and route app log lines as a stream, one output folder per topic."""
    configure(spark)
    out, checkpoint = _folders(spark, "log_intake_stream", run)
    run_intake(stream_table(spark, raw_dir, "app_log_lines"), out, checkpoint)
    return spark.read.parquet(out).select("body", "agent", "received_at", "topic")


def hot_items_topn_stream_job(spark: SparkSession, raw_dir: str, run: str | None = None, **params) -> DataFrame:
    """Hot-items ranking over the click stream, each window emitted once."""
    configure(spark)
    out, checkpoint = _folders(spark, "hot_items_topn_stream", run)
    hot = HotItemsStream(spark, out, **params)
    run_until_caught_up(stream_table(spark, raw_dir, "user_behavior"), hot.process, checkpoint)
    hot.flush()
    return hot.rankings()
