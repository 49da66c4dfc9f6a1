"""Session settings and shared locations.

Jobs receive a ``SparkSession`` from the caller; they only adjust settings
that may be changed at run time, and read storage locations from the
session so that a cluster can point them at shared storage.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. All can be changed on a running session.
RUNTIME_SETTINGS = {
    # Event times, hours and dates are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and shuffles with runtime sizes; split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}

#: Session key naming the folder jobs write their tables under.
OUTPUT_DIR_KEY = "marten.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_SETTINGS` to ``spark`` and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables: ``marten.output.dir``, else the warehouse."""
    root = _conf(spark, OUTPUT_DIR_KEY) or _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError("set marten.output.dir or spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """``output_root`` joined with ``parts``."""
    return posixpath.join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset the
    folder ``_checkpoints`` under :func:`output_root` is used and registered
    with the context, so ``DataFrame.checkpoint`` works as well.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = posixpath.join(output_root(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder for the streaming query ``name``."""
    return posixpath.join(checkpoint_root(spark), "streams", name)


def run_id() -> str:
    """A fresh id for folders one run owns."""
    return uuid.uuid4().hex[:16]
