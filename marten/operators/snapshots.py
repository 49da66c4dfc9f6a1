"""Versioned snapshots of a table with an atomic switch.

Plain Parquet has no ``MERGE`` and a table cannot be overwritten while it is
being read, so a table that changes as a whole is kept as a series of
immutable snapshots under ``root/snapshots/``. A snapshot becomes current
only once it is completely written: a one-row file is then added to the
pointer table ``root/_pointer``, and readers follow the highest version
there. A failed write leaves the previous snapshot current.

A table that changes often may keep only its last few snapshots. A store then
removes what it committed itself; snapshots of earlier runs stay.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.session import run_id
from marten.sources.fs import exists, remove

_POINTER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class Snapshot:
    """One committed snapshot."""

    version: int
    path: str
    label: str | None


class SnapshotStore:
    """Snapshots of one table under ``root``; with ``keep``, only so many of those this store commits stay."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("keep must be at least 1: the current snapshot always stays")
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointer_path = posixpath.join(self.root, "_pointer")
        self.keep = keep
        self._committed: list[tuple[str, str]] = []

    def current(self) -> Snapshot | None:
        """The snapshot readers see, or None before the first commit."""
        if not exists(self.spark, self.pointer_path):
            return None
        row = (
            self.spark.read.schema(_POINTER_SCHEMA)
            # A superseded entry may go while it is being read.
            .option("ignoreMissingFiles", "true")
            .option("recursiveFileLookup", "true")
            .parquet(self.pointer_path)
            .orderBy(F.desc("version"), F.desc("committed_at"))
            .limit(1)
            .collect()
        )
        if not row:
            return None
        return Snapshot(row[0]["version"], row[0]["path"], row[0]["label"])

    def read(self) -> DataFrame | None:
        """Rows of the current snapshot, or None before the first commit."""
        snap = self.current()
        return None if snap is None else self.spark.read.parquet(snap.path)

    def commit(self, df: DataFrame, label: str | None = None, partition_by=()) -> Snapshot:
        """Write ``df`` as the next snapshot, then switch readers to it."""
        snap = self.current()
        version = 1 if snap is None else snap.version + 1
        name = run_id()
        path = posixpath.join(self.root, "snapshots", f"v{version:06d}-{name}")
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        pointer = self.spark.createDataFrame(
            [(version, path, label, datetime.now(timezone.utc))], _POINTER_SCHEMA
        )
        entry = posixpath.join(self.pointer_path, name)
        pointer.coalesce(1).write.mode("errorifexists").parquet(entry)
        if self.keep is not None:
            self._committed.append((entry, path))
            while len(self._committed) > self.keep:
                # The entry goes first, so that none ever names a missing snapshot.
                for superseded in self._committed.pop(0):
                    remove(self.spark, superseded)
        return Snapshot(version, path, label)
