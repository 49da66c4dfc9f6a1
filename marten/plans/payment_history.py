"""The versioned payment history: a type-2 table of cumulative payments per member.

Each member ``(uid, dn)`` has one version per payment day ``d``: the running
total of its daily payment totals through ``d`` (a day whose total is NULL
adds nothing), that day's highest VIP level, and validity
``[start_time, end_time)`` from ``d`` to the member's next payment day, or
``9999-12-31`` for the open version.

A closed-form rebuild computes it over all days: a running sum and a ``lead``
per member over daily totals. A merge brings a stored history up to a later
day from its open versions and the days since. A correction works payments for
long-closed days into the versions of the members who made them. All three give
the same table. Daily totals are aggregated before any per-member window, so a
member with a huge number of payments still contributes one row per day.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.functions import MONEY_SUM_TYPE, day_to_iso, money, parse_day
from marten.operators.snapshots import SnapshotStore
from marten.plans.detail import DetailTables, detail_tables
from marten.session import checkpoint_root, configure, output_path, run_id
from marten.sources.fs import exists

#: End of an open version.
OPEN_END = "9999-12-31"

DEFAULT_DAY = "20240131"
DEFAULT_AS_OF = "2024-01-15"

HISTORY_COLUMNS = ("uid", "paymoney", "vip_level", "start_time", "end_time", "dn")
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.IntegerType(), True),
        T.StructField("paymoney", MONEY_SUM_TYPE, True),
        T.StructField("vip_level", T.StringType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
        T.StructField("dn", T.StringType(), True),
    ]
)


def _payments_with_level(t: DetailTables) -> DataFrame:
    """Payments with money typed, left-joined to VIP levels on ``(vip_id, dn)``."""
    vips = t.vip_levels.select(F.col("vip_id").alias("_vip_id"), "vip_level", F.col("dn").alias("_vip_dn"))
    pays = t.payments.select("uid", "dn", "dt", "vip_id", money(F.col("paymoney")).alias("money"))
    return pays.join(
        vips,
        (F.col("vip_id") == F.col("_vip_id")) & (F.col("dn") == F.col("_vip_dn")),
        "left",
    ).select("uid", "dn", "dt", "money", "vip_level")


def daily_totals(t: DetailTables) -> DataFrame:
    """Per member and payment day: money total (NULL if nothing sums) and top VIP level.

    Payments whose day is missing or no date belong to no day.
    """
    return (
        _payments_with_level(t)
        .where(parse_day(F.col("dt")).isNotNull())
        .groupBy("uid", "dn", "dt")
        .agg(
            F.sum("money").cast(MONEY_SUM_TYPE).alias("paymoney"),
            F.max("vip_level").alias("vip_level"),
        )
    )


def payment_daily_delta(t: DetailTables, day: str = DEFAULT_DAY) -> DataFrame:
    """Day ``day``'s totals per member as open versions starting that day."""
    return delta_from_totals(daily_totals(t), day)


def delta_from_totals(totals: DataFrame, day: str) -> DataFrame:
    """Open versions starting ``day`` from per-member daily totals."""
    return totals.where(F.col("dt") == F.lit(day)).select(
        "uid",
        "paymoney",
        "vip_level",
        day_to_iso(F.lit(day)).alias("start_time"),
        F.lit(OPEN_END).alias("end_time"),
        "dn",
    )


def rebuild_from_totals(totals: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """History in closed form from per-member daily totals.

    Columns named in ``carried`` hold at most one value per member, which all its versions get.
    """
    w = Window.partitionBy("uid", "dn").orderBy("dt")
    running = Window.partitionBy("uid", "dn").orderBy("dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = day_to_iso(F.col("dt"))
    return totals.select(
        "uid",
        F.sum("paymoney").over(running).cast(MONEY_SUM_TYPE).alias("paymoney"),
        "vip_level",
        start.alias("start_time"),
        F.coalesce(F.lead(start).over(w), F.lit(OPEN_END)).alias("end_time"),
        "dn",
        *[F.max(c).over(Window.partitionBy("uid", "dn")).alias(c) for c in carried],
    )


def totals_from_history(history: DataFrame) -> DataFrame:
    """Daily totals that :func:`rebuild_from_totals` turns into ``history`` again."""
    before = F.lag("paymoney").over(Window.partitionBy("uid", "dn").orderBy("start_time"))
    return history.select(
        "uid",
        "dn",
        F.regexp_replace("start_time", "-", "").alias("dt"),
        (F.col("paymoney") - F.coalesce(before, F.lit(0))).cast(MONEY_SUM_TYPE).alias("paymoney"),
        "vip_level",
    )


def payment_history(t: DetailTables, before_day: str | None = None) -> DataFrame:
    """Whole history from all payment days, or only days before ``before_day``."""
    totals = daily_totals(t)
    if before_day is not None:
        totals = totals.where(F.col("dt") < F.lit(before_day))
    return rebuild_from_totals(totals)


class DayRefused(ValueError):
    """A merge was asked for a day earlier than the history's latest day."""


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


_REVISION = T.StructField("revision", T.StringType(), True)
_OPEN_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, _REVISION])
_CLOSED_SCHEMA = T.StructType([*_OPEN_SCHEMA.fields, T.StructField("closed_on", T.StringType(), True)])


def _member() -> list[Column]:
    return [F.col("uid").alias("_uid"), F.col("dn").alias("_dn")]


def _same_member() -> Column:
    """Joins rows with members selected by :func:`_member`. One whose uid or site could not be read is still one member."""
    return F.col("uid").eqNullSafe(F.col("_uid")) & F.col("dn").eqNullSafe(F.col("_dn"))


class HistoryStore:
    """The history as append-only closed versions plus a snapshot of open versions.

    Closed versions are written once, into partition ``closed_on`` of the day
    that closed them; only the open versions, one per member, are rewritten by
    a merge. A merge therefore writes the new closed rows and the new open
    snapshot, not the whole history.

    A correction writes the closed versions of the members it touches anew,
    under a ``revision`` of their own. Each member's open version names the
    revision that counts, so switching to the new open snapshot puts open and
    closed versions in force at once. Rows of an unfinished merge or correction
    are never read: their day is not reached, or no open version names them.

    The open snapshot's label holds the last merged day and the lots of late
    payments worked in so far.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.closed_path = posixpath.join(self.root, "closed")
        self.open = SnapshotStore(spark, posixpath.join(self.root, "open"))

    def _label(self) -> list[str]:
        snap = self.open.current()
        return [] if snap is None else snap.label.split()

    def last_day(self) -> str | None:
        """The last merged day (``yyyyMMdd``), or None before the first commit."""
        return next(iter(self._label()), None)

    def lots(self) -> list[str]:
        """Names of the lots of payments worked in since the last whole commit."""
        return self._label()[1:]

    def check_day(self, day: str) -> None:
        """Raise :class:`DayRefused` if the history has moved past ``day``."""
        last = self.last_day()
        if last is not None and day < last:
            raise DayRefused(f"day {day} is before the history's latest day {last}")

    def _open_rows(self) -> DataFrame:
        snap = self.open.current()
        if snap is None:
            return self.spark.createDataFrame([], _OPEN_SCHEMA)
        return self.spark.read.schema(_OPEN_SCHEMA).parquet(snap.path)

    def read(self) -> DataFrame | None:
        """The whole history, or None before the first commit."""
        day = self.last_day()
        if day is None:
            return None
        open_rows = self._open_rows()
        if not exists(self.spark, self.closed_path):
            return open_rows.select(*HISTORY_COLUMNS)
        closed = self.spark.read.schema(_CLOSED_SCHEMA).parquet(self.closed_path).where(F.col("closed_on") <= F.lit(day))
        if self.lots():
            revised = open_rows.where("revision is not null").select(*_member(), F.col("revision").alias("_now"))
            closed = closed.join(revised, _same_member(), "left").where(F.col("revision").eqNullSafe(F.col("_now")))
        return closed.select(*HISTORY_COLUMNS).unionByName(open_rows.select(*HISTORY_COLUMNS))

    def _write_closed(self, versions: DataFrame, mode: str = "overwrite") -> None:
        closed = versions.where(F.col("end_time") != F.lit(OPEN_END))
        (
            closed.withColumn("closed_on", F.regexp_replace("end_time", "-", ""))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("closed_on")
            .parquet(self.closed_path)
        )

    def _commit(self, versions: DataFrame, day: str, lots: Sequence[str]) -> None:
        self.open.commit(versions.where(F.col("end_time") == F.lit(OPEN_END)), label=" ".join([day, *lots]))

    def commit_history(self, history: DataFrame, day: str) -> None:
        """Store a whole history (from a rebuild) as of ``day`` (``yyyyMMdd``)."""
        versions = history.select(*HISTORY_COLUMNS, F.lit(None).cast("string").alias("revision"))
        self._write_closed(versions)
        self._commit(versions, day, [])

    def merge(self, totals: DataFrame, day: str, lot: str | None = None) -> None:
        """Bring the history up to ``day`` with the daily ``totals`` since the last merged day.

        Days that no merge was run for are made up for. A repeated day changes
        nothing. Raises :class:`DayRefused` for a day before the last merged day.
        ``lot`` names what the totals came from, for :meth:`lots`.
        """
        self.check_day(day)
        last = self.last_day()
        if last == day:
            return
        fresh = totals.where(F.col("dt") <= F.lit(day))
        if last is not None:
            fresh = fresh.where(F.col("dt") > F.lit(last))
        # An open version is its member's total of all days so far.
        so_far = self._open_rows().withColumn("dt", F.regexp_replace("start_time", "-", "")).drop("start_time", "end_time")
        versions = rebuild_from_totals(so_far.unionByName(fresh, allowMissingColumns=True), carried=["revision"])
        self._write_closed(versions)
        self._commit(versions, day, list(dict.fromkeys([*self.lots(), *([lot] if lot else [])])))

    def correct(self, late: DataFrame, lot: str) -> DataFrame:
        """Work the daily totals ``late``, for days up to the last merged one, into past versions.

        Only versions of members in ``late`` are read and written. Lots may
        come in any order; one whose name (without spaces) was used before
        changes nothing. Returns the versions added or changed, with their old
        and new values.
        """
        day, lots = self.last_day(), self.lots()
        if day is None:
            raise ValueError("nothing to correct: no history was committed yet")
        if len(lot.split()) != 1:
            raise ValueError("a lot needs a name without spaces")
        late = late.where(F.col("dt") <= F.lit(day)) if lot not in lots else late.limit(0)
        checkpoint_root(self.spark)
        members = late.select(*_member()).distinct()
        old = self.read().join(members, _same_member(), "left_semi")
        totals = totals_from_history(old).unionByName(late.select("uid", "dn", "dt", "paymoney", "vip_level"))
        totals = totals.groupBy("uid", "dn", "dt").agg(
            F.sum("paymoney").cast(MONEY_SUM_TYPE).alias("paymoney"), F.max("vip_level").alias("vip_level")
        )
        new = rebuild_from_totals(totals).checkpoint()
        if lot not in lots:
            versions = new.withColumn("revision", F.lit(run_id()))
            self._write_closed(versions, mode="append")
            others = self._open_rows().join(members, _same_member(), "left_anti")
            self._commit(others.unionByName(versions), day, [*lots, lot])
        return version_changes(old, new)


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Versions of ``new`` that ``old`` lacks (``added``) or holds with other values (``changed``)."""
    values = ("paymoney", "vip_level", "end_time")
    before = old.select(*_member(), F.col("start_time").alias("_start"), F.struct(*values).alias("_old"))
    return (
        new.join(before, _same_member() & (F.col("start_time") == F.col("_start")), "left")
        .where(~F.struct(*values).eqNullSafe(F.col("_old")))
        .select(
            "uid", "dn", "start_time",
            F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
            *[c for v in values for c in (F.col("_old")[v].alias(f"old_{v}"), F.col(v).alias(f"new_{v}"))],
        )
    )


def business_days(first: str, last: str) -> list[str]:
    """Calendar days ``first..last`` inclusive as ``yyyyMMdd``."""
    d0 = date(int(first[:4]), int(first[4:6]), int(first[6:]))
    d1 = date(int(last[:4]), int(last[4:6]), int(last[6:]))
    return [(d0 + timedelta(days=i)).strftime("%Y%m%d") for i in range((d1 - d0).days + 1)]


def previous_day(day: str) -> str:
    d = date(int(day[:4]), int(day[4:6]), int(day[6:])) - timedelta(days=1)
    return d.strftime("%Y%m%d")


def stage_totals(spark: SparkSession, t: DetailTables, path: str) -> DataFrame:
    """Write daily totals once, into the new folder ``path`` partitioned by day, and read them back.

    Each day's merge then reads one pruned partition instead of parsing the
    whole payment log again, and the written table cuts the lineage.
    """
    totals = daily_totals(t)
    totals.write.mode("overwrite").option("compression", "zstd").partitionBy("dt").parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def replay(store: HistoryStore, t: DetailTables, days: list[str]) -> DataFrame:
    """Merge ``days`` in order into the store, resuming after the last merged day.

    Each merged day is committed before the next starts, so a run stopped
    after any day resumes from the next one.
    """
    done = store.last_day()
    todo = [d for d in sorted(days) if done is None or d > done]
    if todo:
        totals = stage_totals(store.spark, t, posixpath.join(store.root, "_staged_totals", run_id()))
        for day in todo:
            store.merge(totals, day)
    history = store.read()
    return history if history is not None else empty_history(store.spark)


# Jobs over a folder of raw tables -------------------------------------------


def _history_root(spark: SparkSession, name: str) -> str:
    return output_path(spark, "warehouse", "dws", name)


def payment_daily_delta_job(spark: SparkSession, raw_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's totals per member as open versions."""
    configure(spark)
    return payment_daily_delta(detail_tables(spark, raw_dir), day)


def payment_history_rebuild_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the whole history, commit it as a new snapshot and return it."""
    configure(spark)
    store = SnapshotStore(spark, _history_root(spark, "payment_history"))
    snap = store.commit(payment_history(detail_tables(spark, raw_dir)), label="rebuild")
    return spark.read.parquet(snap.path)


def payment_history_merge_job(spark: SparkSession, raw_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Merge ``day`` into the history of the days before it; return the merged history."""
    configure(spark)
    t = detail_tables(spark, raw_dir)
    store = HistoryStore(spark, _history_root(spark, posixpath.join("payment_history_merge", run_id())))
    totals = stage_totals(spark, t, posixpath.join(store.root, "_staged_totals", run_id()))
    store.commit_history(rebuild_from_totals(totals.where(F.col("dt") < F.lit(day))), previous_day(day))
    store.merge(totals, day)
    return store.read()


def payment_history_replay_job(
    spark: SparkSession, raw_dir: str, first: str = "20240101", last: str = "20240131", run: str | None = None
) -> DataFrame:
    """Build the history day by day; return the final history.

    Called with the name of an earlier ``run``, it goes on after the last day that run merged.
    """
    configure(spark)
    store = HistoryStore(spark, _history_root(spark, posixpath.join("payment_history_replay", run or run_id())))
    return replay(store, detail_tables(spark, raw_dir), business_days(first, last))


def payment_history_correction_job(spark: SparkSession, raw_dir: str, site: int = 3) -> DataFrame:
    """Work the payments of website ``site``, which arrive late, into the history of all others; return what changed."""
    configure(spark)
    t = detail_tables(spark, raw_dir)
    store = HistoryStore(spark, _history_root(spark, posixpath.join("payment_history_correction", run_id())))
    is_late = F.col("siteid").eqNullSafe(F.lit(site))
    late, others = (
        stage_totals(spark, replace(t, payments=t.payments.where(part)), posixpath.join(store.root, "_staged_totals", run_id()))
        for part in (is_late, ~is_late)
    )
    last = late.unionByName(others).agg(F.max("dt")).first()[0]
    store.commit_history(rebuild_from_totals(others), last or DEFAULT_DAY)
    return store.correct(late, lot=f"site-{site}")


def member_history_as_of(t: DetailTables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each member's version valid on ``as_of`` (``yyyy-MM-dd``)."""
    x = F.lit(as_of)
    return (
        payment_history(t)
        .where((F.col("start_time") <= x) & (x < F.col("end_time")))
        .select("uid", "dn", "paymoney", "vip_level", "start_time")
    )


def member_history_as_of_job(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members' cumulative payments and level as they stood on ``as_of``."""
    configure(spark)
    return member_history_as_of(detail_tables(spark, raw_dir), as_of)
