"""Hot-items ranking over the click stream, each window emitted once.

Every micro-batch adds its per-``(item, pane)`` click counts to a counts
table. When the input is exhausted, :meth:`HotItemsStream.flush` ranks the
windows still open; by default that is all of them. With an allowed lateness,
windows are ranked as event time passes them by as much. A micro-batch's counts
are in place before any window it touches is ranked.
"""

from __future__ import annotations

import posixpath
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.operators.panes import pane_of, pane_seconds, window_ends_of_pane
from marten.operators.windows import sliding_counts
from marten.plans.hot_items import DEFAULT_N, DEFAULT_SIZE, DEFAULT_SLIDE, clicks, rank_items
from marten.streaming.runner import CarriedState, read_batches, write_batch

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("max_ts", T.LongType(), True),
        T.StructField("emitted_until", T.LongType(), True),
    ]
)
_COUNTS_SCHEMA = "item_id bigint, _pane bigint, _n bigint, _day bigint"
_RANKINGS_SCHEMA = "window_end timestamp, rank int, item_id bigint, count bigint"
_NEVER = -(2**62)
_DAY = 86400
_ALL = 2**62
#: Window counts that a task sorts at most, about, which bounds its memory however many clicks there are.
_WINDOWS_PER_TASK = 2_000_000


class HotItemsStream:
    """State, counts and rankings of one hot-items stream under ``root``.

    A window is ranked once. By default that is when the input ends, at
    :meth:`flush`, so clicks count however late they are. With ``lateness``, it
    is when the largest event time seen is that many seconds past the window's
    end. Clicks that come later no longer change it: :meth:`late_clicks` has them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        n: int = DEFAULT_N,
        size: int = DEFAULT_SIZE,
        slide: int = DEFAULT_SLIDE,
        lateness: int | None = None,
    ):
        self.spark = spark
        self.n, self.size, self.slide, self.lateness = n, size, slide, lateness
        self.counts_path = posixpath.join(root, "counts")
        self.rankings_path = posixpath.join(root, "rankings")
        self.late_path = posixpath.join(root, "late")
        self.state = CarriedState(spark, posixpath.join(root, "state"))

    def _clock(self) -> tuple[int, int]:
        st = self.state.read()
        row = st.collect()[0] if st is not None else None
        if row is None:
            return _NEVER, _NEVER
        return row["max_ts"], row["emitted_until"]

    def _emit(self, after: int, until: int, batch_id: int) -> None:
        """Rank windows ending in ``(after, until]`` from all counts so far."""
        counts = read_batches(self.spark, self.counts_path, _COUNTS_SCHEMA)
        g = pane_seconds(self.size, self.slide)
        first_pane = (after - self.size) // g if after > _NEVER else _NEVER
        last_pane = until // g if until < _ALL else _ALL
        # Counts are partitioned by the pane's day, so only the days in range are read.
        first_day = (first_pane * g) // _DAY if after > _NEVER else _NEVER
        last_day = (last_pane * g) // _DAY if until < _ALL else _ALL
        panes = counts.where(
            (F.col("_day") >= F.lit(first_day))
            & (F.col("_day") <= F.lit(last_day))
            & (F.col("_pane") >= F.lit(first_pane))
            & (F.col("_pane") <= F.lit(last_pane))
        )
        wanted = lambda end: (end > F.lit(after)) & (end <= F.lit(until))
        panes = panes.where(F.exists(window_ends_of_pane(F.col("_pane"), self.size, self.slide), wanted))
        # A heavy item has one row per pane and micro-batch, so whole items can be dealt to tasks.
        tasks = 1 + panes.count() * ceil(self.size / self.slide) // _WINDOWS_PER_TASK
        panes = panes.select("item_id", (F.col("_pane") * F.lit(g)).alias("_ts"), "_n").repartition(tasks, "item_id")
        window_counts = sliding_counts(panes, ["item_id"], "_ts", self.size, self.slide, weight="_n")
        window_counts = window_counts.where(wanted(F.unix_seconds("window_end")))
        write_batch(rank_items(window_counts, self.n), self.rankings_path, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function."""
        if batch_id <= self.state.last_batch():
            return
        if self._clock()[1] >= _ALL:
            raise RuntimeError("the rankings are final: start a new stream for further clicks")
        c = clicks(batch)
        g = pane_seconds(self.size, self.slide)
        panes = c.groupBy("item_id", pane_of(F.col("ts"), self.size, self.slide).alias("_pane")).agg(
            F.count(F.lit(1)).alias("_n")
        ).withColumn("_day", F.floor(F.col("_pane") * F.lit(g) / F.lit(_DAY)).cast("bigint"))
        write_batch(panes, self.counts_path, batch_id, ("_day",))
        max_ts, emitted = self._clock()
        if emitted > _NEVER:
            first_end = F.array_min(window_ends_of_pane(pane_of(F.col("ts"), self.size, self.slide), self.size, self.slide))
            write_batch(c.where(first_end <= F.lit(emitted)), self.late_path, batch_id)
        batch_max = c.agg(F.max("ts")).collect()[0][0]
        if batch_max is not None:
            max_ts = max(max_ts, int(batch_max))
        ready = max_ts - self.lateness if self.lateness is not None and max_ts > _NEVER else _NEVER
        if ready > emitted:
            self._emit(emitted, ready, batch_id)
            emitted = ready
        self._commit(max_ts, emitted, batch_id)

    def _commit(self, max_ts: int, emitted: int, batch_id: int) -> None:
        state = self.spark.createDataFrame([(max_ts, emitted)], _STATE_SCHEMA)
        self.state.commit(state.coalesce(1), batch_id)

    def flush(self) -> None:
        """Emit every window not yet emitted, once; call when the input is exhausted."""
        last = self.state.last_batch()
        max_ts, emitted = self._clock()
        if emitted >= _ALL:
            return
        flush_id = -(last + 2)
        self._emit(emitted, _ALL, flush_id)
        self._commit(max_ts, _ALL, last)

    def late_clicks(self) -> DataFrame:
        """Clicks that at least one of their windows was ranked without, by time: ``user_id, item_id, ts``."""
        return read_batches(self.spark, self.late_path, "user_id bigint, item_id bigint, ts bigint").orderBy("ts")

    def rankings(self) -> DataFrame:
        """All emitted rankings: ``window_end, rank, item_id, count``."""
        return read_batches(self.spark, self.rankings_path, _RANKINGS_SCHEMA)
