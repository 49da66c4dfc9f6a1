"""Hot items: the most-clicked items of each sliding event-time window.

Clicks are rows of the behaviour log whose ``behavior`` is exactly ``pv``;
repeats count. Windows are ``[k*slide, k*slide+size)`` seconds aligned to the
epoch (one hour every five minutes by default), so each click falls in
``size/slide`` windows. Counts are taken for blocks of windows, and rankings
keep at most ``N`` rows per window in every task before the shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.operators.distinct import estimate, sketch, union_sketches
from marten.operators.panes import pane_of, seconds_to_timestamp, window_ends_of_pane
from marten.operators.topn import top_n
from marten.operators.windows import sliding_counts
from marten.session import configure
from marten.sources import read_table

DEFAULT_SIZE = 3600
DEFAULT_SLIDE = 300
DEFAULT_N = 3
#: Behaviour value that marks a click (a page view), compared exactly.
CLICK = "pv"
#: Rule printed under each window's report.
REPORT_RULE = "=" * 22


def clicks(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly a page view."""
    return behavior.where(F.col("behavior") == F.lit(CLICK)).select("user_id", "item_id", "ts")


def item_window_counts(c: DataFrame, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE) -> DataFrame:
    """Clicks per item and window: ``item_id, count, window_end``."""
    return sliding_counts(c, ["item_id"], "ts", size, slide)


def rank_items(counts: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` items with most clicks per window, ties by smaller item id."""
    return top_n(
        counts, ["window_end"], [F.col("count").desc(), F.col("item_id").asc()], n
    ).select("window_end", F.col("rank").cast("int").alias("rank"), "item_id", "count")


def hot_items_topn(
    c: DataFrame, n: int = DEFAULT_N, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE
) -> DataFrame:
    """Top ``n`` items of every sliding window."""
    return rank_items(item_window_counts(c, size, slide), n)


def hot_category_topn(
    behavior: DataFrame, n: int = DEFAULT_N, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE
) -> DataFrame:
    """Top ``n`` categories of every sliding window, ties by smaller id; clicks without a category are left out."""
    in_category = (F.col("behavior") == F.lit(CLICK)) & F.col("category_id").isNotNull()
    counts = sliding_counts(behavior.where(in_category), ["category_id"], "ts", size, slide)
    order = [F.col("count").desc(), F.col("category_id").asc()]
    return top_n(counts, ["window_end"], order, n).select("window_end", "rank", "category_id", "count")


def report_text(window_end: Column, ranked: Column) -> Column:
    """Report of one window: a time header, one line per ranked item, a rule."""
    header = F.concat(F.lit("Window end: "), F.date_format(window_end, "yyyy-MM-dd HH:mm:ss"))
    lines = F.transform(
        ranked,
        lambda r: F.concat(
            F.lit("Item ID: "), r["item_id"].cast("string"), F.lit(", clicks: "), r["count"].cast("string")
        ),
    )
    return F.array_join(F.concat(F.array(header), lines, F.array(F.lit(REPORT_RULE))), "\n")


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One printable report per window from ranked rows (at most ``N`` per window)."""
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", "count"))).alias("_ranked")
    )
    return per_window.select("window_end", report_text(F.col("window_end"), F.col("_ranked")).alias("report"))


def hot_items_approx_topn(
    c: DataFrame,
    n: int = DEFAULT_N,
    size: int = DEFAULT_SIZE,
    slide: int = DEFAULT_SLIDE,
    error: float = 0.001,
) -> DataFrame:
    """Hot-items ranking from frequent-item sketches, however large the catalogue.

    Each pane has one sketch, combined into the windows that contain it. A
    sketch follows at most ``3 / error`` items, and its estimates are off by at
    most ``error`` times the window's clicks. Items it cannot tell from that
    error are not listed, so a window without clear favourites may have fewer
    than ``n`` rows, or none.
    """
    tracked = ceil(3 / error)
    panes = c.groupBy(pane_of(F.col("ts"), size, slide).alias("_pane")).agg(
        F.expr(f"approx_top_k_accumulate(item_id, {tracked})").alias("_sketch")
    )
    windows = (
        panes.select(F.explode(window_ends_of_pane(F.col("_pane"), size, slide)).alias("_end"), "_sketch")
        .groupBy("_end")
        .agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"))
    )
    # All followed items are ranked here, since the sketch leaves the order of ties open.
    estimates = windows.select(
        seconds_to_timestamp(F.col("_end")).alias("window_end"),
        F.inline(F.expr(f"approx_top_k_estimate(_sketch, {tracked})")).alias("item_id", "count"),
    )
    return rank_items(estimates, n).withColumnRenamed("count", "est_count")


def window_unique_visitors_approx(
    c: DataFrame, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE
) -> DataFrame:
    """Estimated distinct users per window, from per-pane sketches unioned into windows."""
    panes = c.groupBy(pane_of(F.col("ts"), size, slide).alias("_pane")).agg(
        sketch(F.col("user_id")).alias("_sk")
    )
    windows = panes.select(
        F.explode(window_ends_of_pane(F.col("_pane"), size, slide)).alias("_end"), "_sk"
    )
    return windows.groupBy("_end").agg(union_sketches(F.col("_sk")).alias("_u")).select(
        seconds_to_timestamp(F.col("_end")).alias("window_end"), estimate(F.col("_u")).alias("users")
    )


# Jobs over a folder of raw tables -------------------------------------------


def _clicks(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return clicks(read_table(spark, raw_dir, "user_behavior"))


def item_window_counts_job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
    """Clicks per item and sliding window."""
    return item_window_counts(_clicks(spark, raw_dir), **params)


def hot_items_topn_job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
    """Top N items per sliding window."""
    return hot_items_topn(_clicks(spark, raw_dir), **params)


def hot_category_topn_job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
    """Top N categories per sliding window."""
    configure(spark)
    return hot_category_topn(read_table(spark, raw_dir, "user_behavior"), **params)


def hot_items_report_job(
    spark: SparkSession, raw_dir: str, n: int = DEFAULT_N, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE
) -> DataFrame:
    """Printable top-N report per sliding window."""
    return hot_items_report(hot_items_topn(_clicks(spark, raw_dir), n, size, slide))


def hot_items_approx_topn_job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
    """Top N items per window with bounded ranking state."""
    return hot_items_approx_topn(_clicks(spark, raw_dir), **params)


def window_unique_visitors_approx_job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
    """Estimated distinct clicking users per sliding window."""
    return window_unique_visitors_approx(_clicks(spark, raw_dir), **params)
