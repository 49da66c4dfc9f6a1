"""Users who click one item suspiciously often in a day, and the click data without their surplus clicks.

Clicks are counted per second first, so that a flood of any size is at most
86,400 rows when its clicks are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.operators.writers import write_partitions
from marten.plans.hot_items import CLICK
from marten.session import configure, output_path, run_id
from marten.sources import read_table

_GROUP = ("_day", "user_id", "item_id")


def _with_day(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == F.lit(CLICK)).withColumn("_day", F.floor(F.col("ts") / 86400))


def _floods(clicks: DataFrame, most: int) -> DataFrame:
    """Per flood its clicks, the second ``_cut`` of the first surplus one, and how many of that second's clicks stay."""
    flooding = clicks.groupBy(*_GROUP).agg(F.count("*").alias("clicks")).where(F.col("clicks") > most)
    seconds = clicks.groupBy(*_GROUP, "ts").agg(F.count("*").alias("_n")).join(flooding, [*_GROUP])
    before = F.sum("_n").over(Window.partitionBy(*_GROUP).orderBy("ts")) - F.col("_n")
    over = seconds.withColumn("_before", before).where((F.col("_before") <= most) & (F.col("_before") + F.col("_n") > most))
    return over.select(*_GROUP, "clicks", F.col("ts").alias("_cut"), (F.lit(most) - F.col("_before")).alias("_stay"))


def click_floods(behavior: DataFrame, most: int = 50) -> DataFrame:
    """One row per day, user and item with more than ``most`` clicks."""
    return _floods(_with_day(behavior), most).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "user_id", "item_id", "clicks",
        (F.col("clicks") - most).alias("surplus"), F.timestamp_seconds("_cut").alias("blocked_from"),
    )


def without_surplus(behavior: DataFrame, most: int = 50) -> DataFrame:
    """All clicks but those that a user makes on an item after the first ``most`` of a day."""
    clicks = _with_day(behavior)
    marked = clicks.join(_floods(clicks, most).drop("clicks"), [*_GROUP], "left")
    early = marked.where(F.col("_cut").isNull() | (F.col("ts") < F.col("_cut")))
    # Only one second of each flood needs its clicks numbered.
    number = F.row_number().over(Window.partitionBy(*_GROUP).orderBy("category_id"))
    cut = marked.where(F.col("ts") == F.col("_cut")).withColumn("_row", number).where(F.col("_row") <= F.col("_stay"))
    return early.select(*behavior.columns).unionByName(cut.select(*behavior.columns))


def click_flood_filter_job(spark: SparkSession, raw_dir: str, most: int = 50) -> DataFrame:
    """Store the clicks without surplus ones, and return the floods found."""
    configure(spark)
    behavior = read_table(spark, raw_dir, "user_behavior")
    write_partitions(without_surplus(behavior, most), output_path(spark, "shop", "clean_clicks", run_id()))
    return click_floods(behavior, most)
