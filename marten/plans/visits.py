"""Shop visits: the click log split at pauses, and how far each visit came towards a purchase.

A shopper's actions belong to one visit until a pause longer than the allowed
gap. A visit that saw an item, then put one in the cart, then bought one has
gone through the whole funnel; the three may be different items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.operators.ordered import Prefix, SortKey, prefix_aggregates
from marten.operators.writers import write_partitions
from marten.session import configure, output_path, run_id
from marten.sources import read_table

#: Behaviours that are actions of a visit, compared exactly.
ACTIONS = ("pv", "cart", "fav", "buy")
DEFAULT_GAP_SECONDS = 1800
#: Event-time bucket, in seconds, that lets one busy shopper's actions spread over tasks.
_BUCKET_SECONDS = 3600


def _did(behavior: str) -> Column:
    return F.max(F.when(F.col("behavior") == F.lit(behavior), F.col("ts"))).alias(f"_{behavior}")


def visits(behavior: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per visit: shopper, first and last action, and the funnel steps it reached."""
    moments = (
        behavior.where(F.col("behavior").isin(*ACTIONS))
        .groupBy("user_id", "ts")
        .agg(_did("pv"), _did("cart"), _did("buy"))
    )
    by_user, order = ["user_id"], (SortKey("ts"),)
    bucket = F.floor(F.col("ts") / F.lit(_BUCKET_SECONDS))
    paused = prefix_aggregates(moments, by_user, order, bucket, {"_before": Prefix("max", "ts", inclusive=False)})
    opens = F.col("_before").isNull() | (F.col("ts") - F.col("_before") > F.lit(gap))
    started = prefix_aggregates(
        paused.withColumn("_opening", F.when(opens, F.col("ts"))),
        by_user,
        order,
        bucket,
        {"_start": Prefix("max", "_opening"), "_last_pv": Prefix("max", "_pv")},
    )
    # A cart counts once the visit has seen an item, at the same moment or before.
    carted = F.when(F.col("_last_pv") >= F.col("_start"), F.col("_cart"))
    return (
        started.groupBy("user_id", "_start")
        .agg(
            F.max("ts").alias("_end"),
            F.count("_pv").alias("_pvs"),
            F.min(carted).alias("_carted"),
            F.max("_buy").alias("_bought"),
        )
        .select(
            "user_id",
            F.timestamp_seconds("_start").alias("visit_start"),
            F.timestamp_seconds("_end").alias("visit_end"),
            (F.col("_pvs") > 0).alias("viewed"),
            F.col("_carted").isNotNull().alias("carted"),
            F.coalesce(F.col("_bought") >= F.col("_carted"), F.lit(False)).alias("bought"),
        )
    )


def visit_funnel(v: DataFrame) -> DataFrame:
    """Per hour in which visits begin: all of them, and those that viewed, carted and bought."""
    return v.groupBy(F.date_trunc("hour", "visit_start").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(F.col(c)).alias(c) for c in ("viewed", "carted", "bought")]
    )


def shop_visit_funnel_job(spark: SparkSession, raw_dir: str, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Store the visits of the click log, one folder per day, and report their funnel per hour."""
    configure(spark)
    path = output_path(spark, "shop", "visits", run_id())
    found = visits(read_table(spark, raw_dir, "user_behavior"), gap).withColumn("day", F.to_date("visit_start"))
    write_partitions(found, path, ("day",))
    return visit_funnel(spark.read.schema(found.schema).parquet(path))
