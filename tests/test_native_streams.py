"""Spark's watermarked window aggregation closes windows once the watermark passes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import spark_bag
from marten.plans import hot_items
from marten.plans import sensors as s
from marten.streaming import native


def _run_to_memory(df, name, checkpoint):
    q = (
        df.writeStream.format("memory").queryName(name).outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return df.sparkSession.table(name)


def test_watermarked_counts_match_batch_for_closed_windows(spark, odd_dir, scratch):
    raw = spark.read.parquet(os.path.join(odd_dir, "sensor_readings.parquet"))
    src = os.path.join(scratch, "src")
    raw.write.parquet(os.path.join(src, "a"))
    # A reading far in the future moves the watermark past every real window.
    last = raw.agg(F.max("ts")).collect()[0][0]
    spark.createDataFrame([("zz_clock", last + 10**6, 0.0)], raw.schema).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    got = _run_to_memory(
        native.window_counts(stream, "sensor_id", "ts", 10, 4, "1 hour"), "native_counts", os.path.join(scratch, "ck")
    ).withColumnRenamed("sensor_id", "id")
    want = s.hop_counts(s.readings(raw)).select("id", "count", "window_end")
    assert spark_bag(got) == spark_bag(want)


def test_watermarked_top_items(spark, odd_dir, scratch):
    raw = spark.read.parquet(os.path.join(odd_dir, "user_behavior.parquet"))
    clicks = hot_items.clicks(raw)
    src = os.path.join(scratch, "src")
    clicks.write.parquet(os.path.join(src, "a"))
    last = clicks.agg(F.max("ts")).collect()[0][0]
    spark.createDataFrame([(0, -1, last + 10**6)], clicks.schema).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(clicks.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    got = _run_to_memory(
        native.top_n_per_window(stream, "item_id", "ts", 3, 3600, 300, "2 hours"), "native_top", os.path.join(scratch, "ck")
    )
    want = hot_items.hot_items_topn(clicks)
    assert spark_bag(got, ["window_end", "rank", "item_id", "count"]) == spark_bag(want)
