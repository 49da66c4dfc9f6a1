"""Queries over temperature readings ``(sensor_id, ts, temperature)``.

Readings are taken as they are: repeats count each time and ``sensor_id`` is
compared exactly. Temperatures that are NULL or NaN are skipped wherever a
query aggregates temperatures. Per-sensor orderings are by event time, then
temperature ascending with NULL first and NaN last.

Queries that scan a sensor's readings in order (row frames, running
aggregates, changelogs) cut each sensor's history into event-time buckets,
so one very busy sensor is spread over many tasks.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.functions import scaled_string_hash, split_pieces, utf16_length
from marten.functions.user import Spread, aggregate_in_phases
from marten.operators.exact_mean import mean_changes
from marten.operators.ordered import Prefix, SortKey, prefix_aggregates, rows_frame
from marten.operators.topn import top_n
from marten.operators.windows import sliding_counts
from marten.session import configure, output_path
from marten.sources import read_table

DEFAULT_SENSOR = "hall_main_1"
DEFAULT_HASH_FACTOR = 1.23
#: Event-time bucket, in seconds, for per-sensor ordered scans.
DEFAULT_BUCKET_SECONDS = 3600

#: Per-sensor reading order: time, then temperature with NULL first and NaN last.
READING_ORDER = (SortKey("ts"), SortKey("temperature"))


def readings(raw: DataFrame) -> DataFrame:
    """``(id, ts, temperature)`` from the raw readings table."""
    return raw.select(F.col("sensor_id").alias("id"), "ts", "temperature")


def valid_temperature(t: Column) -> Column:
    """The temperature, or NULL when it is NULL or NaN."""
    return F.when(~F.isnan(t), t)


def _bucket(bucket_seconds: int) -> Column:
    return F.floor(F.col("ts") / F.lit(bucket_seconds))


def count_per_id(r: DataFrame) -> DataFrame:
    """Readings per sensor, repeats and NULL temperatures included."""
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def avg_temperature(r: DataFrame) -> DataFrame:
    """Mean of each sensor's valid temperatures; NULL for a sensor with none."""
    return r.groupBy("id").agg(F.avg(valid_temperature(F.col("temperature"))).alias("avg_temp"))


def temperature_spread(r: DataFrame) -> DataFrame:
    """Valid temperatures, their mean and standard deviation per sensor, by a user-defined aggregate."""
    return aggregate_in_phases(r.select("id", "temperature"), "id", Spread("temperature"))


def top2_temperature(r: DataFrame) -> DataFrame:
    """Each sensor's two highest valid temperatures, ranked; equal values take separate ranks."""
    valid = r.where(valid_temperature(F.col("temperature")).isNotNull())
    return top_n(valid, ["id"], [F.col("temperature").desc()], 2).select(
        "id", "temperature", F.col("rank").cast("int").alias("rank")
    )


def id_split(r: DataFrame, outer: bool = False, pattern: str = "_") -> DataFrame:
    """Each reading paired with the pieces of its id and their UTF-16 lengths.

    With ``outer`` a reading whose id yields no piece keeps one row with NULLs.
    """
    explode = F.explode_outer if outer else F.explode
    return r.select("id", "ts", explode(split_pieces(F.col("id"), pattern)).alias("word")).select(
        "id", "ts", "word", utf16_length(F.col("word")).alias("length")
    )


def id_hash(r: DataFrame, factor: float = DEFAULT_HASH_FACTOR) -> DataFrame:
    """Each reading with the scaled 32-bit hash code of its id."""
    return r.select("id", "ts", scaled_string_hash(F.col("id"), factor).alias("hash_code"))


def rows_count_avg(r: DataFrame, preceding: int = 2, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per reading: rows and mean temperature over it and the ``preceding`` readings before it."""
    return rows_frame(
        r.select("id", "ts", "temperature"),
        ["id"],
        READING_ORDER,
        _bucket(bucket_seconds),
        preceding,
        {
            "cnt": lambda w: F.count(F.lit(1)).over(w),
            "avg_temp": lambda w: F.avg("temperature").over(w),
        },
    )


def hourly_stats(r: DataFrame) -> DataFrame:
    """Per sensor and UTC clock hour: readings and min, max, mean of valid temperatures."""
    t = valid_temperature(F.col("temperature"))
    hour = F.timestamp_seconds(F.floor(F.col("ts") / F.lit(3600)) * F.lit(3600))
    return r.groupBy("id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("avg_temp"),
    )


def quantiles_approx(r: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each sensor's valid temperatures.

    A bounded quantile summary per sensor; rank error at most ``n/accuracy``.
    """
    valid = r.select("id", valid_temperature(F.col("temperature")).alias("t")).where(
        F.col("t").isNotNull()
    )
    q = F.percentile_approx("t", [0.5, 0.95], accuracy)
    return valid.groupBy("id").agg(q.alias("q")).select(
        "id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def filter_select(r: DataFrame, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's readings as ``(id, temperature)``, through the DataFrame API."""
    return r.where(F.col("id") == F.lit(sensor)).select("id", "temperature")


def filter_select_expr(r: DataFrame, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """The same selection with the condition written as a SQL expression string."""
    quoted = sensor.replace("'", "''")
    return r.where(f"id = '{quoted}'").select("id", "temperature")


def filter_select_sql(spark: SparkSession, r: DataFrame, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """The same selection through SQL over a temporary view."""
    r.createOrReplaceTempView("sensor_readings_view")
    return spark.sql(
        "SELECT id, temperature FROM sensor_readings_view WHERE id = :sensor",
        args={"sensor": sensor},
    )


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV under ``path``, replacing its earlier content.

    Doubles are written in their shortest form (``39`` as ``39.0``) and NULL as
    an empty field.
    """
    df.write.mode("overwrite").option("header", False).csv(path)


def hop_counts(r: DataFrame, size: int = 10, slide: int = 4) -> DataFrame:
    """Readings per sensor and sliding window ``[k*slide, k*slide+size)`` seconds."""
    return sliding_counts(r, ["id"], "ts", size, slide)


def hop_top_sensor(r: DataFrame, n: int = 1, size: int = 10, slide: int = 4) -> DataFrame:
    """For each window, the ``n`` sensors with the most readings; ties by smaller id."""
    counts = hop_counts(r, size, slide)
    return top_n(counts, ["window_end"], [F.col("count").desc(), F.col("id").asc()], n).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "id", "count"
    )


def gap_alerts(r: DataFrame, gap: int = 600, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Readings more than ``gap`` seconds after the previous reading of their sensor.

    Of several readings at one time only the first in reading order can follow a
    gap, so each sensor and time is reduced to that one before the ordered scan.
    """
    firsts = r.groupBy("id", "ts").agg(F.min(F.struct("temperature")).alias("_first"))
    before = {"prev_ts": Prefix("max", "ts", inclusive=False)}
    scanned = prefix_aggregates(firsts, ["id"], (SortKey("ts"),), _bucket(bucket_seconds), before)
    seconds = F.col("ts") - F.col("prev_ts")
    return scanned.where(seconds > F.lit(gap)).select(
        "id", "ts", F.col("_first.temperature").alias("temperature"), "prev_ts", seconds.alias("gap_seconds")
    )


# Changelogs: the batch form of running results over a stream -----------------



def count_changelog(r: DataFrame, block: int = 1 << 16, carry: DataFrame | None = None) -> DataFrame:
    """Running count per sensor as withdrawals and additions.

    A sensor with ``n`` readings gives ``(true, k)`` for ``k = 1..n`` and
    ``(false, k)`` for ``k = 1..n-1``. With ``carry`` (``id, count`` of
    earlier input) counting continues from there. Rows are generated in blocks
    of ``block`` counts spread over tasks, so a busy sensor is not one task.
    """
    counts = count_per_id(r).withColumnRenamed("count", "_n").withColumn("_c0", F.lit(0).cast("bigint"))
    if carry is not None:
        counts = counts.drop("_c0").join(
            carry.select("id", F.col("count").alias("_c0")), ["id"], "left"
        ).withColumn("_c0", F.coalesce(F.col("_c0"), F.lit(0).cast("bigint")))
    blocks = counts.select(
        "id",
        "_n",
        "_c0",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(block)))).alias("_blk"),
    )
    parallelism = r.sparkSession.sparkContext.defaultParallelism
    blocks = blocks.repartition(max(parallelism, 1), "id", "_blk")
    lo = F.col("_blk") * F.lit(block) + F.lit(1)
    hi = F.least(F.col("_n"), (F.col("_blk") + F.lit(1)) * F.lit(block))
    ks = blocks.select("id", "_c0", F.explode(F.sequence(lo + F.col("_c0"), hi + F.col("_c0"))).alias("_k"))
    changes = F.filter(
        F.array(
            F.struct(F.lit(True).alias("is_add"), F.col("_k").alias("count")),
            F.struct(F.lit(False).alias("is_add"), (F.col("_k") - 1).alias("count")),
        ),
        lambda c: c["count"] >= 1,
    )
    return ks.select("id", F.inline(changes)).select("is_add", "id", "count")


def running_counts(r: DataFrame, carry: DataFrame | None = None) -> DataFrame:
    """``id, count`` after ``r``, continuing from ``carry``."""
    counts = count_per_id(r)
    if carry is None:
        return counts
    return (
        counts.unionByName(carry.select("id", "count"))
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )


def _valid_readings(r: DataFrame) -> DataFrame:
    return r.where(valid_temperature(F.col("temperature")).isNotNull())


#: Exact type for running temperature sums, so equal averages compare equal.
_SUM_TYPE = T.DecimalType(28, 10)
#: Readings up to this size leave room for the sum of a trillion.
_PLAIN_LIMIT = 1e6


def _decimal_avg_changelog(r: DataFrame, bucket_seconds: int) -> DataFrame:
    """:func:`avg_changelog` of readings that :data:`_SUM_TYPE` holds exactly."""
    x = r.select(
        "id", "ts", "temperature",
        F.col("temperature").cast(_SUM_TYPE).alias("_x"),
        F.lit(1).cast("bigint").alias("_w"),
    )
    p = prefix_aggregates(
        x,
        ["id"],
        READING_ORDER,
        _bucket(bucket_seconds),
        {
            "_s": Prefix("sum", "_x"),
            "_c": Prefix("sum", "_w"),
            "_sp": Prefix("sum", "_x", inclusive=False),
            "_cp": Prefix("sum", "_w", inclusive=False),
        },
    )
    new = F.col("_s").cast("double") / F.col("_c")
    old = F.col("_sp").cast("double") / F.col("_cp")
    # These types keep all ten decimals in the product.
    changed = F.col("_x").cast("decimal(25,10)") * F.col("_cp").cast("decimal(12,0)") != F.col("_sp")
    first = F.coalesce(F.col("_cp"), F.lit(0)) == 0
    change = lambda is_add, v: F.struct(F.lit(is_add).alias("is_add"), v.cast("double").alias("avg_temp"))
    rows = (
        F.when(first, F.array(change(True, new)))
        .when(changed, F.array(change(False, old), change(True, new)))
        .otherwise(F.array().cast("array<struct<is_add:boolean,avg_temp:double>>"))
    )
    return p.select("id", F.inline(rows)).select("is_add", "id", "avg_temp")


def avg_changelog(r: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running average per sensor as withdrawals and additions, in reading order.

    The first reading adds its average; a later one that changes the average
    withdraws the old and adds the new one; an unchanged average emits
    nothing. Sums are exact, so an average changes only if its value does.
    Sensors with a huge, tiny or infinite reading are summed without a limit on
    digits; all others in Spark's decimals.
    """
    x = _valid_readings(r)
    t = F.col("temperature")
    plain = (F.abs(t) < F.lit(_PLAIN_LIMIT)) & (t.try_cast(_SUM_TYPE).cast("double") == t)
    odd = x.where(~F.coalesce(plain, F.lit(False))).select("id").distinct()
    if odd.isEmpty():
        return _decimal_avg_changelog(x, bucket_seconds)
    unlimited = mean_changes(x.join(odd, "id", "left_semi"), _bucket(bucket_seconds), ["ts", "temperature"], "temperature")
    ordinary = _decimal_avg_changelog(x.join(odd, "id", "left_anti"), bucket_seconds)
    return ordinary.union(unlimited)


def top2_changelog(r: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The two highest temperatures per sensor as a changelog of ranked rows, in reading order.

    After each reading, for each rank whose value changed, the old value is
    withdrawn (when the rank existed) and the new one added. The second
    highest value of a prefix is the running maximum of
    ``min(x_j, max of the values before j)``, so both ranks are running maxima.
    """
    x = _valid_readings(r).select("id", "ts", "temperature")
    bucket = _bucket(bucket_seconds)
    p1 = prefix_aggregates(
        x,
        ["id"],
        READING_ORDER,
        bucket,
        {"_top1": Prefix("max", "temperature"), "_prev1": Prefix("max", "temperature", inclusive=False)},
    )
    p1 = p1.withColumn(
        "_y", F.when(F.col("_prev1").isNotNull(), F.least(F.col("temperature"), F.col("_prev1")))
    )
    p2 = prefix_aggregates(
        p1,
        ["id"],
        READING_ORDER,
        bucket,
        {"_top2": Prefix("max", "_y"), "_prev2": Prefix("max", "_y", inclusive=False)},
    )

    def changes(rank: int, new: str, old: str) -> Column:
        item = lambda is_add, v: F.struct(
            F.lit(is_add).alias("is_add"), F.col(v).alias("temperature"), F.lit(rank).alias("rank")
        )
        none = F.array().cast("array<struct<is_add:boolean,temperature:double,rank:int>>")
        changed = F.col(new).isNotNull() & (F.col(old).isNull() | (F.col(new) != F.col(old)))
        return (
            F.when(changed & F.col(old).isNotNull(), F.array(item(False, old), item(True, new)))
            .when(changed, F.array(item(True, new)))
            .otherwise(none)
        )

    rows = F.concat(changes(1, "_top1", "_prev1"), changes(2, "_top2", "_prev2"))
    return p2.select("id", F.inline(rows)).select("is_add", "id", "temperature", "rank")


# Jobs over a folder of raw tables -------------------------------------------


def _readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return readings(read_table(spark, raw_dir, "sensor_readings"))


def _job(fn, doc: str):
    def job(spark: SparkSession, raw_dir: str, **params) -> DataFrame:
        return fn(_readings(spark, raw_dir), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = doc
    return job


sensor_count_per_id_job = _job(count_per_id, "Readings per sensor.")
sensor_avg_temperature_job = _job(avg_temperature, "Mean valid temperature per sensor.")
sensor_temperature_spread_job = _job(temperature_spread, "Mean and standard deviation of each sensor's temperatures.")
sensor_top2_temperature_job = _job(top2_temperature, "Two highest valid temperatures per sensor.")
sensor_id_hash_job = _job(id_hash, "Readings with the scaled hash code of their sensor id.")
sensor_rows_count_avg_job = _job(rows_count_avg, "Per-reading count and mean over it and two before it.")
sensor_hourly_stats_job = _job(hourly_stats, "Hourly readings and temperature summary per sensor.")
sensor_quantiles_approx_job = _job(quantiles_approx, "Approximate median and p95 per sensor.")
sensor_filter_select_job = _job(filter_select, "One sensor's id and temperature readings.")
sensor_hop_top_sensor_job = _job(hop_top_sensor, "Busiest sensors of each sliding 10-second window.")
sensor_gap_alerts_job = _job(gap_alerts, "Readings that follow a long silence of their sensor.")
sensor_count_changelog_batch_job = _job(count_changelog, "Running count changelog per sensor.")
sensor_avg_changelog_batch_job = _job(avg_changelog, "Running average changelog per sensor.")
sensor_top2_changelog_batch_job = _job(top2_changelog, "Running top-two changelog per sensor.")


def sensor_id_split_lateral_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readings paired with the pieces of their id; readings with no piece drop out."""
    return id_split(_readings(spark, raw_dir), outer=False)


def sensor_id_split_lateral_outer_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readings paired with the pieces of their id; readings with no piece keep NULLs."""
    return id_split(_readings(spark, raw_dir), outer=True)


def sensor_filter_to_csv_job(spark: SparkSession, raw_dir: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """Write one sensor's ``(id, temperature)`` as headerless CSV and return the rows."""
    df = filter_select(_readings(spark, raw_dir), sensor)
    write_headerless_csv(df, output_path(spark, "exports", "sensor_filter_csv"))
    return df
