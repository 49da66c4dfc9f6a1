"""Mixes sources by temperature: rare ones are repeated, within a set limit.

Source weights are token shares raised to an exponent and normalised. The
exponent is bisected until the mixture has a target entropy, or until no source
repeats more often than allowed. Each source is cut into blocks by a hash; a
source's token budget is whole passes over its blocks plus the first blocks of
one more, the last of them cut within.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marten.session import checkpoint_root
from marten.sources.tables import read_table

BLOCKS = 1024
#: Sources up to which the plan is sent to every task; beyond it the rows are joined by source.
SENT_SOURCES = 50_000
#: Exponents tried in each step of the search, and steps.
TRIED, STEPS = 32, 4


def count_words(text: str = "text") -> Column:
    """Words of a text, at least 1, as its number of tokens."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0))).cast("long")


def _exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The largest exponent from 0 to 1 that gives the target entropy (in nats), or the least one that keeps the repetition limit.

    ``sources`` has a token ``share`` per source. With exponent a, a source of
    share p repeats (largest share / p) ** (1 - a) times as often as the largest.
    """
    low, high = 0.0, 1.0
    if max_repeats is not None:
        least, most = sources.agg(F.min("share"), F.max("share")).first()
        repeats = lambda a: (most / least) ** (1 - a)
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if repeats(middle) <= max_repeats else (middle, high)
        return 0.0 if repeats(0.0) <= max_repeats else high
    for _ in range(STEPS):
        tried = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        sums = []
        for a in tried:
            weight = F.pow("share", F.lit(a))
            sums += [F.sum(weight), F.sum(weight * F.log("share"))]
        found = sources.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        mixed = [float(math.log(found[2 * i]) - a * found[2 * i + 1] / found[2 * i]) for i, a in enumerate(tried)]
        reached = max([i for i, h in enumerate(mixed) if h >= entropy], default=0)
        low, high = tried[reached], tried[min(TRIED, reached + 1)]
    return low


def plan_mixture(
    rows: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, budget: float | None = None
) -> DataFrame:
    """Per source: token ``share``, mixture ``weight``, whole ``passes``, and where one more pass ends (``cut_block``, ``cut_hash``).

    ``rows`` has ``source``, ``block``, ``hash`` and ``tokens``. ``budget`` is
    the mixture's number of tokens; by default the smallest with which every
    row comes at least once. Either ``entropy`` or ``max_repeats`` steers the
    exponent; the limit is on repeats relative to the largest source.
    """
    blocks = rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = blocks.agg(F.sum("tokens")).first()[0] or 1
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("size")).withColumn("share", F.col("size") / F.lit(total))
    exponent = _exponent(sources, None if entropy is not None else max_repeats, entropy) if not blocks.isEmpty() else 1.0
    powers = sources.withColumn("power", F.pow("share", F.lit(exponent)))
    scale, least = powers.agg(F.sum("power"), F.max(F.col("size") / F.col("power"))).first()
    tokens = budget if budget is not None else (least or 0) * (scale or 0)
    quota = F.col("weight") * F.lit(float(tokens))
    planned = (
        powers.withColumn("weight", F.col("power") / F.lit(float(scale or 1)))
        # The small addition keeps a whole pass from failing by a rounding error.
        .withColumn("passes", F.floor(quota / F.col("size") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), quota - F.col("passes") * F.col("size")))
        .select("source", "share", "weight", "passes", "rest")
    )
    # The block in which the last pass ends, then the row in it.
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    ends = blocks.withColumn("before", before).withColumnRenamed("source", "_source")
    ends = planned.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("before") <= F.col("rest")))
    ends = ends.groupBy("source", "share", "weight", "passes", "rest").agg(F.max("block").alias("cut_block"), F.max("before").alias("before"))
    last = rows.select(F.col("source").alias("_source"), "block", "hash", "tokens")
    last = last.join(_sent(ends), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("cut_block")))
    used = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("hash"))
    cuts = last.withColumn("used", used).where("used <= rest").groupBy("source").agg(F.max("hash").alias("cut_hash"))
    cuts = cuts.withColumnRenamed("source", "_source")
    planned = ends.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    return planned.select("source", "share", "weight", "passes", "cut_block", "cut_hash").checkpoint()


def _sent(plan: DataFrame) -> DataFrame:
    return F.broadcast(plan) if plan.limit(SENT_SOURCES + 1).count() <= SENT_SOURCES else plan


def _placed(df: DataFrame, key: str, source: str) -> DataFrame:
    mixed = F.xxhash64(F.lit("mixture"), F.col(key))
    return df.withColumns({"_source": F.col(source), "_block": F.pmod(mixed, F.lit(BLOCKS)), "_hash": F.xxhash64(F.col(key), F.lit("row"))})


def mix_sources(
    df: DataFrame, key: str = "doc_id", source: str = "source", tokens: Column | None = None, places: bool = False, **limits
) -> DataFrame:
    """The rows of ``df``, each as often as the mixture asks for (see :func:`plan_mixture` for ``limits``).

    ``tokens`` is the size of a row; by default the words of ``text``. A null
    source is a source of its own, and rows with equal keys are chosen
    together. With ``places``, the columns ``pass`` (from 0) and ``place``, replaced
    where present, say where a row stands: sorting by both gives every pass another order of its blocks.
    """
    checkpoint_root(df.sparkSession)
    placed = _placed(df, key, source)
    size = count_words() if tokens is None else tokens
    slim = placed.select(F.col("_source").alias("source"), F.col("_block").alias("block"), F.col("_hash").alias("hash"), size.alias("tokens"))
    plan = plan_mixture(slim.checkpoint(), **limits)
    plan = plan.select(F.col("source").alias("_planned"), "passes", "cut_block", "cut_hash")
    plan = plan.toDF("_planned", "_passes", "_cut_block", "_cut_hash")
    block, cut = F.col("_block"), F.col("_cut_block")
    more = (block < cut) | ((block == cut) & (F.col("_hash") <= F.col("_cut_hash")))
    times = F.col("_passes") + F.coalesce(more, F.lit(False)).cast("int")
    mixed = placed.join(_sent(plan), F.col("_source").eqNullSafe(F.col("_planned"))).withColumn("_times", times).where("_times > 0")
    mixed = mixed.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    if not places:
        return mixed.select(*[F.col(f"`{c}`") for c in df.columns])
    place = F.struct(F.xxhash64("_pass", "_block").alias("block"), F.xxhash64("_pass", "_hash").alias("row"))
    return mixed.select(*[F.col(f"`{c}`") for c in df.columns if c not in ("pass", "place")], F.col("_pass").alias("pass"), place.alias("place"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as a mixture in which small sources repeat up to twice: id, source, pass and place of every occurrence."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(documents, places=True).select("doc_id", "source", "pass", "place.block", "place.row")
