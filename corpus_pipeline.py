"""Prepares a document corpus for training, stage by stage.

Every stage takes the session, the documents its predecessor kept and the
folder with the corpus tables, and returns documents. :func:`run` writes each
stage's result before the next one starts, so a restart after a lost executor
never reaches back over a stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.decontamination import remove_contaminated
from marten.llm.mixing import count_words, mix_sources
from marten.llm.ngram_join import similar_documents
from marten.llm.sharding import assign_shards
from marten.llm.toxicity import held_out, learn, score_texts
from marten.session import checkpoint_root, run_id
from marten.sources.tables import read_table

SHARDS = 16


def _own(docs: DataFrame) -> DataFrame:
    """``docs`` under names that no operator adds columns by."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(f"`own_{c}`").alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose text is toxic. Learns from the labels of the documents it is given.

    Null and empty texts stay.
    """
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2))
    scored = score_texts(_own(docs), learn(docs, labels), "own_text")
    return _back(scored.where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    One row of each repeated id stays. Of rows without an id, one of each
    distinct text stays, unless a document with an id is its near-duplicate.
    """
    # Above usual ids, so that documents with an id are preferred.
    from_text = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.withColumn("own_key", F.coalesce(F.col("doc_id").cast("long"), from_text))
    repeated = keyed.groupBy("own_key").count().where("count > 1").select("own_key")
    if not repeated.isEmpty():
        once = keyed.join(repeated, "own_key", "left_semi").dropDuplicates(["own_key"])
        checkpoint_root(spark)
        # Written, so that the row compared is the row that stays.
        keyed = keyed.join(repeated, "own_key", "left_anti").unionByName(once).checkpoint()
    groups = similar_documents(keyed, "own_key")
    extra = groups.where("component_id != own_key").select("own_key")
    return keyed.join(extra, "own_key", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; every document stays.

    The result is in training order: one pass over the blocks after another, so
    that the copies of a document lie far apart.
    """
    words = count_words("own_text")
    mixed = mix_sources(_own(docs), "own_doc_id", "own_source", words, places=True, max_repeats=2.0)
    return _back(mixed.orderBy("pass", "place"), docs.columns)


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its training shard, a column ``shard`` (replaced if present). Rows keep their order."""
    return assign_shards(docs, ["doc_id"], SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", balance_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; results lie in a new folder of the session's checkpoint folder."""
    target = posixpath.join(checkpoint_root(spark), f"corpus-{run_id()}")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(target, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
