"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

from __future__ import annotations

import os

import pytest
from corpus import documents, prose

import corpus_pipeline as pipeline

LONG = prose(1, 60)


@pytest.fixture
def folder(spark, scratch):
    # Texts and labels made up for the test.
    texts = [None, "", LONG, LONG.upper(), prose(2, 60), "You are a worthless idiot. I will kill you!", prose(3, 30) + " " + prose(900, 20), prose(4, 50)]
    docs = documents(spark, texts, clash="score")
    for name, clash in (("predicted", 7), ("pass", 8), ("place", 9), ("component_id", 10)):
        docs = docs.selectExpr("*", f"{clash} as {name}")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(4, 0), (5, None)], "doc_id long, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, prose(900, 20)), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def read(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_stages_keep_columns_and_accept_empty_tables(spark, folder):
    docs = read(spark, folder)
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, folder)
        added = ["shard"] if name == "sharding" else []
        assert out.columns == docs.columns + added, name
        assert {(r.score, r.predicted, r["pass"], r.place) for r in out.collect()} == {("own", 7, 8, 9)}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_toxic_documents_go(spark, folder):
    docs = read(spark, folder)
    assert sorted(r.doc_id for r in pipeline.drop_toxic(spark, docs, folder).collect()) == [0, 1, 2, 3, 4, 6, 7]


def test_one_row_stays_of_copies_repeated_ids_and_rows_without_id(spark, folder):
    columns = "doc_id long, text string, source string"
    rows = [(5, LONG, "a"), (3, LONG + " end", "b"), (3, LONG + " end", "b"), (None, LONG, "c")]
    rows += [(None, prose(8, 40), "d")] * 4 + [(9, None, "e"), (10, None, "e"), (11, prose(9, 40), "f"), (11, prose(10, 40), "f")]
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, columns), folder).collect()
    assert sorted((r.doc_id or 0, r.source) for r in kept) == [(0, "d"), (3, "b"), (9, "e"), (10, "e"), (11, "f")]


def test_copies_lie_in_different_passes(spark, folder):
    docs = documents(spark, [prose(i, 20) for i in range(60)]).selectExpr("doc_id", "text", "if(doc_id < 6, 'small', 'large') source")
    order = [r.doc_id for r in pipeline.balance_sources(spark, docs, folder).collect()]
    assert set(order) == set(range(60)) and len(order) == 66
    for doc in range(6):
        first, second = [n for n, d in enumerate(order) if d == doc]
        assert first < 60 <= second


def test_whole_pipeline(spark, folder):
    out = pipeline.run(spark, folder)
    assert {r.doc_id for r in out.collect()} == {0, 1, 2, 4, 7}
    assert out.where("shard not between 0 and 15").isEmpty()
