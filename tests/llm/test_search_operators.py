"""Exact duplicates, centroid clusters and ranked search, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from marten.llm import centroids, copies, ranking


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def copied_texts() -> list:
    pick, texts = random.Random(4), [*ODD_TEXTS, *ODD_TEXTS[::-1], "É a", "é a", "É A", "İ", "K"]
    texts += [pick.choice([str.upper, str.title, str])(prose(pick.randrange(9), 8)) for _ in range(80)]
    return texts


@pytest.mark.parametrize("content_hash", [copies.hash_128, lambda text: F.length(text) % 7])
def test_duplicates_equal_brute_force_even_where_hashes_collide(spark, content_hash):
    texts = copied_texts()
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(i)
    df = documents(spark, texts, clash="keep_id").repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in copies.mark_duplicates(df, content_hash=content_hash).collect()}
    want = {}
    for text, ids in groups.items():
        for i in ids:
            want[i] = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    assert got == want
    left = copies.drop_duplicate_texts(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b"), (2, None), (3, ""), (3, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    marked = copies.mark_duplicates(df).collect()
    assert len(marked) == len(rows)
    assert sorted((str(r["keep_id"]), r["group_size"]) for r in marked if r["kept"]) == [("1", 3), ("3", 3), ("None", 2)]
    assert copies.drop_duplicate_texts(df).count() == 3
    assert copies.mark_duplicates(df.limit(0)).count() == copies.drop_duplicate_texts(df.limit(0)).count() == 0


def test_nearest_centroid_equals_full_distances():
    draw = np.random.default_rng(3)
    for spread in (2, 40, centroids.LARGEST):
        vectors, centres = draw.integers(-spread, spread, (300, 64)), draw.integers(-spread, spread, (9, 64))
        centres[5], vectors[7] = centres[2], centres[2]  # ties
        full = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster, distance = centroids.nearest(vectors, centres)
        assert cluster.tolist() == full.argmin(axis=1).tolist() and distance.tolist() == full.min(axis=1).tolist()


def clusters_by_hand(vectors: dict, k: int, rounds: int) -> dict:
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    centres = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for i, v in whole.items()}

    for _ in range(rounds):
        place = assigned()
        for n in range(len(centres)):
            members = [whole[i] for i in whole if place[i][1] == n]
            if members:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    place = assigned()
    return {i: (n, d, sum(e for e, m in place.values() if m == n), sum(e for e, _ in place.values()), centres[n]) for i, (d, n) in place.items()}


@pytest.mark.parametrize("rows, k", [(150, 5), (3, 16)])
def test_clusters_equal_brute_force(spark, rows, k):
    pick = random.Random(rows)
    vectors = {i: [round(pick.gauss(i % 4, 0.4), 3) for _ in range(64)] for i in range(rows)}
    vectors[2] = vectors[1]
    odd = {900: None, 901: [], 902: [0.5] * 63, 903: [None] + [0.0] * 63, 904: [float("nan")] * 64, 905: [float("-inf")] * 64}
    df = spark.createDataFrame([(i, v, "own") for i, v in {**vectors, **odd}.items()], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(centroids.whole_vectors(df.repartition(3), "vec_id", "embedding"), k)
    assert {r["id"]: tuple(r)[1:] for r in found.collect()} == clusters_by_hand(vectors, k, 3)


def test_clusters_of_odd_tables(spark):
    df = spark.createDataFrame([(None, [1e300] * 64), (1, [-1e300] * 64), (1, [0.0] * 64)], "vec_id long, embedding array<double>")
    whole = centroids.whole_vectors(df, "vec_id", "embedding")
    assert centroids.cluster_vectors(whole).count() == 3
    assert centroids.cluster_vectors(whole.limit(0)).count() == 0


def ranked_by_hand(texts: dict, items: dict, k: int) -> set:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    counts = {i: Counter(split(t)) for i, t in texts.items() if split(t)}
    n_docs, length = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("batch, scored, pass_chars, slice_bytes", [(10000, 256, 4_000_000, 1 << 20), (16, 4, 900, 50)])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, batch, scored, pass_chars, slice_bytes):
    monkeypatch.setattr(ranking, "SCORED", scored)
    monkeypatch.setattr(ranking, "PASS_CHARS", pass_chars)
    monkeypatch.setattr(ranking, "SLICE_BYTES", slice_bytes)
    pick, texts = random.Random(6), dict(enumerate(ODD_TEXTS))
    for i in range(len(texts), 200):
        texts[i] = " ".join(pick.choice(["Amber", "birch!", "cedar-7", "École", "школа", "\x7f", prose(i % 23, 9)]) for _ in range(pick.randrange(1, 30)))
    items = {i: prose(i, 9) + " Amber amber" for i in range(23)} | {30: None, 31: "", 32: "?!", 33: "école birch birch", 34: prose(77, 150), 35: "unseen"}
    benchmark = spark.createDataFrame(list(items.items()) + [(33, "🙂 larger")], "item_id long, text string")
    df = documents(spark, [texts[i] for i in range(200)], clash="score").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = ranking.rank_documents(df, benchmark, 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) > 100 and {tuple(r) for r in got} == ranked_by_hand(texts, items, 5)


def test_ranking_of_odd_tables(spark):
    df = spark.createDataFrame([(None, "amber"), (4, "amber"), (4, "amber"), (5, "birch birch")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "amber"), (1, "birch")], "item_id long, text string")
    got = [tuple(r)[:3] for r in ranking.rank_documents(df, items).collect()]
    assert sorted(got, key=str) == [(1, 1, 5), (None, 1, 4), (None, 2, 4)]
    assert ranking.rank_documents(df.limit(0), items).count() == ranking.rank_documents(df, items.limit(0)).count() == 0


def test_registered_columns(spark, scratch):
    documents(spark, copied_texts()).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(7, prose(3, 8))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([(7, [0.25] * 64)], "vec_id long, embedding array<float>").write.parquet(os.path.join(scratch, "embeddings.parquet"))
    assert copies.document_copies(spark, scratch).columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert ranking.benchmark_matches(spark, scratch).columns == ["item_id", "rank", "doc_id", "score"]
    centre = hashlib.sha256(",".join(["16"] * 64).encode()).hexdigest()
    assert [tuple(r) for r in centroids.embedding_clusters(spark, scratch).collect()] == [(7, 0, 0, 0, 0, centre)]
