"""Ranked lexical search by presence masks.

Terms shared with the items are counted once per document and written as
postings. For each item, a block's documents are grouped by the mask of the
item's terms that they hold. A mask bounds the score of all its documents, so
masks are looked at from the highest bound down, until no further one can reach
the item's list. The list, and with it the bound to beat, is carried from block
to block.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marten.llm.schemas import extended
from marten.session import checkpoint_root, run_id
from marten.sources.tables import read_table

#: Characters of items searched for in one pass over the documents. More items take more passes.
PASS_CHARS = 4_000_000
#: Bytes of a text split into terms at a time, and documents scored at a time.
SLICE_BYTES, SCORED = 1 << 20, 256

#: A term is a run of digits, letters A-Z and characters beyond ASCII; the same bytes in UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded size, A-Z in lower case."""
    data, first = (text or b"").lower(), 0
    while first < len(data):
        cut = TERM.match(data, first + SLICE_BYTES)
        last = cut.end() if cut else first + SLICE_BYTES
        yield TERM.findall(data, first, last)
        first = last


class Items:
    """The items of one pass: ids, and each item's distinct terms with their number of occurrences."""

    def __init__(self, rows: list[tuple[int, str]]):
        counts = [(item, Counter(t for part in terms(text.encode()) for t in part)) for item, text in rows if text]
        self.ids = [item for item, found in counts if found]
        self.number: dict[bytes, int] = {}
        for _, found in counts:
            for term in found:
                self.number.setdefault(term, len(self.number))
        self.terms = [np.array([self.number[t] for t in found]) for _, found in counts if found]
        self.times = [np.array(list(found.values())) for _, found in counts if found]


def _passes(items: DataFrame, item: str, text: str) -> Iterator[Items]:
    rows = items.groupBy(F.col(item).cast("long").alias("item")).agg(F.min(text).alias("text")).where("text is not null")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + 2 * chars // PASS_CHARS if chars > PASS_CHARS else 1
    for n in range(parts):
        found = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == n).collect()
        yield Items([(r["item"], r["text"]) for r in found])


def postings(df: DataFrame, key: str, text: str, items: Items) -> DataFrame:
    """``key``, ``length`` in terms, and the numbers (``term``) and counts (``times``) of the items' terms in each text that has terms."""
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    known = items.number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, found = [], [], []
            for n, data in enumerate(batch.column(1)):
                length, times = 0, Counter()
                for part in terms(data.as_py()):
                    length += len(part)
                    times.update(map(known.get, part))
                if length:
                    times.pop(None, None)
                    kept.append(n)
                    lengths.append(length)
                    found.append(times)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(kept, pa.int64())),
                    pa.array(lengths, pa.int64()),
                    pa.array([list(t) for t in found], pa.list_(pa.int32())),
                    pa.array([list(t.values()) for t in found], pa.list_(pa.int32())),
                ],
                names=["id", "length", "term", "times"],
            )

    return rows.mapInArrow(count, extended(rows.select("id"), "length long, term array<int>, times array<int>"))


class Block:
    """Documents looked at together: the impact of every term in every document, grouped by term."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int, vocabulary: int):
        self.ids = batch.column(0).to_numpy(zero_copy_only=False)
        # Python's integers, as the product can pass 64 bits on a large corpus.
        scale = np.array([25 + 75 * n * documents // length for n in batch.column(1).to_pylist()], dtype=np.int64)
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        term = batch.column(2).flatten().to_numpy(zero_copy_only=False)
        times = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        document = np.repeat(np.arange(len(sizes)), sizes)
        impact = 1_000_000_000 * times // (1000 * times + 8 * scale[document])
        order = np.argsort(term, kind="stable")
        self.document, self.impact = document[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.impact, self.starts[filled])

    def masks(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term of the item, their mask's number, and the masks as rows of zeros and ones."""
        bits = np.zeros((len(self.ids), (len(item) + 63) // 64), np.uint64)
        for n, term in enumerate(item):
            bits[self.document[self.starts[term] : self.starts[term + 1]], n // 64] |= np.uint64(1 << n % 64)
        found = np.flatnonzero(bits.any(axis=1))
        bits = bits[found]
        if bits.shape[1] == 1:
            distinct, mask = np.unique(bits[:, 0], return_inverse=True)
        else:
            distinct, mask = np.unique(bits, axis=0, return_inverse=True)
        held = np.unpackbits(distinct.astype("<u8").reshape(-1, bits.shape[1]).view(np.uint8), axis=1, bitorder="little")
        return found, mask.ravel(), held[:, : len(item)]

    def scores(self, item: np.ndarray, weights: np.ndarray, documents: np.ndarray) -> np.ndarray:
        total = np.zeros(len(documents), np.int64)
        for term, weight in zip(item, weights):
            first, last = self.starts[term], self.starts[term + 1]
            if first < last:
                at = first + np.minimum(np.searchsorted(self.document[first:last], documents), last - first - 1)
                total += np.where(self.document[at] == documents, weight * self.impact[at], 0)
        return total

    def improve(self, item: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The item's ``k`` best scores and ids among ``best`` and this block; ties go to smaller ids."""
        least = max(1, int(best[0][-1])) if len(best[0]) == k else 1
        bounds = weights * self.highest[item]
        if bounds.sum() < least:
            return best
        found, mask, held = self.masks(item)
        bound = (held @ bounds)[mask]
        hopeful = np.flatnonzero(bound >= least)
        hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
        for first in range(0, len(hopeful), SCORED):
            part = hopeful[first : first + SCORED]
            if bound[part[0]] < least:
                break
            scores = np.concatenate([best[0], self.scores(item, weights, found[part])])
            ids = np.concatenate([best[1], self.ids[found[part]]])
            order = np.lexsort((ids, -scores))
            order = order[scores[order] > 0][:k]
            best = scores[order], ids[order]
            if len(order) == k:
                least = int(best[0][-1])
        return best


def rank_documents(
    df: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Scores weigh rare terms more and saturate with a term's occurrences, less
    soon in long documents. All are whole numbers but the terms' weights. Items
    and documents without terms match nothing. An item id that occurs again
    keeps its smallest text. Repeated documents are ranked each; those without
    an id count towards the weights, but are not ranked.
    """
    spark, out = df.sparkSession, None
    schema = "item_id long, doc_id long, score long"
    for asked in _passes(items, item, item_text):
        path = posixpath.join(checkpoint_root(spark), f"postings-{run_id()}")
        postings(df, key, text, asked).write.parquet(path)
        found = spark.read.parquet(path)
        documents, length = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        # One row for each term of the items at most.
        holding = {r["term"]: r["n"] for r in found.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
        weight = np.array([
            math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(asked.number))
        ], dtype=np.int64)

        def search(
            batches: Iterator[pa.RecordBatch], ids=asked.ids, item_terms=asked.terms, times=asked.times,
            weight=weight, documents=documents, length=length,
        ) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
            for batch in batches:
                if batch.num_rows:
                    block = Block(batch, documents, length, len(weight))
                    best = [block.improve(t, weight[t] * n, k, b) for t, n, b in zip(item_terms, times, best)]
            for number, (scores, found) in zip(ids, best):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(scores), pa.int64()), pa.array(found), pa.array(scores)], names=["item_id", "doc_id", "score"]
                )

        part = found.where("id is not null").mapInArrow(search, schema)
        out = part if out is None else out.unionByName(part)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return out.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The documents most like each benchmark item by their words."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k)
