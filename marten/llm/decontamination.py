"""Finds benchmark passages in documents by q-gram lemma filtering.

A passage within ``k`` edits of an item of ``m`` characters shares at least
``m - q + 1 - k * q`` of its q-grams, all on diagonals at most ``k`` apart. Of
the q-grams side by side in the item, which don't overlap, it misses at most
``k``. These are counted first, in overlapping diagonal bands; where enough
agree, all q-grams of the region are. A region that reaches the count is
verified by banded alignment.

Items shorter than one q-gram count where they stand exactly, as whole words.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.schemas import extended
from marten.llm.words import mix
from marten.session import checkpoint_root
from marten.sources.tables import read_table

#: Characters of a q-gram, and edits allowed per character of an item. An item with room for ``k`` edits has at
#: least ``k + 1`` q-grams side by side, as long as a q-gram is at most half as long as the characters per edit.
GRAM_CHARS, EDIT_RATE = 10, 0.05
#: Characters of benchmark items searched for in one pass over the documents. More items take more passes.
PASS_CHARS = 4_000_000
#: Characters of documents, and pairs of a q-gram and an item, looked at together.
SLICE_CHARS, PAIRS = 1 << 20, 1 << 19


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space and none at the ends."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each position on."""
    count = max(0, len(codes) - q + 1)
    out = np.zeros(count, np.uint64)
    for k in range(q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += codes[k : k + count]
    return mix(out)


def align(item: np.ndarray, region: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """The best place of ``item`` in ``region``: edits, start and end, or None beyond ``budget`` edits.

    Only alignments on diagonals ``low`` to ``high`` (region position less item
    position) are looked at. Ties go to the earliest end.
    """
    width, far = high - low + 1, len(item) + len(region) + 1
    lane = np.arange(width)
    at = lane + low
    cost = np.where((at >= 0) & (at <= len(region)), 0, far)
    start = at.copy()
    for n, char in enumerate(item):
        at = lane + low + n  # region characters used before this item character
        inside = (at >= 0) & (at < len(region))
        same = np.zeros(width, bool)
        same[inside] = region[at[inside]] == char
        new, origin = cost + ~same, start.copy()
        new[~inside] = far
        skipped = np.append(cost[1:] + 1, 2 * far)  # the item character has no partner
        better = (skipped < new) & (at + 1 >= 0) & (at + 1 <= len(region))
        new[better], origin[better] = skipped[better], start[1:][better[:-1]]
        # Region characters without a partner: a running minimum along the lane.
        level = (new - lane) * (width + 1) + lane
        source = np.minimum.accumulate(level) % (width + 1)
        cost, start = new[source] + lane - source, origin[source]
        cost[(at + 1 < 0) | (at + 1 > len(region))] = far
    best = int(np.argmin(cost))
    if cost[best] > budget:
        return None
    return int(cost[best]), int(start[best]), int(best + low + len(item))


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class ItemIndex:
    """The items searched for in one pass. Those without any character are in no text."""

    def __init__(self, items: list[tuple[int, str]]):
        q = GRAM_CHARS
        found = [(i, _codes(n)) for i, text in items if (n := normalised(text))]
        self.ids, self.items = [i for i, _ in found], [c for _, c in found]
        self.budget = np.array([int(len(c) * EDIT_RATE) for c in self.items], np.int64)
        grams = [_grams(c, q) for c in self.items]
        self.grams = [np.sort(g) for g in grams]
        places = [np.arange(0, len(g), q) for g in grams]
        self.needed = np.array([len(p) for p in places], np.int64) - self.budget
        self.gram = np.concatenate([*[g[::q] for g in grams], np.empty(0, np.uint64)])
        self.owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
        self.place = np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.owner, self.place = self.gram[order], self.owner[order], self.place[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.gram >> np.uint64(42)] = True
        self.short: dict[int, dict[str, list[int]]] = {}
        for n, c in enumerate(self.items):
            if len(c) < q:
                text = c.tobytes().decode("utf-32-le", "surrogatepass")
                self.short.setdefault(len(c), {}).setdefault(text, []).append(n)
        #: No occurrence is longer.
        self.reach = int(max((len(c) + k for c, k in zip(self.items, self.budget)), default=0))

    def _bands(self, firsts: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Piece, item and diagonal band wherever enough q-grams agree."""
        at = np.flatnonzero(self.known[grams >> np.uint64(42)])
        pairs = (np.searchsorted(self.gram, grams[at], side="right") - np.searchsorted(self.gram, grams[at])).sum()
        # Many items may share a q-gram that is frequent in a text, so that they are looked at in groups.
        groups = 1 + int(pairs) // PAIRS
        for group in range(groups):
            own = self.owner % groups == group
            known, owner, place = self.gram[own], self.owner[own], self.place[own]
            low = np.searchsorted(known, grams[at])
            times = np.searchsorted(known, grams[at], side="right") - low
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            where, item = np.repeat(at, times), owner[entry]
            # Bands twice as wide as the drift, each overlapping half of the next: any alignment lies in one of them.
            band = (where - place[entry]) // (self.budget[item] + 1) + self.reach + 1
            key, wide = item * len(firsts) + np.searchsorted(firsts, where, side="right") - 1, len(grams) + self.reach + 2
            found, shared = np.unique(np.concatenate([key * wide + band, key * wide + band - 1]), return_counts=True)
            key, band = np.divmod(found, wide)
            item, piece = np.divmod(key, len(firsts))
            kept = shared >= self.needed[item]
            yield from zip(piece[kept].tolist(), item[kept].tolist(), (band[kept] - self.reach - 1).tolist())

    def _look(self, pieces: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item, start, end, edits) of every place where an item fits, some more than once."""
        q = GRAM_CHARS
        joined = ("\0" * q).join(pieces)
        codes = _codes(joined)
        firsts = np.cumsum([0] + [len(p) + q for p in pieces])
        grams = _grams(codes, q)
        for piece, i, band in self._bands(firsts[:-1], grams):
            budget, size = int(self.budget[i]), len(self.items[i])
            first = band * (budget + 1)
            last = first + 2 * budget + 1
            shared = _within(grams[max(0, first) : last + size - q + 1], self.grams[i]).sum()
            if shared < size - q + 1 - budget * q:
                continue
            low, high = int(firsts[piece]), int(firsts[piece + 1]) - q
            begin = max(low, first - budget)
            region = codes[begin : min(high, last + size + budget)]
            hit = align(self.items[i], region, first - budget - begin, last + budget - begin, budget)
            if hit:
                yield piece, i, hit[1] + begin - low, hit[2] + begin - low, hit[0]
        for size, items in self.short.items():
            wanted = {text: _grams(_codes(text), size)[0] for text in items}
            for at in np.flatnonzero(_within(_grams(codes, size), np.sort(np.array(list(wanted.values()), np.uint64)))).tolist():
                text = joined[at : at + size]
                if text in items and not joined[at - 1 : at].isalnum() and not joined[at + size : at + size + 1].isalnum():
                    piece = int(np.searchsorted(firsts, at, side="right")) - 1
                    for i in items[text]:
                        yield piece, i, at - int(firsts[piece]), at - int(firsts[piece]) + size, 0

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item id, start, end, edits) of all occurrences, of which those of one item don't overlap."""
        found: dict[tuple[int, int], set] = {}
        if self.items:
            for part in _slices(texts, self.reach):
                for piece, i, start, end, edits in self._look([text for _, _, text in part]):
                    n, offset, _ = part[piece]
                    found.setdefault((n, i), set()).add((edits, start + offset, end + offset))
        for (n, i), places in sorted(found.items()):
            taken: list[tuple[int, int]] = []  # in order, so that a neighbour tells about an overlap
            for edits, start, end in sorted(places):
                at = bisect.bisect(taken, (start, end))
                if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
                    taken.insert(at, (start, end))
                    yield n, self.ids[i], start, end, edits


def _slices(texts: list[str | None], reach: int) -> Iterator[list[tuple[int, int, str]]]:
    """Lists of about ``SLICE_CHARS`` characters of normalised texts: text number, offset and piece.

    A longer text is cut into pieces that overlap by ``reach``.
    """
    part, held = [], 0
    for n, text in enumerate(texts):
        text = normalised(text)
        for offset in range(0, len(text), SLICE_CHARS):
            piece = text[offset : offset + SLICE_CHARS + reach + 1]
            if part and held + len(piece) > SLICE_CHARS:
                yield part
                part, held = [], 0
            part.append((n, offset, piece))
            held += len(piece)
    if part:
        yield part


def _passes(benchmark: DataFrame, item: str, text: str) -> tuple[int, Iterator[ItemIndex]]:
    """Indexes over parts of the benchmark, of about ``PASS_CHARS`` characters each, and their number."""
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item"), F.col(text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + 2 * chars // PASS_CHARS if chars > PASS_CHARS else 1

    def indexes() -> Iterator[ItemIndex]:
        for n in range(parts):
            rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == n).distinct().collect()
            yield ItemIndex([(r["item"], r["text"]) for r in rows])

    return parts, indexes()


def find_passages(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """Every benchmark item that a text contains: ``key``, ``item_id``, ``start``, ``end`` and ``edits``.

    Positions are characters of the normalised text (see :func:`normalised`),
    end exclusive. An item found several times has a row for each occurrence;
    of overlapping ones, the one with the fewest edits. One edit is allowed per
    20 characters of an item. Items of fewer than 10 characters have to stand
    as whole words. Null texts contain nothing, and null items are in no text.
    Repeated rows are reported each; an empty table on either side gives no rows.
    """
    texts = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    schema = extended(texts.select("_key"), "item_id long, start long, end long, edits int")
    parts, indexes = _passes(benchmark, item, "text")
    out = None
    for index in indexes:

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.search(batch.column("_text").to_pylist()))
                if found:
                    row, *rest = zip(*found)
                    columns = [pa.array(c, kind) for c, kind in zip(rest, (pa.int64(), pa.int64(), pa.int64(), pa.int32()))]
                    yield pa.RecordBatch.from_arrays([batch.column("_key").take(pa.array(row)), *columns], names=schema.names)

        found = texts.mapInArrow(search, schema)
        if parts > 1:
            # Written before the next pass starts, so that only one index at a time is held here.
            checkpoint_root(df.sparkSession)
            found = found.checkpoint()
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("_key", key)


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The rows of ``df`` whose text contains no benchmark item (see :func:`find_passages`), with all their columns."""
    parts, indexes = _passes(benchmark, item, "text")
    for index in indexes:

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
                found = {n for n, *_ in index.search(texts)}
                yield batch.filter(pa.array([n not in found for n in range(batch.num_rows)], pa.bool_()))

        df = df.mapInArrow(clean, df.schema)
        if parts > 1:
            checkpoint_root(df.sparkSession)
            df = df.checkpoint()
    return df


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_passages(documents, read_table(spark, folder, "benchmark"))
