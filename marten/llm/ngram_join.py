"""Jaccard self-join of documents on word n-grams, as a blocked sparse matrix product.

Rows of the matrix are distinct n-gram sets, columns are n-grams. Columns are
ordered from rare to common, and a first product over each row's leading
columns adds up overlap counts, column block by column block. Sizes tell how
much of the leading columns two similar rows must share; pairs below that are
discarded. What remains ties rows into small groups, and within a group a
second product over all columns gives exact overlaps.

A large group is compared in two rounds. In the first, each block of its rows
is multiplied with itself and a few leaders, which connects near-copies in time
linear in their number. In the second, only rows still outside the group's
main component meet the rest: pairs within a component can't change it.

Equal sets are one row. An n-gram that many rows of a batch share ties these
rows together at once, in place of all their pairs. N-grams known to be frequent
tie rows more narrowly. Two rows whose first common n-gram is a frequent one can
only be similar if it lies early enough in both for their sizes, and the smaller
row then has few columns before it. Such rows are looked up first, and others are
tied to them only where the sizes allow it. So pages that share a template, but
too little of it to be similar, never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.components import connected_components
from marten.llm.words import shingle_sets
from marten.session import checkpoint_root
from marten.sources.tables import read_table

#: N-grams known to be common, which go last in the column order. The order affects speed only.
COMMON_GRAMS, COMMON_PER_BATCH = 1_000_000, 25_000
#: Texts a task looks at together, which bounds its memory.
BATCH_ROWS = 4_000
#: Rows that share a column are paired up to this number, and tied together beyond it.
PAIRED_ROWS = 64
#: Leading columns of a row beyond the fewest possible, as a share of its size: more of them discard more pairs.
EXTRA_COLUMNS = 0.05
#: Entries of the whole matrix per column block; rows of a block of the second product.
BLOCK_ENTRIES, BLOCK_ROWS = 4_000_000, 512
#: Texts of a large group that all of its blocks hold in the first round of the second product: about so many
#: taken at random, and small ones, which hold little but what the group shares.
LEADERS, SMALL_LEADERS = 16, 8
#: Bits of the filter that picks the texts the second product reads.
FILTER_BITS = 1 << 24
#: Rows of the group table up to which it is sent to every task; beyond it, sets are joined by a shuffle.
SENT_ROWS = 1_000_000


def _scan(n: int):
    """Per text its size and set key; per batch its most repeated n-grams (these rows have no id)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            keys, sizes, sets = [], [], {}
            for s in shingle_sets(batch.column("text").to_pylist(), n):
                key = _set_key(s)
                keys.append(key)
                sizes.append(len(s))
                sets[key] = s
            grams, counts = np.unique(np.concatenate([*sets.values(), np.empty(0, np.uint64)]), return_counts=True)
            often = np.flatnonzero(counts > 1)
            often = often[np.argsort(-counts[often], kind="stable")[:COMMON_PER_BATCH]]
            yield _batch(id=batch.column("id"), key=np.array(keys, np.int64), size=np.array(sizes, np.int64))
            yield _batch(id=pa.nulls(len(often), pa.int64()), key=grams[often].view(np.int64), size=counts[often].astype(np.int64))

    return scan


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _set_key(s: np.ndarray) -> int:
    """One 64-bit value for a sorted set."""
    if not len(s):
        return 0
    weights = np.arange(1, 2 * len(s), 2, dtype=np.uint64) * np.uint64(0x94D049BB133111EB)
    value = int((((s ^ (s >> np.uint64(32))) * weights).sum(dtype=np.uint64))) ^ (len(s) * 0x2545F4914F6CDD1D)
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


class _Columns(NamedTuple):
    """The column order, rare to common: known n-grams, sorted, with their rank; others come before them.

    From rank ``frequent`` on, columns are not counted but tie rows. ``smallest`` is then the size of the smallest
    row that is similar to rows of its own size through the column, and ``centre`` the key of one such row.
    """

    grams: np.ndarray
    rank: np.ndarray
    frequent: int
    smallest: np.ndarray
    centre: np.ndarray

    def split(self, s: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places in the order of a row's columns; its frequent columns; the largest row similar through each."""
        place = s >> np.uint64(1)
        if not len(self.grams):
            return place, np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.grams, s), len(self.grams) - 1)
        known = np.flatnonzero(self.grams[at] == s)
        at = at[known]
        place[known] = np.uint64(1 << 63) + self.rank[at]
        often = at[self.rank[at] >= self.frequent]
        often = often[np.argsort(self.rank[often])]
        # Columns before the first common one are not shared.
        shared = np.arange(len(often), 0, -1)
        return place, often, np.floor(shared * (1 + least) / least + 1e-6).astype(np.int64) - len(s)


def _centres(n: int, least: float, columns: _Columns):
    """Per batch and frequent column the smallest row that is similar to rows of its own size through it, and one key."""

    def centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = [np.empty((3, 0), np.int64)]
            for s in shingle_sets(batch.column("text").to_pylist(), n):
                _, often, partner = columns.split(s, least)
                often = often[partner >= len(s)]
                if len(often):
                    found.append(np.stack([often, np.full(len(often), len(s)), np.full(len(often), _set_key(s))]))
            frame = pd.DataFrame(np.concatenate(found, axis=1).T, columns=["at", "size", "key"])
            yield pa.RecordBatch.from_pandas(frame.groupby("at", as_index=False).min(), preserve_index=False)

    return centres


def _leading(place: np.ndarray, s: np.ndarray, taken: int) -> np.ndarray:
    """The first ``taken`` columns of a row."""
    return s if taken >= len(s) else s[np.argpartition(place, taken)[:taken]]


def _taken(size: np.ndarray, least: float) -> np.ndarray:
    """How many leading columns a row of each size has."""
    return np.minimum(size, size - np.ceil(least * size - 1e-9).astype(np.int64) + 1 + np.ceil(EXTRA_COLUMNS * size).astype(np.int64))


def _spread(n: int, least: float, blocks: int, columns: _Columns):
    """Leading columns by column block: per row its key, size, number of columns left out, and columns there.

    Also ties, and the columns they stand for.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows, centred = {}, [np.empty((2, 0), np.int64)]
            for s in shingle_sets(batch.column("text").to_pylist(), n):
                if len(s) and (key := _set_key(s)) not in rows:
                    place, often, partner = columns.split(s, least)
                    taken = min(_taken(np.array([len(s)]), least)[0], len(s) - len(often))
                    rows[key] = len(s), _leading(place, s, taken)
                    centre = np.unique(columns.centre[often[columns.smallest[often] <= partner]])
                    centred.append(np.stack([centre, np.full(len(centre), key)]))
            if not rows:
                continue
            keys, sizes = np.array(list(rows), np.int64), np.array([size for size, _ in rows.values()], np.uint32)
            lengths = np.array([len(c) for _, c in rows.values()], np.uint32)
            column = np.concatenate([c for _, c in rows.values()])
            owner = np.repeat(np.arange(len(keys)), lengths)
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            kept, heads, a, b = _tie(column, owner, np.zeros(len(column), bool))
            marked, ties = column[heads], np.concatenate([*centred, np.stack([keys[a], keys[b]])], axis=1)
            block = _block(column[kept], blocks)
            # Within a block, entries lie by row, so that a row's key is written once.
            order = np.lexsort((owner[kept], block))
            column, owner, block = column[kept][order], owner[kept][order], block[order]
            cuts, marks = (np.searchsorted(x, np.arange(blocks + 1)) for x in (block, _block(marked, blocks)))
            # Ties go to any block.
            out = [[int(keys[0] % blocks), *[b""] * 6, ties.tobytes()]]
            for i in np.flatnonzero(np.diff(cuts)):
                own, count = np.unique(owner[cuts[i] : cuts[i + 1]], return_counts=True)
                parts = column[cuts[i] : cuts[i + 1]].astype(np.uint32), keys[own], sizes[own], (sizes - lengths)[own], count.astype(np.uint32)
                mark = marked[marks[i] : marks[i + 1]].astype(np.uint32).tobytes()
                out.append([int(i), *[x.tobytes() for x in parts], mark, b""])
            kinds = [pa.int32()] + [pa.binary()] * 7
            yield _batch(**{name: pa.array(c, kind) for name, c, kind in zip(_BLOCK, zip(*out), kinds)})

    return spread


#: Columns of the packed blocks.
_BLOCK = ("block", "columns", "keys", "sizes", "left_out", "counts", "marks", "ties")


def _block(column: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each column, by its upper half; blocks keep the lower half."""
    return (((column >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)


def _tie(column: np.ndarray, row: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tie the rows of each column that too many rows share, or that is marked, to the column's first entry.

    Takes entries sorted by column. Returns the entries that stay, the first
    entries of tied columns, and the two rows of each tie.
    """
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(column)), bool), column[1:] != column[:-1])))
    length = np.diff(np.concatenate((first, [len(column)])))
    common = (length > PAIRED_ROWS) | (np.logical_or.reduceat(marked, first) if len(first) else False)
    head, tied = np.repeat(first, length), np.repeat(common, length)
    tied &= head != np.arange(len(column))
    links = np.unique(np.stack([row[head[tied]], row[tied]]), axis=1) if tied.any() else np.empty((2, 0), np.int64)
    return np.flatnonzero(~tied), first[common], links[0], links[1]


def _multiply(least: float):
    """Overlap counts of row pairs within a column block, and the count that similar rows need. Ties have count -1."""

    def multiply(table: pa.Table) -> pa.Table:
        column, key, size, rest, count, marks = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
            for c, kind in zip(_BLOCK[1:7], (np.uint32, np.int64, np.uint32, np.uint32, np.uint32, np.uint32))
        )
        key, size, rest = np.repeat(key, count), np.repeat(size, count).astype(np.int64), np.repeat(rest, count).astype(np.int64)
        # Each batch wrote its ties as one row of left keys and one of right keys.
        parts = [np.frombuffer(t, np.int64).reshape(2, -1) for t in table.column("ties").to_pylist() if t]
        order = np.lexsort((key, column))
        column, key, size, rest = column[order], key[order], size[order], rest[order]
        new = np.ones(len(column), bool)  # several batches may hold the same row
        new[1:] = (column[1:] != column[:-1]) | (key[1:] != key[:-1])
        column, key, size, rest = column[new], key[new], size[new], rest[new]
        kept, _, a, b = _tie(column, key, np.isin(column, marks))
        tied = np.concatenate([*parts, np.stack([a, b])], axis=1)
        column, key, size, rest = column[kept], key[kept], size[kept], rest[kept]
        left, right = [], []
        at, step = np.arange(len(column)), 1
        while len(at := at[at + step < len(column)]) and len(at := at[column[at] == column[at + step]]):
            x, y = size[at], size[at + step]
            close = at[np.minimum(x, y) >= least * np.maximum(x, y)]
            left.append(close)
            right.append(close + step)
            step += 1
        x, y = (np.concatenate([*p, np.empty(0, np.int64)]).astype(np.int64) for p in (left, right))
        needed = np.ceil((size[x] + size[y]) * least / (1 + least) - 1e-9).astype(np.int64) - np.maximum(rest[x], rest[y])
        found = pd.DataFrame({"a": key[x], "b": key[y], "needed": needed})
        found = found.groupby(["a", "b", "needed"], as_index=False).size().rename(columns={"size": "shared"})
        more = pd.DataFrame(np.unique(tied, axis=1).T, columns=["a", "b"]).assign(needed=0, shared=-1)
        return pa.Table.from_pandas(pd.concat([found, more]).astype("int64"), preserve_index=False)

    return multiply


def _overlaps(rows: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of all row pairs: a product over blocks of the columns that rows share."""
    column = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    same = column[1:] == column[:-1]
    number = np.concatenate(([0], np.cumsum(~same)))
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    out = np.zeros((len(rows), len(rows)), np.float32)
    width = 4096
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + width + 1, width))
    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
        if y > x:
            block = np.zeros((len(rows), min(width, int(number[y - 1]) - k * width + 1)), np.float32)
            block[owner[x:y], number[x:y] - k * width] = 1
            out += block @ block.T
    return out


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Positions of links that suffice to connect what all links connect."""
    root, kept = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            kept.append(i)
    return kept


def _verify(percent: int):
    """The links in each pair of a group's row blocks, reduced to a forest."""

    def verify(table: pa.Table) -> pa.Table:
        frame = table.select(["group", "i", "j", "own", "node"]).to_pandas()
        sets = table.column("grams").to_pylist()
        out = []
        for (_, i, j), part in frame.groupby(["group", "i", "j"], sort=False):
            rows = [np.frombuffer(sets[k], np.uint64) for k in part.index]
            size, own, node = np.array([len(r) for r in rows]), part["own"].to_numpy(), part["node"].to_numpy()
            shared = _overlaps(rows).astype(np.int64)
            near = np.triu(100 * shared >= percent * (size[:, None] + size[None, :] - shared), 1)
            if i != j:
                near &= own[:, None] != own[None, :]
            a, b = np.nonzero(near)
            kept = _forest(a, b, len(rows))
            out.append(pd.DataFrame({"a": node[a[kept]], "b": node[b[kept]]}))
        links = pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})
        return pa.Table.from_pandas(links.astype("int64"), preserve_index=False)

    return verify


def _filter_words(keys: DataFrame) -> np.ndarray:
    """A bit set of hashed keys, of fixed size: it may let other rows through, never loses one."""
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    words = keys.select(F.shiftright(bit, 6).alias("word"), F.pmod(bit, F.lit(64)).cast("int").alias("bit"))
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    found = words.toArrow().to_pandas()
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _gather(n: int, words: np.ndarray):
    """N-gram sets of the texts whose id is in the filter."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy().astype(np.uint64)
            batch = batch.filter(pa.array((words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)))
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [s.tobytes() for s in shingle_sets(part.column("text").to_pylist(), n)]
                yield _batch(node=part.column("id"), grams=pa.array(sets, pa.binary()))

    return gather


def _block_count(rows: Column) -> Column:
    return 1 + F.floor(rows / BLOCK_ROWS)


def _first_round(groups: DataFrame) -> DataFrame:
    """Each text of a group in one block, and a few leaders of a large group in all of its blocks."""
    parts = groups.groupBy("group", F.pmod(F.xxhash64("node"), F.lit(SMALL_LEADERS)).alias("part"))
    parts = parts.agg(F.count("*").alias("n"), F.min(F.struct("size", "node")).alias("small"))
    sizes = parts.groupBy("group").agg(F.sum("n").alias("n"), F.collect_list("small.node").alias("small"))
    last = _block_count(F.col("n")) - 1
    block = F.pmod(F.xxhash64("node"), last + 1)
    leads = F.pmod(F.xxhash64(F.lit("leader"), "node"), F.col("n")) < LEADERS
    leads = leads | F.array_contains("small", F.col("node"))
    return groups.join(sizes, "group").select(
        "group",
        "node",
        F.lit(None).cast("long").alias("own"),
        F.when(leads, F.lit(0).cast("long")).otherwise(block).alias("first"),
        F.when(leads, last).otherwise(block).alias("last"),
    )


def _second_round(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks for the large groups that are not one component yet: texts outside a group's main component meet all others.

    Texts of the main component are connected already, so their blocks don't meet.
    """
    known = groups.join(found, "node", "left").select("group", "node", F.coalesce("component", "node").alias("component"))
    sizes = known.groupBy("group", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("group").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    # A group of one block was compared as a whole.
    main = main.where((_block_count(F.col("n")) > 1) & (F.col("main.n") < F.col("n")))
    outer, inner = _block_count(F.col("n") - F.col("main.n")), _block_count(F.col("main.n"))
    inside = F.col("component") == F.col("main.component")
    return known.join(main, "group").select(
        "group",
        "node",
        F.when(inside, outer + F.pmod(F.xxhash64("node"), inner)).otherwise(F.pmod(F.xxhash64("node"), outer)).alias("own"),
        F.lit(0).cast("long").alias("first"),
        F.when(inside, outer - 1).otherwise(outer + inner - 1).alias("last"),
    )


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_shingles``, and ``component_id``, the smallest key its links lead to.

    Two texts link when their sets of distinct ``n``-word shingles share at
    least ``percent`` per cent of their union. Words are runs of characters
    other than ASCII white space, with A-Z in lower case. A text of fewer than
    ``n`` words is one shingle. Null, empty and blank texts link with nothing.
    ``key`` is a whole number: rows without one are left out, and rows that
    repeat one share a component. Other columns are not read.
    """
    spark, least = df.sparkSession, percent / 100
    checkpoint_root(spark)
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    scanned = texts.mapInArrow(_scan(n), "id long, key long, size long").checkpoint()
    rows = scanned.where("id IS NOT NULL")
    frequent = scanned.where("id IS NULL").groupBy("key").agg(F.sum("size").alias("n"))
    common = frequent.orderBy(F.desc("n"), "key").limit(COMMON_GRAMS).toArrow().to_pandas()
    grams, counts = common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    by_gram = np.argsort(grams)
    rank = np.argsort(np.lexsort((grams, counts)))[by_gram].astype(np.uint64)
    nothing = np.full(len(grams), np.iinfo(np.uint32).max, np.uint32), np.zeros(len(grams), np.int64)
    columns = _Columns(grams[by_gram], rank, int((counts <= PAIRED_ROWS).sum()), *nothing)
    centres = texts.select("text").mapInArrow(_centres(n, least, columns._replace(smallest=None, centre=None)), "at long, size long, key long")
    # At most one row for each known n-gram.
    centres = centres.groupBy("at").agg(F.min("size").alias("size"), F.min("key").alias("key")).toArrow().to_pandas()
    columns.smallest[centres["at"]], columns.centre[centres["at"]] = centres["size"], centres["key"]

    sets = rows.where("size > 0").groupBy("key").agg(F.min("id").alias("node"), F.max("size").alias("size"))
    blocks = 8 + (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_ENTRIES
    entries = texts.select("text").mapInArrow(_spread(n, least, blocks, columns), "block int, " + ", ".join(f"{c} binary" for c in _BLOCK[1:]))
    counted = entries.groupBy("block").applyInArrow(_multiply(least), "a long, b long, needed long, shared long")
    counted = counted.groupBy("a", "b").agg(
        F.max("needed").alias("needed"), F.sum(F.greatest("shared", F.lit(0))).alias("shared"), F.min("shared").alias("tie")
    )
    tied = counted.where("tie < 0 OR shared >= needed").select("a", "b")

    groups = connected_components(tied).withColumnRenamed("component", "group").withColumnRenamed("node", "key")
    groups = groups.join(sets, "key").select("group", "node", "size").checkpoint()

    def linked(placed: DataFrame) -> DataFrame:
        """Links between the texts that ``placed`` brings together."""
        chosen = texts.withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))).mapInArrow(
            _gather(n, _filter_words(placed)), "node long, grams binary"
        )
        small = placed.count() <= SENT_ROWS
        met = (
            chosen.join(F.broadcast(placed) if small else placed, "node")
            .withColumn("other", F.explode(F.sequence("first", "last")))
            # Without a block of its own, a text meets each of its blocks' texts there.
            .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "grams")
            .withColumn("task", F.pmod(F.xxhash64("group", "i", "j"), F.lit(blocks)))
        )
        return met.groupBy("task").applyInArrow(_verify(percent), "a long, b long")

    found = connected_components(linked(_first_round(groups)))
    apart = _second_round(groups, found).checkpoint()
    if not apart.isEmpty():
        found = connected_components(found.toDF("a", "b").union(linked(apart)))
    named = sets.join(found, "node", "left").select("key", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "key", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, on five-word shingles at 0.75."""
    return similar_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
