"""Running means whose changes are told exactly, whatever the size of the values.

A double stands for its shortest decimal text, and sums are kept as decimals
without a limit on digits, so equal means compare equal and a tiny or huge
value is never rounded away. A key's rows are cut into buckets of time: each
bucket's total is added up first, and its rows then start from the total of the
buckets before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double has at most 767 significant digits above its smallest place; sums of 10^30 of them stay exact.
_EXACT = Context(prec=1100, Emax=999999, Emin=-999999, traps=[])
_MEAN = Context(prec=40, Emax=999999, Emin=-999999, traps=[])


def mean(total: Decimal, count: int) -> float:
    """The double nearest to ``total / count``; NaN once both infinities were added."""
    return float(_MEAN.divide(total, Decimal(count)))


def _bucket_totals(rows: DataFrame) -> DataFrame:
    """``id, bucket, total, n``: exact totals, several per bucket where tasks shared it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, list] = {}
        for batch in batches:
            for key, bucket, value in zip(*(batch.column(c).to_pylist() for c in ("id", "bucket", "value"))):
                held = totals.setdefault((key, bucket), [Decimal(0), 0])
                held[0] = _EXACT.add(held[0], Decimal(repr(value)))
                held[1] += 1
        found = [(*key, str(total), n) for key, (total, n) in totals.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("id", "bucket", "total", "n"), row)) for row in found],
            schema=pa.schema([("id", pa.string()), ("bucket", pa.int64()), ("total", pa.string()), ("n", pa.int64())]),
        )

    return rows.select("id", "bucket", "value").mapInArrow(add_up, "id string, bucket long, total string, n long")


def _totals_before(totals: DataFrame) -> DataFrame:
    """What the buckets before each one add up to. A key has a few rows for each bucket, not for each value."""

    def carry(parts: pd.DataFrame) -> pd.DataFrame:
        total, count, out = Decimal(0), 0, []
        for bucket, part in parts.groupby("bucket", sort=True):
            out.append((parts["id"].iloc[0], bucket, str(total), count))
            for value in part["total"]:
                total = _EXACT.add(total, Decimal(value))
            count += int(part["n"].sum())
        return pd.DataFrame(out, columns=["id", "bucket", "total", "n"])

    return totals.groupBy("id").applyInPandas(carry, "id string, bucket long, total string, n long")


def mean_changes(df: DataFrame, bucket: Column, order: list[str], value: str) -> DataFrame:
    """``is_add, id, mean``: after each value of an ``id``, in ``order``, its old mean is withdrawn and the new one added.

    The first value only adds, and one that leaves the mean as it is does
    neither. ``bucket`` must not decrease along ``order``. Values are doubles,
    none null or NaN.
    """
    rows = df.select("id", bucket.cast("long").alias("bucket"), *order, F.col(value).alias("value"))
    before = _totals_before(_bucket_totals(rows))
    ordered = rows.join(before, ["id", "bucket"]).repartition("id", "bucket").sortWithinPartitions("id", "bucket", *order)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, count, old = None, Decimal(0), 0, 0.0
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for key, place, start, n, x in zip(*(batch.column(c).to_pylist() for c in ("id", "bucket", "total", "n", "value"))):
                if current != (key, place):
                    current, total, count = (key, place), Decimal(start), n
                    old = mean(total, count) if count else 0.0
                added = Decimal(repr(x))
                same = count > 0 and added.is_finite() and total.is_finite() and _EXACT.multiply(added, Decimal(count)) == total
                total, count = _EXACT.add(total, added), count + 1
                new = old if same else mean(total, count)
                if not total.is_finite():
                    same = count > 1 and repr(new) == repr(old)
                if not same:
                    for is_add, average in [(False, old), (True, new)][count == 1 :]:
                        out[0].append(is_add)
                        out[1].append(key)
                        out[2].append(average)
                old = new
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.bool_()), pa.array(out[1], pa.string()), pa.array(out[2], pa.float64())], names=["is_add", "id", "mean"]
            )

    return ordered.select("id", "bucket", "total", "n", "value").mapInArrow(changes, "is_add boolean, id string, mean double")
