"""Deterministic choice of one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def least_row(order: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """Aggregate: the least ``struct(order..., payload...)`` of the group.

    Struct comparison is field by field with NULL below any value, so this
    picks the row that is least by ``order``, NULLs first. Payload fields
    only break ties between rows equal on every ordering field.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    return F.min(F.struct(*[F.col(c) for c in fields]))
