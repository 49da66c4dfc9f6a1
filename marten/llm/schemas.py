"""Schemas of map functions that add columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def extended(df: DataFrame, added: str) -> T.StructType:
    """The schema of ``df`` followed by the columns that ``added`` declares."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(added).fields])
