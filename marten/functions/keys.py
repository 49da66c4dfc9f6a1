"""A member key packed into one text value and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_concat(uid: Column, dn: Column) -> Column:
    """``uid`` and ``dn`` joined as ``"uid_dn"``."""
    return F.concat_ws("_", uid.cast("string"), dn)


def key_split(key: Column) -> Column:
    """Struct ``(uid int, dn string)`` from ``"uid_dn"``, cut at the first underscore."""
    parts = F.split(key, "_", 2)
    return F.struct(parts[0].try_cast("int").alias("uid"), parts[1].alias("dn"))
