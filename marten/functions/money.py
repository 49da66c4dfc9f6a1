"""Money held as text in the raw logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T

#: Type of one amount; values round half up to four places.
MONEY_TYPE = T.DecimalType(10, 4)
#: Type Spark gives the sum of :data:`MONEY_TYPE` values.
MONEY_SUM_TYPE = T.DecimalType(20, 4)


def money(text: Column) -> Column:
    """Amount as ``decimal(10,4)``; NULL for text that is not a number or too large."""
    return text.try_cast(MONEY_TYPE)
