"""Code tables of the member warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration source codes and their names; any other value is "other".
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REGSOURCE_OTHER = "other"


def regsource_name(code: Column) -> Column:
    """Name of a registration source code, compared exactly as text."""
    expr = None
    for value, name in REGSOURCE_NAMES.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(value), F.lit(name))
    return expr.otherwise(F.lit(REGSOURCE_OTHER))
