"""Rules for reading raw JSON log lines.

A line is kept only when it is one whole JSON object. Fields are read with a
single ``from_json`` per line into an all-string struct, so a JSON number
arrives as its shortest double text (``12.50`` -> ``"12.5"``) and other JSON
values as their text; integer fields are then derived from that text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON allows only these four characters as insignificant whitespace.
_LEADING_BRACE = r"^[ \t\n\r]*\{"
_TRAILING_BRACE = r"\}[ \t\n\r]*$"


def is_json_object(line: Column) -> Column:
    """True when ``line`` holds exactly one JSON object, else false (never NULL).

    The line must fit between two fields of a larger object and add none of its
    own, which rejects truncated text, text after the object and a second
    object. The braces reject arrays, ``null`` and scalars. Spark's parser also
    takes single quotes for double ones, so lines with any are parsed strictly.
    """
    framed = F.concat(F.lit('{"before":'), line, F.lit(',"after":0}'))
    return F.coalesce(
        line.rlike(_LEADING_BRACE)
        & line.rlike(_TRAILING_BRACE)
        & (F.size(F.json_object_keys(framed)) == 2)
        & (~line.contains("'") | F.try_parse_json(line).isNotNull()),
        F.lit(False),
    )


def json_text_fields(line: Column, keys: Iterable[str]) -> Column:
    """Struct with one string field per key; a missing key or JSON null is NULL."""
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    return F.from_json(line, schema)


def int_field(text: Column) -> Column:
    """Integer rule: missing, null or empty gives 0; an integer or quoted integer
    gives its value; anything else (``"x7"``, ``" 7"``, ``7.0``, overflow) gives NULL."""
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit(0))
        .when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(T.IntegerType()))
        .cast(T.IntegerType())
    )
