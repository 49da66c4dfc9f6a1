"""String helpers with the JVM's string semantics (UTF-16 code units)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, which a JVM trim removes at both ends.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"

_TWO_32 = 4294967296
_TWO_31 = 2147483648
_INT_MAX = 2147483647.0
_INT_MIN = -2147483648.0


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, newlines)."""
    return F.regexp_replace(text, _JAVA_TRIM, "")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def split_pieces(text: Column, pattern: str = "_") -> Column:
    """Split at each match of the regex ``pattern``, dropping trailing empty pieces.

    Inner and leading empty pieces stay: ``"a__b_"`` gives ``[a, "", b]``,
    ``"__"`` gives ``[]`` and the empty string gives ``[""]``.
    """
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def scaled_string_hash(text: Column, factor: float) -> Column:
    """The JVM's 32-bit string hash times ``factor``, cut toward zero, clamped to int.

    The hash folds ``h = h * 31 + unit`` over the UTF-16 code units, wrapping
    at 32 bits; a character beyond U+FFFF contributes its two surrogate
    units. Empty text gives 0; NULL gives NULL.
    """
    mask = F.lit(_TWO_32 - 1)
    code_points = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("bigint"))

    def step(acc: Column, cp: Column) -> Column:
        offset = cp - F.lit(0x10000)
        high = F.lit(0xD800) + F.shiftright(offset, 10)
        low = F.lit(0xDC00) + offset.bitwiseAND(F.lit(0x3FF))
        via_pair = (((acc * F.lit(31) + high).bitwiseAND(mask)) * F.lit(31) + low).bitwiseAND(mask)
        return F.when(cp < F.lit(0x10000), (acc * F.lit(31) + cp).bitwiseAND(mask)).otherwise(via_pair)

    folded = F.aggregate(code_points, F.lit(0).cast("bigint"), step)
    signed = F.when(folded >= F.lit(_TWO_31), folded - F.lit(_TWO_32)).otherwise(folded)
    scaled = signed.cast("double") * F.lit(float(factor))
    clamped = F.greatest(F.least(scaled, F.lit(_INT_MAX)), F.lit(_INT_MIN))
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text == F.lit(""), F.lit(0))
        .otherwise(clamped.cast("int"))
    )
