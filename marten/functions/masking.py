"""Masks for personal data. Lengths and positions count Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement text for a password, whatever it was.
REDACTED = "******"


def mask_name(name: Column) -> Column:
    """First character followed by ``xx``; NULL for a NULL or empty name."""
    return F.when(
        F.char_length(name) >= 1, F.concat(F.substring(name, 1, 1), F.lit("xx"))
    )


def mask_phone(phone: Column) -> Column:
    """Characters 1-3, five stars, characters 8-11; NULL below 11 characters."""
    return F.when(
        F.char_length(phone) >= 11,
        F.concat(F.substring(phone, 1, 3), F.lit("*****"), F.substring(phone, 8, 4)),
    )


def redact() -> Column:
    """Constant replacement, whatever the input."""
    return F.lit(REDACTED)
