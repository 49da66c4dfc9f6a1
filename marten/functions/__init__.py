"""Column-level helpers. Every function maps Columns to a Column and runs in the JVM."""

from marten.functions.codes import regsource_name
from marten.functions.json_fields import (
    int_field,
    is_json_object,
    json_text_fields,
)
from marten.functions.masking import mask_name, mask_phone, redact
from marten.functions.money import money, MONEY_TYPE, MONEY_SUM_TYPE
from marten.functions.strings import (
    java_trim,
    scaled_string_hash,
    split_pieces,
    utf16_length,
)
from marten.functions.time import day_to_iso, epoch_millis_to_ts, epoch_seconds_to_ts, parse_day

__all__ = [
    "regsource_name",
    "int_field",
    "is_json_object",
    "json_text_fields",
    "mask_name",
    "mask_phone",
    "redact",
    "money",
    "MONEY_TYPE",
    "MONEY_SUM_TYPE",
    "java_trim",
    "scaled_string_hash",
    "split_pieces",
    "utf16_length",
    "day_to_iso",
    "parse_day",
    "epoch_seconds_to_ts",
    "epoch_millis_to_ts",
]
