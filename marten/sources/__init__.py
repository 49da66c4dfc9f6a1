"""Readers for raw tables, delimited text and topic-shaped messages."""

from marten.sources.tables import read_table, stream_table, table_path
from marten.sources.delimited import parse_sensor_lines, read_sensor_csv, SENSOR_CSV_SCHEMA

__all__ = [
    "read_table",
    "stream_table",
    "table_path",
    "parse_sensor_lines",
    "read_sensor_csv",
    "SENSOR_CSV_SCHEMA",
]
