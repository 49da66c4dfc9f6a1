"""Headerless, comma-separated sensor readings.

Lines are split on every comma with no quoting; fields beyond the third are
ignored. A short line or a field that is not a number fails the job, so a
malformed file never loads partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Declared schema of a sensor CSV line.
SENSOR_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("temperature", T.DoubleType(), True),
    ]
)

#: Text of a whole number, and of a number with or without fraction and exponent, an infinity or NaN.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|Infinity|NaN)\z"


def parse_sensor_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse ``id,timestamp,temperature`` lines under :data:`SENSOR_CSV_SCHEMA`."""
    parts = F.split(F.col(column), ",", -1)

    def number(place: int, pattern: str, kind: T.DataType) -> Column:
        # A cast alone would also take surrounding blanks and a type letter at the end.
        text = F.get(parts, place)
        return F.when(text.rlike(pattern), text.try_cast(kind))

    parsed = lines.select(
        F.col(column).alias("_line"),
        F.get(parts, 0).alias("id"),
        number(1, WHOLE_NUMBER, T.LongType()).alias("timestamp"),
        number(2, NUMBER, T.DoubleType()).alias("temperature"),
    )
    # A filter is evaluated whichever columns the caller uses.
    whole = F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    error = F.raise_error(F.concat(F.lit("malformed sensor line: "), F.col("_line"))).cast("boolean")
    return parsed.where(F.when(whole, F.lit(True)).otherwise(error)).drop("_line")


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder or file of sensor CSV lines."""
    return parse_sensor_lines(spark.read.text(path))
