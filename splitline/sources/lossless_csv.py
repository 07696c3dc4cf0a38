"""Gzip CSV reader and writer with lossless round trips.

Nested values are serialized as JSON and timestamps keep microsecond precision. Null is written as an
empty field, and the empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DayTimeIntervalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from splitline.functions.times import duration_to_seconds, seconds_to_duration
from splitline.sources import storage

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_gzip(df: DataFrame, path: str) -> None:
    """Write a folder of gzip CSV files, each with a header. Durations are written as seconds."""
    encoded = {}
    for field in df.schema:
        if _is_nested(field.dataType):
            encoded[field.name] = to_json(_quoted_column(field), _TIMESTAMP_OPTIONS)
        elif isinstance(field.dataType, DayTimeIntervalType):
            encoded[field.name] = duration_to_seconds(_quoted_column(field))
    options = {
        "compression": "gzip",
        **_CSV_OPTIONS,
        **_KEEP_WHITESPACE_OPTIONS,
        **_TIMESTAMP_OPTIONS,
    }
    df.withColumns(encoded).write.mode("overwrite").options(**options).csv(path)


def read_csv_gzip(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv_gzip`, given the original table's schema."""
    decoded = {}
    for field in schema:
        if _is_nested(field.dataType):
            decoded[field.name] = from_json(
                _quoted_column(field), field.dataType, _TIMESTAMP_OPTIONS
            )
        elif isinstance(field.dataType, DayTimeIntervalType):
            decoded[field.name] = seconds_to_duration(_quoted_column(field)).cast(
                field.dataType
            )
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in decoded else f.dataType)
            for f in schema
        ]
    )
    # Empty fields are read as `nullValue`. Its default of "" would also turn quoted empty strings
    # into nulls, so use a sentinel that never occurs in the data.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        **_CSV_OPTIONS,
        **_KEEP_WHITESPACE_OPTIONS,
    }
    return (
        spark.read.schema(csv_schema)
        .options(**options)
        .csv(storage.literal_glob(path))
        .withColumns(decoded)
    )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, MapType, StructType))


def _quoted_column(field: StructField) -> Column:
    return col(f"`{field.name}`")
