"""Type-checked accessors for variant columns.

Spark's casts are lenient: they coerce "7" to 7 and 1 to true. These accessors return null on a JSON type
mismatch, so an invalid field is rejected without invalidating the rest of the record.
Each takes the name of a variant column and a path such as `$.raw.times`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from splitline.functions.times import parse_date, parse_instant

# Spark type names for JSON scalars. Integers wider than 64 bits are decimals with scale 0.
_TEXT_TYPES = r"^(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"
_NUMBER_TYPES = r"^(BIGINT|DECIMAL|DOUBLE)"


def to_variant(json_column: str) -> Column:
    """Parse `json_column` into a variant, returning null for invalid JSON.

    Spark decodes variant strings with the JVM's default charset, which depends on the locale in Java 17.
    Any charset other than UTF-8 would silently corrupt names, so each executor checks it and raises an error.
    """
    # Reference the column to prevent constant folding, so the check runs on the executors.
    round_trip_sql = (
        f"""string(parse_json(concat('"é', left({json_column}, 0), '"')))"""
    )
    error_message = "Reading JSON needs UTF-8 as the default charset of every JVM: set LC_ALL=C.UTF-8"
    return expr(
        f"if({round_trip_sql} <> 'é', raise_error('{error_message}'), try_parse_json({json_column}))"
    )


def string_at(value: str, path: str) -> Column:
    return expr(_typed_get_sql(value, path, "= 'STRING'", "string"))


def text_at(value: str, path: str) -> Column:
    """Extract a string or integer as a string, since exporters use both types for ids."""
    return expr(_text_get_sql(value, path))


def texts_at(value: str, path: str) -> Column:
    """Extract an array's string and integer elements as strings, preserving order and skipping other types."""
    return expr(
        f"array_compact(transform({_variant_get_sql(value, path, 'array<variant>')}, item -> {_text_get_sql('item', '$')}))"
    )


def strings_at(value: str, path: str) -> Column:
    """Extract an array's string elements, preserving order and skipping other types."""
    string_sql = _typed_get_sql("item", "$", "= 'STRING'", "string")
    return expr(
        f"array_compact(transform({_variant_get_sql(value, path, 'array<variant>')}, item -> {string_sql}))"
    )


def bigint_at(value: str, path: str) -> Column:
    return expr(_typed_get_sql(value, path, "= 'BIGINT'", "bigint"))


def int_at(value: str, path: str) -> Column:
    return expr(_typed_get_sql(value, path, "= 'BIGINT'", "int"))


def number_at(value: str, path: str) -> Column:
    return expr(_typed_get_sql(value, path, f"RLIKE r'{_NUMBER_TYPES}'", "double"))


def boolean_at(value: str, path: str) -> Column:
    return expr(_typed_get_sql(value, path, "= 'BOOLEAN'", "boolean"))


def date_at(value: str, path: str) -> Column:
    return parse_date(expr(_variant_get_sql(value, path, "string")))


def instant_at(value: str, path: str) -> Column:
    return parse_instant(expr(_variant_get_sql(value, path, "string")))


def array_at(value: str, path: str) -> Column:
    """Extract a JSON array as an array of variants."""
    return expr(_variant_get_sql(value, path, "array<variant>"))


def object_at(value: str, path: str) -> Column:
    """Extract a JSON object as a map of variants."""
    return expr(_variant_get_sql(value, path, "map<string, variant>"))


def is_object(value: str, path: str = "$") -> Column:
    # A cast to struct succeeds only for objects; an empty struct matches any object and copies no fields.
    return expr(f"{_variant_get_sql(value, path, 'struct<>')} IS NOT NULL")


def _variant_get_sql(value: str, path: str, data_type: str) -> str:
    return f"try_variant_get({value}, '{path}', '{data_type}')"


def _typed_get_sql(value: str, path: str, type_predicate: str, data_type: str) -> str:
    return f"if(schema_of_variant({_variant_get_sql(value, path, 'variant')}) {type_predicate}, {_variant_get_sql(value, path, data_type)}, NULL)"


def _text_get_sql(value: str, path: str) -> str:
    return _typed_get_sql(value, path, f"RLIKE r'{_TEXT_TYPES}'", "string")
