"""Array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<int>")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
