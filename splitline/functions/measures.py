"""Speed, standard deviation and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

REPORT_DECIMALS = 6


def speed_kmh(kilometres: Column | float, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the time is null or zero."""
    return try_divide(lit(kilometres), seconds / 3600)


def speed_stddev(speeds: str) -> Column:
    """Return the sample standard deviation of the non-null values in array `speeds`, or null if fewer than two."""
    non_null = f"array_compact({speeds})"
    return expr(f"""if(size({non_null}) < 2, NULL, aggregate(
              {non_null}, 0D, (total, v) -> total + v / size({non_null}),
              mean -> sqrt(aggregate({non_null}, 0D, (squares, v) -> squares + (v - mean) * (v - mean))
                           / (size({non_null}) - 1))))""")


def abs_error(actual: Column, predicted: Column) -> Column:
    return F.abs(predicted - actual)


def reported(value: Column | str, name: str | None = None) -> Column:
    """Round `value` to `REPORT_DECIMALS`. A column passed by name keeps that name by default."""
    return F.round(value, REPORT_DECIMALS).alias(name or value)
