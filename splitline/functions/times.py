"""Duration, date and age expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    make_dt_interval,
    raise_error,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY
UNKNOWN_DECADE = -1

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_INSTANT = _DATE + r"T\d{2}:\d{2}:\d{2}\.\d{3}Z"


def duration_to_seconds(duration: Column) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return _to_decimal_seconds(duration).cast("double")


def format_duration(duration: Column) -> Column:
    """A day-time interval to the nearest millisecond, like `-00:01:01.500`. The hours go on beyond 24."""
    total_millis = F.round(_to_decimal_seconds(duration) * 1000).cast("bigint")
    hours, minutes, seconds = (
        floor(F.abs(total_millis) / unit_millis)
        for unit_millis in (3_600_000, 60_000, 1000)
    )
    formatted = format_string(
        "%02d:%02d:%02d.%03d",
        hours,
        minutes % 60,
        seconds % 60,
        F.abs(total_millis) % 1000,
    )
    return when(total_millis < 0, concat(lit("-"), formatted)).when(
        total_millis >= 0, formatted
    )


def seconds_to_duration(seconds: Column) -> Column:
    """Convert fractional seconds to a day-time interval with microsecond precision."""
    return make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a date in exact yyyy-MM-dd format. Invalid input returns null, or raises if `strict`."""
    return _parse(text, _DATE, "date", strict)


def parse_instant(text: Column, strict: bool = False) -> Column:
    """A real instant written like 2024-03-17T08:00:00.000Z. Other text gives null, or an error if `strict`."""
    return _parse(text, _INSTANT, "timestamp_ltz", strict)


def age_in_years(as_of: Column, birthdate: Column) -> Column:
    """Return the age at `as_of` in fractional 365.25-day years, measured from midnight UTC on `birthdate`."""
    birth_epoch_seconds = unix_date(birthdate).cast("bigint") * SECONDS_PER_DAY
    return (
        unix_micros(as_of) / MICROS_PER_SECOND - birth_epoch_seconds
    ) / SECONDS_PER_YEAR


def age_decade(age: Column) -> Column:
    """Bucket `age` into 0, 10, ... 90, or `UNKNOWN_DECADE` if it is null or outside the plausible range."""
    return (
        when((age >= 0) & (age < 100), floor(age / 10) * 10)
        .otherwise(UNKNOWN_DECADE)
        .cast("int")
    )


def _to_decimal_seconds(duration: Column) -> Column:
    return duration.cast("interval second").cast("decimal(20,6)")


def _parse(text: Column, pattern: str, data_type: str, strict: bool) -> Column:
    parsed = when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit(f"Not a {data_type}: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))
