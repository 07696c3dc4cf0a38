"""Segment times: the elapsed seconds between an entry's consecutive passings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    make_dt_interval,
    row_number,
    when,
)

from splitline.model import ENTRY_KEY, PASSING_KEY, START


def order_passings(passings: DataFrame) -> DataFrame:
    """Sort by entry, then in the order used to compute segments. No other step needs this global sort."""
    return passings.orderBy(*ENTRY_KEY, *_passing_order())


def with_previous_passing(passings: DataFrame) -> DataFrame:
    """Add `prev_split` and `prev_net_time_ms` from the entry's previous passing by net time."""
    window = _entry_time_window()
    return passings.withColumns(
        {
            "prev_split": lag("split_name").over(window),
            "prev_net_time_ms": lag("net_time_ms").over(window),
        }
    )


def with_first_split_flag(passings: DataFrame) -> DataFrame:
    """Add `first_split`, true on each entry's earliest passing."""
    return passings.withColumn(
        "first_split", row_number().over(_entry_time_window()) == 1
    )


def with_segment_times(passings: DataFrame, start_label: str = START) -> DataFrame:
    """Add `time_split_sec` and the `with_previous_passing` and `with_first_split_flag` columns to current passings.

    The segment time is 0 at the start, the net time on any other first passing, and otherwise the time since
    the previous passing. As a result, a start delay is subtracted from the first leg, and the segment after a
    missed checkpoint spans two legs.
    """
    elapsed = (
        col("net_time_ms") - lag("net_time_ms", default=0).over(_entry_time_window())
    ) / 1000
    segment = when(col("split_name") == start_label, 0.0).otherwise(elapsed)
    return with_first_split_flag(with_previous_passing(passings)).withColumn(
        "time_split_sec", segment
    )


def with_segment_durations(passings: DataFrame, start_label: str = START) -> DataFrame:
    """Add `prev_split` and the interval `segment`. Like `with_segment_times`, but for an interval `net_time`."""
    window = _entry_time_window("net_time")
    zero_interval = make_dt_interval()
    prev_time = when(row_number().over(window) == 1, zero_interval).otherwise(
        lag("net_time").over(window)
    )
    segment = when(col("split_name") == start_label, zero_interval).otherwise(
        col("net_time") - prev_time
    )
    return passings.withColumns(
        {"prev_split": lag("split_name").over(window), "segment": segment}
    )


def drop_start(passings: DataFrame, start_label: str = START) -> DataFrame:
    """Filter out passings at the start checkpoint, keeping rows with a null `split_name`."""
    return passings.filter(~col("split_name").eqNullSafe(start_label))


def drop_null_segments(segments: DataFrame) -> DataFrame:
    return segments.dropna(subset=["time_split_sec"])


def find_negative_segments(segments: DataFrame) -> DataFrame:
    """Return segments with a negative duration.

    Passings are ordered by time, so this finds only a negative net time on an entry's first passing.
    It cannot detect checkpoints passed out of order.
    """
    return segments.filter("time_split_sec < 0").selectExpr(
        *PASSING_KEY,
        "prev_split",
        "net_time_ms / 1000 AS net_time_sec",
        "time_split_sec",
    )


def _passing_order(time_col: str = "net_time_ms") -> list[Column]:
    return [asc_nulls_last(column) for column in (time_col, "distance_m", "split_name")]


def _entry_time_window(time_col: str = "net_time_ms") -> WindowSpec:
    return Window.partitionBy(*ENTRY_KEY).orderBy(*_passing_order(time_col))
