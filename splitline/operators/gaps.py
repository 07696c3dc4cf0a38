"""Impute missing checkpoint times, and derive timing mat miss rates and outages from missed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lag

from splitline.functions.times import MICROS_PER_SECOND
from splitline.model import ENTRY_KEY, EVENT_KEY, FINISH, MAT_KEY
from splitline.operators.course import (
    clock_micros,
    leg_seconds,
    reading_at,
    timed_positions,
    timed_stretches,
)
from splitline.operators.joins import balanced_join
from splitline.operators.knn import (
    DEFAULT_K,
    estimate_missing_values,
    collect_imputations_by_entry,
)
from splitline.workspace import materialize


def finisher_legs(timelines: DataFrame) -> DataFrame:
    """Return entries that have a finish time and at least one known leg, with leg times in the array `seconds`."""
    finishers = timelines.filter(reading_at(FINISH).isNotNull()).select(
        *ENTRY_KEY, leg_seconds().alias("seconds")
    )
    return finishers.filter("array_max(seconds) IS NOT NULL")


def impute_legs(legs: DataFrame, max_legs: int, k: int = DEFAULT_K) -> DataFrame:
    """Impute the missing leg times in `finisher_legs` from the nearest neighbours in the same event."""
    return estimate_missing_values(legs, EVENT_KEY, max_legs, k)


def interpolate_passings(timelines: DataFrame) -> DataFrame:
    """Return one row per untimed checkpoint between two timed ones, interpolating `net_time_sec` by distance."""
    gaps = timed_stretches(timelines).filter(
        "to_pos - from_pos > 1 AND to_ms > from_ms AND to_m > from_m"
    )
    return gaps.selectExpr(
        "*", "explode(sequence(from_pos + 1, to_pos - 1)) AS position"
    ).selectExpr(
        "*",
        "labels[position] AS split_name",
        "(from_ms + (to_ms - from_ms) * (distances[position] - from_m) / (to_m - from_m)) / 1000 AS net_time_sec",
    )


def reconstruct_passings(timelines: DataFrame, max_legs: int) -> DataFrame:
    """Refine `interpolate_passings` by allocating each gap's time in proportion to its imputed leg times.

    `method` is `knn` if every leg in the gap was imputed; otherwise it falls back to `distance`.
    """
    timelines = materialize(timelines)
    imputations = collect_imputations_by_entry(
        impute_legs(finisher_legs(timelines), max_legs)
    )

    def sum_imputed_legs(end_col: str) -> str:
        return f"aggregate(sequence(from_pos, {end_col} - 1), 0D, (total, leg) -> total + fills[leg])"

    gaps = interpolate_passings(timelines).join(imputations, ENTRY_KEY, "left")
    with_share = gaps.selectExpr(
        "*", f"{sum_imputed_legs('position')} / {sum_imputed_legs('to_pos')} AS share"
    )
    return with_share.withColumns(
        {
            "method": expr("if(share IS NULL, 'distance', 'knn')"),
            "net_time_sec": expr(
                "coalesce((from_ms + (to_ms - from_ms) * share) / 1000, net_time_sec)"
            ),
        }
    )


def compute_miss_rates(timelines: DataFrame) -> DataFrame:
    """Compute each mat's read counts and miss rate. A miss is an entry not timed there but timed at a later mat."""
    with_last_timed = timelines.withColumn("last_timed", array_max(timed_positions()))
    checkpoints = with_last_timed.selectExpr(
        "*", "posexplode(labels) AS (position, split_name)"
    )
    counts = checkpoints.groupBy(*MAT_KEY).agg(
        expr("count(*) AS n_entries"),
        expr("count(net_time_ms[position]) AS n_timed"),
        expr(
            "count_if(net_time_ms[position] IS NULL AND position < last_timed) AS n_missed"
        ),
    )
    return counts.selectExpr(
        "*", "try_divide(n_missed, n_missed + n_timed) AS miss_rate"
    )


def detect_outages(
    timelines: DataFrame, min_gap_sec: int = 60, min_missed_reads: int = 2
) -> DataFrame:
    """Find gaps in each mat's reads longer than `min_gap_sec` during which at least `min_missed_reads` runners crossed.

    Time is split into buckets as long as the minimum gap, so no outage fits inside one bucket. Reads
    and missed crossings are pre-aggregated per bucket, so only the buckets need sorting, and their
    count depends on the race's duration rather than on the number of runners.
    """
    min_gap_micros = min_gap_sec * MICROS_PER_SECOND
    clock_times = materialize(
        timelines.select(
            *EVENT_KEY, "labels", "distances", clock_micros().alias("clock")
        )
    )
    checkpoints = clock_times.selectExpr("*", "posexplode(labels) AS (i, split_name)")
    bucket_expr = f"floor(instant / {min_gap_micros}) AS slot"
    bucket_key = [*MAT_KEY, "slot"]

    reads = (
        checkpoints.selectExpr(*MAT_KEY, "clock[i] AS instant")
        .filter("instant IS NOT NULL")
        .selectExpr("*", bucket_expr)
    )
    read_buckets = reads.groupBy(*bucket_key).agg(
        F.min("instant").alias("first_read"), F.max("instant").alias("last_read")
    )
    buckets = (
        balanced_join(
            _estimate_missed_crossings(checkpoints).selectExpr("*", bucket_expr),
            read_buckets,
            bucket_key,
            "left",
        )
        .unionByName(read_buckets, allowMissingColumns=True)
        .groupBy(*bucket_key, "first_read", "last_read")
        .agg(
            expr("count_if(first_read IS NULL OR instant < first_read) AS n_early"),
            expr("count_if(instant > last_read) AS n_late"),
        )
    )

    mat_window = Window.partitionBy(*MAT_KEY).orderBy("slot")
    n_before_reads = expr("sum(n_early + n_late)").over(mat_window) - col("n_late")
    active_buckets = buckets.withColumn("n_before_reads", n_before_reads).filter(
        "first_read IS NOT NULL"
    )
    read_gaps = active_buckets.withColumns(
        {
            "previous_read": lag("last_read").over(mat_window),
            "n_unread": col("n_before_reads") - lag("n_before_reads").over(mat_window),
        }
    )
    return read_gaps.filter(
        f"first_read - previous_read > {min_gap_micros} AND n_unread >= {min_missed_reads}"
    ).selectExpr(
        *MAT_KEY,
        "timestamp_micros(previous_read) AS silent_from",
        "timestamp_micros(first_read) AS silent_until",
        "n_unread",
    )


def _estimate_missed_crossings(checkpoints: DataFrame) -> DataFrame:
    """Interpolate missed crossing times by distance, to the millisecond, for runners read at both adjacent mats."""
    missed_reads = checkpoints.filter("clock[i] IS NULL").selectExpr(
        *MAT_KEY,
        "get(clock, i - 1) AS left_at",
        "get(clock, i + 1) - get(clock, i - 1) AS elapsed",
        "distances[i] - get(distances, i - 1) AS covered_m",
        "get(distances, i + 1) - get(distances, i - 1) AS span_m",
    )
    # Using an offset from the millisecond of `left_at` keeps the doubles small enough to round halves exactly.
    offset_ms = "floor((pmod(left_at, 1000) + try_divide(elapsed * covered_m, span_m)) / 1000 + 0.5D)"
    return missed_reads.filter("elapsed > 0 AND span_m > 0").selectExpr(
        *MAT_KEY, f"left_at - pmod(left_at, 1000) + 1000 * {offset_ms} AS instant"
    )
