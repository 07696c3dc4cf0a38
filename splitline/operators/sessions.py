"""Sessionize the timekeepers' issue log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from splitline.functions.times import MICROS_PER_SECOND
from splitline.operators.joins import salted_join

MAX_PAUSE_SEC = 30 * 60


def sessionize_issues(
    issues: DataFrame, max_pause_sec: int = MAX_PAUSE_SEC
) -> DataFrame:
    """Aggregate each race's issues into sessions, split by inactivity gaps longer than `max_pause_sec`.

    Issues are grouped into time buckets of `max_pause_sec`, so a bucket never spans two sessions. The window
    then sorts only the buckets, regardless of how many issues a race has.
    """
    max_pause_us = max_pause_sec * MICROS_PER_SECOND
    bucketed = issues.selectExpr(
        "*", f"floor(unix_micros(logged_at) / {max_pause_us}) AS slot"
    )
    bucket_bounds = bucketed.groupBy("race_id", "slot").agg(
        expr("unix_micros(min(logged_at)) AS opens"),
        expr("unix_micros(max(logged_at)) AS closes"),
    )
    window = Window.partitionBy("race_id").orderBy("slot")
    with_gaps = bucket_bounds.withColumn(
        "pause", col("opens") - lag("closes").over(window)
    )
    session_ids = with_gaps.select(
        "race_id",
        "slot",
        expr(f"count_if(pause > {max_pause_us})").over(window).alias("session"),
    )
    aggregates = (
        "min(logged_at) AS first_at",
        "max(logged_at) AS last_at",
        "count(*) AS n_issues",
        "count_if(is_time_issue) AS n_time_issues",
        "count(DISTINCT athlete_id) AS n_athletes",
    )
    sessionized = salted_join(bucketed, session_ids, ["race_id", "slot"])
    return (
        sessionized.groupBy("race_id", "session")
        .agg(*map(expr, aggregates))
        .drop("session")
    )
