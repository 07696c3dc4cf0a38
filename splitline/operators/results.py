"""Rankings and personal bests. Tied times share a rank and leave a gap after it, as in SQL `RANK`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, struct, when

from splitline.model import (
    ENTRY_KEY,
    EVENT_KEY,
    MAT_KEY,
    PASSING_KEY,
    ROAD_KINDS,
    STAGE,
    START,
)
from splitline.operators.cohort import finishers, is_placeable
from splitline.operators.current import distinct_entries
from splitline.operators.groups import (
    GroupOperations,
    RunningAggregate,
    apply_per_group,
)
from splitline.operators.joins import salted_join
from splitline.operators.people import attach_race_date


def event_results(entries: DataFrame, passings: DataFrame) -> DataFrame:
    """Rank each event's finishers by gun time (overall and per category) and by net time."""

    def add_ranks(df: DataFrame, groups: GroupOperations) -> DataFrame:
        df = groups.totals(df, winning_ms=F.min("time_ms"))
        df = groups.rank(df, "time_ms", "overall_rank")
        df = groups.rank(df, "valid_net_ms", "net_rank")
        return groups.within("category").rank(df, "time_ms", "category_rank")

    finishes = finishers(entries, passings, "category").selectExpr(
        "*", "if(net_time_ms > 0, net_time_ms, NULL) AS valid_net_ms"
    )
    return apply_per_group(finishes, EVENT_KEY, add_ranks).selectExpr(
        *ENTRY_KEY,
        "category",
        "time_ms",
        "net_time_ms",
        "int(overall_rank) AS overall_rank",
        "if(category IS NULL, NULL, int(category_rank)) AS category_rank",
        "int(net_rank) AS net_rank",
        "time_ms - winning_ms AS gap_ms",
    )


def final_results(
    entries: DataFrame, finish_times: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the first non-null `time_ms` across `finish_times`, and its `time_source`, to deduplicated entries.

    Finishers also get their overall rank, category rank and gap to the winner.
    """

    def add_ranks(df: DataFrame, groups: GroupOperations) -> DataFrame:
        df = groups.rank(
            groups.totals(df, winning_ms=F.min("finish_ms")),
            "finish_ms",
            "overall_rank",
        )
        return groups.within("category").rank(df, "finish_ms", "category_rank")

    joined = entries
    for source, times in finish_times.items():
        candidate = struct("time_ms", lit(source).alias("time_source")).alias(source)
        joined = joined.join(
            times.filter("time_ms IS NOT NULL").select(*ENTRY_KEY, candidate),
            ENTRY_KEY,
            "left",
        )
    resolved = joined.withColumn("chosen", coalesce(*finish_times)).select(
        *entries.columns, "chosen.*"
    )
    results = resolved.withColumn(
        "finish_ms", when(is_placeable() & (col("time_ms") > 0), col("time_ms"))
    )
    return apply_per_group(results, EVENT_KEY, add_ranks).selectExpr(
        *resolved.columns,
        "int(overall_rank) AS overall_rank",
        "if(category IS NULL, NULL, int(category_rank)) AS category_rank",
        "finish_ms - winning_ms AS gap_ms",
    )


def places_on_course(timelines: DataFrame) -> DataFrame:
    """Rank entries by net time at each checkpoint after the start, with places gained since their previous one."""
    checkpoints = timelines.selectExpr(
        "*", "posexplode(labels) AS (position, split_name)"
    ).selectExpr(*PASSING_KEY, "position", "net_time_ms[position] AS net_time_ms")
    ranked = apply_per_group(
        checkpoints.filter(f"net_time_ms > 0 AND split_name <> '{START}'"),
        MAT_KEY,
        lambda df, groups: groups.rank(
            groups.totals(df, n_timed=count("*")), "net_time_ms", "place"
        ),
    )
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("position")
    return ranked.withColumn(
        "previous_place", lag("place").over(entry_window)
    ).selectExpr(
        *PASSING_KEY,
        "net_time_ms",
        "int(place) AS place",
        "n_timed",
        "int(previous_place - place) AS places_gained",
    )


def general_standings(entries: DataFrame, passings: DataFrame) -> DataFrame:
    """Return each rider's total time in a stage race. Only riders who completed every stage are ranked."""

    def add_ranks(df: DataFrame, groups: GroupOperations) -> DataFrame:
        df = df.selectExpr(
            "*", "if(n_completed = n_stages, total_ms, NULL) AS ranked_ms"
        )
        return groups.rank(
            groups.totals(df, winning_ms=F.min("ranked_ms")),
            "ranked_ms",
            "general_rank",
        )

    stage_entries = entries.filter(col("event_std") == STAGE)
    stage_results = distinct_entries(stage_entries).join(
        finishers(stage_entries, passings), ENTRY_KEY, "left"
    )
    rider_totals = stage_results.groupBy("race_id", "athlete_id").agg(
        expr("int(count(time_ms)) AS n_completed"), expr("sum(time_ms) AS total_ms")
    )
    stage_counts = stage_entries.groupBy("race_id").agg(
        expr("int(count(DISTINCT event_id)) AS n_stages")
    )
    return apply_per_group(
        salted_join(rider_totals, stage_counts, ["race_id"]), ["race_id"], add_ranks
    ).selectExpr(
        "race_id",
        "athlete_id",
        "n_stages",
        "n_completed",
        "total_ms",
        "int(general_rank) AS general_rank",
        "ranked_ms - winning_ms AS gap_ms",
    )


def dated_road_finishes(entries: DataFrame, passings: DataFrame) -> DataFrame:
    """Return half-marathon and marathon finishes that have a positive net time and a `race_date`."""
    finishes = finishers(
        entries.filter(col("event_std").isin(*ROAD_KINDS)), passings, "event_std"
    )
    return attach_race_date(
        finishes.filter("net_time_ms > 0").drop("time_ms"), passings
    ).filter("race_date IS NOT NULL")


def compute_progression(
    finishes: DataFrame, person_col: str = "athlete_id"
) -> DataFrame:
    """Compare each finish from `dated_road_finishes` with earlier finishes for the same `person_col` and distance."""
    order_by = ["race_date", "race_id", "event_id", "athlete_id"]

    def add_prior_stats(df: DataFrame, groups: GroupOperations) -> DataFrame:
        return groups.preceding(
            df,
            order_by,
            n_before=RunningAggregate.sum(lit(1)),
            previous=RunningAggregate.max(struct(*order_by, "net_time_ms")),
            best_before_ms=RunningAggregate.min("net_time_ms"),
        )

    return apply_per_group(
        finishes, [person_col, "event_std"], add_prior_stats
    ).selectExpr(
        *ENTRY_KEY,
        "event_std",
        "race_date",
        "int(coalesce(n_before, 0) + 1) AS finish_no",
        "net_time_ms",
        "previous.net_time_ms AS prev_net_ms",
        "best_before_ms",
        "net_time_ms / best_before_ms AS ratio_to_best",
        "coalesce(net_time_ms < best_before_ms, true) AS is_personal_best",
    )
