"""Score and rank finishers by signals of suspected cheating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, expr, lit

from splitline.model import ENTRY_KEY
from splitline.operators.anomalies import (
    FAST_PACE_SCORE,
    find_category_conflicts,
    find_pace_outliers,
    find_duplicate_athletes,
)
from splitline.operators.cohort import finishers
from splitline.operators.course import known_legs, timed_stretches
from splitline.operators.groups import apply_per_group
from splitline.operators.joins import salted_join
from splitline.operators.proximity import find_accompanied_entries
from splitline.operators.results import dated_road_finishes, compute_progression
from splitline.workspace import materialize, run_concurrently

IMPROVEMENT_RATIO = 0.8

# Points per occurrence of each signal. Timing mats often miss honest runners, so skipped checkpoints score low.
SUSPICION_POINTS = {
    "short_cut": 5,
    "carried_chip": 4,
    "fast_leg": 3,
    "leap_in_form": 2,
    "wrong_category": 2,
    "skipped_checkpoint": 1,
}


def rank_suspects(
    entries: DataFrame, passings: DataFrame, athletes: DataFrame, timelines: DataFrame
) -> DataFrame:
    """Return each finisher's `suspicion_score` (from `SUSPICION_POINTS`), `reasons` and suspect rank in the race.

    `timelines` must include net times and clock times.
    """
    timelines = materialize(timelines)
    signals = run_concurrently(
        entries.sparkSession,
        [
            lambda: _skipped_checkpoint_signals(timelines),
            lambda: _to_signal(
                find_pace_outliers(known_legs(timelines)).filter("flag = 'fast'"),
                "fast_leg",
            ),
            lambda: _to_signal(find_accompanied_entries(timelines), "carried_chip"),
            lambda: _to_signal(
                _find_sudden_improvements(entries, passings, athletes), "leap_in_form"
            ),
            lambda: _to_signal(
                find_category_conflicts(entries, athletes), "wrong_category"
            ),
        ],
    )
    points = create_map(
        *(lit(part) for item in SUSPICION_POINTS.items() for part in item)
    )[col("reason")]
    entry_scores = (
        reduce(DataFrame.unionByName, signals)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.sum(points).alias("score"),
            expr("array_join(sort_array(collect_set(reason)), ',') AS reasons"),
        )
    )
    scored = (
        finishers(entries, passings)
        .join(entry_scores, ENTRY_KEY, "left")
        .fillna({"score": 0, "reasons": ""})
    )
    ranked = apply_per_group(
        scored.selectExpr(*ENTRY_KEY, "score", "reasons", "-score AS trust"),
        ["race_id"],
        lambda df, groups: groups.rank(df, "trust", "place"),
    )
    return ranked.selectExpr(
        "race_id",
        "int(place) AS suspect_rank",
        "athlete_id",
        "event_id",
        "score AS suspicion_score",
        "reasons",
    )


def _to_signal(df: DataFrame, reason: str) -> DataFrame:
    return df.select(*ENTRY_KEY, lit(reason).alias("reason"))


def _skipped_checkpoint_signals(timelines: DataFrame) -> DataFrame:
    """Emit one signal per skipped checkpoint, plus one if the pace across the gap is much faster than elsewhere."""
    gaps = timed_stretches(timelines).filter("to_pos - from_pos > 1")
    baseline_pace = """try_divide(net_time_ms[array_max(timed)] - net_time_ms[timed[0]] - (to_ms - from_ms),
                                   distances[array_max(timed)] - distances[timed[0]] - (to_m - from_m))"""
    is_short_cut = f"try_divide(to_ms - from_ms, to_m - from_m) < {FAST_PACE_SCORE}D * {baseline_pace}"
    skipped = "array_repeat('skipped_checkpoint', to_pos - from_pos - 1)"
    reasons = f"if({is_short_cut}, array_append({skipped}, 'short_cut'), {skipped})"
    return gaps.selectExpr(*ENTRY_KEY, f"explode({reasons}) AS reason")


def _find_sudden_improvements(
    entries: DataFrame, passings: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Find finishes much faster than the person's previous best across all of their athlete IDs."""
    finishes = salted_join(
        dated_road_finishes(entries, passings),
        find_duplicate_athletes(athletes),
        ["athlete_id"],
        "left",
    )
    person_finishes = finishes.withColumn(
        "person_id", coalesce("person_id", "athlete_id")
    )
    return compute_progression(person_finishes, "person_id").filter(
        col("ratio_to_best") < IMPROVEMENT_RATIO
    )
