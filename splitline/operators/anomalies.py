"""Anomaly detection for race results, timing chips and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median, when

from splitline.functions.measures import reported
from splitline.functions.text import normalize_text
from splitline.functions.times import parse_date
from splitline.model import ENTRY_KEY, MAT_KEY, PASSING_KEY
from splitline.operators.course import timed_stretches
from splitline.operators.current import current_athletes, distinct_entries
from splitline.operators.groups import apply_per_group
from splitline.operators.joins import balanced_join, salted_join

FAST_PACE_SCORE = 0.7
SLOW_PACE_SCORE = 1.5
MIN_LEGS_FOR_A_LEVEL = 3


def find_out_of_order_checkpoints(timelines: DataFrame) -> DataFrame:
    """Return checkpoints timed at or before the previous timed checkpoint on the course."""
    return (
        timed_stretches(timelines)
        .filter("to_ms <= from_ms")
        .selectExpr(
            *ENTRY_KEY,
            "to_split AS split_name",
            "from_split AS prev_split",
            "to_ms AS net_time_ms",
            "from_ms AS prev_net_time_ms",
            "if(to_ms = from_ms, 'tied', 'reversed') AS fault",
        )
    )


def find_pace_outliers(
    legs: DataFrame,
    fast_threshold: float = FAST_PACE_SCORE,
    slow_threshold: float = SLOW_PACE_SCORE,
) -> DataFrame:
    """Return the known legs whose `pace_score` is below `fast_threshold` or above `slow_threshold`.

    Each leg time is divided by the median across runners on that leg to adjust for difficulty, and then
    by the runner's own median ratio to adjust for ability.
    """
    with_field_median = apply_per_group(
        legs.select(*PASSING_KEY, "leg_sec"),
        MAT_KEY,
        lambda df, groups: groups.with_median(df, "leg_sec", "field_sec"),
    )
    entry_window = Window.partitionBy(*ENTRY_KEY)
    ratio = expr("leg_sec / field_sec")
    scored = with_field_median.select(
        "*",
        reported(ratio / median(ratio).over(entry_window), "pace_score"),
        count("*").over(entry_window).alias("n_legs"),
    )
    score = col("pace_score")
    flagged = scored.withColumn(
        "flag",
        when(score < fast_threshold, "fast").when(score > slow_threshold, "slow"),
    )
    return flagged.filter(
        f"n_legs >= {MIN_LEGS_FOR_A_LEVEL} AND flag IS NOT NULL"
    ).drop("n_legs")


def find_chip_conflicts(entries: DataFrame) -> DataFrame:
    """Return the assignments of chips that are shared by multiple athletes in the same race."""
    exploded_chips = entries.selectExpr(
        "race_id", "athlete_id", "explode(chips) AS chip"
    )
    chip_assignments = (
        exploded_chips.selectExpr("race_id", "trim(chip) AS chip", "athlete_id")
        .filter("chip <> ''")
        .distinct()
    )
    shared_chips = (
        chip_assignments.groupBy("race_id", "chip")
        .agg(count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    return salted_join(chip_assignments, shared_chips, ["race_id", "chip"])


def find_category_conflicts(entries: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return entries in a women's category whose athlete is registered as male, and vice versa."""
    genders = current_athletes(athletes, "gender").withColumn(
        "gender", normalize_text("gender")
    )
    entries_with_gender = balanced_join(
        distinct_entries(entries, "bib", "category"), genders, ["athlete_id"]
    )
    return entries_with_gender.filter(
        "(category LIKE 'F-%' AND gender = 'male') OR (category LIKE 'M-%' AND gender = 'female')"
    )


def find_duplicate_athletes(athletes: DataFrame) -> DataFrame:
    """Return athlete IDs that share a normalized name and birthdate, with each group's lowest ID as `person_id`."""
    match_keys = {
        "first_name": normalize_text("first_name"),
        "surname": normalize_text("surname"),
        "birthdate": parse_date(col("birthdate")),
    }
    normalized = current_athletes(athletes, *match_keys).withColumns(match_keys)
    valid_athletes = normalized.filter(
        "first_name <> '' AND surname <> '' AND birthdate IS NOT NULL"
    )
    match_groups = valid_athletes.groupBy(*match_keys).agg(
        F.min("athlete_id").alias("person_id"), count("*").alias("n_ids")
    )
    return salted_join(
        valid_athletes, match_groups.filter("n_ids > 1"), list(match_keys)
    ).drop(*match_keys)
