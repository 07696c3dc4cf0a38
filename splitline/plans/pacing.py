"""Compute runner ages, speeds and pacing statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr, percentile_approx, stddev_samp

from splitline.functions.measures import reported
from splitline.model import CHECKPOINT_KEY, ENTRY_KEY
from splitline.operators.course import Courses, known_legs
from splitline.operators.current import distinct_entries
from splitline.operators.groups import GroupOperations, apply_per_group
from splitline.operators.matrix import (
    STUDY_KILOMETRES,
    build_runner_features,
    study_matrix,
)
from splitline.operators.people import (
    attach_age,
    attach_age_and_gender,
    unreadable_birthdates,
)
from splitline.plans.inputs import read_timelines
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.sources.tables import read_tables

LEG_PERCENTILES = (1, 25, 50, 75, 99)
PERCENTILE_ACCURACY = 2_000


def age_at_race(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each entry, compute the runner's fractional age as of the race's first reading.

    Writes unparseable birthdates to the `unreadable_birthdates` table.
    """
    entries, passings, athletes = read_tables(
        spark, data_dir, "entries", "passings", "athletes"
    )
    write_table(
        unreadable_birthdates(athletes),
        resolve_output_folder(spark, data_dir, out_dir),
        "unreadable_birthdates",
    )
    entries_with_age = attach_age(distinct_entries(entries), passings, athletes)
    return entries_with_age.select(*ENTRY_KEY, "race_date", "birthdate", "age_at_race")


def speed_features(
    spark: SparkSession,
    data_dir: str,
    kilometres: Mapping[str, float] = STUDY_KILOMETRES,
) -> DataFrame:
    """Build the studies' feature table: age, a speed feature per split in `kilometres`, and speed consistency.

    The default features divide cumulative distance by segment time; use `leg_speeds` for actual speeds.
    """
    entries, passings, athletes = read_tables(
        spark, data_dir, "entries", "passings", "athletes"
    )
    return build_runner_features(
        study_matrix(entries, passings, splits=list(kilometres)),
        passings,
        athletes,
        kilometres,
    )


def leg_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual speed on every known leg of any course, and its standard deviation per entry."""
    timelines, _ = read_timelines(spark, data_dir)
    speed_stddev = stddev_samp("speed_kmh").over(Window.partitionBy(*ENTRY_KEY))
    return known_legs(timelines).select("*", reported(speed_stddev, "speed_std"))


def pacing_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median speed on each leg of each course by gender and age decade."""
    entries, passings, course_splits, athletes = read_tables(
        spark, data_dir, "entries", "passings", "course_splits", "athletes"
    )
    timelines = attach_age_and_gender(
        Courses(course_splits).timelines(entries, passings), passings, athletes
    )
    group_key = [*CHECKPOINT_KEY, "gender", "age_decade"]

    def summarize_speeds(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        agg_exprs = (
            "count(*) AS n_legs",
            "count(DISTINCT athlete_id) AS n_athletes",
            "avg(speed_kmh) AS mean_kmh",
        )
        return group_ops.summarize(df, "speed_kmh", "median_kmh", *map(expr, agg_exprs))

    legs = known_legs(timelines, "gender", "age_decade").select(
        *group_key, "athlete_id", "speed_kmh"
    )
    return apply_per_group(legs, group_key, summarize_speeds)


def approx_leg_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate time percentiles for each leg of each course, for use as plausibility bounds.

    Uses a mergeable sketch with a relative rank error of at most 1 / `PERCENTILE_ACCURACY`.
    """
    timelines, _ = read_timelines(spark, data_dir)
    percentiles = percentile_approx(
        "leg_sec", [p / 100 for p in LEG_PERCENTILES], PERCENTILE_ACCURACY
    )
    leg_stats = (
        known_legs(timelines)
        .groupBy(*CHECKPOINT_KEY)
        .agg(count("*").alias("n_legs"), percentiles.alias("estimates"))
    )
    return leg_stats.selectExpr(
        *CHECKPOINT_KEY,
        "n_legs",
        *(f"estimates[{i}] AS p{p:02d}_sec" for i, p in enumerate(LEG_PERCENTILES)),
    )
