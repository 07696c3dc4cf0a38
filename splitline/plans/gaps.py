"""Jobs that count missing checkpoint times, attribute them to timing mats and impute them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from splitline.functions.measures import reported
from splitline.model import ENTRY_KEY, PASSING_KEY
from splitline.operators import gaps
from splitline.operators.corrections import (
    validate_time_corrections,
    get_latest_corrections,
)
from splitline.operators.course import Courses, missing_runs, missing_split_stats
from splitline.operators.knn import DEFAULT_K
from splitline.operators.low_rank import complete_low_rank
from splitline.plans.inputs import read_timelines
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.sources.tables import read_tables
from splitline.workspace import materialize


def missing_split_recount(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List entries whose missing-split counters, used for cohort selection, don't match their passings.

    Writes all entries to `entries` with recomputed counters, preserving the originals as `stored_missing`
    and `stored_longest_run`.
    """
    entries, passings, course_splits = read_tables(
        spark, data_dir, "entries", "passings", "course_splits"
    )
    stats = missing_split_stats(Courses(course_splits).timelines(entries, passings))
    recounted = entries.distinct().join(
        stats.select(*ENTRY_KEY, "n_missing", "longest_run"), ENTRY_KEY, "left"
    )
    corrected = recounted.withColumns(
        {
            "stored_missing": col("splits_missing"),
            "stored_longest_run": col("max_consecutive_splits_missing"),
            "splits_missing": zeroifnull("n_missing"),
            "max_consecutive_splits_missing": zeroifnull("longest_run"),
        }
    )
    written = write_table(
        corrected.drop("n_missing", "longest_run"),
        resolve_output_folder(spark, data_dir, out_dir),
        "entries",
    )
    counters = written.selectExpr(
        *ENTRY_KEY,
        "stored_missing",
        "stored_longest_run",
        "splits_missing AS n_missing",
        "max_consecutive_splits_missing AS longest_run",
    )
    return counters.filter(
        "NOT (stored_missing <=> n_missing AND stored_longest_run <=> longest_run)"
    )


def missing_split_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entry's runs of consecutive missing checkpoints.

    Run types are `inner` (missed reading), `trailing` (did not finish), `whole` (did not start) and
    `leading` (missed start reading).
    """
    timelines, _ = read_timelines(spark, data_dir)
    return missing_runs(timelines)


def checkpoint_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each timing mat's miss rate among runners known to have passed it."""
    timelines, _ = read_timelines(spark, data_dir)
    return gaps.compute_miss_rates(timelines)


def mat_outages(
    spark: SparkSession, data_dir: str, min_silence_sec: int = 60, min_unread: int = 2
) -> DataFrame:
    """Find intervals in which a timing mat recorded no readings while runners were crossing it."""
    timelines, _ = read_timelines(spark, data_dir, ["raw_time"])
    return gaps.detect_outages(timelines, min_silence_sec, min_unread)


def impute_missing_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Impute finishers' missing leg times from the k most similar finishers in the same event.

    Writes all finishers' legs to `legs`, flagging estimates with `is_imputed`.
    """
    timelines, courses = read_timelines(spark, data_dir)
    legs = materialize(gaps.finisher_legs(timelines))
    observed = legs.selectExpr(
        *ENTRY_KEY, "posexplode(seconds) AS (position, leg_sec)", "false AS is_imputed"
    )
    imputed = gaps.impute_legs(legs, courses.max_legs, k).selectExpr(
        *ENTRY_KEY,
        "position",
        "imputed_sec AS leg_sec",
        "true AS is_imputed",
        "n_donors",
    )
    combined = observed.filter("leg_sec IS NOT NULL").unionByName(
        imputed, allowMissingColumns=True
    )
    written = write_table(
        courses.name_legs(combined),
        resolve_output_folder(spark, data_dir, out_dir),
        "legs",
    )
    return written.filter("is_imputed").selectExpr(
        *PASSING_KEY, "n_donors", "leg_sec AS imputed_sec"
    )


def iterative_imputation(
    spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 10
) -> DataFrame:
    """Impute finishers' missing legs by low-rank approximation over all races on a course, without a KNN search."""
    timelines, courses = read_timelines(spark, data_dir)
    estimates = complete_low_rank(
        gaps.finisher_legs(timelines), courses.max_legs, rank, iterations
    )
    return courses.name_legs(estimates).select(*PASSING_KEY, "imputed_sec")


def interpolate_missing_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing checkpoint times by linear interpolation between the runner's adjacent readings."""
    timelines, _ = read_timelines(spark, data_dir)
    return gaps.interpolate_passings(timelines).select(
        *PASSING_KEY, "from_split", "to_split", "net_time_sec"
    )


def reconstruct_missing_passings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert imputed legs to checkpoint times consistent with the readings on either side of each gap.

    Writes observed and estimated times to `checkpoint_times`, flagging estimates with `is_estimated`.
    """
    timelines, courses = read_timelines(spark, data_dir)
    timelines = materialize(timelines)
    columns = [*PASSING_KEY, "from_split", "to_split", "method", "net_time_sec"]
    estimated = gaps.reconstruct_passings(timelines, courses.max_legs).selectExpr(
        *columns, "true AS is_estimated"
    )
    observed = timelines.selectExpr(
        "*", "posexplode(labels) AS (position, split_name)"
    ).selectExpr(
        *PASSING_KEY,
        "net_time_ms[position] / 1000 AS net_time_sec",
        "false AS is_estimated",
    )
    combined = estimated.unionByName(
        observed.filter("net_time_sec IS NOT NULL"), allowMissingColumns=True
    )
    written = write_table(
        combined, resolve_output_folder(spark, data_dir, out_dir), "checkpoint_times"
    )
    return written.filter("is_estimated").select(*columns)


def manual_times_vs_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reconstructed times with timekeepers' manual corrections for the same missed checkpoints."""
    entries, passings, course_splits, issues, issue_times = read_tables(
        spark, data_dir, "entries", "passings", "course_splits", "issues", "issue_times"
    )
    courses = Courses(course_splits)
    timelines = courses.timelines(entries, passings, ["net_time_ms", "time_ms"])
    # Manual corrections are gun times, so add the runner's start delay to the net time estimate.
    estimates = gaps.reconstruct_passings(timelines, courses.max_legs).selectExpr(
        *PASSING_KEY,
        "method",
        "net_time_sec + (get(time_ms, from_pos) - from_ms) / 1000 AS estimate_sec",
    )
    manual = get_latest_corrections(
        validate_time_corrections(issues, issue_times, entries, course_splits)
    )
    comparison = (
        estimates.join(manual, PASSING_KEY)
        .filter("estimate_sec IS NOT NULL")
        .selectExpr(
            *PASSING_KEY,
            "issue_no",
            "method",
            "estimate_sec",
            "new_time_ms / 1000 AS manual_sec",
        )
    )
    return comparison.select(
        "*", reported(expr("estimate_sec - manual_sec"), "diff_sec")
    )
