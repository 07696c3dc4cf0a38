"""Integrity checks for invalid readings, suspicious registrations and possible cheating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from splitline.operators import anomalies, incidents, proximity, reading_faults
from splitline.operators.anomalies import FAST_PACE_SCORE, SLOW_PACE_SCORE
from splitline.operators.cohort import filter_race
from splitline.operators.course import Courses, known_legs
from splitline.operators.reading_faults import CLOCK_TOLERANCE_SEC
from splitline.operators.suspects import rank_suspects
from splitline.plans.inputs import read_timelines
from splitline.sources.sinks import (
    resolve_output_folder,
    read_sharded,
    write_sharded,
    write_table,
)
from splitline.sources.tables import read_table, read_tables

WORKLIST_SCHEMA = """athlete_id string, race_id string, event_id string, check_name string, subject string,
    n_answers bigint, issue_no bigint"""


def out_of_order_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoint times that don't increase along the course."""
    timelines, _ = read_timelines(spark, data_dir)
    return anomalies.find_out_of_order_checkpoints(timelines)


def clock_faults(
    spark: SparkSession, data_dir: str, tolerance_sec: float = CLOCK_TOLERANCE_SEC
) -> DataFrame:
    """Find clock times that conflict with the gun time or postdate their arrival, and the impact on each timing mat."""
    return reading_faults.find_clock_anomalies(
        *read_tables(spark, data_dir, "entries", "passings"), tolerance_sec
    )


def stray_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that match no entry's course, with each one's likely match and whether it would fill a gap."""
    return reading_faults.find_unmatched_passings(
        *read_tables(spark, data_dir, "entries", "passings", "course_splits")
    )


def odd_pace_legs(
    spark: SparkSession,
    data_dir: str,
    fast: float = FAST_PACE_SCORE,
    slow: float = SLOW_PACE_SCORE,
) -> DataFrame:
    """Flag legs whose pace is an outlier relative to the runner's baseline, adjusted for leg difficulty."""
    timelines, _ = read_timelines(spark, data_dir)
    return anomalies.find_pace_outliers(known_legs(timelines), fast, slow)


def carried_chip_pairs(
    spark: SparkSession, data_dir: str, max_gap_sec: float = 1.0, min_shared: int = 4
) -> DataFrame:
    """Find pairs of entries that cross every timing mat together, a sign that one runner carried both chips."""
    timelines, _ = read_timelines(spark, data_dir, ["raw_time"])
    return proximity.find_close_pairs(timelines, max_gap_sec, min_shared)


def running_packs(
    spark: SparkSession, data_dir: str, max_gap_sec: float = 3.0, n_checkpoints: int = 3
) -> DataFrame:
    """Find groups who ran together, to distinguish pace groups from one runner carrying several chips."""
    timelines, _ = read_timelines(spark, data_dir, ["raw_time"])
    return proximity.detect_packs(timelines, max_gap_sec, n_checkpoints)


def shared_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chips assigned to more than one athlete in the same race."""
    return anomalies.find_chip_conflicts(read_table(spark, data_dir, "entries"))


def gender_category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries whose category conflicts with the registered gender, suggesting a bib swap or a data error."""
    return anomalies.find_category_conflicts(
        *read_tables(spark, data_dir, "entries", "athletes")
    )


def duplicate_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate athletes: different IDs with the same name and birthdate."""
    return anomalies.find_duplicate_athletes(read_table(spark, data_dir, "athletes"))


def cheating_suspect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each race's finishers by cheating indicators, with reasons, so officials can prioritise reviews.

    The indicators are missed checkpoints, shortcuts across them, unusually fast legs, a chip that moves with
    another, a large improvement on past results, and a gender/category mismatch. None is proof of cheating.
    """
    entries, passings, course_splits, athletes = read_tables(
        spark, data_dir, "entries", "passings", "course_splits", "athletes"
    )
    timelines = Courses(course_splits).timelines(
        entries, passings, ["net_time_ms", "raw_time"]
    )
    return rank_suspects(entries, passings, athletes, timelines)


def incident_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the reading and registration checks, and use the issue log to classify findings as open or resolved.

    Writes the findings to `worklist`, which `read_stored_worklist` can read by race, and the open and resolved
    counts per race and check to `worklist_summary`.
    """
    entries, passings, course_splits, athletes = read_tables(
        spark, data_dir, "entries", "passings", "course_splits", "athletes"
    )
    issue_tables = read_tables(
        spark, data_dir, "issues", "issue_data", "issue_events", "issue_times"
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    timelines = Courses(course_splits).timelines(
        entries, passings, entry_columns=["entry_status"]
    )
    findings = incidents.build_worklist(
        incidents.run_integrity_checks(timelines, entries, athletes),
        incidents.aggregate_resolutions(*issue_tables),
    )
    write_sharded(
        findings, f"{folder}/worklist.parquet", "race_id", ["n_answers", "check_name"]
    )

    worklist = read_stored_worklist(spark, folder)
    count_exprs = (
        "count_if(n_answers = 0) AS n_open",
        "count_if(n_answers > 0) AS n_answered",
    )
    write_table(
        worklist.groupBy("race_id", "check_name").agg(*map(expr, count_exprs)),
        folder,
        "worklist_summary",
    )
    return worklist


def read_stored_worklist(
    spark: SparkSession, out_dir: str, race_id: str | None = None
) -> DataFrame:
    """Read the worklist that `incident_worklist` wrote to `out_dir`, optionally filtered to one race."""
    return filter_race(
        read_sharded(spark, f"{out_dir}/worklist.parquet", WORKLIST_SCHEMA, race_id),
        race_id,
    )
