"""Compute race results, checkpoint positions and athlete progression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitline.model import FINISH
from splitline.operators import corrections, results
from splitline.operators.cohort import filter_race, finish_passings
from splitline.plans.inputs import read_timelines
from splitline.sources import correction_logs
from splitline.sources.sinks import (
    resolve_output_folder,
    read_sharded,
    write_parquet,
    write_sharded,
)
from splitline.sources.tables import read_tables
from splitline.workspace import materialize

RESULTS_SCHEMA = """athlete_id string, race_id string, event_id string, category string, time_ms bigint,
    net_time_ms bigint, overall_rank int, category_rank int, net_rank int, gap_ms bigint"""
OFFICIAL_SCHEMA = """athlete_id string, race_id string, event_id string, category string, entry_status string,
    team string, time_ms bigint, time_source string, overall_rank int, category_rank int, gap_ms bigint"""

_PUBLISHED_FIELDS = ["category", "entry_status", "team"]


def race_rankings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each event's results: overall and category ranks by gun time, and rank by net time.

    Writes them to `results`, from which `read_stored_results` can read one race without a full scan.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    rankings = results.event_results(
        *read_tables(spark, data_dir, "entries", "passings")
    )
    write_sharded(
        rankings, f"{folder}/results.parquet", "race_id", ["event_id", "overall_rank"]
    )
    return read_stored_results(spark, folder)


def read_stored_results(
    spark: SparkSession, out_dir: str, race_id: str | None = None
) -> DataFrame:
    """Read the results that `race_rankings` wrote to `out_dir`, optionally filtered to one race."""
    return filter_race(
        read_sharded(spark, f"{out_dir}/results.parquet", RESULTS_SCHEMA, race_id),
        race_id,
    )


def official_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each event's final results, applying timekeeper corrections to times, statuses, categories and teams.

    Finish time precedence is the issue log, then the CSV logs, then the chip. Writes the results to
    `official_results_by_race`, read by `read_stored_official_results`. Unmatched or invalid corrections are
    quarantined in `unplaced_edits`, `unusable_finish_times` and `unplaced_finish_corrections`.
    """
    entries, passings, course_splits, issues, issue_events, issue_times = read_tables(
        spark,
        data_dir,
        "entries",
        "passings",
        "course_splits",
        "issues",
        "issue_events",
        "issue_times",
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    is_finish = col("split_name") == FINISH
    lines = correction_logs.valid_lines(
        correction_logs.parse_log_lines(correction_logs.read_logs(spark, data_dir))
    )
    edits = materialize(
        corrections.match_edits_to_entries(
            issues, issue_events, entries, _PUBLISHED_FIELDS
        )
    )
    issue_corrections = materialize(
        corrections.validate_time_corrections(
            issues, issue_times.filter(is_finish), entries, course_splits
        )
    )
    csv_corrections = materialize(
        corrections.match_log_lines_to_events(
            lines.filter(is_finish), entries, course_splits
        )
    )
    quarantine_tables = {
        "unplaced_edits": edits.filter("size(event_ids) = 0").drop("event_ids"),
        "unusable_finish_times": issue_corrections.filter("fault IS NOT NULL"),
        "unplaced_finish_corrections": csv_corrections.filter("event_id IS NULL").drop(
            "event_id"
        ),
    }
    write_parquet(quarantine_tables, folder)

    finish_times = {
        "issue": corrections.get_latest_corrections(
            issue_corrections
        ).withColumnRenamed("new_time_ms", "time_ms"),
        "csv": csv_corrections.withColumnRenamed("new_time_ms", "time_ms"),
        "chip": finish_passings(passings, "time_ms"),
    }
    final_results = results.final_results(
        corrections.apply_entry_edits(entries, edits, _PUBLISHED_FIELDS), finish_times
    )
    write_sharded(
        final_results,
        f"{folder}/official_results_by_race.parquet",
        "race_id",
        ["event_id", "overall_rank"],
    )
    return read_stored_official_results(spark, folder)


def read_stored_official_results(
    spark: SparkSession, out_dir: str, race_id: str | None = None
) -> DataFrame:
    """Read the results that `official_results` wrote to `out_dir`, optionally filtered to one race."""
    path = f"{out_dir}/official_results_by_race.parquet"
    return filter_race(read_sharded(spark, path, OFFICIAL_SCHEMA, race_id), race_id)


def checkpoint_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's position at every checkpoint and the positions gained since their previous reading."""
    timelines, _ = read_timelines(spark, data_dir)
    return results.places_on_course(timelines)


def stage_race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall standings of each stage race from its stage finish times."""
    return results.general_standings(
        *read_tables(spark, data_dir, "entries", "passings")
    )


def athlete_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each half-marathon or marathon finish with the athlete's earlier finishes at the same distance."""
    return results.compute_progression(
        results.dated_road_finishes(
            *read_tables(spark, data_dir, "entries", "passings")
        )
    )
