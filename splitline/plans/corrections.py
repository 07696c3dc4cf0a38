"""Jobs that apply and report on timekeeper corrections.

Jobs that apply changes maintain their own copy of the table in `out_dir`. Rerunning with the same
`out_dir` syncs that copy with the current input and change log, writing only the differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitline.model import GENERAL_RANKINGS, PASSING_KEY, PERSONAL_FIELDS
from splitline.operators import corrections, merges
from splitline.operators.audits import audit_logs
from splitline.operators.current import current_athletes, current_passings
from splitline.operators.joins import balanced_join
from splitline.operators.replay import build_document_versions
from splitline.sources import correction_logs
from splitline.sources.exports import ATHLETES, ISSUES, parse_athletes, parse_issues
from splitline.sources.keyed_table import KEPT, mirror_into
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.sources.tables import read_table, read_tables
from splitline.workspace import materialize

_CORRECTION_INPUTS = ("issues", "issue_times", "entries", "course_splits", "passings")


def apply_time_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest manual time for each passing, recording the previous time and the issue number.

    Maintains the `corrected_passings` table and writes rejected corrections to `unusable_times`.
    """
    issues, issue_times, entries, course_splits, passings = read_tables(
        spark, data_dir, *_CORRECTION_INPUTS
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    validated = materialize(
        corrections.validate_time_corrections(
            issues, issue_times, entries, course_splits
        )
    )
    write_table(validated.filter("fault IS NOT NULL"), folder, "unusable_times")
    merged = _merge_times(
        f"{folder}/corrected_passings",
        passings,
        corrections.get_latest_corrections(validated),
    )
    return merged.select(*PASSING_KEY, "old_time_ms", "time_ms", "issue_no", "outcome")


def apply_csv_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply CSV corrections that match exactly one of the athlete's entries, since the logs omit the event.

    Maintains the `csv_corrected_passings` table and writes unmatched and ambiguous rows to `unplaced_corrections`.
    """
    entries, course_splits, passings = read_tables(
        spark, data_dir, "entries", "course_splits", "passings"
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    lines = correction_logs.valid_lines(
        correction_logs.parse_log_lines(correction_logs.read_logs(spark, data_dir))
    )
    match_results = materialize(
        corrections.match_log_lines_to_events(lines, entries, course_splits)
    )

    unresolved = match_results.filter("event_id IS NULL").selectExpr(
        "*", "if(n_candidates = 0, 'unmatched', 'ambiguous') AS outcome"
    )
    write_table(unresolved.drop("event_id"), folder, "unplaced_corrections")
    resolved = match_results.filter("event_id IS NOT NULL")
    new_times = resolved.selectExpr(
        *PASSING_KEY, "new_time_ms", "bigint(NULL) AS issue_no"
    )
    merged = _merge_times(f"{folder}/csv_corrected_passings", passings, new_times)
    changed = merged.filter(col("outcome") != KEPT).select(
        *PASSING_KEY, "old_time_ms", "outcome"
    )
    applied = resolved.join(changed, PASSING_KEY)
    return applied.unionByName(unresolved, allowMissingColumns=True).select(
        "race_id",
        "athlete_id",
        "split_name",
        "event_id",
        "n_lines",
        "old_time_ms",
        "new_time_ms",
        "outcome",
    )


def apply_athlete_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply logged field-level updates to each athlete's name, gender, nationality, club and birthdate.

    Maintains the `edited_athletes` table and writes edits for unknown athletes to `unplaced_edits`.
    """
    athletes, issues, issue_data = read_tables(
        spark, data_dir, "athletes", "issues", "issue_data"
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    edits = materialize(corrections.join_issues(issue_data, issues, "left"))
    known_ids = athletes.select("athlete_id").distinct()
    write_table(
        balanced_join(edits, known_ids, ["athlete_id"], "left_anti"),
        folder,
        "unplaced_edits",
    )
    edited = merges.merge_athlete_edits(
        current_athletes(athletes), corrections.get_latest_athlete_edits(edits)
    )
    merged = mirror_into(f"{folder}/edited_athletes", ["athlete_id"], edited)
    return merged.select("athlete_id", *PERSONAL_FIELDS, "n_edits")


def correction_rank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athletes whose finishing rank changes after manual corrections to their own or others' times."""
    issues, issue_times, entries, course_splits, passings = read_tables(
        spark, data_dir, *_CORRECTION_INPUTS
    )
    latest = corrections.get_latest_corrections(
        corrections.validate_time_corrections(
            issues, issue_times, entries, course_splits
        )
    )
    return corrections.compute_rank_changes(latest, entries, passings)


def correction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoint times that were manually corrected more than once and report how much the revisions differ."""
    return corrections.find_repeated_corrections(
        corrections.get_time_corrections(
            *read_tables(spark, data_dir, "issues", "issue_times")
        )
    )


def correction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV logs and logs whose athletes are not entered in the race given by the file name."""
    files = correction_logs.read_logs(spark, data_dir)
    lines = correction_logs.valid_lines(correction_logs.parse_log_lines(files))
    return audit_logs(files, lines, read_table(spark, data_dir, "entries"))


def entry_edit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the change history of each entry's category, status, team and wave, with validity intervals.

    Writes the result to `entry_history`.
    """
    history = corrections.build_field_history(
        *read_tables(spark, data_dir, "issues", "issue_events")
    )
    return write_table(
        history, resolve_output_folder(spark, data_dir, out_dir), "entry_history"
    )


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise timekeeper workload per race and issue type: volume, bulk actions and delay after the start."""
    return corrections.summarize_workload(
        *read_tables(spark, data_dir, "issues", "issue_times", "passings")
    )


def replay_issue_patches(
    spark: SparkSession, data_dir: str, general_labels: Sequence[str] = GENERAL_RANKINGS
) -> DataFrame:
    """Rebuild each athlete's full document per race: the exported version, then one version after each issue.

    An issue whose event is in `general_labels` applies to all of the athlete's events. Each
    issue's `outcome` indicates whether it was fully applied.
    """
    athletes = parse_athletes(ATHLETES.records(ATHLETES.read(spark, data_dir)))
    return build_document_versions(
        athletes,
        parse_issues(ISSUES.records(ISSUES.read(spark, data_dir))),
        general_labels,
    )


def _merge_times(path: str, passings: DataFrame, new_times: DataFrame) -> DataFrame:
    corrected = merges.merge_corrected_times(
        merges.with_original_time(current_passings(passings)), new_times
    )
    return mirror_into(path, PASSING_KEY, corrected)
