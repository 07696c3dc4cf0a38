"""Ingest raw exports and logs into typed records, working tables and stored tables.

Each file is parsed once. Files that are not a single JSON array never fail a job; their names are written
to a `bad_files` table, or to `bad_athlete_files` and `bad_issue_files` for jobs that can share an output
folder. The record readers write unparseable records, such as those with a duplicate key, to
`unparsed_athletes` and `unparsed_issues`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from splitline.functions.times import parse_date
from splitline.model import PASSING_KEY, PERSONAL_FIELDS
from splitline.operators import inventory, merges, normalize
from splitline.operators.current import current_athletes, current_passings
from splitline.operators.groups import top_n_per_group
from splitline.operators.joins import null_safe_join
from splitline.plans.inputs import read_export_contents
from splitline.sources import correction_logs
from splitline.sources.exports import (
    ATHLETES,
    ISSUE_FIELDS,
    ISSUES,
    bad_files,
    select_records,
    parse_athletes,
    parse_issues,
    unparseable_records,
)
from splitline.sources.keyed_table import KeyedTable, merge_into
from splitline.sources.schemas import SCHEMAS, to_ddl
from splitline.sources.sinks import resolve_output_folder, write_parquet, write_table
from splitline.sources.tables import read_table, read_tables
from splitline.workspace import materialize

ISSUE_KEY = ["race_id", "issue_id", "athlete_id"]


def load_race_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the exported races with their file and record counts and the kinds of file each has.

    Writes `bad_files`, `races_without_issues`, and the first records of the first race as `preview`.
    """
    contents = read_export_contents(spark, data_dir)
    files = materialize(inventory.file_inventory(contents))
    races = materialize(inventory.pair_race_files(files))
    reports = {
        "bad_files": bad_files(files),
        "races_without_issues": inventory.races_without_issues(races),
        "preview": inventory.preview_records(contents, races),
    }
    write_parquet(reports, resolve_output_folder(spark, data_dir, out_dir))
    return races


def read_athlete_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all athlete exports into one typed table, including each record's race ID and JSON."""
    contents = materialize(
        ATHLETES.contents(ATHLETES.read(spark, data_dir, required=True))
    )
    quarantine_tables = {
        "bad_athlete_files": bad_files(contents),
        "unparsed_athletes": unparseable_records(contents),
    }
    write_parquet(quarantine_tables, resolve_output_folder(spark, data_dir, out_dir))
    return parse_athletes(select_records(contents)).select(
        *ATHLETES.place,
        "race_id",
        "athlete_id",
        *PERSONAL_FIELDS,
        "n_events",
        "record_json",
    )


def read_issue_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all issue exports into one typed table, including each record's race ID and JSON."""
    contents = materialize(ISSUES.contents(ISSUES.read(spark, data_dir, required=True)))
    quarantine_tables = {
        "bad_issue_files": bad_files(contents),
        "unparsed_issues": unparseable_records(contents),
    }
    write_parquet(quarantine_tables, resolve_output_folder(spark, data_dir, out_dir))
    return parse_issues(select_records(contents)).select(
        *ISSUES.place, "race_id", *ISSUE_FIELDS, "record_json"
    )


def read_split_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the CSV logs of manual time corrections. Writes rejected lines to `invalid_lines` with the reason."""
    lines = materialize(
        correction_logs.parse_log_lines(correction_logs.read_logs(spark, data_dir))
    )
    write_table(
        correction_logs.invalid_lines(lines),
        resolve_output_folder(spark, data_dir, out_dir),
        "invalid_lines",
    )
    return correction_logs.valid_lines(lines).select("race_id", *correction_logs.FIELDS)


def build_athlete_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise the athlete exports into the working tables and return the passings.

    Writes `athletes`, `entries` and `passings` in the format that downstream jobs read. Invalid input is
    quarantined in `bad_athlete_files` and `records_without_id`.
    """
    contents = parse_athletes(ATHLETES.contents(ATHLETES.read(spark, data_dir)))
    # Only records without an athlete ID need their JSON downstream.
    json_if_missing_id = expr("if(athlete_id IS NULL, record_json, NULL)")
    contents = materialize(
        contents.withColumn("record_json", json_if_missing_id).drop("n_events")
    )
    tables = {
        **normalize.athlete_tables(contents),
        "bad_athlete_files": bad_files(contents),
        "records_without_id": select_records(contents).select(
            *ATHLETES.place, "record_json"
        ),
    }
    written_tables = write_parquet(
        tables, resolve_output_folder(spark, data_dir, out_dir)
    )
    return written_tables["passings"].select(
        *PASSING_KEY, "event_std", *normalize.READING_PATHS
    )


def build_issue_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise the issue exports into the working tables and return the entry changes.

    Writes `issues`, `issue_data`, `issue_events` and `issue_times`, with `issue_no` as the join key.
    Malformed files are listed in `bad_issue_files`.
    """
    contents = materialize(ISSUES.contents(ISSUES.read(spark, data_dir)))
    issues = parse_issues(normalize.number_issues(select_records(contents)))
    tables = {**normalize.issue_tables(issues), "bad_issue_files": bad_files(contents)}
    write_parquet(tables, resolve_output_folder(spark, data_dir, out_dir))
    changes = normalize.extract_entry_changes(
        issues, [*ISSUES.place, "race_id", "athlete_id"]
    )
    return normalize.parse_entry_changes(changes).selectExpr(
        *ISSUES.place,
        "event_pos",
        "race_id",
        "athlete_id",
        "category",
        "entry_status",
        "team",
        "wave",
        "gun_time",
        "auto_chip",
        "array_join(chips, ',') AS chips",
        "array_join(team_types, ',') AS team_types",
        "n_attributes",
        "n_times",
    )


def upsert_passings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly exported races and re-exported times into `stored_passings`. No rows are deleted.

    New passings are assigned unused IDs. Other jobs read the table when given `out_dir` as their `data_dir`.
    """
    records = parse_athletes(ATHLETES.records(ATHLETES.read(spark, data_dir)))
    merged = merge_into(
        f"{resolve_output_folder(spark, data_dir, out_dir)}/stored_passings",
        PASSING_KEY,
        current_passings(read_table(spark, data_dir, "passings")),
        normalize.extract_passings(normalize.extract_entries(records)),
        merges.merge_exported_passings,
        id_column="passing_id",
    )
    return merged.select(*PASSING_KEY, *merges.COMPARED_TIME_COLUMNS, "outcome")


def upsert_athletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert athletes from all race exports into `stored_athletes`, keeping one up-to-date row per athlete."""
    athletes = current_athletes(read_table(spark, data_dir, "athletes"))
    return merge_into(
        f"{resolve_output_folder(spark, data_dir, out_dir)}/stored_athletes",
        ["athlete_id"],
        athletes.withColumn("birthdate", parse_date(col("birthdate"))),
        normalize.latest_athletes(
            parse_athletes(ATHLETES.records(ATHLETES.read(spark, data_dir)))
        ),
        merges.merge_exported_athletes,
    )


def append_new_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append exported issues that are not yet in `issue_log` and return them.

    One action can affect many athletes, so issues are deduplicated on race, issue ID and athlete. New issue
    numbers are also unused in every child table, so orphaned child rows never join to a new issue.
    Records with no issue ID are written to `issues_without_id`.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    log_table = issue_log(spark, folder)
    if log_table.next_commit() == 0:
        log_table.commit(0, read_table(spark, data_dir, "issues"))
    existing_issues = log_table.read()

    records = materialize(
        parse_issues(ISSUES.records(ISSUES.read(spark, data_dir))).drop("record")
    )
    write_table(
        records.filter("issue_id IS NULL").select(*ISSUES.place, "record_json"),
        folder,
        "issues_without_id",
    )
    records_with_id = records.filter("issue_id IS NOT NULL").drop("record_json")
    existing_keys = existing_issues.select(*ISSUE_KEY).distinct()
    new_issues = null_safe_join(
        top_n_per_group(records_with_id, ISSUE_KEY, ISSUES.place),
        existing_keys,
        ISSUE_KEY,
        "left_anti",
    )

    issue_tables = [
        existing_issues,
        *read_tables(spark, data_dir, "issue_data", "issue_events", "issue_times"),
    ]
    issue_numbers = reduce(
        DataFrame.union, (table.select("issue_no") for table in issue_tables)
    )
    max_issue_no = issue_numbers.agg(F.max("issue_no")).first()[0] or 0
    to_append = normalize.number_issues(new_issues).withColumn(
        "issue_no", col("issue_no") + max_issue_no
    )
    log_table.commit(log_table.next_commit(), to_append)
    return to_append.select(
        *ISSUES.place, *ISSUE_KEY, "issue_type", "event_id", "logged_at"
    )


def issue_log(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the issue log table that `append_new_issues` maintains in `out_dir`."""
    return KeyedTable(spark, f"{out_dir}/issue_log", to_ddl(SCHEMAS["issues"]))
