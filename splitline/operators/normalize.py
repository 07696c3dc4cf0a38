"""Flatten nested export records into the working tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    map_keys,
    posexplode,
    to_json,
    zeroifnull,
)

from splitline.functions import json_values as json
from splitline.model import ENTRY_KEY, PERSONAL_FIELDS
from splitline.operators.groups import top_n_per_group, add_global_row_number
from splitline.sources.exports import ATHLETES, ISSUES, PERSONAL_TEXT_KEYS
from splitline.sources.schemas import SCHEMAS

# Maps each passing column to its extractor function and its JSON path within a checkpoint object.
READING_PATHS = {
    "distance_m": (json.number_at, "$.distance"),
    "net_time_ms": (json.bigint_at, "$.netTime"),
    "time_ms": (json.bigint_at, "$.time"),
    "original_time_ms": (json.bigint_at, "$.originalTime"),
    "offset_ms": (json.bigint_at, "$.offset"),
    "raw_time": (json.instant_at, "$.rawTime"),
    "raw_backup_offset_ms": (json.bigint_at, "$.raw.backupOffset"),
    "raw_raw_time": (json.instant_at, "$.raw.rawTime"),
    "raw_original_time": (json.instant_at, "$.raw.originalTime"),
    "raw_times_official_ms": (json.bigint_at, "$.raw.times.official"),
    "raw_times_real_ms": (json.bigint_at, "$.raw.times.real"),
    "raw_times_raw_time": (json.instant_at, "$.raw.times.rawTime"),
}
PASSING_IDS_PER_ENTRY = 1_000_000


def latest_athletes(athlete_records: DataFrame) -> DataFrame:
    """Return each athlete's personal fields and `modified_at` from the most recent file they appear in."""
    details = athlete_records.select(
        "athlete_id", *PERSONAL_FIELDS, "modified_at", *ATHLETES.place
    )
    latest = top_n_per_group(
        details, ["athlete_id"], [desc("modified_at"), *ATHLETES.place]
    )
    return latest.filter("athlete_id IS NOT NULL").drop(*ATHLETES.place)


def extract_entries(athlete_records: DataFrame) -> DataFrame:
    """Return one row per entry, with `modified_at` and the entry's JSON object in the variant column `event`.

    Deduplicates by keeping the first record per race and athlete, then the first occurrence of each event in it.
    """
    candidates = athlete_records.select(
        "race_id", "athlete_id", "modified_at", "record", *ATHLETES.place
    )
    deduped = top_n_per_group(
        candidates, ["race_id", "athlete_id"], ATHLETES.place
    ).filter("athlete_id IS NOT NULL")
    events = deduped.select(
        "*", posexplode(json.array_at("record", "$.events")).alias("event_pos", "event")
    )
    entries = events.withColumn("event_id", json.string_at("event", "$.event")).filter(
        "event_id IS NOT NULL"
    )
    return top_n_per_group(
        entries.select(*ENTRY_KEY, "modified_at", "event_pos", "event"),
        ENTRY_KEY,
        ["event_pos"],
    )


def extract_passings(entries: DataFrame) -> DataFrame:
    """Explode the output of `extract_entries` into one row per checkpoint, with all passing columns except the id."""
    checkpoints = posexplode(json.object_at("event", "$.times")).alias(
        "time_pos", "split_name", "reading"
    )
    times = entries.withColumn(
        "event_std", json.string_at("event", "$.event_std")
    ).select("*", checkpoints)
    readings = {
        column: extract("reading", path)
        for column, (extract, path) in READING_PATHS.items()
    }
    return times.withColumns({**readings, "received_at": col("modified_at")}).drop(
        "event", "reading"
    )


def build_entry_table(events: DataFrame) -> DataFrame:
    """Build the `entries` table from the output of `extract_entries`."""
    entries = events.withColumns(
        {
            "event_std": json.string_at("event", "$.event_std"),
            "bib": json.text_at("event", "$.bib"),
            **_registration_columns("event"),
            "splits_missing": json.int_at("event", "$.splitsMissing"),
            "max_consecutive_splits_missing": json.int_at(
                "event", "$.maxConsecutiveSplitsMissing"
            ),
        }
    )
    return _cast_to_schemas(entries=entries)["entries"]


def athlete_tables(athlete_records: DataFrame) -> dict[str, DataFrame]:
    """Build the `athletes`, `entries` and `passings` tables. The output is deterministic, including generated ids."""
    events = add_global_row_number(
        extract_entries(athlete_records),
        ["race_id", "event_id", "athlete_id"],
        "entry_no",
    )
    passing_id = f"""if(time_pos < {PASSING_IDS_PER_ENTRY}, entry_no * {PASSING_IDS_PER_ENTRY} + time_pos,
                        raise_error('Too many checkpoints to number for athlete ' || athlete_id)) AS passing_id"""
    passings = extract_passings(events).selectExpr("*", passing_id)
    athletes = latest_athletes(athlete_records).withColumnRenamed(
        "modified_at", "loaded_at"
    )
    return _cast_to_schemas(athletes=athletes, passings=passings) | {
        "entries": build_entry_table(events)
    }


def extract_entry_changes(
    issue_records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per object in an issue's `data.events`, with `columns`, `event_pos` and the variant `event`."""
    events = posexplode(json.array_at("record", "$.data.events")).alias(
        "event_pos", "event"
    )
    return issue_records.select(*columns, events).filter(json.is_object("event"))


def parse_entry_changes(changes: DataFrame) -> DataFrame:
    """Add the `issue_events` columns and the attribute and time counts to the output of `extract_entry_changes`."""
    attributes = json.object_at("event", "$.attributes")
    return changes.withColumns(
        {
            **_registration_columns("event"),
            "auto_chip": json.boolean_at("event", "$.auto_chip"),
            "attributes_json": to_json(attributes),
            "n_attributes": zeroifnull(array_size(map_keys(attributes))),
            "n_times": zeroifnull(
                array_size(map_keys(json.object_at("event", "$.times")))
            ),
        }
    )


def flatten_issue_splits(changes: DataFrame) -> DataFrame:
    """Explode entry changes into one row per checkpoint, with `split_name` and a nullable `time_ms`."""
    times = changes.select(
        "*", explode(json.object_at("event", "$.times")).alias("split_name", "setting")
    )
    return times.withColumn("time_ms", json.bigint_at("setting", "$.time")).drop(
        "event", "setting"
    )


def number_issues(issue_records: DataFrame) -> DataFrame:
    """Add `issue_no`, a 1-based row number in file order."""
    return add_global_row_number(issue_records, ISSUES.place, "issue_no")


def issue_tables(issues: DataFrame) -> dict[str, DataFrame]:
    """Build `issues` and its three child tables from records that have an `issue_no`."""
    keys = {**PERSONAL_TEXT_KEYS, "birthdate": "birthdate"}
    personal = issues.withColumns(
        {
            column: json.text_at("record", f"$.data.{key}")
            for column, key in keys.items()
        }
    )
    changes = extract_entry_changes(issues, ["issue_no"])
    return _cast_to_schemas(
        issues=issues,
        issue_data=personal.dropna(how="all", subset=PERSONAL_FIELDS),
        issue_events=parse_entry_changes(changes),
        issue_times=flatten_issue_splits(changes),
    )


def _registration_columns(event_col: str) -> dict[str, Column]:
    """Return the column expressions shared by entries and entry changes."""
    return {
        "category": json.string_at(event_col, "$.category"),
        "entry_status": json.string_at(event_col, "$.status"),
        "team": json.string_at(event_col, "$.team"),
        "team_types": json.texts_at(event_col, "$.team_type"),
        "wave": json.string_at(event_col, "$.gunTimeModeConfig.wave"),
        "gun_time": json.instant_at(event_col, "$.gunTime"),
        "chips": json.texts_at(event_col, "$.chip"),
    }


def _cast_to_schemas(**tables: DataFrame) -> dict[str, DataFrame]:
    return {
        name: table.selectExpr(
            *(
                f"cast({column} AS {dtype}) AS {column}"
                for column, dtype in SCHEMAS[name].items()
            )
        )
        for name, table in tables.items()
    }
