"""Required columns and data types for each input table."""

from __future__ import annotations

from collections.abc import Iterable

from splitline.model import PERSONAL_FIELDS

_ENTRY_COLUMNS = {"athlete_id": "string", "race_id": "string", "event_id": "string"}
_PERSON_COLUMNS = dict.fromkeys(PERSONAL_FIELDS, "string")
_REGISTRATION_COLUMNS = {
    "category": "string",
    "entry_status": "string",
    "team": "string",
    "team_types": "array<string>",
    "wave": "string",
    "gun_time": "timestamp",
    "chips": "array<string>",
}
FILE_COLUMNS = {
    "file_name": "string",
    "modified_at": "timestamp",
    "file_text": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "athletes": {"athlete_id": "string", **_PERSON_COLUMNS, "loaded_at": "timestamp"},
    "entries": {
        **_ENTRY_COLUMNS,
        "event_std": "string",
        "bib": "string",
        **_REGISTRATION_COLUMNS,
        "splits_missing": "int",
        "max_consecutive_splits_missing": "int",
    },
    "passings": {
        "passing_id": "bigint",
        **_ENTRY_COLUMNS,
        "split_name": "string",
        "event_std": "string",
        "distance_m": "double",
        "net_time_ms": "bigint",
        "time_ms": "bigint",
        "original_time_ms": "bigint",
        "offset_ms": "bigint",
        "raw_backup_offset_ms": "bigint",
        "raw_times_official_ms": "bigint",
        "raw_times_real_ms": "bigint",
        "raw_time": "timestamp",
        "raw_raw_time": "timestamp",
        "raw_original_time": "timestamp",
        "raw_times_raw_time": "timestamp",
        "received_at": "timestamp",
    },
    "course_splits": {
        "event_id": "string",
        "split_name": "string",
        "distance_m": "double",
    },
    "issues": {
        "issue_no": "bigint",
        "issue_id": "string",
        "race_id": "string",
        "athlete_id": "string",
        "event_id": "string",
        "issue_type": "string",
        "logged_at": "timestamp",
        "collection_name": "string",
        "priority": "int",
    },
    "issue_data": {"issue_no": "bigint", **_PERSON_COLUMNS},
    "issue_events": {
        "issue_no": "bigint",
        "event_pos": "int",
        **_REGISTRATION_COLUMNS,
        "auto_chip": "boolean",
        "attributes_json": "string",
    },
    "issue_times": {
        "issue_no": "bigint",
        "event_pos": "int",
        "split_name": "string",
        "time_ms": "bigint",
    },
    "athlete_files": FILE_COLUMNS,
    "issue_files": FILE_COLUMNS,
    "correction_files": FILE_COLUMNS,
}

WORKING_TABLES = (
    "athletes",
    "entries",
    "passings",
    "issues",
    "issue_data",
    "issue_events",
    "issue_times",
)


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string for columns that are all strings, such as key columns."""
    return to_ddl(dict.fromkeys(names, "string"))
