"""Builders for small test datasets. All names, IDs and times generated by the tests are synthetic."""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from splitline.sources.schemas import SCHEMAS

RACE_START_TIME = datetime(2024, 3, 17, 8, tzinfo=UTC)
HALF_MARATHON_COURSE = {
    "Salida": 0.0,
    "5K": 5000.0,
    "10K": 10000.0,
    "15K": 15000.0,
    "20K": 20000.0,
    "Meta": 21097.5,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_NON_NULLABLE_COLUMNS = {
    "athletes": {"athlete_id", "loaded_at"},
    "entries": {"athlete_id", "race_id", "event_id"},
    "passings": {
        "passing_id",
        "athlete_id",
        "race_id",
        "event_id",
        "split_name",
        "received_at",
    },
    "issues": {"issue_no", "race_id"},
    "issue_data": {"issue_no"},
    "issue_events": {"issue_no", "event_pos"},
    "issue_times": {"issue_no", "event_pos", "split_name"},
}


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL `schema` such as `"name string, n int"`."""
    types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        _build_arrow_table(types, [dict(zip(types, row, strict=True)) for row in rows])
    )


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using the input table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(SCHEMAS[table], rows), path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def build_file_rows(
    contents: Mapping[str, object], modified_at: datetime = RACE_START_TIME
) -> list[dict]:
    """Build one row per file, serializing non-string content as JSON."""
    return [
        {
            "file_name": name,
            "modified_at": modified_at,
            "file_text": content if isinstance(content, str) else json.dumps(content),
        }
        for name, content in contents.items()
    ]


def build_race_tables(
    split_times: Mapping[str, Sequence[float | None]],
    course: Mapping[str, float] = HALF_MARATHON_COURSE,
) -> dict[str, list[dict]]:
    """Build one event's tables from each athlete's split times in seconds. None marks a missed reading."""
    event = {"race_id": "r", "event_id": "half", "event_std": "media"}
    entry_defaults = {
        "splits_missing": 0,
        "max_consecutive_splits_missing": 0,
        "entry_status": "finished",
    }
    passing_ids = itertools.count(1)
    return {
        "course_splits": [
            {**event, "split_name": split, "distance_m": metres}
            for split, metres in course.items()
        ],
        "entries": [
            {**event, **entry_defaults, "athlete_id": athlete_id}
            for athlete_id in split_times
        ],
        "passings": [
            {
                **event,
                "passing_id": next(passing_ids),
                "athlete_id": athlete_id,
                "split_name": split,
                "distance_m": metres,
                "net_time_ms": round(seconds * 1000),
                "time_ms": round(seconds * 1000),
                "raw_time": RACE_START_TIME + timedelta(seconds=seconds),
                "received_at": RACE_START_TIME + timedelta(seconds=seconds + 1),
            }
            for athlete_id, times in split_times.items()
            for (split, metres), seconds in zip(course.items(), times, strict=True)
            if seconds is not None
        ],
    }


def build_multi_race_tables(
    *events: tuple[Mapping, Mapping[str, Sequence[float | None]]]
) -> dict[str, list[dict]]:
    """Build tables for multiple events, each a pair of column overrides (e.g. `race_id`) and split times."""
    tables = {
        "course_splits": build_race_tables({})["course_splits"],
        "entries": [],
        "passings": [],
    }
    for (overrides, split_times), name in itertools.product(
        events, ("entries", "passings")
    ):
        tables[name] += [
            row | overrides for row in build_race_tables(split_times)[name]
        ]
    return tables | {
        "passings": [
            row | {"passing_id": i} for i, row in enumerate(tables["passings"], 1)
        ]
    }


def build_finish_only_times(seconds: float | None) -> list[float | None]:
    """Build split times for an athlete whose only reading is at the finish."""
    return [None] * (len(HALF_MARATHON_COURSE) - 1) + [seconds]


def build_issue_log_tables(*changes: tuple[str, Mapping]) -> dict[str, list[dict]]:
    """Build the four issue tables. Each (child table, values) pair adds a parent and a child row, numbered from 1."""
    tables = {"issues": [], "issue_data": [], "issue_events": [], "issue_times": []}
    for issue_no, (child_table, values) in enumerate(changes, 1):
        row = {
            "issue_no": issue_no,
            "athlete_id": "a",
            "race_id": "r",
            "event_id": "half",
            "event_pos": 0,
            **values,
        }
        tables["issues"].append(row)
        tables[child_table].append(row)
    return tables


def build_dirty_tables(data_dir: str, seed: int = 1) -> dict[str, list[dict]]:
    """Load the tables in `data_dir`, inject nulls, tied times and duplicates, and randomize the row order."""
    rng = random.Random(seed)
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    for name, required_columns in _NON_NULLABLE_COLUMNS.items():
        rows = list({repr(row): row for row in tables[name]}.values())
        for row, column in itertools.product(rows, SCHEMAS[name]):
            if column not in required_columns and rng.random() < 0.02:
                row[column] = None
            elif column in ("net_time_ms", "time_ms") and row[column] is not None:
                row[column] -= row[column] % 20_000
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        tables[name] = rows
    return tables


def _build_arrow_table(types: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )
