"""Rules for merging a source into a stored table. Each returns all rows with their `outcome`.

The rules are idempotent: reapplying the same source leaves the stored values unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from splitline.model import ENTRY_KEY, PASSING_KEY, PERSONAL_FIELDS
from splitline.sources.keyed_table import KEPT

COMPARED_TIME_COLUMNS = ("net_time_ms", "time_ms", "raw_time")


def merge_exported_passings(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert passings, writing all exported columns if the row is new or any of `COMPARED_TIME_COLUMNS` differs."""
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in COMPARED_TIME_COLUMNS
    )
    outcome = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN '{KEPT}'
                       WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS outcome"""
    value_columns = [column for column in stored.columns if column not in PASSING_KEY]
    update_columns = [column for column in value_columns if column in exported.columns]
    merge_exprs = (
        (
            f"if(outcome IN ('inserted', 'updated'), new.{c}, old.{c}) AS {c}"
            if c in update_columns
            else f"old.{c}"
        )
        for c in value_columns
    )
    joined = _join_old_and_new(
        stored, exported.select(*PASSING_KEY, *update_columns), PASSING_KEY
    )
    return joined.selectExpr("*", outcome).selectExpr(
        *PASSING_KEY, *merge_exprs, "outcome"
    )


def merge_exported_entries(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert entries, replacing the whole stored row on a key match."""
    outcome = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN '{KEPT}' ELSE 'replaced' END AS outcome"
    joined = _join_old_and_new(stored, exported.select(*stored.columns), ENTRY_KEY)
    return joined.selectExpr("*", "coalesce(new, old) AS entry").selectExpr(
        *ENTRY_KEY, "entry.*", outcome
    )


def merge_exported_athletes(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert athletes. If the export is newer, its non-null personal fields overwrite the stored values."""
    outcome = f"""CASE WHEN old IS NULL THEN 'inserted'
                       WHEN new.modified_at > old.loaded_at THEN 'refreshed' ELSE '{KEPT}' END AS outcome"""
    joined = _join_old_and_new(stored, exported, ["athlete_id"]).selectExpr(
        "*", outcome
    )
    return joined.selectExpr(
        "athlete_id",
        *(
            f"if(outcome = '{KEPT}', old.{f}, coalesce(new.{f}, old.{f})) AS {f}"
            for f in PERSONAL_FIELDS
        ),
        f"if(outcome = '{KEPT}', old.loaded_at, new.modified_at) AS loaded_at",
        "outcome",
    )


def with_original_time(current_passings: DataFrame) -> DataFrame:
    """Copy `time_ms` to `old_time_ms` to preserve the original reading across corrections."""
    return current_passings.selectExpr("*", "time_ms AS old_time_ms")


def merge_corrected_times(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into passings from `with_original_time`, setting `time_ms` to `new_time_ms`."""
    unchanged_columns = [
        f"old.{column}"
        for column in stored.columns
        if column not in (*PASSING_KEY, "time_ms")
    ]
    return _join_old_and_new(stored, corrections, PASSING_KEY).selectExpr(
        *PASSING_KEY,
        *unchanged_columns,
        "coalesce(new.new_time_ms, old.time_ms) AS time_ms",
        "new.issue_no",
        f"if(new IS NULL, '{KEPT}', if(old.passing_id IS NULL, 'inserted', 'updated')) AS outcome",
    )


def merge_athlete_edits(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Update stored athletes with their edited fields. Edits for unknown athletes are ignored."""
    return stored.join(edits, "athlete_id", "left").selectExpr(
        "athlete_id",
        *(f"coalesce(new_{field}, {field}) AS {field}" for field in PERSONAL_FIELDS),
        "loaded_at",
        "coalesce(n_edits, 0) AS n_edits",
        f"if(n_edits IS NULL, '{KEPT}', 'updated') AS outcome",
    )


def _join_old_and_new(
    stored: DataFrame, source: DataFrame, keys: list[str]
) -> DataFrame:
    """Full outer join on `keys`, with the stored values in the struct `old` and the source values in `new`."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        value_columns = ", ".join(
            f"`{column}`" for column in df.columns if column not in keys
        )
        return df.selectExpr(*keys, f"struct({value_columns}) AS {alias}")

    return pack_values(stored, "old").join(pack_values(source, "new"), keys, "full")
