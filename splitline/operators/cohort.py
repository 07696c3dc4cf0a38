"""Filters and joins that select the cohort of entries for a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from splitline.model import (
    CHECKPOINT_KEY,
    ENTRY_KEY,
    FINISH,
    ROAD_KINDS,
    UNPLACED_STATUSES,
)
from splitline.operators.current import (
    distinct_entries_by_entry,
    distinct_entries,
    get_latest_records,
)
from splitline.operators.joins import balanced_join, salted_join

MAX_RACES_IN_FILTER = 100
MAX_EVENTS_IN_FILTER = 1000


def filter_race(df: DataFrame, race_id: str | None) -> DataFrame:
    """Filter to one race, or return all rows if `race_id` is None."""
    return df if race_id is None else df.filter(col("race_id") == race_id)


def prune_to_changed_races(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter `df` to the races in `changes` if there are only a few, as in a live batch.

    Filtering on literal race ids lets the scan skip the files of all other races.
    """
    race_ids = [
        row.race_id
        for row in changes.select("race_id").distinct().take(MAX_RACES_IN_FILTER + 1)
    ]
    return (
        df.filter(col("race_id").isin(race_ids))
        if len(race_ids) <= MAX_RACES_IN_FILTER
        else df
    )


def prune_to_studied_events(
    df: DataFrame, entries: DataFrame, kinds: Sequence[str] | None
) -> DataFrame:
    """Filter `df` to the event ids found in `complete_entries`.

    Event ids identify courses and are reused across races, so their cardinality is low. The filter is skipped if
    there are more than `MAX_EVENTS_IN_FILTER`.
    """
    cohort_events = _filter_complete(entries, kinds).select("event_id").distinct()
    event_ids = [row.event_id for row in cohort_events.take(MAX_EVENTS_IN_FILTER + 1)]
    return (
        df.filter(col("event_id").isin(event_ids))
        if len(event_ids) <= MAX_EVENTS_IN_FILTER
        else df
    )


def complete_entries(
    entries: DataFrame, kinds: Sequence[str] | None = ROAD_KINDS
) -> DataFrame:
    """Return entries of the given `kinds` (all if None) for which the timing system reports no missing splits."""
    return distinct_entries_by_entry(_filter_complete(entries, kinds), "event_std")


def join_entries(passings: DataFrame, entries: DataFrame) -> DataFrame:
    """Semi-join `passings` to `entries`, keeping matches without duplicating rows or adding columns."""
    return passings.join(entries, ENTRY_KEY, "left_semi")


def join_entries_by_event(passings: DataFrame, entries: DataFrame) -> DataFrame:
    """Match passings to distinct entries on athlete and event only, ignoring the race.

    Event ids are reused across races, so a plain join would fan out across all of an athlete's races.
    This keeps each passing once and adds the number of matching entries as `n_matches`.
    """
    match_counts = entries.groupBy("athlete_id", "event_id").agg(
        count("*").alias("n_matches")
    )
    return balanced_join(
        passings, match_counts, ["athlete_id", "event_id"], "left"
    ).fillna({"n_matches": 0})


def with_placement_fault(
    df: DataFrame, entries: DataFrame, course_splits: DataFrame
) -> DataFrame:
    """Validate each row's entry and split, adding `fault`: `unknown_entry`, `off_course`, or null if both exist."""
    checkpoints = course_splits.selectExpr(*CHECKPOINT_KEY, "true AS is_on_course")
    entry_keys = distinct_entries(entries).selectExpr("*", "true AS is_entered")
    joined = salted_join(
        balanced_join(df, entry_keys, ENTRY_KEY, "left"),
        checkpoints,
        CHECKPOINT_KEY,
        "left",
    )
    fault = "CASE WHEN is_entered IS NULL THEN 'unknown_entry' WHEN is_on_course IS NULL THEN 'off_course' END AS fault"
    return joined.selectExpr(*df.columns, fault)


def is_placeable() -> Column:
    """Return a predicate for entries whose status is eligible for ranking. A null status is eligible."""
    return ~coalesce(col("entry_status").isin(*UNPLACED_STATUSES), lit(False))


def placeable_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct entries that are eligible for ranking."""
    return distinct_entries(entries.filter(is_placeable()), *columns)


def finish_passings(passings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest finish passing for each entry."""
    return get_latest_records(
        passings.filter(col("split_name") == FINISH), ENTRY_KEY, "passing_id", columns
    )


def finishers(
    entries: DataFrame, passings: DataFrame, *entry_columns: str
) -> DataFrame:
    """Return rank-eligible entries with a positive gun time at the finish, including `time_ms` and `net_time_ms`."""
    finishes = finish_passings(passings, "time_ms", "net_time_ms").filter("time_ms > 0")
    return finishes.join(placeable_entries(entries, *entry_columns), ENTRY_KEY)


def _filter_complete(entries: DataFrame, kinds: Sequence[str] | None) -> DataFrame:
    complete = entries.filter(
        "splits_missing = 0 AND max_consecutive_splits_missing = 0"
    )
    return complete if kinds is None else complete.filter(col("event_std").isin(*kinds))
