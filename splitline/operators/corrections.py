"""Corrections to times, athletes and entries, derived from the timekeepers' issue log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
    when,
)

from splitline.functions import json_values as json
from splitline.functions.text import UNKNOWN
from splitline.model import (
    CHECKPOINT_KEY,
    ENTRY_KEY,
    EVENT_KEY,
    FINISH,
    GENERAL_RANKINGS,
    PASSING_KEY,
    PERSONAL_FIELDS,
)
from splitline.operators.cohort import (
    finish_passings,
    placeable_entries,
    with_placement_fault,
)
from splitline.operators.current import distinct_entries, deduplicate
from splitline.operators.groups import (
    GroupOperations,
    RunningAggregate,
    top_n_per_group,
    apply_per_group,
)
from splitline.operators.joins import balanced_join, salted_join
from splitline.operators.people import attach_race_date
from splitline.workspace import materialize

# Changes are applied in this order; a null `logged_at` sorts as the oldest.
LOG_ORDER = ["logged_at", "issue_no", "event_pos"]
TRACKED_ENTRY_FIELDS = ["category", "entry_status", "team", "wave"]


def join_issues(
    child_df: DataFrame, issues: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate a child table and add the entry key and `logged_at` of each row's parent issue."""
    parent_df = deduplicate(issues.select("issue_no", *ENTRY_KEY, "logged_at"))
    return deduplicate(child_df).join(parent_df, "issue_no", how)


def get_time_corrections(issues: DataFrame, issue_times: DataFrame) -> DataFrame:
    """Return manual time corrections whose issue has an athlete and an event. Both inputs may be streaming."""
    entry_issues = issues.filter("athlete_id IS NOT NULL AND event_id IS NOT NULL")
    return join_issues(issue_times.filter("time_ms IS NOT NULL"), entry_issues)


def validate_time_corrections(
    issues: DataFrame,
    issue_times: DataFrame,
    entries: DataFrame,
    course_splits: DataFrame,
) -> DataFrame:
    """Return all manual time corrections, with `fault` set to the rejection reason or null if valid."""
    fault = "CASE WHEN time_ms IS NULL THEN 'no_time' WHEN race_id IS NULL THEN 'unknown_issue' ELSE fault END AS fault"
    joined = with_placement_fault(
        join_issues(issue_times, issues, "left"), entries, course_splits
    )
    return joined.selectExpr(*PASSING_KEY, *LOG_ORDER, "time_ms", fault)


def get_latest_corrections(validated: DataFrame) -> DataFrame:
    """Return the `issue_no` and `new_time_ms` of the latest valid correction per entry and split.

    `validated` is the output of `validate_time_corrections`.
    """
    descending_order = [desc_nulls_last(column) for column in LOG_ORDER]
    latest = top_n_per_group(
        validated.filter("fault IS NULL"), PASSING_KEY, descending_order
    )
    return latest.selectExpr(*PASSING_KEY, "issue_no", "time_ms AS new_time_ms")


def find_repeated_corrections(corrections: DataFrame) -> DataFrame:
    """Find passings with multiple corrections from `get_time_corrections` and summarize how their times differ."""
    sort_key = f"struct({', '.join(LOG_ORDER)})"
    agg_exprs = (
        "count(*) AS n_attempts",
        "count(DISTINCT time_ms) AS n_values",
        f"min_by(time_ms, {sort_key}) AS first_time_ms",
        f"max_by(time_ms, {sort_key}) AS last_time_ms",
        "max(time_ms) - min(time_ms) AS spread_ms",
    )
    return (
        corrections.groupBy(*PASSING_KEY)
        .agg(*map(expr, agg_exprs))
        .filter("n_attempts > 1")
    )


def compute_rank_changes(
    corrections: DataFrame, entries: DataFrame, passings: DataFrame
) -> DataFrame:
    """Return entries whose finish rank changes after applying the output of `get_latest_corrections`."""

    def add_ranks(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        for time, rank in (("old_time_ms", "old_rank"), ("time_ms", "new_rank")):
            df = group_ops.rank(
                df.withColumn("ranked_ms", expr(f"if({time} > 0, {time}, NULL)")),
                "ranked_ms",
                rank,
            )
        return df

    finishes = (
        finish_passings(passings, "time_ms")
        .join(corrections.filter(col("split_name") == FINISH), ENTRY_KEY, "full")
        .join(placeable_entries(entries), ENTRY_KEY)
        .selectExpr(
            *ENTRY_KEY,
            "time_ms AS old_time_ms",
            "coalesce(new_time_ms, time_ms) AS time_ms",
            "issue_no IS NOT NULL AS corrected",
        )
    )
    rank_changes = apply_per_group(finishes, EVENT_KEY, add_ranks).filter(
        "old_rank IS DISTINCT FROM new_rank"
    )
    return rank_changes.selectExpr(
        *ENTRY_KEY,
        "old_time_ms",
        "time_ms",
        "int(old_rank) AS old_rank",
        "int(new_rank) AS new_rank",
        "corrected",
    )


def match_log_lines_to_events(
    lines: DataFrame, entries: DataFrame, course_splits: DataFrame
) -> DataFrame:
    """Resolve the event for each correction in a CSV log, taking `new_time_ms` from the correction's last line.

    `n_candidates` counts the athlete's entries in the race whose course includes the split. `event_id` is
    null unless there is exactly one candidate.
    """
    key = ["race_id", "athlete_id", "split_name"]
    corrections = lines.groupBy(*key).agg(
        count("*").alias("n_lines"),
        max_by("split_time_ms", "line_no").alias("new_time_ms"),
    )
    with_entries = corrections.join(
        distinct_entries(entries), ["race_id", "athlete_id"], "left"
    )
    checkpoints = course_splits.selectExpr(*CHECKPOINT_KEY, "event_id AS candidate")
    return (
        salted_join(with_entries, checkpoints, CHECKPOINT_KEY, "left")
        .groupBy(*key, "n_lines", "new_time_ms")
        .agg(
            expr("count(candidate) AS n_candidates"),
            expr("if(count(candidate) = 1, max(candidate), NULL) AS event_id"),
        )
    )


def get_latest_athlete_edits(edits: DataFrame) -> DataFrame:
    """Return `n_edits` and the latest non-null value of each personal field, as `new_<field>`, per athlete."""
    latest_cols = (
        expr(
            f"max_by({field}, if({field} IS NULL, NULL, struct(logged_at, issue_no))) AS new_{field}"
        )
        for field in PERSONAL_FIELDS
    )
    return edits.groupBy("athlete_id").agg(count("*").alias("n_edits"), *latest_cols)


def match_edits_to_entries(
    issues: DataFrame,
    issue_events: DataFrame,
    entries: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Return the edits to any of `fields`, each with the `event_ids` of the existing entries it applies to.

    An edit applies to the athlete's events in the race that the issue references, whether as plain text, strings in
    a JSON array, or the `name` of a JSON object. If the issue references no event, or the general ranking, the edit
    applies to all of the athlete's events in the race.
    """
    changes = issue_events.select("issue_no", "event_pos", *fields).dropna(
        how="all", subset=list(fields)
    )
    join_key = ["athlete_id", "race_id"]
    entered_events = entries.groupBy(*join_key).agg(
        collect_set("event_id").alias("entered")
    )
    edits = balanced_join(
        materialize(join_issues(changes, issues, "left")),
        entered_events,
        join_key,
        "left",
    )

    event_name = when(
        json.is_object("event"), json.string_at("event", "$.name")
    ).otherwise(col("event_id"))
    parsed = edits.withColumn("event", json.to_variant("event_id")).withColumn(
        "names",
        coalesce(json.strings_at("event", "$"), array_compact(array(event_name))),
    )
    applies_to_all = (size("names") == 0) | arrays_overlap(
        "names", lit(list(GENERAL_RANKINGS))
    )
    target_events = when(applies_to_all, col("entered")).otherwise(
        array_intersect("entered", "names")
    )
    return parsed.select(
        *ENTRY_KEY,
        *LOG_ORDER,
        *fields,
        coalesce(target_events, array()).alias("event_ids"),
    )


def apply_entry_edits(
    entries: DataFrame, edits: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Apply the output of `match_edits_to_entries` to the distinct entries.

    Each of `fields` takes its latest non-null edit, or keeps its original value if there is none.
    """
    sort_key = f"struct({', '.join(LOG_ORDER)})"
    latest_cols = (
        expr(f"max_by({field}, if({field} IS NULL, NULL, {sort_key})) AS new_{field}")
        for field in fields
    )
    latest = (
        edits.withColumn("event_id", explode("event_ids"))
        .groupBy(*ENTRY_KEY)
        .agg(*latest_cols)
    )
    joined = distinct_entries(entries, *fields).join(latest, ENTRY_KEY, "left")
    return joined.selectExpr(
        *ENTRY_KEY, *(f"coalesce(new_{field}, {field}) AS {field}" for field in fields)
    )


def build_field_history(issues: DataFrame, issue_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each entry's `TRACKED_ENTRY_FIELDS`, with a validity interval per version."""
    changes = join_issues(
        issue_events.select("issue_no", "event_pos", *TRACKED_ENTRY_FIELDS), issues
    )
    values = changes.unpivot(
        [*ENTRY_KEY, *LOG_ORDER], TRACKED_ENTRY_FIELDS, "field_name", "field_value"
    ).dropna()

    def build_versions(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        lagged = group_ops.preceding(
            df,
            LOG_ORDER,
            previous=RunningAggregate.max(struct(*LOG_ORDER, "field_value")),
        )
        changed = lagged.filter(
            "field_value IS DISTINCT FROM previous.field_value"
        ).drop("previous")
        versioned = group_ops.number(changed, LOG_ORDER, "version_no")
        return group_ops.preceding(
            versioned, [desc("version_no")], valid_to=RunningAggregate.min("logged_at")
        )

    return apply_per_group(
        values, [*ENTRY_KEY, "field_name"], build_versions
    ).selectExpr(
        *ENTRY_KEY,
        "field_name",
        "int(version_no) AS version_no",
        "field_value",
        "issue_no",
        "logged_at AS valid_from",
        "valid_to",
    )


def summarize_workload(
    issues: DataFrame, issue_times: DataFrame, passings: DataFrame
) -> DataFrame:
    """Summarize issue volume, action counts and median delay since the race start, per race and issue type."""
    key = ["race_id", "issue_type"]
    correction_counts = (
        issue_times.filter("time_ms IS NOT NULL").distinct().groupBy("issue_no").count()
    )
    distinct_issues = issues.select(
        "issue_no", "issue_id", "athlete_id", "logged_at", *key
    ).distinct()
    with_race_date = attach_race_date(
        distinct_issues.join(correction_counts, "issue_no", "left"), passings
    )
    records = materialize(
        with_race_date.fillna({"issue_type": UNKNOWN, "count": 0}).selectExpr(
            *key,
            "issue_id",
            "athlete_id",
            "count AS n_times",
            "(unix_micros(logged_at) - unix_micros(race_date)) / 3.6e9 AS delay_hours",
        )
    )

    def summarize(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        agg_exprs = (
            "count(*) AS n_issues",
            "count(DISTINCT athlete_id) AS n_athletes",
            "sum(n_times) AS n_times_set",
        )
        return group_ops.summarize(
            df, "delay_hours", "median_delay_hours", *map(expr, agg_exprs)
        )

    action_sizes = records.groupBy(*key, "issue_id").agg(
        count("issue_id").alias("n_records")
    )
    action_stats = action_sizes.groupBy(*key).agg(
        count("issue_id").alias("n_actions"), F.max("n_records").alias("largest_action")
    )
    return (
        apply_per_group(records, key, summarize)
        .join(action_stats, key)
        .select(
            *key,
            "n_issues",
            "n_actions",
            "n_athletes",
            "largest_action",
            "n_times_set",
            "median_delay_hours",
        )
    )
