"""Run integrity checks on entries and match the findings to resolutions in the timekeepers' issue log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, expr, lit

from splitline.model import ENTRY_KEY
from splitline.operators.anomalies import (
    find_category_conflicts,
    find_chip_conflicts,
    find_pace_outliers,
    find_out_of_order_checkpoints,
)
from splitline.operators.corrections import join_issues
from splitline.operators.course import known_legs, timed_positions
from splitline.workspace import materialize

# Join key for findings and resolutions: the same entry and field and, for a time, the same split.
_TOPIC_KEY = [*ENTRY_KEY, "field", "split_name"]


def run_integrity_checks(
    timelines: DataFrame, entries: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Return one finding per entry, `check_name` and `subject`. `timelines` must include `entry_status`."""

    def to_time_findings(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *ENTRY_KEY, "split_name AS subject", "'time' AS field", "split_name"
        )

    def to_field_findings(df: DataFrame, field: str) -> DataFrame:
        return df.selectExpr(
            *ENTRY_KEY, f"{field} AS subject", f"'{field}' AS field", "'' AS split_name"
        )

    timelines = materialize(timelines)
    checks = {
        "missed_read": to_time_findings(find_missed_reads(timelines)),
        "out_of_order": to_time_findings(find_out_of_order_checkpoints(timelines)),
        "odd_pace": to_time_findings(find_pace_outliers(known_legs(timelines))),
        "shared_chip": to_field_findings(_entries_with_shared_chips(entries), "chip"),
        "gender_category": to_field_findings(
            find_category_conflicts(entries, athletes), "category"
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("check_name", lit(name)) for name, df in checks.items()),
    )


def find_missed_reads(timelines: DataFrame) -> DataFrame:
    """Return untimed checkpoints that an entry must have passed, because it was timed at a later one or finished."""
    with_last_timed = timelines.withColumn("last_timed", array_max(timed_positions()))
    return with_last_timed.selectExpr(
        "*", "posexplode(labels) AS (position, split_name)"
    ).filter(
        "net_time_ms[position] IS NULL AND (position < last_timed OR entry_status = 'finished')"
    )


def aggregate_resolutions(
    issues: DataFrame,
    issue_data: DataFrame,
    issue_events: DataFrame,
    issue_times: DataFrame,
) -> DataFrame:
    """Count the issues that set a value per entry, field and split as `n_answers`, with the latest as `issue_no`."""

    def select_updates(
        df: DataFrame, column: str, field: str, split_expr: str = "''"
    ) -> DataFrame:
        return df.dropna(subset=column).selectExpr(
            "issue_no", f"'{field}' AS field", f"{split_expr} AS split_name"
        )

    updates = [
        select_updates(issue_times, "time_ms", "time", "split_name"),
        select_updates(issue_events, "chips", "chip"),
        select_updates(issue_events, "category", "category"),
        select_updates(issue_data, "gender", "category"),
    ]
    agg_exprs = (
        "count(*) AS n_answers",
        "max_by(issue_no, struct(logged_at, issue_no)) AS issue_no",
    )
    return (
        join_issues(reduce(DataFrame.unionByName, updates), issues)
        .groupBy(*_TOPIC_KEY)
        .agg(*map(expr, agg_exprs))
    )


def build_worklist(findings: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Left-join findings to their resolutions. Unresolved findings have `n_answers` set to 0."""
    joined = findings.join(resolutions, _TOPIC_KEY, "left").fillna({"n_answers": 0})
    return joined.select(*ENTRY_KEY, "check_name", "subject", "n_answers", "issue_no")


def _entries_with_shared_chips(entries: DataFrame) -> DataFrame:
    entry_chips = entries.selectExpr(
        *ENTRY_KEY, "explode(transform(chips, chip -> trim(chip))) AS chip"
    ).distinct()
    return entry_chips.join(
        find_chip_conflicts(entries), ["race_id", "chip", "athlete_id"], "left_semi"
    )
