"""Extract individual athletes' records and issues from the exports of all races."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from splitline.operators.groups import top_n_per_group
from splitline.operators.joins import Lookup, balanced_join
from splitline.sources.exports import ATHLETES, ISSUES


def find_athletes(
    athlete_records: DataFrame, athlete_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return each athlete's first record in file order, optionally filtered to `athlete_ids`."""
    records = athlete_records.select("athlete_id", *ATHLETES.place, "record_json")
    id_filter = (
        isnotnull("athlete_id")
        if athlete_ids is None
        else col("athlete_id").isin(list(athlete_ids))
    )
    return top_n_per_group(records.filter(id_filter), ["athlete_id"], ATHLETES.place)


def get_athlete_issues(issue_records: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return the given athletes' issue records from all races, including duplicates."""
    records = issue_records.select(
        "athlete_id", "race_id", *ISSUES.place, "record_json"
    )
    return Lookup(
        athletes.select("athlete_id"), ["athlete_id"], large=balanced_join
    ).onto(records, "left_semi")


def build_issue_histories(issues: DataFrame) -> DataFrame:
    """Aggregate issues per athlete into `n_issues`, `n_issue_races` and `issues_json`, a JSON array in file order.

    Records are concatenated per file first, so the final aggregation handles one fragment per file, not per issue.
    """
    file_agg = "array_join(sort_array(collect_list(struct(pos, inner_pos, record_json))).record_json, ',') AS piece"
    per_file = issues.groupBy("athlete_id", "race_id", "file_name").agg(
        count("*").alias("n"), expr(file_agg)
    )
    race_agg = "collect_list(struct(file_name, piece)) AS pieces"
    per_race = per_file.groupBy("athlete_id", "race_id").agg(
        F.sum("n").alias("n"), expr(race_agg)
    )
    return per_race.groupBy("athlete_id").agg(
        expr("sum(n) AS n_issues"),
        expr("count(*) AS n_issue_races"),
        expr(
            "'[' || array_join(sort_array(flatten(collect_list(pieces))).piece, ',') || ']' AS issues_json"
        ),
    )
