"""Build an inventory of an export folder from file contents tagged by `kind`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from splitline.operators.groups import top_n_per_group
from splitline.sources.exports import ATHLETES, ISSUES, filter_by_race, select_records


def file_inventory(contents: DataFrame) -> DataFrame:
    """Return one row per file, with its race, kind, `is_good` and `n_records`."""
    return contents.groupBy("file_name", "race_id", "kind", "is_good").agg(
        count("record_json").alias("n_records")
    )


def pair_race_files(files: DataFrame) -> DataFrame:
    """Aggregate `file_inventory` to one row per race. `pairing` indicates which export kinds have a valid file."""
    count_exprs = (
        f"count_if(is_good AND kind = '{ATHLETES.kind}') AS n_athlete_files",
        f"count_if(is_good AND kind = '{ISSUES.kind}') AS n_issue_files",
        "count_if(NOT is_good) AS n_bad_files",
        f"sum(if(kind = '{ATHLETES.kind}', n_records, 0)) AS n_athletes",
        f"sum(if(kind = '{ISSUES.kind}', n_records, 0)) AS n_issues",
    )
    pairing = """CASE WHEN n_athlete_files > 0 THEN if(n_issue_files > 0, 'both', 'athletes_only')
                      ELSE if(n_issue_files > 0, 'issues_only', 'none') END AS pairing"""
    return (
        files.groupBy("race_id").agg(*map(expr, count_exprs)).selectExpr("*", pairing)
    )


def list_loadable_races(races: DataFrame) -> DataFrame:
    """Filter the output of `pair_race_files` to races with at least one valid athlete file."""
    return races.filter("n_athlete_files > 0")


def races_without_issues(races: DataFrame) -> DataFrame:
    return races.filter("n_issue_files = 0").select("race_id", "pairing")


def preview_records(contents: DataFrame, races: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` records of each kind for the lowest race id. Only that race's files are parsed."""
    first_race_id = races.agg(F.min("race_id")).first()[0]
    records = select_records(filter_by_race(contents, first_race_id))
    return top_n_per_group(records, ["kind"], ISSUES.place, n).select(
        "race_id", "kind", *ISSUES.place, "record_json"
    )
