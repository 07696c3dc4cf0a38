"""Intermediate steps of the larger jobs, exposed as standalone tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from splitline.model import PASSING_KEY, ROAD_KINDS
from splitline.operators import (
    cohort,
    evaluation,
    extracts,
    json_nodes,
    knn,
    people,
    segments,
)
from splitline.operators.current import current_passings
from splitline.operators.holdout import DEFAULT_FRACTION, DEFAULT_SEED, Holdout
from splitline.operators.knn import DEFAULT_K, DISTANCE
from splitline.operators.matrix import segment_columns
from splitline.plans.holdouts import knn_grid_scores
from splitline.plans.inputs import read_export_contents, read_matrix
from splitline.sources.exports import (
    ATHLETES,
    ISSUES,
    repartition_into_chunks,
    select_records,
    parse_athletes,
    parse_issues,
)
from splitline.sources.tables import read_table


def complete_entries(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = ROAD_KINDS
) -> DataFrame:
    """Return the study cohort: entries of the given kinds with no split reported missing."""
    return cohort.complete_entries(read_table(spark, data_dir, "entries"), kinds)


def race_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each race's date from its earliest passing timestamp."""
    return people.race_dates(read_table(spark, data_dir, "passings"))


def order_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current passings sorted by entry, then in the order used to compute segments."""
    passings = current_passings(
        read_table(spark, data_dir, "passings"), "net_time_ms", "distance_m"
    )
    return segments.order_passings(passings).select(
        *PASSING_KEY, "net_time_ms", "distance_m"
    )


def knn_impute(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    weights: str = DISTANCE,
    by: Sequence[str] = ("race_id",),
) -> DataFrame:
    """Impute missing values in the split matrix with KNN within each pool (one per race by default)."""
    matrix = read_matrix(spark, data_dir)
    return knn.knn_impute(matrix, segment_columns(), k, weights, by)


def evaluate_knn(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    weights: str = DISTANCE,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = ("race_id",),
) -> DataFrame:
    """Compute the holdout MAE per pool for the given hyperparameters, which need not be on the tuning grid.

    Each race is a pool by default; an empty `by` pools all races together.
    """
    cells = Holdout(fraction, seed).cells(read_matrix(spark, data_dir), k, by)
    return evaluation.compute_mae(
        evaluation.impute_holdout_cells(cells, [k], [weights]), [*by, "n_rows"]
    )


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best `k` and `weights` for each race from the grid search."""
    return evaluation.best_params(knn_grid_scores(spark, data_dir))


def athlete_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported issues of all exported athletes across races, one row per issue."""
    athletes = extracts.find_athletes(
        parse_athletes(ATHLETES.records(ATHLETES.read(spark, data_dir)))
    )
    return extracts.get_athlete_issues(
        parse_issues(ISSUES.records(ISSUES.read(spark, data_dir))), athletes
    )


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the exports to one row per JSON value, to trace profiling anomalies back to their source records."""
    records = repartition_into_chunks(
        select_records(read_export_contents(spark, data_dir))
    )
    return json_nodes.json_paths(records, ["race_id", "kind", *ISSUES.place])
