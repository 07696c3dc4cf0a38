"""Jobs that return each stage of a holdout experiment as a table: mask, donors, estimates and errors.

Each race is a separate experiment that uses its complete half-marathon and marathon entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitline.model import PASSING_KEY
from splitline.operators import evaluation
from splitline.operators.evaluation import GRID_KS, PARAM_COLUMNS
from splitline.operators.groups import LargeGroups, apply_per_group
from splitline.operators.holdout import DEFAULT_FRACTION, DEFAULT_SEED, Holdout
from splitline.operators.knn import (
    DEFAULT_K,
    find_approximate_donors,
    explode_donors,
    ensure_pool_keys,
)
from splitline.operators.matrix import with_split_names
from splitline.plans.inputs import read_matrix
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.workspace import materialize

APPROXIMATE_SLACK = 0.5


def holdout_mask(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    min_rows: int = 1,
) -> DataFrame:
    """Select a reproducible, exact-size holdout per race by masking one segment in a fraction of its complete rows."""
    masked = apply_per_group(
        read_matrix(spark, data_dir),
        ["race_id"],
        Holdout(fraction, seed, min_rows).mask_cells,
    )
    cells = masked.filter("hidden IS NOT NULL").withColumnRenamed("hidden", "position")
    return with_split_names(cells).select(*PASSING_KEY, "true_sec", "n_rows")


def nearest_donors(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """For each held-out segment, list the k most similar runners in the same race who have a value for it."""
    return explode_donors(
        Holdout().cells(read_matrix(spark, data_dir), k), *PASSING_KEY
    ).drop("donor_race_id")


def approx_nearest_donors(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    slack: float = APPROXIMATE_SLACK,
) -> DataFrame:
    """List the approximate nearest donors of each held-out segment, pooling all races.

    Tiles that could contain only a slightly closer donor are pruned. Returned distances are exact, and each
    is at most 1 + `slack` times the distance to the true nearest donor of the same rank.
    """
    matrix, pool_keys = ensure_pool_keys(read_matrix(spark, data_dir), by=())
    cells = find_approximate_donors(
        Holdout().hide(materialize(matrix), LargeGroups(pool_keys)), pool_keys, k, slack
    )
    return explode_donors(with_split_names(cells), *PASSING_KEY).drop("donor_sec")


def holdout_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each held-out segment from its five nearest donors and compare the estimate with the true value."""
    return evaluation.round_for_report(_holdout_errors(spark, data_dir)).selectExpr(
        *PASSING_KEY,
        "size(donors) AS n_donors",
        "true_sec",
        "imputed_sec",
        "abs_error_sec",
        "abs_error_scaled",
    )


def knn_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every combination of neighbour count and weighting per race, using the same held-out segments."""
    scores = evaluation.score_param_grid(
        Holdout().cells(read_matrix(spark, data_dir), max(GRID_KS)), ["race_id"]
    )
    return scores.select("race_id", *PARAM_COLUMNS, "n_hidden", "mae_sec", "is_best")


def worst_imputation_errors(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the n largest holdout errors per race and split, using each race's best hyperparameters."""
    cells = materialize(Holdout().cells(read_matrix(spark, data_dir), max(GRID_KS)))
    best_params = evaluation.best_params(
        evaluation.score_param_grid(cells, ["race_id"])
    )
    return evaluation.worst_errors(evaluation.impute_tuned(cells, best_params), n)


def imputation_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible sample of true and imputed segments per race and split for manual review.

    Writes the sample to `examples`, with both values also formatted as durations.
    """
    examples = evaluation.sample_examples(_holdout_errors(spark, data_dir), n, seed)
    written = write_table(
        examples, resolve_output_folder(spark, data_dir, out_dir), "examples"
    )
    return written.drop("true_duration", "imputed_duration")


def calibration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's true and imputed values, in seconds and minutes, for calibration plots."""
    return evaluation.calibration(
        materialize(_holdout_errors(spark, data_dir).drop("donors"))
    )


def _holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.impute_holdout_cells(
        Holdout().cells(read_matrix(spark, data_dir), DEFAULT_K)
    )
