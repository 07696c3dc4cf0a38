"""Score imputations of holdout cells and build evaluation reports.

Donors are found once, for the largest k, so evaluating each parameter combination needs only row-level arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from splitline.functions.measures import abs_error, reported
from splitline.functions.text import entry_sampling_hash
from splitline.functions.times import seconds_to_duration
from splitline.model import ENTRY_KEY, PASSING_KEY, STUDY_SPLITS
from splitline.operators.groups import top_n_per_group
from splitline.operators.holdout import DEFAULT_SEED
from splitline.operators.joins import salted_join
from splitline.operators.knn import DEFAULT_K, DISTANCE, UNIFORM, WEIGHTINGS, donor_mean

# Neighbour counts for the grid search.
GRID_KS = (3, 5, 7, 10, 15)
ALL_SPLITS = "all"
BY_RACE = ("race_id",)
PARAM_COLUMNS = ["k", "weights"]
SECONDS_PER_UNIT = {"seconds": 1, "minutes": 60}


def with_imputation_errors(cells: DataFrame) -> DataFrame:
    """Add `imputed_sec`, `abs_error_sec` and `abs_error_scaled` using each row's `k` and `weights`."""
    nearest_donors = "slice(donors, 1, k)"
    is_uniform = col("weights") == UNIFORM
    estimate = when(is_uniform, donor_mean(nearest_donors, UNIFORM)).otherwise(
        donor_mean(nearest_donors, DISTANCE)
    )
    error = abs_error(col("true_sec"), col("imputed_sec"))
    return cells.withColumn("imputed_sec", estimate).withColumns(
        {"abs_error_sec": error, "abs_error_scaled": error / col("scale_sec")}
    )


def impute_holdout_cells(
    cells: DataFrame,
    ks: Sequence[int] = (DEFAULT_K,),
    weightings: Sequence[str] = (DISTANCE,),
) -> DataFrame:
    """Return one row per holdout cell and parameter combination, with the imputed and true values."""
    if not set(weightings) <= set(WEIGHTINGS):
        raise ValueError(
            f"weightings must be among {WEIGHTINGS}, not {list(weightings)}"
        )
    param_grid = ", ".join(
        f"named_struct('k', {int(k)}, 'weights', '{weights}')"
        for k in ks
        for weights in weightings
    )
    return with_imputation_errors(cells.selectExpr("*", f"inline(array({param_grid}))"))


def compute_mae(errors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_hidden` and the mean absolute errors `mae_scaled` (in z-units) and `mae_sec` per group."""
    return errors.groupBy(*by).agg(
        count("*").alias("n_hidden"),
        reported(avg("abs_error_scaled"), "mae_scaled"),
        reported(avg("abs_error_sec"), "mae_sec"),
    )


def add_all_splits_rollup(errors: DataFrame) -> DataFrame:
    """Emit each row twice: once under its own split and once under `ALL_SPLITS`."""
    return errors.withColumn(
        "split_name", explode(array("split_name", lit(ALL_SPLITS)))
    )


def mae_by_split(
    errors: DataFrame,
    pools: DataFrame,
    splits: Sequence[str] = STUDY_SPLITS,
    by: Sequence[str] = BY_RACE,
) -> DataFrame:
    """Compute MAE for each row of `pools`, per split and `ALL_SPLITS`. Splits without holdout cells get null errors."""
    pool_splits = pools.withColumn("split_name", explode(lit([*splits, ALL_SPLITS])))
    scores = compute_mae(add_all_splits_rollup(errors), [*by, "split_name"])
    return pool_splits.join(scores, [*by, "split_name"], "left").fillna({"n_hidden": 0})


def score_param_grid(
    cells: DataFrame,
    by: Sequence[str],
    ks: Sequence[int] = GRID_KS,
    weightings: Sequence[str] = WEIGHTINGS,
) -> DataFrame:
    """Compute MAE per parameter combination in each pool of at least two rows, flagging the best as `is_best`.

    The best has the lowest error in seconds. Ties are broken by fewer neighbours, then by uniform weights.
    """
    pool_key = [*by, "n_rows"]
    scores = compute_mae(
        impute_holdout_cells(cells.filter("n_rows >= 2"), ks, weightings),
        [*pool_key, *PARAM_COLUMNS],
    )
    rank_window = Window.partitionBy(*pool_key).orderBy(
        asc_nulls_last("mae_sec"), "k", col("weights") != UNIFORM
    )
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def best_params(scores: DataFrame) -> DataFrame:
    """Return the best row of `score_param_grid` for each pool."""
    return scores.filter("is_best").drop("is_best")


def impute_tuned(
    cells: DataFrame, best_params: DataFrame, by: Sequence[str] = BY_RACE
) -> DataFrame:
    """Impute and score each holdout cell using its pool's parameters from `best_params`."""
    return with_imputation_errors(
        salted_join(cells, best_params.select(*by, *PARAM_COLUMNS), by)
    )


def round_for_report(errors: DataFrame) -> DataFrame:
    """Round values and errors to the reporting precision."""
    columns = ("true_sec", "imputed_sec", "abs_error_sec", "abs_error_scaled")
    return errors.withColumns({column: reported(column) for column in columns})


def worst_errors(
    errors: DataFrame, n: int = 5, by: Sequence[str] = BY_RACE
) -> DataFrame:
    """Return the `n` largest errors per pool and split."""
    order = [desc("abs_error_sec"), *ENTRY_KEY]
    largest_errors = top_n_per_group(
        round_for_report(errors), [*by, "split_name"], order, n, "error_rank"
    )
    key_cols = dict.fromkeys([*by, "split_name", "error_rank", *ENTRY_KEY])
    return largest_errors.select(
        *key_cols, *PARAM_COLUMNS, "true_sec", "imputed_sec", "abs_error_sec"
    )


def sample_examples(
    errors: DataFrame, n: int = 5, seed: int = DEFAULT_SEED, by: Sequence[str] = BY_RACE
) -> DataFrame:
    """Return a deterministic sample of `n` imputed cells per pool and split, in seconds and as durations."""
    imputed = round_for_report(errors.filter("imputed_sec IS NOT NULL"))
    sampled = top_n_per_group(
        imputed,
        [*by, "split_name"],
        [entry_sampling_hash(seed, "sample"), *ENTRY_KEY],
        n,
        "example_no",
    )
    return sampled.select(
        *dict.fromkeys([*by, "split_name", "example_no", *ENTRY_KEY]),
        "true_sec",
        "imputed_sec",
        seconds_to_duration(col("true_sec")).alias("true_duration"),
        seconds_to_duration(col("imputed_sec")).alias("imputed_duration"),
    )


def calibration(
    errors: DataFrame,
    units: Sequence[str] = tuple(SECONDS_PER_UNIT),
    by: Sequence[str] = BY_RACE,
    one_pool: bool = False,
) -> DataFrame:
    """Return points for plotting true against imputed values, with the endpoints of each pool's identity line.

    The line ends at the maximum true value. It starts at the minimum for seconds, and at zero for minutes.
    Set `one_pool` if all errors belong to a single pool, to broadcast its endpoints and avoid shuffling the points.
    """
    key_cols = dict.fromkeys([*PASSING_KEY, *by])
    imputed = round_for_report(errors.filter("imputed_sec IS NOT NULL")).select(
        *key_cols, "true_sec", "imputed_sec"
    )
    ranges = imputed.groupBy(*by).agg(
        F.min("true_sec").alias("least"), F.max("true_sec").alias("greatest")
    )
    if one_pool:
        ranges = broadcast(ranges)
    unit_map_args = ", ".join(f"'{unit}', {SECONDS_PER_UNIT[unit]}" for unit in units)
    points = salted_join(imputed, ranges, by).selectExpr(
        "*", f"explode(map({unit_map_args})) AS (unit, unit_sec)"
    )
    return points.selectExpr(
        *key_cols,
        "unit",
        "true_sec / unit_sec AS true_value",
        "imputed_sec / unit_sec AS imputed_value",
        "if(unit = 'seconds', least, 0D) AS line_from",
        "greatest / unit_sec AS line_to",
    )
