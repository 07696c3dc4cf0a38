"""Studies of KNN imputation accuracy on held-out segment times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
)

from splitline.functions.measures import abs_error, reported
from splitline.model import (
    EVENT_KEY,
    HALF_MARATHON,
    MAT_KEY,
    PASSING_KEY,
    ROAD_KINDS,
    STUDY_SPLITS,
)
from splitline.operators import evaluation
from splitline.operators.cohort import complete_entries, filter_race
from splitline.operators.course import Courses
from splitline.operators.evaluation import GRID_KS, PARAM_COLUMNS
from splitline.operators.groups import GroupOperations, apply_per_group
from splitline.operators.holdout import DEFAULT_FRACTION, DEFAULT_SEED, Holdout
from splitline.operators.knn import DEFAULT_K
from splitline.operators.matrix import (
    build_course_matrix,
    missingness_summary,
    build_runner_features,
    study_matrix,
)
from splitline.operators.people import attach_age_and_gender
from splitline.operators.scaling import unstandardize
from splitline.operators.segments import drop_start
from splitline.plans.inputs import read_matrix
from splitline.sources.sinks import resolve_output_folder, write_parquet
from splitline.sources.tables import read_tables
from splitline.workspace import materialize

_CHART_UNITS = {"fixed": "minutes", "tuned": "seconds"}


def imputation_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    race_id: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate KNN imputation (k=5, inverse-distance weights) on held-out segments, per race and split.

    Writes `missingness` (row and missing-value counts per race), `examples` (a few cells per split for
    manual review) and `calibration` (true vs. imputed minutes).
    """
    entries, passings = (
        filter_race(table, race_id)
        for table in read_tables(spark, data_dir, "entries", "passings")
    )
    matrix = materialize(study_matrix(entries, passings))
    cells = Holdout(fraction, seed, min_rows=0).cells(matrix, DEFAULT_K)
    errors = materialize(evaluation.impute_holdout_cells(cells).drop("donors"))
    reports = {
        "missingness": missingness_summary(matrix),
        "examples": evaluation.sample_examples(errors, seed=seed),
        "calibration": evaluation.calibration(errors, ["minutes"]),
    }
    outputs = write_parquet(reports, resolve_output_folder(spark, data_dir, out_dir))
    races = (
        outputs["missingness"]
        .selectExpr("race_id", "n_complete AS n_rows")
        .filter("n_rows > 0")
    )
    return evaluation.mae_by_split(errors, races).select(
        "race_id", "split_name", "n_rows", "n_hidden", "mae_scaled", "mae_sec"
    )


def tuned_imputation_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    kinds: Sequence[str] = (HALF_MARATHON,),
    race_id: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune `k` and `weights` for each race and report the MAE per split for the best parameters.

    Writes `worst_errors` (cells with the largest errors), `features` (age and speed features per entry) and
    `calibration` (true vs. imputed seconds). Errors are measured on the tuning holdout, so they are
    optimistic; see `fresh_mask_validation` for an independent estimate.
    """
    entries, passings, athletes = read_tables(
        spark, data_dir, "entries", "passings", "athletes"
    )
    entries = filter_race(entries, race_id)
    passings = filter_race(passings, race_id)
    matrix = materialize(study_matrix(entries, passings, kinds))
    cells = materialize(Holdout(fraction, seed).cells(matrix, max(GRID_KS)))
    best_params = materialize(
        evaluation.best_params(evaluation.score_param_grid(cells, ["race_id"]))
    )
    errors = evaluation.impute_tuned(cells, best_params)
    reports = {
        "worst_errors": evaluation.worst_errors(errors),
        "features": build_runner_features(matrix, passings, athletes),
        "calibration": evaluation.calibration(errors, ["seconds"]),
    }
    write_parquet(reports, resolve_output_folder(spark, data_dir, out_dir))
    races = best_params.selectExpr(
        "race_id", "n_rows", "k AS best_k", "weights AS best_weights"
    )
    return evaluation.mae_by_split(errors, races).select(
        "race_id",
        "split_name",
        "n_rows",
        "best_k",
        "best_weights",
        "n_hidden",
        "mae_sec",
    )


def pooled_imputation_study(
    spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """Score the hyperparameter grid with all races standardized together in a single donor pool."""
    matrix = read_matrix(spark, data_dir)
    scores = evaluation.score_param_grid(
        Holdout(fraction).cells(matrix, max(GRID_KS), by=()), by=()
    )
    return scores.select(
        *PARAM_COLUMNS, "n_rows", "n_hidden", "mae_scaled", "mae_sec", "is_best"
    )


def pooled_imputation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    kinds: Sequence[str] = ROAD_KINDS,
    splits: Sequence[str] = STUDY_SPLITS,
) -> DataFrame:
    """Impute each held-out segment with both `fixed` and `tuned` hyperparameters, pooling all races.

    For both studies, writes `errors` (MAE per split and overall), `examples` (also shown as durations),
    `worst_errors` and `calibration` (in minutes for the fixed study and seconds for the tuned one).
    """
    study_key, pool_key = ["study"], ["pool"]
    matrix = study_matrix(
        *read_tables(spark, data_dir, "entries", "passings"), kinds, splits
    )
    cells = materialize(
        Holdout(fraction, splits=splits)
        .cells(matrix, max(GRID_KS), by=())
        .filter("n_rows >= 2")
    )
    best_params = materialize(
        evaluation.best_params(evaluation.score_param_grid(cells, pool_key))
    )
    # The fixed study has no minimum holdout size, so it holds out nothing when n_rows * fraction < 1.
    fixed = evaluation.impute_holdout_cells(
        cells.filter(col("n_rows") * float(fraction) >= 1)
    )
    # Safe to broadcast: there is one pool, so `best_params` is a single row regardless of input size.
    tuned = evaluation.impute_tuned(cells, broadcast(best_params), pool_key)
    combined = fixed.withColumn("study", lit("fixed")).unionByName(
        tuned.withColumn("study", lit("tuned"))
    )
    errors = materialize(combined.drop("donors"))

    studies = best_params.select(
        explode(lit(list(_CHART_UNITS))).alias("study"), "n_rows"
    )
    calibrations = (
        evaluation.calibration(
            errors.filter(col("study") == name), [unit], study_key, one_pool=True
        )
        for name, unit in _CHART_UNITS.items()
    )
    reports = {
        "errors": evaluation.mae_by_split(errors, studies, splits, study_key),
        "examples": evaluation.sample_examples(errors, by=study_key),
        "worst_errors": evaluation.worst_errors(errors, by=study_key),
        "calibration": DataFrame.unionByName(*calibrations),
    }
    outputs = write_parquet(reports, resolve_output_folder(spark, data_dir, out_dir))

    # Safe to broadcast: each lookup has at most five rows per study and split.
    lookups = [
        outputs["errors"].selectExpr("study", "split_name", "mae_sec AS split_mae_sec"),
        outputs["errors"]
        .filter(col("split_name") == evaluation.ALL_SPLITS)
        .select("study", "mae_sec"),
        outputs["worst_errors"].select("study", *PASSING_KEY, "error_rank"),
        outputs["examples"].select("study", *PASSING_KEY, "example_no"),
    ]
    report = evaluation.round_for_report(errors)
    for lookup in lookups:
        report = report.join(broadcast(lookup), lookup.columns[:-1], "left")
    value_columns = ["true_sec", "imputed_sec", "abs_error_sec", "abs_error_scaled"]
    return report.select(
        "study",
        *PASSING_KEY,
        *PARAM_COLUMNS,
        *value_columns,
        *(df.columns[-1] for df in lookups),
    )


def course_imputation_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    kinds: Sequence[str] | None = None,
    race_id: str | None = None,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Run the tuned study for each event on its own checkpoints, optionally restricted to `splits`.

    Writes `worst_errors` (cells with the largest errors) and `calibration` (true vs. imputed seconds).
    """
    entries, passings, course_splits = read_tables(
        spark, data_dir, "entries", "passings", "course_splits"
    )
    checkpoints = drop_start(course_splits)
    courses = Courses(
        checkpoints
        if splits is None
        else checkpoints.filter(col("split_name").isin(*splits))
    )
    cohort = complete_entries(filter_race(entries, race_id), kinds)
    matrix = build_course_matrix(
        cohort, filter_race(passings, race_id), courses
    ).filter("size(labels) >= 2")

    cells = materialize(
        Holdout(fraction).course_cells(matrix, max(GRID_KS), courses.max_checkpoints)
    )
    best_params = materialize(
        evaluation.best_params(
            evaluation.score_param_grid(cells, [*EVENT_KEY, "labels"])
        )
    )
    errors = evaluation.impute_tuned(cells, best_params, EVENT_KEY)
    reports = {
        "worst_errors": evaluation.worst_errors(errors, by=EVENT_KEY),
        "calibration": evaluation.calibration(errors, ["seconds"], EVENT_KEY),
    }
    write_parquet(reports, resolve_output_folder(spark, data_dir, out_dir))

    best_param_exprs = (
        "n_rows",
        "k AS best_k",
        "weights AS best_weights",
        "mae_sec AS pool_mae_sec",
    )
    event_splits = best_params.selectExpr(
        *EVENT_KEY, "explode(labels) AS split_name", *best_param_exprs
    )
    scores = event_splits.join(
        evaluation.compute_mae(errors, MAT_KEY), MAT_KEY, "left"
    ).fillna({"n_hidden": 0})
    return scores.select(
        *MAT_KEY,
        "n_rows",
        "best_k",
        "best_weights",
        "n_hidden",
        "mae_sec",
        "pool_mae_sec",
    )


def fresh_mask_validation(
    spark: SparkSession, data_dir: str, fresh_seed: int = DEFAULT_SEED + 1
) -> DataFrame:
    """Validate each race's best hyperparameters on a second holdout that was not used for tuning."""
    holdouts = Holdout(), Holdout(seed=fresh_seed)

    def find_neighbours(df: DataFrame, race_ops: GroupOperations) -> DataFrame:
        tuning, fresh = (
            holdout.search(holdout.hide(df, race_ops), race_ops, max(GRID_KS))
            for holdout in holdouts
        )
        return tuning.selectExpr("*", "false AS is_fresh").unionByName(
            fresh.selectExpr("*", "true AS is_fresh")
        )

    cells = holdouts[0].per_pool(
        read_matrix(spark, data_dir), ["race_id"], find_neighbours
    )
    scores = materialize(evaluation.score_param_grid(cells, ["race_id", "is_fresh"]))
    fresh_scores = scores.filter("is_fresh").selectExpr(
        "race_id", *PARAM_COLUMNS, "mae_sec AS fresh_mae_sec"
    )
    validated = evaluation.best_params(scores.filter("NOT is_fresh")).join(
        fresh_scores, ["race_id", *PARAM_COLUMNS]
    )
    return validated.selectExpr(
        "race_id",
        "k AS best_k",
        "weights AS best_weights",
        "n_hidden",
        "mae_sec AS tuning_mae_sec",
        "fresh_mae_sec",
    )


def imputation_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare KNN imputation with two baselines on the same held-out segments.

    `race_mean` is the mean of the split's unmasked values. `own_pace` assumes that the runner's z-score
    on the held-out segment equals their mean z-score on the other segments.
    """
    holdout = Holdout()
    unmasked_means = {
        f"visible_{i}": expr(f"avg(seconds[{i}])") for i in range(len(STUDY_SPLITS))
    }
    runner_mean_z = expr(
        "aggregate(array_compact(z), 0D, (total, value) -> total + value) / (size(z) - 1)"
    )
    baselines = {
        "race_mean": get(array(*unmasked_means), "hidden"),
        "own_pace": unstandardize(runner_mean_z, col("mean_sec"), col("scale_sec")),
    }

    def find_neighbours(df: DataFrame, race_ops: GroupOperations) -> DataFrame:
        masked = race_ops.totals(holdout.hide(df, race_ops), **unmasked_means)
        return holdout.search(
            masked.withColumns(baselines), race_ops, DEFAULT_K, carry=list(baselines)
        )

    def compute_metrics(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        metric_exprs = (
            "count(*) AS n_hidden",
            "avg(error) AS mae_sec",
            "avg(estimate - true_sec) AS bias_sec",
        )
        return group_ops.summarize(
            df, "error", "median_error_sec", *map(expr, metric_exprs)
        )

    cells = holdout.per_pool(read_matrix(spark, data_dir), ["race_id"], find_neighbours)
    imputed = evaluation.impute_holdout_cells(
        cells.filter("size(donors) > 0")
    ).withColumn("knn", reported("imputed_sec"))
    estimates = imputed.unpivot(
        ["split_name", "true_sec"], ["knn", *baselines], "method", "estimate"
    )
    errors = evaluation.add_all_splits_rollup(estimates).withColumn(
        "error", abs_error(col("true_sec"), col("estimate"))
    )
    return apply_per_group(errors, ["method", "split_name"], compute_metrics).select(
        "method",
        "split_name",
        "n_hidden",
        *map(reported, ("mae_sec", "median_error_sec", "bias_sec")),
    )


def imputation_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate imputation error by gender, age decade and split."""
    entries, passings, athletes = read_tables(
        spark, data_dir, "entries", "passings", "athletes"
    )
    cells = (
        Holdout()
        .cells(study_matrix(entries, passings), DEFAULT_K)
        .filter("size(donors) > 0")
    )
    # Materialize because the join reads these rows twice when the athletes table is large.
    errors = materialize(
        evaluation.impute_holdout_cells(cells).select(
            *PASSING_KEY, reported("abs_error_sec")
        )
    )
    return (
        attach_age_and_gender(errors, passings, athletes)
        .groupBy("gender", "age_decade", "split_name")
        .agg(
            count("*").alias("n_hidden"),
            avg("abs_error_sec").alias("mae_sec"),
            F.max("abs_error_sec").alias("max_error_sec"),
        )
    )
