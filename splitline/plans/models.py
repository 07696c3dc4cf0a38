"""Train models of race difficulty, pacing styles, finish times and timing incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count_if, expr, lit, when

from splitline.model import ENTRY_KEY, HALF_MARATHON
from splitline.operators import learning
from splitline.operators.clusters import cluster_profiles
from splitline.operators.course import Courses
from splitline.operators.effects import fit_effects, compute_log_paces
from splitline.operators.learning import (
    FINISH_LABEL,
    FINISH_PREDICTORS,
    INCIDENT_PREDICTORS,
    is_held_out,
)
from splitline.operators.matrix import segment_columns
from splitline.plans.inputs import read_matrix
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.sources.tables import read_table, read_tables
from splitline.workspace import materialize_with_metrics


def race_difficulty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each event's difficulty, controlling for athlete ability, so times are comparable across races.

    Writes the per-athlete factors to `athlete_effects`.
    """
    effects = fit_effects(compute_log_paces(read_table(spark, data_dir, "passings")))
    write_table(
        effects.athletes,
        resolve_output_folder(spark, data_dir, out_dir),
        "athlete_effects",
    )
    return effects.events


def pacing_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster half-marathon pacing profiles and assign each complete entry to a cluster.

    Writes each cluster's size and mean fraction of total time per segment to `cluster_centres`.
    """
    matrix = read_matrix(spark, data_dir, [HALF_MARATHON])
    clusters = cluster_profiles(matrix, segment_columns(), k)
    write_table(
        clusters.centres,
        resolve_output_folder(spark, data_dir, out_dir),
        "cluster_centres",
    )
    return clusters.members


def finish_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict finish time from the first 10 km, and score the held-out athletes.

    The model predicts a slowdown factor relative to a constant-pace baseline. Saves the model as
    `finish_time_model`, and writes the holdout MAE of the model and the baseline to `finish_time_errors`.
    Falls back to the baseline if the training set is empty.
    """
    entries, passings, course_splits, athletes = read_tables(
        spark, data_dir, "entries", "passings", "course_splits", "athletes"
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    examples, train_metrics = materialize_with_metrics(
        learning.build_finish_examples(entries, passings, course_splits, athletes),
        n=count_if(~is_held_out()),
    )
    holdout = examples.filter(is_held_out())
    if train_metrics["n"]:
        model_path = f"{folder}/finish_time_model"
        learning.train_glm(
            examples.filter(~is_held_out()),
            FINISH_PREDICTORS,
            FINISH_LABEL,
            "gaussian",
            model_path,
        )
        scored = learning.predict(holdout, FINISH_PREDICTORS, model_path)
    else:
        scored = holdout.withColumn("prediction", lit(0.0))

    clamped_prediction = (
        "greatest(baseline_sec * exp(prediction), ms_10k / 1000) AS predicted_sec"
    )
    predictions = scored.selectExpr(
        *ENTRY_KEY, "actual_sec", "baseline_sec", clamped_prediction
    )
    errors = predictions.selectExpr(
        "count(*) AS n_held_out",
        "avg(abs(predicted_sec - actual_sec)) AS model_mae_sec",
        "avg(abs(baseline_sec - actual_sec)) AS baseline_mae_sec",
    )
    write_table(errors, folder, "finish_time_errors")
    return predictions


def incident_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on the issue log to predict which entries need a time correction, and score the held-out athletes.

    Saves the model as `incident_model`, and writes the holdout MSE of the model and a baseline to
    `incident_errors`. The baseline always predicts the training set's positive rate, and is also the
    fallback if the training set contains only one class.
    """
    entries, passings, course_splits, issues = read_tables(
        spark, data_dir, "entries", "passings", "course_splits", "issues"
    )
    folder = resolve_output_folder(spark, data_dir, out_dir)
    examples, train_metrics = materialize_with_metrics(
        learning.build_incident_examples(
            entries, passings, Courses(course_splits), issues
        ),
        share=avg(when(~is_held_out(), expr("double(was_corrected)"))),
    )
    positive_rate = train_metrics["share"] or 0.0
    holdout = examples.filter(is_held_out())
    if 0 < positive_rate < 1:
        model_path = f"{folder}/incident_model"
        learning.train_glm(
            examples.filter(~is_held_out()),
            INCIDENT_PREDICTORS,
            "was_corrected",
            "binomial",
            model_path,
        )
        scored = learning.predict(holdout, INCIDENT_PREDICTORS, model_path)
    else:
        scored = holdout.withColumn("prediction", lit(positive_rate))

    predictions = scored.selectExpr(
        *ENTRY_KEY, "was_corrected", "prediction AS probability"
    )
    errors = predictions.selectExpr(
        "count(*) AS n_held_out",
        "avg(pow(probability - int(was_corrected), 2)) AS model_mse",
        f"avg(pow({positive_rate!r}D - int(was_corrected), 2)) AS baseline_mse",
    )
    write_table(errors, folder, "incident_errors")
    return predictions
