"""Features and linear models for predicting finish times and timing incidents.

Categorical features are hashed into a fixed-size vector and the models are fitted by (reweighted) least squares.
Training therefore takes a few scans without shuffling input rows, and model size is independent of the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, count, expr, max_by, when

from splitline.model import ENTRY_KEY, FINISH, ROAD_KINDS, START, TIME_ISSUE
from splitline.operators.cohort import join_entries
from splitline.operators.course import (
    Courses,
    leg_seconds,
    missing_split_stats,
    reading_at,
    timed_positions,
)
from splitline.operators.current import distinct_entries
from splitline.operators.joins import salted_join
from splitline.operators.people import attach_age_and_gender
from splitline.workspace import materialize

NUM_HASH_FEATURES = 251
RIDGE_PENALTY = 1e-3

# Predictors are SQL expressions over the examples. Ratios are clipped so that a faulty reading can't distort the fit.
_SLOWDOWN_SQL = "least(greatest(ln((ms_10k - ms_5k) / ms_5k), -0.15D), 0.15D)"
FINISH_PREDICTORS = {
    "course": "event_id",
    "log_pace": "least(greatest(ln(ms_10k / 3e6), -1D), 1D)",
    "half_fade": f"if(course_m < 30000, {_SLOWDOWN_SQL}, 0D)",
    "full_fade": f"if(course_m < 30000, 0D, {_SLOWDOWN_SQL})",
    "excess_fade": f"least(greatest(ln((ms_10k - ms_5k) / ms_5k), -1D), 1D) - {_SLOWDOWN_SQL}",
    "upset": f"least(abs(ln((ms_10k - ms_5k) / ms_5k) - {_SLOWDOWN_SQL}), 1D)",
    "age_group": "gender || age_decade",
}
FINISH_LABEL = "least(greatest(ln(try_divide(actual_sec, baseline_sec)), -0.5D), 0.5D)"

_STATUS_SQL = "coalesce(entry_status, 'unknown')"
INCIDENT_PREDICTORS = {
    "ends": f"concat_ws('|', {_STATUS_SQL}, has_start, has_finish)",
    "gaps": f"concat_ws('|', {_STATUS_SQL}, least(n_inner_missing, 3))",
    "any_fault": f"concat_ws('|', {_STATUS_SQL}, n_missing > 0, n_order_faults > 0)",
    "negative_time": "string(has_negative_time)",
    "unevenness": "string(least(floor(2 * coalesce(ln(pace_ratio), 0D)), 3))",
}


def is_held_out() -> Column:
    """Flag a 25% holdout set. Splitting by athlete keeps all of a person's entries in the same set."""
    return expr("left(md5(athlete_id), 1) IN ('0', '1', '2', '3')")


def train_glm(
    examples: DataFrame,
    predictors: Mapping[str, str],
    label: str,
    family: str,
    path: str,
) -> None:
    """Fit a generalised linear model to the SQL expression `label` and save it to `path`.

    Examples with identical predictors are aggregated into one weighted row, which gives the same fit from fewer rows.
    """
    grouped = _with_predictors(examples, predictors).groupBy(*predictors)
    train_df = materialize(
        grouped.agg(expr(f"avg(double({label})) AS label"), count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(predictors), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    )
    Pipeline(stages=[hasher, regression]).fit(train_df).write().overwrite().save(path)


def predict(examples: DataFrame, predictors: Mapping[str, str], path: str) -> DataFrame:
    """Add a `prediction` column using the model saved at `path`."""
    scored = PipelineModel.load(path).transform(_with_predictors(examples, predictors))
    return scored.select(*examples.columns, "prediction")


def build_finish_examples(
    entries: DataFrame,
    passings: DataFrame,
    course_splits: DataFrame,
    athletes: DataFrame,
) -> DataFrame:
    """Return road entries with increasing 5K, 10K and finish times. `baseline_sec` extrapolates their 10K pace."""
    columns = {"5K": "ms_5k", "10K": "ms_10k", FINISH: "ms_finish"}
    split_name = col("split_name")
    latest_times = (
        max_by("net_time_ms", when(split_name == split, col("passing_id"))).alias(c)
        for split, c in columns.items()
    )
    valid_times = (
        passings.filter(split_name.isin(*columns))
        .groupBy(*ENTRY_KEY)
        .agg(*latest_times)
        .filter("0 < ms_5k AND ms_5k < ms_10k AND ms_10k < ms_finish")
    )
    road_entries = join_entries(
        valid_times,
        distinct_entries(entries.filter(col("event_std").isin(*ROAD_KINDS))),
    )
    course_lengths = course_splits.filter(split_name == FINISH).selectExpr(
        "event_id", "distance_m AS course_m"
    )
    with_lengths = salted_join(road_entries, course_lengths, ["event_id"])
    return attach_age_and_gender(with_lengths, passings, athletes).selectExpr(
        *ENTRY_KEY,
        "ms_5k",
        "ms_10k",
        "course_m",
        "gender",
        "age_decade",
        "ms_finish / 1000 AS actual_sec",
        "ms_10k / 1000 * course_m / 10000 AS baseline_sec",
    )


def build_incident_examples(
    entries: DataFrame, passings: DataFrame, courses: Courses, issues: DataFrame
) -> DataFrame:
    """Return the entries of races that have an issue log, with timing anomaly features and a `was_corrected` label."""
    logged_races = issues.select("race_id").distinct()
    population = salted_join(
        distinct_entries(entries, "entry_status"),
        logged_races,
        ["race_id"],
        "left_semi",
    )
    timelines = missing_split_stats(courses.timelines(entries, passings)).withColumns(
        {
            "timed": timed_positions(),
            "times": array_compact("net_time_ms"),
            "seconds": leg_seconds(),
        }
    )
    paces = "transform(seconds, (value, i) -> try_divide(value, distances[i + 1] - distances[i]))"
    anomaly_features = timelines.select(
        *ENTRY_KEY,
        "n_missing",
        reading_at(START).isNotNull().alias("has_start"),
        reading_at(FINISH).isNotNull().alias("has_finish"),
        expr(
            "coalesce(array_max(timed) - array_min(timed) + 1 - size(timed), 0) AS n_inner_missing"
        ),
        expr(
            "size(filter(times, (value, i) -> value <= get(times, i - 1))) AS n_order_faults"
        ),
        expr("array_min(times) < 0 AS has_negative_time"),
        expr(f"array_max({paces}) / array_min({paces}) AS pace_ratio"),
    )
    corrected = distinct_entries(issues.filter(col("issue_type") == TIME_ISSUE))
    labelled = population.join(
        corrected.selectExpr("*", "true AS was_corrected"), ENTRY_KEY, "left"
    )
    return labelled.join(anomaly_features, ENTRY_KEY, "left").fillna(
        {"was_corrected": False}
    )


def _with_predictors(examples: DataFrame, predictors: Mapping[str, str]) -> DataFrame:
    return examples.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in predictors.items())
    )
