from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from splitline.operators.low_rank import complete_low_rank
from splitline.plans import gaps
from splitline.specs import spec_sql
from tests.builders import (
    RACE_START_TIME,
    create_dataframe,
    build_race_tables,
    read_rows,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    get_sample_dir,
)


def test_detects_missing_split_runs_and_recomputes_counters(spark, tmp_path):
    runners = {
        "complete": [0, 1, 2, 3, 4, 5],
        "two gaps": [0, None, 2, None, None, 5],
        "both ends": [None, -1, 2, 3, None, None],
        "no-show": [None] * 6,
    }
    tables = build_race_tables(runners)
    tables["entries"].append(
        {"athlete_id": "no course", "race_id": "r", "event_id": "unknown"}
    )
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"

    expected_runs = [
        ("two gaps", "5K", "5K", "inner"),
        ("two gaps", "15K", "20K", "inner"),
        ("both ends", "Salida", "Salida", "leading"),
        ("both ends", "20K", "Meta", "trailing"),
        ("no-show", "Salida", "Meta", "whole"),
    ]
    result_df = gaps.missing_split_runs(spark, data_dir)
    assert_same_rows(
        to_sorted_rows(
            result_df, "athlete_id", "first_missing", "last_missing", "gap_kind"
        ),
        expected_runs,
    )

    corrected_counts = [
        ("two gaps", 3, 2),
        ("both ends", 3, 2),
        ("no-show", 6, 6),
        ("no course", 0, 0),
    ]
    result_df = gaps.missing_split_recount(spark, data_dir, str(output_dir))
    assert_same_rows(
        to_sorted_rows(result_df, "athlete_id", "n_missing", "longest_run"),
        corrected_counts,
    )
    stored_rows = [
        (
            entry["athlete_id"],
            entry["splits_missing"],
            entry["max_consecutive_splits_missing"],
        )
        for entry in read_rows(output_dir, "entries")
    ]
    assert_same_rows(stored_rows, [*corrected_counts, ("complete", 0, 0)])


@pytest.fixture
def uphill_race(tmp_path):
    """Write a race in which the second leg takes three times as long as the third."""
    runners = {
        "donor": [0, 1000, 4000, 5000, 6000, 6300],
        "finisher": [0, 1000, None, 9000, 10000, 10300],
        "retired": [0, 1000, None, 9000, None, None],
    }
    return write_tables(tmp_path / "data", **build_race_tables(runners))


def test_reconstruction_uses_knn_for_finishers_and_distance_for_others(
    spark, uphill_race, tmp_path
):
    result_df = gaps.reconstruct_missing_passings(
        spark, uphill_race, str(tmp_path / "out")
    )
    expected = [
        ("finisher", "10K", "knn", 7000.0),
        ("retired", "10K", "distance", 5000.0),
    ]
    assert_same_rows(
        to_sorted_rows(result_df, "athlete_id", "split_name", "method", "net_time_sec"),
        expected,
    )
    stored_rows = [
        row
        for row in read_rows(tmp_path / "out", "checkpoint_times")
        if row["athlete_id"] == "retired"
    ]
    assert sorted(
        (row["net_time_sec"], row["is_estimated"]) for row in stored_rows
    ) == [
        (0, False),
        (1000, False),
        (5000, True),
        (9000, False),
    ]


def test_stored_legs_keep_known_times_and_flag_imputed_ones(
    spark, uphill_race, tmp_path
):
    gaps.impute_missing_segments(spark, uphill_race, str(tmp_path / "out"))
    stored_rows = read_rows(tmp_path / "out", "legs")
    assert {row["athlete_id"] for row in stored_rows} == {"donor", "finisher"}
    legs = {
        row["split_name"]: (row["leg_sec"], row["is_imputed"])
        for row in stored_rows
        if row["athlete_id"] == "finisher"
    }
    assert legs == {
        "5K": (1000, False),
        "10K": (3000, True),
        "15K": (1000, True),
        "20K": (1000, False),
        "Meta": (300, False),
    }


def test_outage_requires_long_reading_gap_with_two_crossings_strictly_inside(
    spark, tmp_path
):
    detected_runners = {
        f"read at {time_sec}": [0, time_sec, 2 * time_sec]
        for time_sec in (100, 160, 230, 500, 600)
    }
    missed_runners = {
        f"unread at {time_sec}": [0, None, 2 * time_sec]
        for time_sec in (
            120,
            130,
            160,
            161,
            229.9994,
            229.9996,
            231,
            400,
            499,
            550,
            700,
            800,
        )
    }
    data_dir = write_tables(
        tmp_path,
        **build_race_tables(
            {**detected_runners, **missed_runners},
            {"Salida": 0.0, "5K": 5000.0, "Meta": 10000.0},
        ),
    )
    outages = [(160, 230, 2), (230, 500, 3)]
    expected = [
        (
            RACE_START_TIME + timedelta(seconds=start),
            RACE_START_TIME + timedelta(seconds=end),
            n,
        )
        for start, end, n in outages
    ]
    assert (
        to_sorted_rows(
            gaps.mat_outages(spark, data_dir), "silent_from", "silent_until", "n_unread"
        )
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [gaps.mat_outages, gaps.reconstruct_missing_passings, gaps.checkpoint_miss_rates],
)
def test_job_matches_sql_with_colocated_or_single_checkpoints(spark, tmp_path, job):
    rng = random.Random(2)
    course = {"Salida": 0.0, "a": 50.0, "b": 50.0, "c": 50.0, "Meta": 99.0}
    runners = {
        f"r{i}": [rng.choice([None, p * 400 + rng.randint(0, 500)]) for p in range(5)]
        for i in range(60)
    }
    tables = build_race_tables(runners, course)
    tables["course_splits"].append(
        {"event_id": "dash", "split_name": "Meta", "distance_m": 100.0}
    )
    tables["entries"].append({**tables["entries"][0], "event_id": "dash"})
    tables["passings"].append(
        {
            **tables["passings"][0],
            "passing_id": 999,
            "event_id": "dash",
            "split_name": "Meta",
        }
    )
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(job(spark, data_dir), spec_sql(job.__name__), data_dir)


def reference_svd_imputation(seconds):
    """Impute missing leg times with ten iterations of truncated SVD on the full matrix."""
    log_times = np.log(np.array(seconds, dtype=float))
    observed_cols = ~np.isnan(log_times).all(axis=0)
    col_means = np.nanmean(log_times[:, observed_cols], axis=0)
    missing_mask = np.isnan(log_times[:, observed_cols])
    centred = np.nan_to_num(log_times[:, observed_cols] - col_means)
    rank = 1 if observed_cols.sum() <= 2 else 2
    for _ in range(10):
        u, s, vt = np.linalg.svd(centred, full_matrices=False)
        centred = np.where(missing_mask, (u[:, :rank] * s[:rank]) @ vt[:rank], centred)
    imputed = np.full(log_times.shape, None)
    imputed[:, observed_cols] = np.exp(centred + col_means)
    return [
        (int(row), int(column), imputed[row, column])
        for row, column in zip(*np.nonzero(np.isnan(log_times)))
    ]


def test_low_rank_imputation_matches_iterative_svd_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    courses = defaultdict(lambda: defaultdict(dict))
    for leg in run_sql(
        f"{spec_sql('finisher_legs')} ORDER BY seq", data_dir
    ).to_pylist():
        courses[leg["event_id"]][leg["athlete_id"], leg["race_id"]][
            leg["split_name"]
        ] = leg["leg_sec"]
    expected = []
    for event_id, entries in courses.items():
        keys, legs = list(entries), list(entries.values())
        for row, column, value in reference_svd_imputation(
            [list(seconds.values()) for seconds in legs]
        ):
            expected.append((*keys[row], event_id, list(legs[row])[column], value))
    assert_same_rows(
        to_sorted_rows(gaps.iterative_imputation(spark, data_dir)), expected
    )


def test_low_rank_imputation_handles_small_matrices_and_all_null_legs(spark):
    courses = {
        "two legs": [[100, 210], [120, 230], [150, 330], [110, None], [None, 400]],
        "one leg never timed": [[100, None, 50], [200, None, 90], [300, None, None]],
        "a single row": [[100, None]],
    }
    rows = [
        (str(i), "r", course, legs)
        for course, matrix in courses.items()
        for i, legs in enumerate(matrix)
    ]
    legs = create_dataframe(
        spark,
        "athlete_id string, race_id string, event_id string, seconds array<double>",
        rows,
    )
    expected = [
        (str(i), "r", event_id, leg, value)
        for event_id, matrix in courses.items()
        for i, leg, value in reference_svd_imputation(matrix)
    ]
    assert_same_rows(to_sorted_rows(complete_low_rank(legs, max_legs=3)), expected)
