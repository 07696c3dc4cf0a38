"""Tests for imputation study reports and the additional tables the studies write."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pytest

from splitline.operators.joins import salted_join
from splitline.plans import studies
from splitline.plans.inputs import read_matrix
from splitline.specs import spec_sql
from tests.builders import (
    build_race_tables,
    build_multi_race_tables,
    read_rows,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    to_sorted_rows,
    get_sample_dir,
    stage_totals,
)

DUPLICATE_RUNNERS_RACE = {"event_std": "10k", "race_id": "twins"}
N_EXCLUDED_FROM_STUDY = 1000


@pytest.fixture
def even_runners(tmp_path):
    """Write 100 runners at constant paces 1 s/km apart, plus one with a missing split not reflected in its counters."""
    runners = {
        f"a{i}": [km * (240 + i) for km in (0, 5, 10, 15, 20, 21)] for i in range(100)
    }
    return write_tables(
        tmp_path / "data",
        **build_race_tables({**runners, "gap": [0, None, 3000, 4500, 6000, 6300]}),
    )


def test_fixed_study_writes_missingness_examples_and_calibration(
    spark, even_runners, tmp_path
):
    output_dir = tmp_path / "out"
    report = {
        row.split_name: row
        for row in studies.imputation_study(
            spark, even_runners, str(output_dir), 0.4
        ).collect()
    }
    assert (report["all"].n_rows, report["all"].n_hidden) == (100, 40)
    assert report["all"].mae_sec < 5

    assert [
        (row["n_rows"], row["n_rows_with_gap"])
        for row in read_rows(output_dir, "missingness")
    ] == [(101, 1)]
    examples = spark.read.parquet(str(output_dir / "examples.parquet")).collect()
    assert Counter(row.split_name for row in examples) == {
        split_name: min(5, row.n_hidden)
        for split_name, row in report.items()
        if split_name != "all"
    }
    assert all(
        row.imputed_duration.total_seconds() == pytest.approx(row.imputed_sec, abs=1e-9)
        for row in examples
    )
    points = read_rows(output_dir, "calibration")
    max_true_value = max(point["true_value"] for point in points)
    assert Counter((p["unit"], p["line_from"], p["line_to"]) for p in points) == {
        ("minutes", 0, max_true_value): 40
    }


def test_tuned_study_writes_top_errors_features_and_calibration(
    spark, even_runners, tmp_path
):
    output_dir = tmp_path / "out"
    report_df = studies.tuned_imputation_study(
        spark, even_runners, str(output_dir), fraction=0.4
    )
    (best_params,) = set(to_sorted_rows(report_df, "best_k", "best_weights"))

    points = read_rows(output_dir, "calibration")
    top_error_rows = read_rows(output_dir, "worst_errors")
    assert {(row["k"], row["weights"]) for row in top_error_rows} == {best_params}
    max_abs_error = max(
        abs(point["true_value"] - point["imputed_value"]) for point in points
    )
    assert max(row["abs_error_sec"] for row in top_error_rows) == pytest.approx(
        max_abs_error, abs=1e-5
    )
    assert {(p["unit"], p["line_from"]) for p in points} == {
        ("seconds", min(p["true_value"] for p in points))
    }
    assert len(read_rows(output_dir, "features")) == 101


def test_single_race_study_matches_filtered_full_study(spark):
    data_dir = get_sample_dir("sf0.01")
    half_marathon_entry_counts = Counter(
        row["race_id"]
        for row in read_rows(data_dir, "entries")
        if row["event_std"] == "media"
    )
    ((race_id, _),) = half_marathon_entry_counts.most_common(1)
    report = studies.tuned_imputation_study(spark, data_dir, race_id=race_id).toArrow()
    assert report.num_rows == 6
    assert_matches_sql(
        report,
        f"{spec_sql('tuned_imputation_study')} WHERE race_id = '{race_id}'",
        data_dir,
    )


def test_pooled_report_computes_mae_per_split_and_ranks_top_errors(spark, tmp_path):
    # Paired runners in different races have the same first segment and differ by n seconds in the second. If the
    # second is masked for one runner and the other has both, the other is a donor at distance zero and the error is n.
    runners = {
        f"{n:03d}": [0, 1000 + 10 * n, 4000 + 10 * n, None, None, None]
        for n in range(1, 101)
    }
    paired_runners = {
        name: [0, times[1], times[2] + int(name), None, None, None]
        for name, times in runners.items()
    }
    data_dir = write_tables(
        tmp_path / "data",
        **build_multi_race_tables(
            ({"event_std": "10k"}, runners), (DUPLICATE_RUNNERS_RACE, paired_runners)
        ),
    )
    output_dir = tmp_path / "out"
    cells = studies.pooled_imputation_report(
        spark, data_dir, str(output_dir), 0.07, ["10k"], ["5K", "10K"]
    ).collect()
    assert Counter(cell.study for cell in cells) == {"fixed": 14, "tuned": 14}

    fixed_study_cells = [cell for cell in cells if cell.study == "fixed"]
    assert len({cell.athlete_id for cell in fixed_study_cells}) == len(
        fixed_study_cells
    )
    cells_10k = sorted(
        (cell for cell in fixed_study_cells if cell.split_name == "10K"),
        key=lambda cell: -int(cell.athlete_id),
    )
    expected_errors = [int(cell.athlete_id) for cell in cells_10k]
    assert [cell.abs_error_sec for cell in cells_10k] == expected_errors
    assert [cell.error_rank for cell in cells_10k] == [
        1,
        2,
        3,
        4,
        5,
        *[None] * (len(cells_10k) - 5),
    ]
    assert cells_10k[0].split_mae_sec == pytest.approx(
        sum(expected_errors) / len(expected_errors), abs=1e-6
    )

    assert len(read_rows(output_dir, "errors")) == 6
    units = {
        (point["study"], point["unit"])
        for point in read_rows(output_dir, "calibration")
    }
    assert units == {("fixed", "minutes"), ("tuned", "seconds")}


def test_pooled_report_broadcasts_single_row_join_inputs(spark, even_runners, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch(
        "splitline.operators.evaluation.salted_join", wraps=salted_join
    ) as join_spy:
        report_df = studies.pooled_imputation_report(
            session, even_runners, str(tmp_path / "out")
        )
    assert_matches_sql(report_df, spec_sql("pooled_imputation_report"), even_runners)
    plans = [
        get_physical_plan(salted_join(*call.args)) for call in join_spy.call_args_list
    ]
    assert len(plans) == 3 and all(
        "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans
    )


def test_pool_under_twenty_rows_reports_only_tuned_study(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **build_race_tables({"a": range(0, 600, 100), "b": range(0, 660, 110)}),
    )
    report_df = studies.pooled_imputation_report(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(
        report_df, "study", "k", "abs_error_sec", "abs_error_scaled", "error_rank"
    ) == [("tuned", 3, 10, 2, 1)]
    assert Counter(row["mae_sec"] for row in read_rows(tmp_path / "out", "errors")) == {
        10: 2,
        None: 10,
    }


def test_course_study_supports_nonstandard_splits(spark, tmp_path):
    course = {"Salida": 0.0, "10K": 10_000.0, "19K": 19_000.0, "Meta": 21_097.5}
    runners = {
        "a": [0, 3000, 5700, 6300],
        "b": [0, 3010, 5720, 6330],
        "gap": [0, None, 5000, 6000],
    }
    data_dir = write_tables(tmp_path / "data", **build_race_tables(runners, course))
    report = studies.course_imputation_study(
        spark, data_dir, str(tmp_path / "out")
    ).toArrow()
    report_rows = to_sorted_rows(
        report, "split_name", "n_rows", "best_k", "best_weights", "pool_mae_sec"
    )
    assert report_rows == [
        (split_name, 2, 3, "uniform", 10) for split_name in ("10K", "19K", "Meta")
    ]
    assert to_sorted_rows(report, "n_hidden", "mae_sec") == [
        (0, None),
        (0, None),
        (1, 10),
    ]
    assert [
        row["abs_error_sec"] for row in read_rows(tmp_path / "out", "worst_errors")
    ] == [10]
    subset_report_df = studies.course_imputation_study(
        spark, data_dir, splits=["Meta", "19K"]
    )
    assert to_sorted_rows(subset_report_df, "split_name", "n_rows") == [
        ("19K", 3),
        ("Meta", 3),
    ]


@pytest.fixture
def mixed_events(tmp_path):
    """Write a small half marathon and other events, with duplicates, null keys and null `event_std` in passings."""
    runners = {f"a{i}": range(0, 6 * (100 + i * i), 100 + i * i) for i in range(3)}
    excluded_runners = {f"b{i}": range(6) for i in range(N_EXCLUDED_FROM_STUDY)}
    tables = build_multi_race_tables(
        ({}, runners),
        ({"race_id": "other", "event_std": "10k"}, runners),
        ({"race_id": None}, runners),
        ({"event_id": "ten", "event_std": "10k"}, excluded_runners),
        ({"event_id": "broken", "splits_missing": 1}, excluded_runners),
        ({"event_id": None}, runners),
    )
    passings = [row | {"event_std": None} for row in tables["passings"]]
    return write_tables(
        tmp_path / "data", entries=tables["entries"] * 2, passings=passings * 2
    )


def test_passings_of_excluded_events_are_filtered_before_shuffle(spark, mixed_events):
    with stage_totals(spark, "shuffleWriteRecords") as metrics:
        report = studies.fresh_mask_validation(spark, mixed_events).toArrow()
    assert_matches_sql(report, spec_sql("fresh_mask_validation"), mixed_events)
    assert (
        report.num_rows == 1
        and 0 < metrics["shuffleWriteRecords"] < N_EXCLUDED_FROM_STUDY
    )


def test_matrix_is_unchanged_when_event_filter_limit_is_exceeded(
    spark, mixed_events, monkeypatch
):
    event_types = ["media", "10k"]
    expected = to_sorted_rows(read_matrix(spark, mixed_events, event_types))
    monkeypatch.setattr("splitline.operators.cohort.MAX_EVENTS_IN_FILTER", 0)
    assert (
        len(expected) == 6 + N_EXCLUDED_FROM_STUDY
        and to_sorted_rows(read_matrix(spark, mixed_events, event_types)) == expected
    )


def test_event_type_without_entries_returns_empty_report(spark, mixed_events, tmp_path):
    assert studies.pooled_imputation_report(
        spark, mixed_events, str(tmp_path / "out"), kinds=["etapa"]
    ).isEmpty()
