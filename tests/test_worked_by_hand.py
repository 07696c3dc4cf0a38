"""Tests for tie-breaking and null handling, using small datasets with hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from splitline.plans import (
    corrections,
    gaps,
    holdouts,
    integrity,
    pacing,
    results,
    segments,
    steps,
    studies,
)
from tests.builders import (
    RACE_START_TIME,
    build_finish_only_times,
    build_issue_log_tables,
    build_race_tables,
    build_multi_race_tables,
    write_tables,
)
from tests.support import assert_same_rows, to_sorted_rows

# Each segment of the second runner is 60 s longer, which is two standard deviations. Whichever cell is masked,
# imputing it from the only donor gives an error of that size.
STEADY = [0, 1500, 3000, 4500, 6000, 6330]
SLOWER = [0, 1560, 3120, 4680, 6240, 6630]


def build_athlete_row(athlete_id, **fields):
    return {"athlete_id": athlete_id, "loaded_at": RACE_START_TIME, **fields}


def build_time_change(split_name, time_ms, **issue):
    return "issue_times", {"split_name": split_name, "time_ms": time_ms, **issue}


@pytest.fixture(scope="module")
def two_runners(tmp_path_factory):
    athletes = [
        build_athlete_row(athlete_id, gender=" Female ", birthdate="1984-03-18")
        for athlete_id in "ab"
    ]
    tables = build_multi_race_tables(
        ({}, {"a": STEADY, "b": SLOWER}), ({"race_id": "alone"}, {"c": STEADY})
    )
    return write_tables(tmp_path_factory.mktemp("two"), **tables, athletes=athletes)


def test_grid_search_breaks_ties_by_smallest_k_and_uniform_weights(spark, two_runners):
    param_grid = [
        (k, weights) for k in (3, 5, 7, 10, 15) for weights in ("uniform", "distance")
    ]
    expected = [
        ("r", *params, 1, 60, params == (3, "uniform")) for params in param_grid
    ]
    assert_same_rows(
        to_sorted_rows(holdouts.knn_grid_scores(spark, two_runners)), expected
    )
    assert to_sorted_rows(
        steps.best_params(spark, two_runners), "race_id", "k", "weights"
    ) == [("r", 3, "uniform")]
    assert to_sorted_rows(studies.fresh_mask_validation(spark, two_runners)) == [
        ("r", 3, "uniform", 1, 60, 60)
    ]


def test_single_runner_has_no_donor_unless_races_are_pooled(
    spark, two_runners, tmp_path
):
    assert to_sorted_rows(steps.evaluate_knn(spark, two_runners)) == [
        ("alone", 1, 1, None, None),
        ("r", 2, 1, 2, 60),
    ]
    separate_races_dir = write_tables(
        tmp_path,
        **build_multi_race_tables(
            ({}, {"a": STEADY}), ({"race_id": "s"}, {"a": SLOWER})
        ),
    )
    best_params_df = studies.pooled_imputation_study(spark, separate_races_dir).filter(
        "is_best"
    )
    assert to_sorted_rows(best_params_df) == [(3, "uniform", 2, 1, 2, 60, True)]


def test_own_pace_baseline_outperforms_knn_with_single_donor(spark, two_runners):
    overall_df = studies.imputation_baselines(spark, two_runners).filter(
        "split_name = 'all'"
    )
    expected = [("knn", 1, 60, 60), ("own_pace", 1, 0, 0), ("race_mean", 1, 60, 60)]
    assert (
        to_sorted_rows(overall_df, "method", "n_hidden", "mae_sec", "median_error_sec")
        == expected
    )
    group_errors_df = studies.imputation_error_by_group(spark, two_runners).drop(
        "split_name"
    )
    assert to_sorted_rows(group_errors_df) == [("female", 30, 1, 60, 60)]


def test_join_key_without_race_id_duplicates_and_leaks_passings(spark, tmp_path):
    tables = build_multi_race_tables(
        ({}, {"a": STEADY}),
        ({"race_id": "untimed"}, {"a": build_finish_only_times(None)}),
        (
            {"race_id": "s", "splits_missing": None},
            {"a": build_finish_only_times(7000), "b": build_finish_only_times(7000)},
        ),
    )
    leakage_df = segments.event_join_leakage(spark, write_tables(tmp_path, **tables))
    assert to_sorted_rows(leakage_df) == [("r", 6, 12, 6, 0), ("s", 2, 2, 0, 1)]


def test_estimate_is_converted_to_gun_time_before_comparison_with_manual_time(
    spark, tmp_path
):
    tables = build_race_tables({"a": [0, 1500, None, 4500, None, None]})
    tables["passings"][1]["time_ms"] += 20_000
    data_dir = write_tables(
        tmp_path,
        **tables,
        **build_issue_log_tables(
            build_time_change("10K", 1), build_time_change("10K", 3_000_500)
        ),
    )
    comparison_df = gaps.manual_times_vs_estimates(spark, data_dir)
    assert to_sorted_rows(comparison_df) == [
        ("a", "r", "half", "10K", 2, "distance", 3020, 3000.5, 19.5)
    ]


def test_median_speed_averages_middle_two_values_for_even_count(spark, tmp_path):
    runners = {
        athlete_id: [0, seconds, *[None] * 4]
        for athlete_id, seconds in zip("abcde", (1800, 1500, 1200, 900, 0))
    }
    athletes = [
        build_athlete_row("a", gender="f", birthdate="1900-01-01"),
        build_athlete_row("b", birthdate="2030-01-01"),
    ]
    pacing_df = pacing.pacing_by_age_gender(
        spark, write_tables(tmp_path, **build_race_tables(runners), athletes=athletes)
    )
    assert_same_rows(
        to_sorted_rows(pacing_df), [("half", "5K", "unknown", -1, 4, 4, 14.25, 13.5)]
    )


def test_standings_rank_only_finishers_of_all_stages_and_ties_share_rank(
    spark, tmp_path
):
    def build_stage(event_id, **finish_times):
        return {"event_id": event_id, "event_std": "etapa"}, {
            athlete_id: build_finish_only_times(seconds)
            for athlete_id, seconds in finish_times.items()
        }

    tables = build_multi_race_tables(
        build_stage("one", a=10, b=20, c=30, d=1, e=0),
        build_stage("two", a=20, b=10, c=5),
    )
    assert to_sorted_rows(
        results.stage_race_standings(spark, write_tables(tmp_path, **tables)).drop(
            "race_id"
        )
    ) == [
        ("a", 2, 2, 30_000, 1, 0),
        ("b", 2, 2, 30_000, 1, 0),
        ("c", 2, 2, 35_000, 3, 5000),
        ("d", 2, 1, 1000, None, None),
        ("e", 2, 0, None, None, None),
    ]


def test_personal_best_excludes_ties_and_undated_races(spark, tmp_path):
    finishes = [
        (RACE_START_TIME + timedelta(days=day), seconds)
        for day, seconds in enumerate((100, 125, 100, 80))
    ]
    races = [
        (
            {"race_id": str(race_date), "raw_time": race_date},
            {"a": build_finish_only_times(seconds)},
        )
        for race_date, seconds in [*finishes, (None, 1)]
    ]
    progression_df = results.athlete_progression(
        spark, write_tables(tmp_path, **build_multi_race_tables(*races))
    )
    assert to_sorted_rows(
        progression_df,
        "finish_no",
        "prev_net_ms",
        "best_before_ms",
        "ratio_to_best",
        "is_personal_best",
    ) == [
        (1, None, None, None, True),
        (2, 100_000, 100_000, 1.25, False),
        (3, 125_000, 100_000, 1, False),
        (4, 100_000, 100_000, 0.8, True),
    ]


def test_out_of_order_check_compares_with_previous_timed_split(spark, tmp_path):
    violations_df = integrity.out_of_order_passings(
        spark,
        write_tables(tmp_path, **build_race_tables({"a": [0, -1, 9, None, 9, 10]})),
    )
    expected = [("20K", "10K", "tied"), ("5K", "Salida", "reversed")]
    assert (
        to_sorted_rows(violations_df, "split_name", "prev_split", "fault") == expected
    )


def test_duplicate_matching_ignores_case_and_padding_but_requires_same_accents_and_valid_dates(
    spark, tmp_path
):
    names = {"45": "Íñigo", "045": " ÍÑIGO ", "7": "Inigo", "8": "", "9": ""}
    athletes = [
        build_athlete_row(
            athlete_id, first_name=name, surname="Paz", birthdate="1990-01-01"
        )
        for athlete_id, name in names.items()
    ]
    athletes += [
        build_athlete_row(
            athlete_id, first_name="Eva", surname="Paz", birthdate="1990-02-30"
        )
        for athlete_id in "xy"
    ]
    athletes += [
        athletes[2],
        athletes[0]
        | {"athlete_id": "7", "loaded_at": RACE_START_TIME - timedelta(days=1)},
    ]
    duplicates_df = integrity.duplicate_athletes(
        spark, write_tables(tmp_path, athletes=athletes)
    )
    assert to_sorted_rows(duplicates_df) == [("045", "045", 2), ("45", "045", 2)]


def test_gender_mismatch_requires_exact_category_prefix_and_registered_gender(
    spark, tmp_path
):
    cases = {"a": ("F-30", " MALE"), "b": ("f-30", "male"), "c": ("M-30", None)}
    cases |= {"d": (None, "male"), "e": ("M-", "male")}
    entries = [
        {"athlete_id": athlete_id, "race_id": "r", "event_id": "e", "category": case[0]}
        for athlete_id, case in cases.items()
    ]
    athletes = [
        build_athlete_row(athlete_id, gender=case[1])
        for athlete_id, case in cases.items()
    ]
    mismatches_df = integrity.gender_category_mismatches(
        spark, write_tables(tmp_path, entries=entries * 2, athletes=athletes)
    )
    assert to_sorted_rows(mismatches_df) == [("a", "r", "e", None, "F-30", "male")]


def test_correction_changes_ranks_of_other_runners_unless_tied(spark, tmp_path):
    runners = {
        "a": build_finish_only_times(None),
        "tied": build_finish_only_times(10),
        "passed": build_finish_only_times(11),
        "voided": build_finish_only_times(12),
    }
    issue_tables = build_issue_log_tables(
        build_time_change("Meta", 10_000),
        build_time_change("Meta", 0, athlete_id="voided"),
    )
    rank_changes_df = corrections.correction_rank_impact(
        spark, write_tables(tmp_path, **build_race_tables(runners), **issue_tables)
    )
    assert to_sorted_rows(
        rank_changes_df, "athlete_id", "old_rank", "new_rank", "corrected"
    ) == [
        ("a", None, 1, True),
        ("passed", 2, 3, False),
        ("voided", 3, None, True),
    ]


def test_revision_with_null_logged_at_sorts_first(spark, tmp_path):
    time_changes = [
        build_time_change("5K", time_ms, logged_at=logged_at)
        for time_ms, logged_at in (
            (7, RACE_START_TIME),
            (7, RACE_START_TIME),
            (30, None),
            (None, RACE_START_TIME),
        )
    ]
    revisions_df = corrections.correction_revisions(
        spark,
        write_tables(
            tmp_path,
            **build_issue_log_tables(*time_changes, build_time_change("10K", 1)),
        ),
    )
    assert to_sorted_rows(revisions_df) == [("a", "r", "half", "5K", 3, 2, 30, 7, 23)]


def test_issue_summary_counts_issues_with_null_type_id_or_time(spark, tmp_path):
    bulk_issue = {"issue_type": "athleteTime", "issue_id": "bulk"}
    issue_tables = build_issue_log_tables(
        build_time_change(
            "5K", 1, **bulk_issue, logged_at=RACE_START_TIME - timedelta(hours=1)
        ),
        build_time_change(
            "5K",
            None,
            **bulk_issue,
            logged_at=RACE_START_TIME + timedelta(hours=4),
            athlete_id="b",
        ),
        build_time_change("5K", 1, athlete_id=None),
    )
    summary_df = corrections.issue_summary(
        spark,
        write_tables(tmp_path, **build_race_tables({"a": STEADY}), **issue_tables),
    )
    assert to_sorted_rows(summary_df) == [
        ("r", "athleteTime", 2, 1, 2, 2, 1, 1.5),
        ("r", "unknown", 1, 0, 0, 0, 1, None),
    ]
