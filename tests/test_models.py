"""Test model estimates against exact solutions and predictions against holdout labels."""

from __future__ import annotations

import bisect
import hashlib
from collections import defaultdict

import numpy as np
import pytest

from splitline.operators.clusters import cluster_profiles
from splitline.operators.effects import fit_effects
from splitline.operators.matrix import segment_columns
from splitline.plans import models, pacing
from splitline.specs import spec_sql
from tests.builders import create_dataframe, build_race_tables, read_rows, write_tables
from tests.support import assert_same_rows, to_sorted_rows, run_sql, get_sample_dir

ENTRY_SCHEMA = "athlete_id string, race_id string, event_id string"
ENTRY_KEY = ("athlete_id", "race_id", "event_id")


def solve_exact_effects(finishes):
    """Return event and athlete factors by solving the ridge regression normal equations."""
    events = sorted({row[1:3] for row in finishes})
    athletes = sorted({row[:1] for row in finishes})
    column_index = {key: i for i, key in enumerate(events + athletes)}
    design = np.zeros((len(finishes), len(column_index)))
    for i, row in enumerate(finishes):
        design[i, [column_index[row[1:3]], column_index[row[:1]]]] = 1
    y = np.array([row[3] for row in finishes])
    factors = np.exp(
        np.linalg.solve(
            design.T @ design + np.eye(len(column_index)), design.T @ (y - y.mean())
        )
    )
    rows = [
        (*key, int(design[:, i].sum()), float(factors[i]))
        for key, i in column_index.items()
    ]
    return rows[: len(events)], rows[len(events) :]


def test_race_difficulty_matches_exact_ridge_solution(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    finishes_sql = f"""SELECT athlete_id, race_id, event_id, ln(net_time_ms / distance_m)
                   FROM ({spec_sql("current_passings")})
                   WHERE split_name = 'Meta' AND event_std IN ('media', 'maraton')
                     AND net_time_ms > 0 AND distance_m > 0"""
    expected_events, expected_athletes = solve_exact_effects(
        to_sorted_rows(run_sql(finishes_sql, data_dir))
    )
    assert_same_rows(
        to_sorted_rows(models.race_difficulty(spark, data_dir, str(tmp_path))),
        expected_events,
    )
    assert_same_rows(
        [tuple(row.values()) for row in read_rows(tmp_path, "athlete_effects")],
        expected_athletes,
    )


def test_fit_effects_without_broadcast_handles_chain_hub_and_disconnected_component(
    cramped_spark,
):
    finishes = [
        (f"a{i}", f"r{i + step}", "e", 0.1 * i * step)
        for i in range(5)
        for step in (0, 1)
    ]
    finishes += [("everywhere", f"r{i}", "e", 1.0 - 0.3 * i) for i in range(6)] + [
        ("alone", "island", "e", -2.0)
    ]
    effects = fit_effects(
        create_dataframe(cramped_spark, f"{ENTRY_SCHEMA}, y double", finishes)
    )
    expected_events, expected_athletes = solve_exact_effects(finishes)
    assert_same_rows(to_sorted_rows(effects.events), expected_events)
    assert_same_rows(to_sorted_rows(effects.athletes), expected_athletes)


def assert_valid_clusters(members, segments):
    """Validate the (cluster, distance) pairs in `members` against the row-aligned `segments` times in seconds."""
    profiles = np.array(segments) / np.sum(segments, axis=1, keepdims=True)
    labels, distances = (np.array(column) for column in zip(*members))
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == c].mean(axis=0) for c in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    quartiles = np.array_split(profiles[profiles[:, 0].argsort(kind="stable")], 4)
    assert (distances**2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


def test_pacing_clusters_converge_and_beat_quartile_baseline(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    positive_filter = " AND ".join(f"{column} > 0" for column in segment_columns())
    matrix = run_sql(
        f"{spec_sql('split_matrix')} WHERE event_std = 'media' AND {positive_filter}",
        data_dir,
    )
    matrix = to_sorted_rows(matrix, *ENTRY_KEY, *segment_columns())
    members = to_sorted_rows(models.pacing_clusters(spark, data_dir, str(tmp_path)))
    assert [row[:3] for row in members] == [row[:3] for row in matrix]
    assert_valid_clusters([row[3:] for row in members], [row[3:] for row in matrix])
    cluster_sizes = {
        row["cluster_no"]: row["n_entries"]
        for row in read_rows(tmp_path, "cluster_centres")
    }
    assert cluster_sizes == {c: sum(row[3] == c for row in members) for c in range(4)}


def test_clusters_are_nonempty_and_deterministic_when_most_profiles_are_identical(
    spark,
):
    segments = [(1.0, 1.0, 1.0)] * 90 + [
        (1.0 + i, 9.0 - i / 2, 1.0 + i % 3) for i in range(10)
    ]
    matrix_df = create_dataframe(
        spark,
        f"{ENTRY_SCHEMA}, a double, b double, c double",
        [(f"{i:03d}", "r", "e", *s) for i, s in enumerate(segments)],
    )
    members = to_sorted_rows(cluster_profiles(matrix_df, ["a", "b", "c"]).members)
    assert_valid_clusters([row[3:] for row in members], segments)
    assert (
        to_sorted_rows(
            cluster_profiles(matrix_df.repartition(5), ["a", "b", "c"]).members
        )
        == members
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("splitline.operators.clusters.MAX_ITERATIONS", 1)
    matrix_df = create_dataframe(
        spark,
        f"{ENTRY_SCHEMA}, a double, b double",
        [(str(i), "r", "e", 1.0, 1.5**i) for i in range(12)],
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_profiles(matrix_df, ["a", "b"])


def is_held_out(athlete_id):
    return hashlib.md5(athlete_id.encode()).hexdigest()[0] in "0123"


def test_finish_time_model_beats_constant_pace_baseline(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    split_times_sql = f"""SELECT athlete_id, race_id, event_id,
                       max(net_time_ms) FILTER (split_name = 'Meta') / 1000 AS actual_sec,
                       max(net_time_ms) FILTER (split_name = '10K') / 1000 AS sec_10k,
                       max(net_time_ms) FILTER (split_name = '5K') / 1000 AS sec_5k,
                       max(distance_m) FILTER (split_name = 'Meta') AS metres
                FROM ({spec_sql("entry_checkpoints")})
                SEMI JOIN (FROM entries WHERE event_std IN ('media', 'maraton')) USING (athlete_id, race_id, event_id)
                GROUP BY ALL HAVING 0 < sec_5k AND sec_5k < sec_10k AND sec_10k < actual_sec"""
    expected = [
        (*row[:4], row[4] * row[6] / 10_000)
        for row in to_sorted_rows(run_sql(split_times_sql, data_dir))
        if is_held_out(row[0])
    ]
    prediction_rows = to_sorted_rows(
        models.finish_time_model(spark, data_dir, str(tmp_path))
    )
    assert_same_rows([row[:5] for row in prediction_rows], expected)

    actual, baseline, predicted = np.array([row[3:] for row in prediction_rows]).T
    (metrics,) = read_rows(tmp_path, "finish_time_errors")
    assert metrics["model_mae_sec"] == pytest.approx(np.abs(predicted - actual).mean())
    assert metrics["baseline_mae_sec"] == pytest.approx(
        np.abs(baseline - actual).mean()
    )
    assert metrics["model_mae_sec"] <= 0.95 * metrics["baseline_mae_sec"]


def test_holdout_finish_times_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(dir_name, delay_sec):
        finishes = {
            i: 5200 + 31 * i + delay_sec * is_held_out(f"a{i}") for i in range(40)
        }
        runners = {
            f"a{i}": [0, 1200 + 7 * i, 2400 + 15 * i, None, None, finish]
            for i, finish in finishes.items()
        }
        return to_sorted_rows(
            models.finish_time_model(
                spark, write_tables(tmp_path / dir_name, **build_race_tables(runners))
            ),
            "athlete_id",
            "predicted_sec",
        )

    assert_same_rows(get_predictions("as run", 0), get_predictions("delayed", 900))


def test_incident_model_beats_training_base_rate(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    issues = read_rows(data_dir, "issues")
    races_with_issues = {issue["race_id"] for issue in issues}
    corrected_keys = {
        tuple(issue[c] for c in ENTRY_KEY)
        for issue in issues
        if issue["issue_type"] == "athleteTime"
    }
    entry_keys = {
        tuple(entry[c] for c in ENTRY_KEY)
        for entry in read_rows(data_dir, "entries")
        if entry["race_id"] in races_with_issues
    }
    prediction_rows = to_sorted_rows(
        models.incident_model(spark, data_dir, str(tmp_path))
    )
    assert_same_rows(
        [row[:4] for row in prediction_rows],
        [(*key, key in corrected_keys) for key in entry_keys if is_held_out(key[0])],
    )

    labels, probabilities = np.array(
        [row[3:] for row in prediction_rows], dtype=float
    ).T
    base_rate = np.mean(
        [key in corrected_keys for key in entry_keys if not is_held_out(key[0])]
    )
    (metrics,) = read_rows(tmp_path, "incident_errors")
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert metrics["model_mse"] == pytest.approx(((probabilities - labels) ** 2).mean())
    assert metrics["baseline_mse"] == pytest.approx(((base_rate - labels) ** 2).mean())
    assert metrics["model_mse"] <= 0.95 * metrics["baseline_mse"]


def test_approx_leg_percentiles_are_within_rank_error_bound(spark):
    data_dir = get_sample_dir("sf0.1")
    times_by_leg = defaultdict(list)
    for event_id, split_name, seconds in to_sorted_rows(
        run_sql(spec_sql("leg_speeds"), data_dir), "event_id", "split_name", "leg_sec"
    ):
        times_by_leg[event_id, split_name].append(seconds)
    actual = to_sorted_rows(pacing.approx_leg_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        leg: len(seconds) for leg, seconds in times_by_leg.items()
    }
    for event_id, split_name, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(pacing.LEG_PERCENTILES, estimates, strict=True):
            assert (
                bisect.bisect_left(times_by_leg[event_id, split_name], estimate)
                <= (percentile / 100 + 0.002) * n + 1
            )
            assert (
                bisect.bisect_right(times_by_leg[event_id, split_name], estimate)
                >= (percentile / 100 - 0.002) * n - 1
            )
