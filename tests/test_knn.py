"""Test KNN imputation against hand-computed cases and a brute-force search."""

from __future__ import annotations

import math
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from splitline.kernels.neighbours import (
    _shortlist_candidates,
    build_kd_tree,
    search_tile,
)
from splitline.operators import knn
from splitline.operators.groups import LargeGroups, SmallGroups
from splitline.operators.holdout import Holdout
from splitline.operators.matrix import segment_columns
from splitline.operators.scaling import standardize, unstandardize
from splitline.operators.tiles import DonorIndex, search_groups
from splitline.plans.holdouts import approx_nearest_donors
from splitline.specs import spec_sql
from tests.builders import create_dataframe
from tests.support import (
    SMALL_TASK_ROW_LIMIT,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    get_sample_dir,
)

ENTRY_SCHEMA = "athlete_id string, race_id string, event_id string"
BY_RACE = SmallGroups(["race_id"])


def build_unscaled_rows(spark, pools):
    """Build KNN input with unscaled seconds as features and each row's index in its pool as the athlete ID."""
    rows = [
        (f"{i:04d}", pool, "e", list(row))
        for pool, matrix in pools.items()
        for i, row in enumerate(matrix)
    ]
    vectors_df = create_dataframe(spark, f"{ENTRY_SCHEMA}, seconds array<double>", rows)
    return vectors_df.withColumns(
        {"z": col("seconds"), "wanted": knn.missing_positions()}
    )


def brute_force_knn(matrix, k, rescale=True):
    """Yield (row, position, rank, donor, distance) for the k nearest donors of each missing value."""
    for i, row in enumerate(matrix):
        for position in (p for p, value in enumerate(row) if value is None):
            candidates = []
            for j, donor_row in enumerate(matrix):
                squared_diffs = [
                    (a - b) ** 2
                    for a, b in zip(row, donor_row)
                    if a is not None and b is not None
                ]
                if squared_diffs and donor_row[position] is not None:
                    distance = math.sqrt(
                        sum(squared_diffs)
                        * (len(row) / len(squared_diffs) if rescale else 1)
                    )
                    candidates.append((round(distance, 9), j, distance))
            for rank, (_, j, distance) in enumerate(sorted(candidates)[:k], start=1):
                yield f"{i:04d}", position, rank, f"{j:04d}", distance


def test_donor_means_match_hand_computed_values(spark):
    pools = {
        "donors with gaps": [(1, 2, None), (3, 4, 3), (None, 6, 5), (8, 8, 7)],
        "zero distance": [(1, None), (1, 10), (2, 20)],
        "fewer than k": [(1, None), (3, 10)],
        "nothing shared": [(None, None), (1, 10)],
    }
    cells_df = knn.nearest_donors(build_unscaled_rows(spark, pools), BY_RACE, k=2)
    means_df = cells_df.select(
        "race_id",
        "position",
        *(knn.donor_mean("donors", w).alias(w) for w in knn.WEIGHTINGS),
    )
    expected = [
        ("donors with gaps", 2, 4.0, 11 / 3),
        ("donors with gaps", 0, 5.5, 5.5),
        ("zero distance", 1, 15.0, 10.0),
        ("fewer than k", 1, 10.0, 10.0),
        ("nothing shared", 0, None, None),
        ("nothing shared", 1, None, None),
    ]
    assert_same_rows(to_sorted_rows(means_df), expected)


def test_impute_falls_back_to_mean_without_donors_and_keeps_all_null_columns_null(
    spark,
):
    rows = [
        ("a", "r", "e", None, math.nan, None),
        ("b", "r", "e", 1.0, 10.0, None),
        ("c", "s", "e", 3.0, 20.0, None),
    ]
    imputed_df = knn.knn_impute(
        create_dataframe(spark, f"{ENTRY_SCHEMA}, x double, y double, w double", rows),
        ["x", "y", "w"],
    )
    assert to_sorted_rows(imputed_df) == [("a", "r", "e", 2.0, 15.0, None), *rows[1:]]


_CELLS = st.one_of(
    st.none(),
    st.integers(-2, 2).map(float),
    st.floats(-300, 300).map(lambda v: round(v, 3)),
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(_CELLS, _CELLS, _CELLS, _CELLS), min_size=1, max_size=25),
    st.integers(1, 6),
    st.booleans(),
)
def test_search_tile_matches_brute_force(matrix, k, rescale):
    vectors = pa.array(matrix, pa.list_(pa.float64()))
    missing_positions = pa.array(
        [[p for p, value in enumerate(row) if value is None] for row in matrix],
        pa.list_(pa.int32()),
    )
    tile = pa.table(
        {
            "id": [f"{i:04d}" for i in range(len(matrix))],
            "z": vectors,
            "seconds": vectors,
            "wanted": missing_positions,
        }
    )
    actual = [
        (cell["id"], cell["position"], rank, donor["id"], donor["distance"])
        for cell in search_tile(tile[::-1], k, ["id"], ["id"], rescale).to_pylist()
        for rank, donor in enumerate(cell["donors"], start=1)
    ]
    assert_same_rows(actual, brute_force_knn(matrix, k, rescale))


def test_kd_tree_splits_on_zero_weight_axis_only_when_other_axes_are_constant():
    sample = np.random.default_rng(3).random((500, 3)) * [1, 1000, 1]
    weights = np.array([40, 0, 40])
    assert set(build_kd_tree(sample, 4, weights)[0]) == {0, 2}
    assert set(build_kd_tree(sample * [0, 1, 0], 4, weights)[0]) == {1}


def test_tiled_search_is_exact_with_duplicates_outliers_and_varied_null_patterns(
    crowded_spark,
):
    rng = random.Random(11)

    def generate_row():
        base_value = rng.gauss(0, 1) * rng.choice([1] * 30 + [40])
        return [round(base_value + rng.gauss(0, 0.3), 1) for _ in range(4)]

    def inject_nulls(row):
        return [None if rng.random() < 0.06 else value for value in row]

    pools = {
        "large": [
            inject_nulls(rng.choice([generate_row(), generate_row(), [0.5] * 4]))
            for _ in range(1200)
        ]
        + [[None] * 4],
        "narrow": [[1.0, None], [2.0, 5.0]],
        "no donors": [[1.0, None], [2.0, None]],
    }
    cells_df = knn.nearest_donors(
        build_unscaled_rows(crowded_spark, pools), LargeGroups(["race_id"]), k=2
    )
    donors_df = knn.explode_donors(cells_df, "race_id", "athlete_id", "position")
    expected = [
        (pool, *donor)
        for pool, matrix in pools.items()
        for donor in brute_force_knn(matrix, 2)
    ]
    columns = (
        "race_id",
        "athlete_id",
        "position",
        "donor_rank",
        "donor_athlete_id",
        "distance",
    )
    assert_same_rows(to_sorted_rows(donors_df, *columns), expected)
    assert cells_df.count() == sum(
        row.count(None) for matrix in pools.values() for row in matrix
    )


def test_tiled_search_is_exact_when_index_is_built_before_receivers_are_known(spark):
    rng = random.Random(13)
    matrix = [[rng.random(), None if i % 10 == 0 else rng.random()] for i in range(150)]
    input_df = build_unscaled_rows(spark, {"r": matrix})
    cells_df = DonorIndex(input_df, ["race_id"], k=2, tile_rows=10).search(
        input_df, ["athlete_id", "race_id", "event_id"]
    )
    donors_df = knn.explode_donors(cells_df, "athlete_id", "position").drop(
        "donor_race_id", "donor_event_id", "donor_sec"
    )
    assert_same_rows(to_sorted_rows(donors_df), brute_force_knn(matrix, 2))


def test_tiled_search_is_exact_with_multilevel_tree(crowded_spark, monkeypatch):
    monkeypatch.setattr("splitline.operators.tiles.MAX_CUT_DEPTH", 2)
    rng = random.Random(12)
    matrix = [
        [rng.random(), rng.random(), None if i % 10 == 0 else rng.random()]
        for i in range(700)
    ]
    cells_df = knn.nearest_donors(
        build_unscaled_rows(crowded_spark, {"r": matrix}),
        LargeGroups(["race_id"]),
        k=3,
        rescale=False,
    )
    actual = to_sorted_rows(
        knn.explode_donors(cells_df, "athlete_id", "position").drop(
            "donor_race_id", "donor_event_id", "donor_sec"
        )
    )
    assert_same_rows(actual, brute_force_knn(matrix, 3, rescale=False))


def test_shortlist_keeps_only_k_nearest_with_large_radius():
    squared_distances = np.random.default_rng(4).random((5, 1000))
    _, donor_indices = _shortlist_candidates(
        squared_distances, limit=np.full(5, 9.0), magnitude=np.ones(5), k=3
    )
    assert (
        donor_indices.tolist()
        == np.sort(squared_distances.argsort()[:, :3]).ravel().tolist()
    )


def test_search_prunes_tiles_when_outliers_widen_bounding_boxes(spark, monkeypatch):
    rng = random.Random(14)

    def generate_row(i):
        base_value = rng.gauss(0, 1)
        row = [
            base_value + rng.gauss(0, 2 if rng.random() < 0.03 else 0.03)
            for _ in range(4)
        ]
        return [
            None if i % 100 == position else value for position, value in enumerate(row)
        ]

    visit_counts = []
    original_visit = DonorIndex._visit

    def visit_spy(index, visits_df, passthrough_columns):
        visit_counts.append(visits_df.count())
        return original_visit(index, visits_df, passthrough_columns)

    monkeypatch.setattr(DonorIndex, "_visit", visit_spy)
    input_df = build_unscaled_rows(spark, {"r": [generate_row(i) for i in range(9000)]})
    DonorIndex(input_df, ["race_id"], k=3, tile_rows=150).search(
        input_df, ["athlete_id", "race_id", "event_id"]
    )
    home_tile_visits, other_tile_visits = visit_counts
    assert home_tile_visits == 360 and other_tile_visits < 7 * home_tile_visits


def test_donor_keys_are_shuffled_once_and_break_ties_with_duplicates_and_nulls(spark):
    donors = [(f"d{i:03d}", "r", "e", [float(i // 2), float(i)]) for i in range(200)]
    edge_case_rows = [
        (None, "r", "e", [50.25, 7.0]),
        donors[100],
        ("asks", None, "e", [50.0, None]),
    ]
    vectors_df = create_dataframe(
        spark, f"{ENTRY_SCHEMA}, seconds array<double>", donors + edge_case_rows
    )
    input_df = vectors_df.withColumns(
        {"z": col("seconds"), "wanted": knn.missing_positions()}
    )
    with patch(
        "splitline.operators.tiles.search_groups", wraps=search_groups
    ) as search_spy:
        cells_df = DonorIndex(input_df, ["event_id"], k=6, tile_rows=12).search(
            input_df, ["athlete_id", "race_id", "event_id"]
        )
    assert to_sorted_rows(cells_df, "donors.athlete_id") == [
        (["d100", "d100", "d101", None, "d098", "d099"],)
    ]
    first_pass_count, second_pass_count = (
        call.args[0].filter("athlete_id LIKE 'd%'").count()
        for call in search_spy.call_args_list
    )
    assert first_pass_count == 0 < second_pass_count


def test_search_partition_count_scales_with_donor_and_result_rows(narrow_spark):
    input_df = build_unscaled_rows(
        narrow_spark, {f"r{i}": [(1, None), (2, 5), (3, 6), (4, 7)] for i in range(100)}
    )
    cells_df = DonorIndex(input_df, ["race_id"], k=3).search(
        input_df, ["athlete_id", "race_id", "event_id"]
    )
    assert cells_df.rdd.getNumPartitions() == (400 + 3 * 100) // SMALL_TASK_ROW_LIMIT


def test_approx_donors_are_within_tolerance_regardless_of_group_size_limit(
    spark, crowded_spark
):
    data_dir = get_sample_dir("sf0.01")
    columns = (
        "athlete_id",
        "race_id",
        "event_id",
        "split_name",
        "donor_rank",
        "distance",
    )
    exact = run_sql(
        f"{spec_sql('ranked_donors')} WHERE trial = 'all' AND donor_rank <= 5", data_dir
    )
    exact = {row[:-1]: row[-1] for row in to_sorted_rows(exact, *columns)}
    donors, large_group_donors = (
        approx_nearest_donors(session, data_dir).toArrow()
        for session in (spark, crowded_spark)
    )
    assert_same_rows(to_sorted_rows(donors), to_sorted_rows(large_group_donors))
    approx = {row[:-1]: row[-1] for row in to_sorted_rows(donors, *columns)}
    assert approx.keys() == exact.keys()
    assert all(approx[key] >= exact[key] - 1e-9 for key in approx)
    assert sum(
        distance <= exact[*key[:-1], 5] + 1e-9 for key, distance in approx.items()
    ) >= 0.9 * len(approx)
    assert sum(approx.values()) <= 1.1 * sum(exact.values())


def test_standardize_uses_population_stddev_and_is_invertible(spark):
    scaled_df = standardize(
        build_unscaled_rows(spark, {"r": [(1, 0.1), (2, 0.1), (None, 0.1)]}),
        BY_RACE,
        width=2,
    )
    assert to_sorted_rows(scaled_df, "athlete_id", "z") == [
        ("0000", [-1, 0]),
        ("0001", [1, 0]),
        ("0002", [None, 0]),
    ]
    restored_df = scaled_df.select(
        "athlete_id",
        unstandardize(*(col(name)[0] for name in ("z", "means", "scales"))),
    )
    assert to_sorted_rows(restored_df) == [("0000", 1), ("0001", 2), ("0002", None)]


@pytest.fixture
def races_of_many_sizes(spark):
    segment_schema = ", ".join(f"{name} double" for name in segment_columns())
    rows = [
        (str(i), f"of {n}", "e", *(float(i + c) for c in range(5)))
        for n in (1, 19, 20, 100)
        for i in range(n)
    ]
    return create_dataframe(
        spark,
        f"{ENTRY_SCHEMA}, {segment_schema}",
        [*rows, ("gap", "of 19", "e", None, 1.0, 1.0, 1.0, 1.0)],
    )


@pytest.mark.parametrize(
    ("holdout", "expected"),
    [
        (Holdout(), {"of 1": 1, "of 19": 1, "of 20": 1, "of 100": 5}),
        (Holdout(min_rows=0), {"of 20": 1, "of 100": 5}),
        (
            Holdout(fraction=0.29, min_rows=2),
            {"of 1": 1, "of 19": 5, "of 20": 5, "of 100": 28},
        ),
    ],
)
def test_holdout_masks_exact_row_count_per_race(races_of_many_sizes, holdout, expected):
    masked_df = holdout.mask_cells(races_of_many_sizes, BY_RACE).filter(
        "hidden IS NOT NULL"
    )
    assert dict(masked_df.groupBy("race_id").count().collect()) == expected


def test_holdout_mask_depends_on_seed_but_not_partitioning(races_of_many_sizes):
    def collect_mask(matrix_df, seed):
        return to_sorted_rows(
            Holdout(seed=seed).mask_cells(matrix_df, BY_RACE),
            "race_id",
            "athlete_id",
            "hidden",
        )

    assert collect_mask(races_of_many_sizes, 42) == collect_mask(
        races_of_many_sizes.repartition(7), 42
    )
    assert collect_mask(races_of_many_sizes, 42) != collect_mask(
        races_of_many_sizes, 43
    )


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="fraction"):
        Holdout(fraction=5)
    with pytest.raises(ValueError, match="weights"):
        knn.donor_mean("donors", "median")
    with pytest.raises(ValueError, match="at least 1"):
        knn.nearest_donors(build_unscaled_rows(spark, {"r": [(1,)]}), BY_RACE, k=0)
