"""Test that task counts scale with the number of passings while partition sizes stay bounded."""

from __future__ import annotations

import random
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence

from splitline.catalog import get_batch_jobs
from splitline.model import ENTRY_KEY, STUDY_SPLITS
from splitline.operators.cohort import complete_entries
from splitline.operators.current import (
    MAX_ENTRY_ROWS,
    current_passings_by_entry,
    current_passings,
    repartition_by_entry,
)
from splitline.operators.knn import (
    find_approximate_donors,
    missing_positions,
    knn_impute,
)
from splitline.operators.matrix import study_matrix, timed_segments
from splitline.operators.tiles import DonorIndex, search_groups
from splitline.plans.pacing import speed_features
from splitline.plans.segments import segments_from_durations
from splitline.sources.sinks import write_table
from splitline.sources.tables import read_table
from splitline.workspace import materialize
from tests.builders import (
    HALF_MARATHON_COURSE,
    create_dataframe,
    build_race_tables,
    write_tables,
)
from tests.support import (
    SMALL_TASK_ROW_LIMIT,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    count_rows_per_partition,
    running_ahead,
)

N_RUNNERS = 150
N_PASSINGS = N_RUNNERS * len(HALF_MARATHON_COURSE)
ENTRY_SCHEMA = "athlete_id string, race_id string, event_id string"
N_GAPS = 200
N_ENTRIES = 10 * SMALL_TASK_ROW_LIMIT
N_REPLACED = MAX_ENTRY_ROWS + SMALL_TASK_ROW_LIMIT
SEGMENT_JOBS = [
    "speed_features",
    "mean_segment_times",
    "pooled_imputation_report",
    "matrix_missingness",
    "approx_nearest_donors",
    "best_params",
    "calibration_points",
    "evaluate_knn",
    "fresh_mask_validation",
    "holdout_imputations",
    "holdout_mask",
    "imputation_baselines",
    "imputation_error_by_group",
    "imputation_examples",
    "imputation_study",
    "knn_grid_scores",
    "knn_impute",
]
SEARCH_JOBS = [
    "best_params",
    "course_imputation_study",
    "knn_impute",
    "calibration_points",
    "evaluate_knn",
    "fresh_mask_validation",
    "holdout_imputations",
    "imputation_baselines",
    "imputation_error_by_group",
    "imputation_examples",
    "imputation_study",
    "knn_grid_scores",
]
COHORT_JOBS = [
    "calibration_points",
    "evaluate_knn",
    "holdout_imputations",
    "imputation_examples",
    "imputation_study",
    "knn_grid_scores",
]


@pytest.fixture(scope="module")
def field(tmp_path_factory):
    rng = random.Random(5)
    runners = {
        f"a{i}": [m / 4 + rng.randint(0, 200) for m in HALF_MARATHON_COURSE.values()]
        for i in range(N_RUNNERS)
    }
    return write_tables(tmp_path_factory.mktemp("field"), **build_race_tables(runners))


def get_stage_task_counts(
    spark: SparkSession, job_group: str, job: Callable[[], DataFrame]
) -> set[int]:
    """Run `job` and return the distinct task counts of its stages."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert job().toArrow().num_rows > 0
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return {stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage}


@pytest.fixture(scope="module")
def widths(request, narrow_spark, field):
    def measure_task_counts(name):
        return get_stage_task_counts(
            narrow_spark, name, lambda: get_batch_jobs()[name](narrow_spark, field)
        )

    with running_ahead(request, measure_task_counts) as futures:
        yield futures


def test_repartition_by_entry_bounds_partition_size(narrow_spark, field):
    partition_sizes = count_rows_per_partition(
        repartition_by_entry(read_table(narrow_spark, field, "passings"))
    )
    assert (
        sum(partition_sizes) == N_PASSINGS
        and max(partition_sizes) <= 2 * SMALL_TASK_ROW_LIMIT
    )


def test_speed_features_do_not_recompute_passings_window(spark, field):
    assert "Window" not in get_physical_plan(speed_features(spark, field))


@pytest.mark.parametrize("name", SEGMENT_JOBS)
def test_job_task_count_scales_with_passings(name, widths):
    assert N_PASSINGS // SMALL_TASK_ROW_LIMIT in widths[name].result()


def test_segments_from_durations_task_count_scales_with_passings(
    narrow_spark, field, tmp_path
):
    net_time = expr("INTERVAL '0.001' SECOND * net_time_ms")
    durations_df = (
        read_table(narrow_spark, field, "passings")
        .withColumn("net_time", net_time)
        .drop("net_time_ms")
    )
    task_counts = get_stage_task_counts(
        narrow_spark,
        "durations",
        lambda: segments_from_durations(durations_df, str(tmp_path)),
    )
    assert N_PASSINGS // SMALL_TASK_ROW_LIMIT in task_counts


@pytest.fixture(scope="module")
def revised_passings(narrow_spark, field):
    """Return skewed passings in which one passing has more superseded versions than the per-task row limit."""
    passings_df = read_table(narrow_spark, field, "passings")
    earlier_ids = explode(sequence(lit(-N_REPLACED), lit(-1)))
    superseded_df = (
        passings_df.orderBy("passing_id").limit(1).withColumn("passing_id", earlier_ids)
    )
    return passings_df.unionByName(
        superseded_df.withColumn("net_time_ms", -col("passing_id"))
    )


def test_repartition_by_entry_bounds_partition_size_with_skewed_entry(
    narrow_spark, field, revised_passings
):
    repartitioned_df = repartition_by_entry(revised_passings)
    assert max(count_rows_per_partition(repartitioned_df)) <= 2 * SMALL_TASK_ROW_LIMIT
    assert to_sorted_rows(current_passings(repartitioned_df)) == to_sorted_rows(
        current_passings(read_table(narrow_spark, field, "passings"))
    )


@pytest.fixture(scope="module")
def pool(narrow_spark):
    """Return collinear vectors with the last value missing in every second row."""
    rows = [
        (str(i), "r", "e", [float(i), None if i % 2 else float(i)])
        for i in range(2 * N_GAPS)
    ]
    vectors_df = create_dataframe(
        narrow_spark, f"{ENTRY_SCHEMA}, seconds array<double>", rows
    )
    return vectors_df.withColumns({"z": col("seconds"), "wanted": missing_positions()})


def assert_donor_partitions_balanced(cells_df: DataFrame, k: int) -> None:
    partition_sizes = count_rows_per_partition(cells_df.select(explode("donors")))
    assert (
        sum(partition_sizes) == k * N_GAPS
        and max(partition_sizes) <= 2 * SMALL_TASK_ROW_LIMIT
    )


def test_merged_donors_have_bounded_partition_size(pool):
    assert_donor_partitions_balanced(
        DonorIndex(pool, ["race_id"], k=5, tile_rows=50).search(pool, ENTRY_KEY), k=5
    )


def test_matrix_has_bounded_partition_size_with_skewed_entry(
    narrow_spark, field, revised_passings
):
    partition_sizes = count_rows_per_partition(
        study_matrix(read_table(narrow_spark, field, "entries"), revised_passings)
    )
    assert (
        sum(partition_sizes) == N_RUNNERS
        and max(partition_sizes) * len(HALF_MARATHON_COURSE) <= 2 * SMALL_TASK_ROW_LIMIT
    )


def test_segments_from_durations_task_count_scales_despite_skewed_entry(
    narrow_spark, revised_passings, tmp_path
):
    durations_df = revised_passings.withColumn(
        "net_time", expr("INTERVAL '0.001' SECOND * net_time_ms")
    )
    task_counts = get_stage_task_counts(
        narrow_spark,
        "crowded",
        lambda: segments_from_durations(durations_df, str(tmp_path)),
    )
    assert (N_PASSINGS + N_REPLACED) // SMALL_TASK_ROW_LIMIT in task_counts


def test_approximate_donors_have_bounded_partition_size(pool):
    assert_donor_partitions_balanced(
        find_approximate_donors(pool, ["race_id"], k=5, slack=0.5), k=5
    )


def test_imputed_rows_have_bounded_partition_size(pool):
    matrix_df = pool.selectExpr(
        *ENTRY_KEY, "seconds[0] AS x", "seconds[1] AS y"
    ).coalesce(1)
    partition_sizes = count_rows_per_partition(
        knn_impute(matrix_df, ["x", "y"]).filter("y IS NOT NULL")
    )
    assert (
        sum(partition_sizes) == 2 * N_GAPS
        and max(partition_sizes) <= 2 * SMALL_TASK_ROW_LIMIT
    )


def test_matrix_avoids_hash_aggregation_of_passings(spark, field):
    assert "max_by" not in get_physical_plan(
        get_batch_jobs()["matrix_missingness"](spark, field)
    )


def test_approximate_donors_avoid_hash_aggregation_of_passings(spark, field):
    with patch(
        "splitline.plans.holdouts.materialize", wraps=materialize
    ) as materialize_spy:
        get_batch_jobs()["approx_nearest_donors"](spark, field)
    plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert "Window" in plan and "max_by" not in plan


def test_sort_based_deduplication_returns_current_passings_with_duplicates_and_nulls(
    spark,
):
    readings = [
        ("5K", 1, 10),
        ("5K", 3, 30),
        ("5K", 3, 30),
        ("5K", None, 99),
        ("10K", 4, 40),
        ("10K", 5, None),
    ]
    readings += [("15K", None, 60), (None, 7, 70), (None, 8, 80)]
    rows = [
        (athlete_id, "r", "e", *reading)
        for athlete_id in ("a", None)
        for reading in readings
    ]
    passings_df = create_dataframe(
        spark,
        f"{ENTRY_SCHEMA}, split_name string, passing_id bigint, net_time_ms bigint",
        rows,
    )
    actual = to_sorted_rows(current_passings_by_entry(passings_df, "net_time_ms"))
    assert {row[3:] for row in actual} == {
        ("5K", 30),
        ("10K", None),
        ("15K", None),
        (None, 80),
    }
    assert actual == to_sorted_rows(current_passings(passings_df, "net_time_ms"))


def test_segments_from_durations_avoids_hash_aggregation_of_passings(
    spark, field, tmp_path
):
    durations_df = read_table(spark, field, "passings").withColumn(
        "net_time", expr("INTERVAL '0.001' SECOND * net_time_ms")
    )
    with patch("splitline.plans.segments.write_table", wraps=write_table) as write_spy:
        assert (
            segments_from_durations(durations_df, str(tmp_path)).count() == N_PASSINGS
        )
    plan = get_physical_plan(write_spy.call_args_list[0].args[0])
    assert "Window" in plan and "max_by" not in plan


@pytest.fixture(scope="module")
def small_races(tmp_path_factory):
    """Write many races with three runners each."""
    tables = build_race_tables(
        {
            str(i): [m / 4 + i * m // 5000 for m in HALF_MARATHON_COURSE.values()]
            for i in range(N_RUNNERS)
        }
    )
    for name in ("entries", "passings"):
        tables[name] = [
            {**row, "race_id": f"r{int(row['athlete_id']) // 3}"}
            for row in tables[name]
        ]
    return write_tables(tmp_path_factory.mktemp("small_races"), **tables)


@pytest.mark.parametrize("name", SEARCH_JOBS)
def test_donor_search_input_has_bounded_partition_size(name, narrow_spark, small_races):
    with patch(
        "splitline.operators.knn.search_groups", wraps=search_groups
    ) as search_spy:
        get_batch_jobs()[name](narrow_spark, small_races)
    partition_sizes = count_rows_per_partition(search_spy.call_args.args[0])
    assert (
        sum(partition_sizes) == N_RUNNERS
        and max(partition_sizes) * len(STUDY_SPLITS) <= 2 * SMALL_TASK_ROW_LIMIT
    )


def test_error_by_group_does_not_recompute_donor_search(spark, field):
    assert "FlatMapGroupsInArrow" not in get_physical_plan(
        get_batch_jobs()["imputation_error_by_group"](spark, field)
    )


@pytest.fixture(scope="module")
def long_start_list(tmp_path_factory):
    """Write many complete entries, of which only the first 30 have passings."""
    tables = build_race_tables(
        {
            str(i): [m / 4 + i * m // 5000 for m in HALF_MARATHON_COURSE.values()]
            for i in range(N_ENTRIES)
        }
    )
    tables["passings"] = [
        row for row in tables["passings"] if int(row["athlete_id"]) < 30
    ]
    return write_tables(tmp_path_factory.mktemp("long_start_list"), **tables)


@pytest.mark.parametrize("name", COHORT_JOBS)
def test_cohort_has_bounded_partition_size(name, narrow_spark, long_start_list):
    with patch(
        "splitline.operators.matrix.timed_segments", wraps=timed_segments
    ) as timed_segments_spy:
        assert get_batch_jobs()[name](narrow_spark, long_start_list).count() > 0
    partition_sizes = count_rows_per_partition(timed_segments_spy.call_args.args[1])
    assert (
        sum(partition_sizes) == N_ENTRIES
        and max(partition_sizes) <= 2 * SMALL_TASK_ROW_LIMIT
    )


def test_matrix_does_not_broadcast_cohort(spark, field):
    matrix_df = study_matrix(
        read_table(spark, field, "entries"), read_table(spark, field, "passings")
    )
    assert "Broadcast" not in get_physical_plan(matrix_df)


def test_cohort_is_deduplicated_and_balanced_with_duplicate_and_null_keys(narrow_spark):
    cohort = [
        (athlete_id, "r", "e", "media")
        for athlete_id in [None, *map(str, range(N_ENTRIES))]
    ]
    rows = [(*entry, 0, 0) for entry in cohort + cohort[:2] * N_REPLACED]
    schema = f"{ENTRY_SCHEMA}, event_std string, splits_missing int, max_consecutive_splits_missing int"
    cohort_df = complete_entries(create_dataframe(narrow_spark, schema, rows))
    assert_same_rows(to_sorted_rows(cohort_df), cohort)
    assert max(count_rows_per_partition(cohort_df)) <= 2 * SMALL_TASK_ROW_LIMIT
