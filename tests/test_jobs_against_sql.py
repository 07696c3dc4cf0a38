"""Check that jobs match the schema and rows of their SQL specs on both clean and dirty tables."""

from __future__ import annotations

import pytest

from splitline.catalog import get_batch_jobs
from splitline.specs import has_spec, spec_sql
from tests.builders import build_dirty_tables, write_tables
from tests.support import assert_matches_sql, running_ahead, get_sample_dir

JOBS = get_batch_jobs()
JOBS_WITH_SPEC = [name for name in JOBS if has_spec(name)]
# Jobs that switch strategy when a group is too large for one task or a lookup is too large to broadcast.
SIZE_DEPENDENT_JOBS = [
    "standardized_segments",
    "holdout_mask",
    "nearest_donors",
    "pooled_imputation_study",
    "course_imputation_study",
    "imputation_baselines",
    "reconstruct_missing_passings",
    "mat_outages",
    "pacing_by_age_gender",
    "race_rankings",
    "official_results",
    "checkpoint_positions",
    "stage_race_standings",
    "athlete_progression",
    "clock_faults",
    "stray_readings",
    "odd_pace_legs",
    "carried_chip_pairs",
    "running_packs",
    "shared_chips",
    "duplicate_athletes",
    "correction_rank_impact",
    "apply_athlete_edits",
    "issue_summary",
    "validate_tables",
]
JOBS_REQUIRING_FILES = ["read_athlete_records", "read_issue_records", "athlete_extract"]
EMPTY_INPUT_ROW_COUNTS = {
    "validate_tables": 12,
    "column_redundancy_audit": 8,
    "export_tables": 14,
}


@pytest.fixture(scope="module")
def on_sample(request, spark):
    with running_ahead(
        request, lambda name: JOBS[name](spark, get_sample_dir("sf0.01")).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="module")
def rough_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rough"), **build_dirty_tables(get_sample_dir("sf0.01"))
    )


@pytest.fixture(scope="module")
def on_rough_tables(request, cramped_spark, rough_folder):
    with running_ahead(
        request, lambda name: JOBS[name](cramped_spark, rough_folder).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    with running_ahead(
        request, lambda name: JOBS[name](spark, data_dir).toArrow()
    ) as results:
        yield results


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_sql(name, on_sample):
    result = on_sample[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, spec_sql(name), get_sample_dir("sf0.01"))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_with_large_groups_and_dirty_tables(
    name, on_rough_tables, rough_folder
):
    assert_matches_sql(on_rough_tables[name].result(), spec_sql(name), rough_folder)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_FILES]
)
def test_job_runs_on_empty_tables(name, on_empty_tables):
    assert on_empty_tables[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", JOBS_REQUIRING_FILES)
def test_job_fails_if_no_file_matches(name, on_empty_tables):
    with pytest.raises(FileNotFoundError, match="No file in"):
        on_empty_tables[name].result()
