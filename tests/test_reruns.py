"""Test rerunning jobs into the same output directory after their input changes. The corrupt files are synthetic."""

from __future__ import annotations

import pytest

from splitline.plans import (
    corrections,
    deliveries,
    ingest,
    integrity,
    profiles,
    refresh,
    results,
    segments,
)
from splitline.sources.correction_logs import HEADER
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.tables import read_table
from splitline.specs import spec_sql
from tests.builders import (
    RACE_START_TIME,
    HALF_MARATHON_COURSE,
    build_file_rows,
    build_finish_only_times,
    build_issue_log_tables,
    build_race_tables,
    build_multi_race_tables,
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


def export(*athlete_ids, splits_missing=0):
    times = {
        split_name: {"netTime": round(300 * metres), "distance": metres}
        for split_name, metres in HALF_MARATHON_COURSE.items()
    }
    counters = {"splitsMissing": splits_missing, "maxConsecutiveSplitsMissing": 0}
    event = {"event": "half", "event_std": "media", "times": times, **counters}
    return [{"id": athlete_id, "events": [event]} for athlete_id in athlete_ids]


def test_corrected_times_reflect_inserted_updated_and_deleted_input(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    missing_splits = [None] * 4

    def write_input(dir_name, runners, *corrected_ids):
        issue_tables = build_issue_log_tables(
            *(
                (
                    "issue_times",
                    {"athlete_id": athlete_id, "split_name": "5K", "time_ms": 7},
                )
                for athlete_id in corrected_ids
            )
        )
        correction_rows = build_file_rows(
            {"r_splits.csv": f"{HEADER}\n1,i,a,*,Salida\n2,i,new,*,Salida"}
        )
        return write_tables(
            tmp_path / dir_name,
            **build_race_tables(runners),
            **issue_tables,
            correction_files=correction_rows,
        )

    initial_dir = write_input(
        "first",
        {"a": [0, 15, *missing_splits], "gone": build_finish_only_times(9)},
        "a",
    )
    updated_dir = write_input(
        "second",
        {"a": [3, 16, *missing_splits], "new": [4, 17, *missing_splits]},
        "new",
    )
    for data_dir in (initial_dir, updated_dir):
        csv_corrections_df = corrections.apply_csv_corrections(
            spark, data_dir, output_dir
        )
        merged_df = corrections.apply_time_corrections(spark, data_dir, output_dir)
    assert to_sorted_rows(csv_corrections_df, "old_time_ms", "outcome") == [
        (3000, "updated"),
        (4000, "updated"),
    ]
    assert to_sorted_rows(merged_df.drop("race_id", "event_id")) == [
        ("a", "5K", 16_000, 16_000, None, "kept"),
        ("a", "Salida", 3000, 3000, None, "kept"),
        ("new", "5K", 17_000, 7, 1, "updated"),
        ("new", "Salida", 4000, 4000, None, "kept"),
    ]


def test_rerun_clears_log_and_profile_of_corrupt_file_and_preserves_other_files(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    (output_dir / "correction_files").mkdir(parents=True)
    (output_dir / "correction_files" / "theirs_splits.csv").write_text(
        "not written by the job"
    )
    issue = {
        "id": "i",
        "athlete_id": 1,
        "data": {"events": [{"times": {"5K": {"time": 9}}}]},
    }
    run_results = []
    for dir_name, issues in (("first", [issue]), ("second", '[{"cut off')):
        exports = {
            "athlete_files": build_file_rows({"a.athletes.json": []}),
            "issue_files": build_file_rows({"a.issues.json": issues}),
        }
        data_dir = write_tables(tmp_path / dir_name, **exports)
        n_lines = deliveries.export_split_corrections(
            spark, data_dir, str(output_dir)
        ).count()
        n_profiles = profiles.structure_profile_export(
            spark, data_dir, str(output_dir)
        ).count()
        log_path, profile_path = (
            output_dir / path
            for path in (
                "correction_files/a_splits.csv",
                "profiles/a_structure_issues.json",
            )
        )
        run_results.append(
            (
                n_lines,
                log_path.read_text().splitlines(),
                n_profiles,
                profile_path.read_text() == "null",
            )
        )
    assert run_results == [
        (1, [HEADER, "9,i,1,*,5K"], 2, False),
        (0, [HEADER], 1, True),
    ]
    assert (
        output_dir / "correction_files" / "theirs_splits.csv"
    ).read_text() == "not written by the job"


def test_upserted_passings_get_unique_ids_and_are_readable_downstream(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for race_id in ("new", "newer"):
        exports = build_file_rows({f"{race_id}.athletes.json": export("x")})
        data_dir = write_tables(
            tmp_path / race_id,
            **build_race_tables({"a": build_finish_only_times(9)}),
            athlete_files=exports,
        )
        ingest.upsert_passings(spark, data_dir, output_dir)
    segment_rows = segments.segment_times(spark, output_dir).collect()
    assert sorted(row.passing_id for row in segment_rows) == list(range(1, 14))
    assert {
        (row.race_id, row.time_split_sec)
        for row in segment_rows
        if row.split_name == "10K"
    } == {
        ("new", 1500),
        ("newer", 1500),
    }


def test_refresh_recomputes_only_races_with_new_files_even_after_failure(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    even_pace_times = [0, 1500, 3000, 4500, 6000, 6330]
    base_tables = build_multi_race_tables(
        *(
            ({"race_id": race_id}, {"a": even_pace_times})
            for race_id in ("idle", "grows", "empties")
        )
    )
    initial_exports = {"grows.athletes.json": export("b"), "idle.athletes.json": "[{"}
    new_exports = {
        "empties.athletes.json": export("a", splits_missing="0"),
        "new.athletes.json": export("c"),
    }

    def run_refresh(dir_name, exports):
        data_dir = write_tables(
            tmp_path / dir_name, **base_tables, athlete_files=build_file_rows(exports)
        )
        report_df = refresh.refresh_studies_from_exports(
            spark, data_dir, output_dir
        ).filter("split_name = 'all'")
        return to_sorted_rows(report_df, "race_id", "n_rows", "outcome")

    assert run_refresh("first", initial_exports) == [
        ("empties", 1, "kept"),
        ("grows", 2, "refreshed"),
        ("idle", 1, "kept"),
    ]
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(refresh, "study_matrix", lambda *_: 1 / 0)
        run_refresh("stopped", initial_exports | new_exports)
    assert run_refresh("again", initial_exports | new_exports) == [
        ("grows", 2, "refreshed"),
        ("idle", 1, "kept"),
        ("new", 1, "new"),
    ]

    stored_df = KeyedTable(
        spark, f"{output_dir}/study_report", "race_id string", ["race_id"]
    ).read_with_commit()
    assert set(to_sorted_rows(stored_df, "race_id", "_commit")) == {
        ("grows", 0),
        ("idle", 0),
        ("new", 1),
    }
    assert refresh.read_stored_report(spark, output_dir, "new").count() == 6
    assert [row["file_name"] for row in read_rows(output_dir, "bad_athlete_files")] == [
        "idle.athletes.json"
    ]


def test_refresh_report_matches_study_of_stored_tables(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    output_dir = str(tmp_path / "out")
    report = refresh.refresh_studies_from_exports(spark, data_dir, output_dir).toArrow()
    assert to_sorted_rows(
        refresh.refresh_studies_from_exports(spark, data_dir, output_dir)
    ) == to_sorted_rows(report)

    stored_tables = {
        name: read_table(spark, output_dir, name).toArrow()
        for name in ("entries", "passings")
    }
    expected_passings = run_sql(spec_sql("upsert_passings"), data_dir).drop_columns(
        "outcome"
    )
    assert_same_rows(
        to_sorted_rows(stored_tables["passings"], *expected_passings.column_names),
        to_sorted_rows(expected_passings),
    )
    merged_dir = write_tables(
        tmp_path / "merged",
        **{name: table.to_pylist() for name, table in stored_tables.items()},
    )
    assert_matches_sql(
        report.drop_columns("outcome"), spec_sql("imputation_study"), merged_dir
    )


def test_official_results_follow_source_precedence_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    tables = build_multi_race_tables(
        (
            {"category": "F-A", "team": "old"},
            {athlete_id: build_finish_only_times(50) for athlete_id in "abcd"}
            | {"e": build_finish_only_times(None)},
        ),
        ({"event_id": "mile"}, {"d": build_finish_only_times(5)}),
    )
    issue_tables = build_issue_log_tables(
        ("issue_times", {"split_name": "Meta", "time_ms": 20_000}),
        (
            "issue_events",
            {
                "team": "",
                "logged_at": RACE_START_TIME,
                "event_id": '["mile", "half", 3]',
            },
        ),
        (
            "issue_events",
            {
                "team": "logged without a time",
                "category": "F-B",
                "event_id": '{"name": "half"}',
            },
        ),
        (
            "issue_events",
            {"athlete_id": "d", "entry_status": "disqualified", "event_id": "general"},
        ),
        ("issue_events", {"category": "of an event not entered", "event_id": "mile"}),
    )
    correction_rows = build_file_rows(
        {
            "r_splits.csv": f"{HEADER}\n1,i,a,*,Meta\n20000,i,b,*,Meta\n1,i,stranger,*,Meta"
        }
    )
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "first", **tables, **issue_tables, correction_files=correction_rows
    )
    results_df = results.official_results(spark, data_dir, output_dir)
    assert to_sorted_rows(results_df.drop("race_id", "entry_status")) == [
        ("a", "half", "F-B", "", 20_000, "issue", 1, 1, 0),
        ("b", "half", "F-A", "old", 20_000, "csv", 1, 1, 0),
        ("c", "half", "F-A", "old", 50_000, "chip", 3, 2, 30_000),
        ("d", "half", "F-A", "old", 50_000, "chip", None, None, None),
        ("d", "mile", None, None, 5000, "chip", None, None, None),
        ("e", "half", "F-A", "old", None, None, None, None, None),
    ]
    assert [row["issue_no"] for row in read_rows(output_dir, "unplaced_edits")] == [5]
    assert [
        row["athlete_id"]
        for row in read_rows(output_dir, "unplaced_finish_corrections")
    ] == ["stranger"]

    results.official_results(
        spark,
        write_tables(
            tmp_path / "second", **build_race_tables({"z": build_finish_only_times(1)})
        ),
        output_dir,
    )
    assert to_sorted_rows(
        results.read_stored_official_results(spark, output_dir, "r"),
        "athlete_id",
        "overall_rank",
    ) == [("z", 1)]


def test_findings_stay_open_until_issue_log_sets_value_for_matching_entry_and_subject(
    spark, tmp_path
):
    tables = build_multi_race_tables(
        (
            {"chips": [" 7", "7", ""], "category": "F-A"},
            {"a": [0, None, 9, 9, 10, None]},
        ),
        ({"chips": ["7", ""], "entry_status": "retired"}, {"b": [0, 5, *[None] * 4]}),
    )
    tables["athletes"] = [
        {"athlete_id": "a", "gender": "male", "loaded_at": RACE_START_TIME}
    ]
    issue_tables = build_issue_log_tables(
        (
            "issue_times",
            {"split_name": "5K", "time_ms": 1, "logged_at": RACE_START_TIME},
        ),
        ("issue_times", {"split_name": "5K", "time_ms": 2}),
        ("issue_times", {"split_name": "Meta", "time_ms": None}),
        ("issue_times", {"split_name": "15K", "time_ms": 3, "event_id": "general"}),
        ("issue_events", {"chips": []}),
        ("issue_data", {"gender": ""}),
    )
    output_dir = str(tmp_path / "out")
    assert (
        integrity.incident_worklist(
            spark, write_tables(tmp_path / "first", **tables), output_dir
        ).count()
        == 6
    )
    integrity.incident_worklist(
        spark, write_tables(tmp_path / "second", **tables, **issue_tables), output_dir
    )
    assert to_sorted_rows(
        integrity.read_stored_worklist(spark, output_dir, "r").drop(
            "race_id", "event_id"
        )
    ) == [
        ("a", "gender_category", "F-A", 1, 6),
        ("a", "missed_read", "5K", 2, 1),
        ("a", "missed_read", "Meta", 0, None),
        ("a", "out_of_order", "15K", 0, None),
        ("a", "shared_chip", "7", 1, 5),
        ("b", "shared_chip", "7", 0, None),
    ]
    summary = {
        row["check_name"]: (row["n_open"], row["n_answered"])
        for row in read_rows(output_dir, "worklist_summary")
    }
    assert summary == {
        "gender_category": (0, 1),
        "missed_read": (1, 1),
        "out_of_order": (1, 0),
        "shared_chip": (1, 1),
    }
