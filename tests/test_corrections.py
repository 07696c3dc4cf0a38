"""Tests for CSV correction logs, merges and replays. The malformed lines are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from functools import reduce

import pytest

from splitline.operators.replay import build_document_versions
from splitline.plans import corrections, deliveries, ingest, results
from splitline.sources.correction_logs import HEADER
from splitline.sources.exports import ATHLETES, ISSUES, parse_athletes, parse_issues
from splitline.specs import spec_sql
from tests.builders import (
    RACE_START_TIME,
    build_file_rows,
    build_race_tables,
    read_rows,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    get_sample_dir,
)


def test_parses_valid_log_lines_and_quarantines_invalid_lines(spark, tmp_path):
    valid_lines = {
        "-7,,045,*,5K": (-7, None, "045", "*", "5K"),
        '"12","i"," a ","","Fuente, ""baja"""': (
            12,
            "i",
            " a ",
            None,
            'Fuente, "baja"',
        ),
        "007,i,a\\,*, 5K ": (7, "i", "a\\", "*", " 5K "),
    }
    invalid_lines = {
        "1:02:03,i,a,*,5K": "bad_time",
        "+1,i,a,*,5K": "bad_time",
        "99999999999999999999,i,a,*,5K": "bad_time",
        '1,i,"",*,5K': "no_athlete",
        "1,i,a,*,": "no_split",
        '1,i,a,"*,5K"': "not_five_fields",
        "1,i,a,*,5K,": "not_five_fields",
        " ": "not_five_fields",
    }
    logs = {
        "a_b 1.2_splits.csv": "\r\n".join([HEADER, *valid_lines, "", *invalid_lines])
        + "\n",
        "other_SPLITS.csv": f"{HEADER}\n1,i,a,*,5K",
    }
    data_dir = write_tables(tmp_path / "data", correction_files=build_file_rows(logs))
    parsed_df = ingest.read_split_corrections(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        to_sorted_rows(parsed_df),
        [("a_b 1.2", *fields) for fields in valid_lines.values()],
    )
    assert {
        row["line"]: row["fault"]
        for row in read_rows(tmp_path / "out", "invalid_lines")
    } == invalid_lines


def build_time_issue(athlete_id, split, time):
    return {
        "id": "i",
        "athlete_id": athlete_id,
        "data": {"events": [{"times": {split: {"time": time}}}]},
    }


def test_exported_logs_round_trip_and_are_overwritten_on_rerun(spark, tmp_path):
    out_dir = tmp_path / "out"
    issues = [
        build_time_issue(" 045", 'Peña, "alta" ', 9),
        build_time_issue(7, "5K", 3),
        build_time_issue(7, "5K", 2),
        build_time_issue(7, "5K", 2),
    ]
    data_dir = write_tables(
        tmp_path / "first",
        issue_files=build_file_rows({"hill run.issues.json": issues}),
    )
    exported_rows = to_sorted_rows(
        deliveries.export_split_corrections(spark, data_dir, str(out_dir))
    )
    log_path = out_dir / "correction_files" / "hill run_splits.csv"
    expected_lines = [
        HEADER,
        '9,i, 045,*,"Peña, ""alta"" "',
        "3,i,7,*,5K",
        "2,i,7,*,5K",
        "2,i,7,*,5K",
    ]
    assert log_path.read_text(encoding="utf-8").splitlines() == expected_lines
    assert (
        to_sorted_rows(ingest.read_split_corrections(spark, str(out_dir)))
        == exported_rows
    )

    empty_data_dir = write_tables(
        tmp_path / "second", issue_files=build_file_rows({"hill run.issues.json": []})
    )
    deliveries.export_split_corrections(spark, empty_data_dir, str(out_dir))
    assert log_path.read_text() == f"{HEADER}\n"


@pytest.mark.parametrize(
    "job",
    [
        ingest.upsert_passings,
        ingest.upsert_athletes,
        corrections.apply_time_corrections,
        corrections.apply_csv_corrections,
        corrections.apply_athlete_edits,
    ],
)
def test_merge_is_idempotent_after_interrupted_commit(spark, tmp_path, job):
    def run_merge():
        return to_sorted_rows(
            job(spark, get_sample_dir("sf0.001"), str(tmp_path)).drop("outcome")
        )

    first_result = run_merge()
    (generation_dir,) = tmp_path.glob("*/from-0")
    (generation_dir / "commit-1").mkdir()
    (generation_dir / "commit-1" / "part-0.parquet").write_text(
        "the remains of a merge that was stopped"
    )
    assert run_merge() == first_result != []


def test_applies_latest_valid_time_and_quarantines_invalid_times(spark, tmp_path):
    entry = {"athlete_id": "a", "race_id": "r", "event_id": "half"}
    issues = [
        {**entry, "issue_no": 1, "logged_at": RACE_START_TIME},
        {**entry, "issue_no": 2},
        {"race_id": "r", "issue_no": 3},
    ]
    times = [
        (1, "5K", 10),
        (2, "5K", 20),
        (2, "10K", 30),
        (1, "15K", None),
        (1, "5k", 1),
        (3, "5K", 1),
        (4, "5K", 1),
    ]
    rows = [
        {"issue_no": issue_no, "event_pos": 0, "split_name": split, "time_ms": ms}
        for issue_no, split, ms in times
    ]
    tables = build_race_tables({"a": [0, 1500, None, None, None, None]})
    data_dir = write_tables(
        tmp_path / "data", **tables, issues=issues, issue_times=rows
    )

    merged_df = corrections.apply_time_corrections(
        spark, data_dir, str(tmp_path / "out")
    )
    assert to_sorted_rows(
        merged_df, "split_name", "old_time_ms", "time_ms", "issue_no", "outcome"
    ) == [
        ("10K", None, 30, 2, "inserted"),
        ("5K", 1_500_000, 10, 1, "updated"),
        ("Salida", 0, 0, None, "kept"),
    ]
    quarantined = [
        (row["issue_no"], row["fault"])
        for row in read_rows(tmp_path / "out", "unusable_times")
    ]
    assert sorted(quarantined) == [
        (1, "no_time"),
        (1, "off_course"),
        (3, "unknown_entry"),
        (4, "unknown_issue"),
    ]


def test_quarantines_unmatched_and_ambiguous_csv_corrections(spark, tmp_path):
    tables = build_race_tables({"a": [0, 1500, None, None, None, 6330]})
    tables["entries"].append({**tables["entries"][0], "event_id": "mile"})
    tables["course_splits"].append(
        {"event_id": "mile", "split_name": "Meta", "distance_m": 1609.0}
    )
    log = "\n".join(
        [HEADER, "2,i,a,*,5K", "1,i,a,*,5K", "3,i,a,*,Meta", "4,i,stranger,*,5K"]
    )
    data_dir = write_tables(
        tmp_path / "data",
        **tables,
        correction_files=build_file_rows({"r_splits.csv": log}),
    )

    applied_df = corrections.apply_csv_corrections(
        spark, data_dir, str(tmp_path / "out")
    ).filter("event_id IS NOT NULL")
    assert to_sorted_rows(applied_df) == [
        ("r", "a", "5K", "half", 2, 1_500_000, 1, "updated")
    ]
    quarantined = {
        row["new_time_ms"]: row["outcome"]
        for row in read_rows(tmp_path / "out", "unplaced_corrections")
    }
    assert quarantined == {3: "ambiguous", 4: "unmatched"}


def test_applies_edits_per_field_and_quarantines_unmatched_edits(spark, tmp_path):
    edits = [
        {"club": "", "surname": "B"},
        {"surname": "C"},
        {"club": "of a stranger"},
        {"club": "of no issue"},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        athletes=[
            {
                "athlete_id": "45",
                "first_name": "Z",
                "surname": "A",
                "club": "old",
                "loaded_at": RACE_START_TIME,
            }
        ],
        issues=[
            {"issue_no": i, "race_id": "r", "athlete_id": athlete_id}
            for i, athlete_id in enumerate(["45", "45", "045"])
        ],
        issue_data=[{"issue_no": i, **edit} for i, edit in enumerate(edits)],
    )
    edited_df = corrections.apply_athlete_edits(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(edited_df, "first_name", "surname", "club", "n_edits") == [
        ("Z", "C", "", 2)
    ]
    assert sorted(
        row["issue_no"] for row in read_rows(tmp_path / "out", "unplaced_edits")
    ) == [2, 3]


def test_issue_key_allows_null_athlete_but_null_issue_id_is_quarantined(
    spark, tmp_path
):
    exported_issues = [
        {"id": "held"},
        {"id": "held", "athlete_id": 1},
        {"id": "held", "athlete_id": "1"},
        {"athlete_id": 1},
    ]
    existing_issues = [{"issue_no": 7, "race_id": "r", "issue_id": "held"}]
    data_dir = write_tables(
        tmp_path / "data",
        issues=existing_issues,
        issue_files=build_file_rows({"r.issues.json": exported_issues}),
    )
    assert to_sorted_rows(
        ingest.append_new_issues(spark, data_dir, str(tmp_path / "out")), "pos"
    ) == [(1,)]
    assert [row["pos"] for row in read_rows(tmp_path / "out", "issues_without_id")] == [
        3
    ]


def test_later_export_upserts_into_previously_merged_state(spark, tmp_path):
    def upsert(name, times):
        export = [
            {
                "id": "a",
                "events": [
                    {
                        "event": "half",
                        "times": {s: {"netTime": ms} for s, ms in times.items()},
                    }
                ],
            }
        ]
        tables = build_race_tables({"a": [0, 1500, None, None, None, None]})
        data_dir = write_tables(
            tmp_path / name,
            **tables,
            athlete_files=build_file_rows({"r.athletes.json": export}),
        )
        return to_sorted_rows(
            ingest.upsert_passings(spark, data_dir, str(tmp_path / "out")),
            "split_name",
            "net_time_ms",
            "outcome",
        )

    assert upsert("first", {"5K": 1, "10K": 2}) == [
        ("10K", 2, "inserted"),
        ("5K", 1, "updated"),
        ("Salida", 0, "kept"),
    ]
    assert upsert("second", {"10K": 2}) == [
        ("10K", 2, "unchanged"),
        ("5K", 1, "kept"),
        ("Salida", 0, "kept"),
    ]


def test_appends_new_issues_once_with_unused_issue_numbers(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    existing_numbers = [row["issue_no"] for row in read_rows(data_dir, "issues")]
    n_new = ingest.append_new_issues(spark, data_dir, str(tmp_path)).count()
    assert n_new > 0
    assert ingest.append_new_issues(spark, data_dir, str(tmp_path)).count() == 0
    stored_numbers = [
        issue_no
        for (issue_no,) in to_sorted_rows(
            ingest.issue_log(spark, str(tmp_path)).read(), "issue_no"
        )
    ]
    referenced_numbers = [
        row["issue_no"]
        for name in ("data", "events", "times")
        for row in read_rows(data_dir, f"issue_{name}")
    ]
    assert sorted(stored_numbers) == sorted(existing_numbers) + [
        max(existing_numbers + referenced_numbers) + i + 1 for i in range(n_new)
    ]


def test_appended_issue_does_not_reuse_number_of_orphaned_child_row(spark, tmp_path):
    issue_files = build_file_rows({"r.issues.json": [{"id": "new"}]})
    data_dir = write_tables(
        tmp_path / "data", issue_data=[{"issue_no": 1}], issue_files=issue_files
    )
    ingest.append_new_issues(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(
        ingest.issue_log(spark, str(tmp_path / "out")).read(), "issue_no"
    ) == [(2,)]


def test_reading_single_race_results_uses_partition_pruning(spark, tmp_path):
    all_rows = to_sorted_rows(
        results.race_rankings(spark, get_sample_dir("sf0.001"), str(tmp_path))
    )
    race_id = all_rows[0][1]
    race_df = results.read_stored_results(spark, str(tmp_path), race_id)
    assert to_sorted_rows(race_df) == [row for row in all_rows if row[1] == race_id]
    assert (
        "pmod"
        in get_physical_plan(race_df).split("PartitionFilters")[1].splitlines()[0]
    )


@pytest.mark.parametrize(
    "job", [corrections.entry_edit_history, corrections.correction_file_audit]
)
def test_matches_sql_spec_with_skewed_entry_or_file(crowded_spark, tmp_path, job):
    rng = random.Random(8)
    entry = {"athlete_id": "0", "race_id": "r", "event_id": "e"}
    data_dir = write_tables(
        tmp_path,
        issues=[
            {
                **entry,
                "issue_no": i,
                "logged_at": RACE_START_TIME + timedelta(minutes=rng.randint(0, 20)),
            }
            for i in range(80)
        ],
        issue_events=[
            {
                "issue_no": i // 2,
                "event_pos": i % 2,
                "team": rng.choice(["", "x", "X", None]),
            }
            for i in range(170)
        ],
        correction_files=build_file_rows(
            {f"{i}_splits.csv": HEADER + "\n" * (i % 9 == 0) for i in range(30)}
        ),
    )
    assert_matches_sql(job(crowded_spark, data_dir), spec_sql(job.__name__), data_dir)


def test_replay_creates_one_document_version_per_issue(spark, tmp_path):
    def build_issue(minute, event, **data):
        return {
            "athlete_id": 7,
            "time": f"2024-03-17T09:{minute:02d}:00.000Z",
            "event": event,
            "data": data,
        }

    def build_document(name="Ana", first_overrides=None, second_overrides=None):
        event_defaults = {"chip": [1], "times": {"Meta": {"time": 5, "offset": 2}}}
        return {
            "id": "7",
            "name": name,
            "events": [
                {"event": "s1", **event_defaults, **(first_overrides or {})},
                {"event": "s2", **event_defaults, **(second_overrides or {})},
            ],
        }

    time_issue = build_issue(
        1, "s2", events=[{"times": {"Meta": {"time": 6}, "5K": {"time": 1}}}]
    )
    swap_issue = build_issue(2, {"name": "s1"}, name="Bea", events=[{"chip": ["9"]}])
    ranking_issue = build_issue(3, ["s1", "general"], name=None, events=[{"team": ""}])
    unmatched_issue = {"athlete_id": "0", "data": {"club": "c"}}
    data_dir = write_tables(
        tmp_path,
        athlete_files=build_file_rows({"r.athletes.json": [build_document()]}),
        issue_files=build_file_rows(
            {
                "r.issues.json": [
                    [ranking_issue, swap_issue],
                    time_issue,
                    swap_issue,
                    unmatched_issue,
                ]
            }
        ),
    )
    corrected_times = {"times": {"Meta": {"time": 6, "offset": 2}, "5K": {"time": 1}}}
    versions = corrections.replay_issue_patches(spark, data_dir).collect()
    assert {
        (row.athlete_id, row.version_no): json.loads(row.document_json)
        for row in versions
    } == {
        ("7", 0): build_document(),
        ("7", 1): build_document("Ana", None, corrected_times),
        ("7", 2): build_document("Bea", {"chip": ["9"]}, corrected_times),
        ("7", 3): build_document(
            "Bea", {"chip": ["9"], "team": ""}, {**corrected_times, "team": ""}
        ),
        ("0", 1): {"id": "0", "club": "c"},
    }


def test_replay_adds_missing_events_and_flags_patches_without_target_event(
    spark, tmp_path
):
    times = {"times": {"5K": {"time": 9}}}
    targets = [
        ("unexported", "General Ranking"),
        ("unexported", "half"),
        ("unexported", "General Ranking"),
        (7, "mile"),
    ]
    issues = [
        {"id": i, "athlete_id": a, "event": e, "data": {"events": [times]}}
        for i, (a, e) in enumerate(targets)
    ]
    data_dir = write_tables(
        tmp_path,
        athlete_files=build_file_rows(
            {"r.athletes.json": [{"id": 7, "events": [{"event": "half"}]}]}
        ),
        issue_files=build_file_rows(
            {"r.issues.json": [*issues, {"athlete_id": "silent", "data": 3}]}
        ),
    )
    replayed_df = corrections.replay_issue_patches(spark, data_dir)
    versions = to_sorted_rows(
        replayed_df, "athlete_id", "version_no", "outcome", "document_json"
    )
    assert [(*row[:3], json.loads(row[3]).get("events")) for row in versions] == [
        ("7", 0, None, [{"event": "half"}]),
        ("7", 1, "event_added", [{"event": "half"}, {"event": "mile", **times}]),
        ("silent", 1, "no_data", None),
        ("unexported", 1, "unplaced", None),
        ("unexported", 2, "event_added", [{"event": "half", **times}]),
        ("unexported", 3, "applied", [{"event": "half", **times}]),
    ]


def test_deep_merges_unknown_keys_without_python_udf(spark, tmp_path):
    def build_nested(**leaves):
        return reduce(lambda acc, key: {key: acc}, ['}"}', *"abcdefghijk"], leaves)

    data_dir = write_tables(
        tmp_path,
        athlete_files=build_file_rows(
            {"r.athletes.json": [{"id": 7, **build_nested(kept=1, changed=2)}]}
        ),
        issue_files=build_file_rows(
            {
                "r.issues.json": [
                    {
                        "athlete_id": 7,
                        "data": {"id": 8, **build_nested(kept=None, changed=[3])},
                    }
                ]
            }
        ),
    )
    versions_df = corrections.replay_issue_patches(spark, data_dir).filter(
        "version_no = 1"
    )
    assert "Arrow" not in get_physical_plan(versions_df)
    assert json.loads(versions_df.first().document_json) == {
        "id": 7,
        **build_nested(kept=1, changed=[3]),
    }


def test_chunked_replay_matches_single_pass(spark, tmp_path):
    rng = random.Random(9)

    def generate_patch():
        options = {
            "team": rng.choice(["a", "b", None, {"name": "c"}]),
            "times": {rng.choice("xyz"): {"time": rng.random()}},
        }
        return dict(rng.sample(sorted(options.items()), rng.randint(0, 2)))

    issues = [
        {
            "id": i,
            "athlete_id": "0",
            "event": rng.choice(["1", 1, "2", "general", f"added {i // 100}"]),
            "data": {
                **generate_patch(),
                "events": [generate_patch(), generate_patch()],
            },
        }
        for i in range(300)
    ]
    athletes = [{"id": 0, "events": [{"event": "1"}, {"event": "2"}]}]
    data_dir = write_tables(
        tmp_path,
        athlete_files=build_file_rows({"r.athletes.json": athletes}),
        issue_files=build_file_rows({"r.issues.json": issues}),
    )
    records = parse_athletes(
        ATHLETES.records(ATHLETES.read(spark, data_dir))
    ), parse_issues(ISSUES.records(ISSUES.read(spark, data_dir)))
    single_pass_rows = to_sorted_rows(build_document_versions(*records, stretch=1000))
    assert len(single_pass_rows) == 301
    assert (
        to_sorted_rows(build_document_versions(*records, stretch=7)) == single_pass_rows
    )
