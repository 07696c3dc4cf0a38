"""Tests for reading, normalising and extracting JSON exports. The malformed files are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from splitline.catalog import get_batch_jobs
from splitline.plans import audits, deliveries, ingest, segments
from splitline.sources.exports import ISSUES, RECORDS_PER_CHUNK, repartition_into_chunks
from splitline.sources.files import unpack_files
from splitline.sources.tables import read_table
from splitline.specs import spec_sql
from tests.builders import (
    RACE_START_TIME,
    build_file_rows,
    read_rows,
    write_rows,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    running_ahead,
    get_sample_dir,
)

READING = {
    "distance": 5000,
    "netTime": 1_500_000,
    "time": "--:--",
    "rawTime": "2024-02-30T08:00:00.000Z",
    "raw": [],
}
ATHLETE_FILES = {
    "hill run 100%.athletes.json": [
        "fin",
        {
            "id": 45,
            "name": "Zoë 😀",
            "club": {"name": "x"},
            "birthdate": "1990-02-30",
            "zeta": None,
            "alpha": 2.5,
        },
        '{"id": "a string that looks like a record"}',
        [{"id": "inside an array"}],
        {
            "id": "045",
            "events": [
                3,
                {"event": 7},
                {"event": "e", "times": {"5K": READING, "Km 1.5": None}},
                {"event": "e"},
            ],
        },
        {"id": "045", "events": [{"event": "second record", "times": {"5K": READING}}]},
        {"id": 4.5, "events": {"not": "an array"}},
        {"id": "idle", "events": [{"event": "e", "chip": [1, "02", None]}]},
    ],
    "hill run 100%.v2.athletes.json": json.dumps(
        [{"id": "45", "name": "Zoë"}], indent=2, ensure_ascii=False
    ),
    "nobody.athletes.json": " [ ] ",
    "_x.athletes.json": [{"id": "hidden"}],
    "copy.athletes.json.bak": [{"id": "ignored"}],
    "upper.ATHLETES.json": [{"id": "ignored"}],
}
BAD_TEXTS = [
    "",
    '[{"id":1},{"id"',
    '{"error":"x"}',
    "null",
    '[{"id":1}] x',
    '[{"id":1}]]',
    "[1],[2]",
    "[{'id':1}]",
]
BAD_FILES = {f"bad{i}.athletes.json": text for i, text in enumerate(BAD_TEXTS)}
BAD_FILES |= {"_empty.athletes.json": "", "a+b é.athletes.json": ""}
CHANGES = [
    None,
    {
        "times": {'a "b", c ': {"time": -5}, "5K": {"time": "7"}, "10K": 3},
        "chip": [],
        "auto_chip": 1,
    },
    {},
]
ISSUE_FILES = {
    "hill run 100%.issues.json": [
        [
            {
                "id": "a",
                "athlete_id": 45,
                "event": {"z": 1, "a": [2]},
                "priority": 2**31,
            },
            3,
            [{"id": "too deep"}],
            {"id": 8},
        ],
        {
            "id": "",
            "athlete_id": "45",
            "time": "2024-03-17T08:00:00.000Z",
            "data": {"name": "", "events": CHANGES},
        },
        '[{"id": "a string that looks like an array"}]',
        [],
        None,
    ],
    "a lone log.issues.json": [
        {
            "athlete_id": 45,
            "event": 7,
            "priority": "alta",
            "data": {"events": {"times": {}}},
        }
    ],
}
READERS = [
    "load_race_files",
    "read_athlete_records",
    "read_issue_records",
    "build_athlete_tables",
    "build_issue_tables",
    "export_split_corrections",
    "append_new_issues",
    "upsert_athletes",
]


@pytest.fixture(scope="module")
def odd_exports(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("exports")
    return write_tables(
        data_dir,
        athlete_files=build_file_rows(ATHLETE_FILES | BAD_FILES),
        issue_files=build_file_rows(ISSUE_FILES),
    )


@pytest.fixture(scope="module")
def odd_folders(spark, odd_exports, tmp_path_factory):
    """Unpack the exports into individual files under a directory with special characters in its name."""
    data_dir = tmp_path_factory.mktemp("folders") / "in [box] 1"
    for name in ("athlete_files", "issue_files"):
        unpack_files(read_table(spark, odd_exports, name), str(data_dir / name))
    for path in data_dir.glob("*/*"):
        os.utime(path, (RACE_START_TIME.timestamp(), RACE_START_TIME.timestamp()))
    for name in ("athletes", "issues", "issue_data", "issue_events", "issue_times"):
        write_rows(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def from_folders(request, spark, odd_folders):
    with running_ahead(
        request,
        lambda name: get_batch_jobs()[name](spark, odd_folders)
        .drop("record_json")
        .toArrow(),
    ) as results:
        yield results


@pytest.mark.parametrize("name", READERS)
def test_reader_matches_sql_on_unpacked_edge_case_files(
    name, from_folders, odd_exports
):
    sql_without_record_json = (
        f"SELECT COLUMNS(lambda name: name <> 'record_json') FROM ({spec_sql(name)})"
    )
    assert_matches_sql(
        from_folders[name].result(), sql_without_record_json, odd_exports
    )


def test_records_preserve_position_and_content(spark, odd_exports):
    file_name = "hill run 100%.athletes.json"
    records = [
        row
        for row in ingest.read_athlete_records(spark, odd_exports).collect()
        if row.file_name == file_name
    ]
    source = ATHLETE_FILES[file_name]
    assert {row.pos: json.loads(row.record_json) for row in records} == {
        pos: source[pos] for pos in (1, 4, 5, 6, 7)
    }
    assert {row.pos: row.athlete_id for row in records} == {
        1: "45",
        4: "045",
        5: "045",
        6: None,
        7: "idle",
    }


def test_load_reports_bad_files_races_without_issues_and_preview(spark, tmp_path):
    invalid_files = {"nan.athletes.json": "[NaN]", "comma.athletes.json": "[{},]"}
    valid_files = {
        "b.athletes.json": [{"id": i} for i in range(5)],
        "c.athletes.json": [{"id": 9}],
    }
    data_dir = write_tables(
        tmp_path / "data",
        athlete_files=build_file_rows(valid_files | invalid_files),
        issue_files=build_file_rows({"b.issues.json": [[{}]]}),
    )
    ingest.load_race_files(spark, data_dir, str(tmp_path / "out"))
    assert {
        row["file_name"] for row in read_rows(tmp_path / "out", "bad_files")
    } == set(invalid_files)
    assert {
        row["race_id"] for row in read_rows(tmp_path / "out", "races_without_issues")
    } == {"c", "nan", "comma"}
    preview = sorted(
        row["record_json"] for row in read_rows(tmp_path / "out", "preview")
    )
    assert preview == ['{"id":0}', '{"id":1}', '{"id":2}', "{}"]


def test_preview_uses_first_race_even_if_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        athlete_files=build_file_rows(
            {"a.athletes.json": [], "b.athletes.json": [{"id": 1}]}
        ),
    )
    ingest.load_race_files(spark, data_dir, str(tmp_path / "out"))
    assert read_rows(tmp_path / "out", "preview") == []


def test_record_with_duplicate_key_is_reported(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        athlete_files=build_file_rows(
            {"a.athletes.json": '[{"id":1},{"id":2,"id":3}]'}
        ),
    )
    assert (
        ingest.read_athlete_records(spark, data_dir, str(tmp_path / "out")).count() == 2
    )
    assert [row["pos"] for row in read_rows(tmp_path / "out", "unparsed_athletes")] == [
        1
    ]


def test_bulk_action_is_split_into_chunks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        issue_files=build_file_rows({"a.issues.json": [{}, [{}] * 20_000, {}]}),
    )
    chunk_sizes = [
        n
        for _, n in repartition_into_chunks(
            ISSUES.records(ISSUES.read(spark, data_dir))
        )
        .groupBy("chunk")
        .count()
        .collect()
    ]
    assert sum(chunk_sizes) == 20_002 and max(chunk_sizes) == RECORDS_PER_CHUNK


def test_unpack_files_fails_fast_on_filesystem_unsupported_by_pyarrow(
    spark, odd_exports, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./out", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="PyArrow, which can't open"):
        unpack_files(
            read_table(spark, odd_exports, "issue_files"), "viewfs://test/out/files"
        )


def test_non_utf8_file_is_reported_as_bad(spark, tmp_path):
    (tmp_path / "athlete_files").mkdir()
    (tmp_path / "athlete_files" / "r.athletes.json").write_bytes(
        '[{"name":"Peña"}]'.encode("latin-1")
    )
    assert (
        ingest.read_athlete_records(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 0
    )
    assert [
        row["file_name"] for row in read_rows(tmp_path / "out", "bad_athlete_files")
    ] == ["r.athletes.json"]


def test_normalisation_keeps_entries_without_passings_and_quarantines_invalid_input(
    spark, odd_exports, tmp_path
):
    ingest.build_athlete_tables(spark, odd_exports, str(tmp_path))
    assert sorted(row["athlete_id"] for row in read_rows(tmp_path, "athletes")) == [
        "045",
        "45",
        "hidden",
        "idle",
    ]
    assert {
        row["athlete_id"]: row["chips"] for row in read_rows(tmp_path, "entries")
    } == {"045": None, "idle": ["1", "02"]}
    assert [row["pos"] for row in read_rows(tmp_path, "records_without_id")] == [6]
    assert {
        row["file_name"] for row in read_rows(tmp_path, "bad_athlete_files")
    } == set(BAD_FILES)


def test_table_build_is_idempotent_and_valid_for_downstream_jobs(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    output_dir = str(tmp_path)

    def build_and_read_tables():
        ingest.build_athlete_tables(spark, data_dir, output_dir)
        ingest.build_issue_tables(spark, data_dir, output_dir)
        return {
            path.stem: sorted(map(repr, read_rows(output_dir, path.stem)))
            for path in Path(output_dir).iterdir()
        }

    assert build_and_read_tables() == build_and_read_tables()
    write_rows(
        tmp_path / "course_splits.parquet",
        "course_splits",
        read_rows(data_dir, "course_splits"),
    )
    failure_counts = dict(
        to_sorted_rows(
            audits.validate_tables(spark, output_dir), "check_name", "n_failed"
        )
    )
    assert not any(
        n
        for check, n in failure_counts.items()
        if check.endswith(("surplus", "without_issue", "without_entry"))
    )
    passing_ids = [row["passing_id"] for row in read_rows(output_dir, "passings")]
    assert len(set(passing_ids)) == len(passing_ids) > 0
    assert_matches_sql(
        segments.split_matrix(spark, output_dir), spec_sql("split_matrix"), output_dir
    )


def test_stored_extract_can_be_read_by_athlete_id(spark, odd_exports, tmp_path):
    extract_df = deliveries.athlete_extract(
        spark, odd_exports, str(tmp_path), athlete_ids=[45, "idle"]
    )
    assert to_sorted_rows(extract_df, "athlete_id", "n_issues", "n_issue_races") == [
        ("45", 3, 2),
        ("idle", 0, 0),
    ]

    athlete_df, issues_df = deliveries.read_stored_extract(spark, str(tmp_path), 45)
    race_issues = ISSUE_FILES["hill run 100%.issues.json"]
    expected_issues = [
        ISSUE_FILES["a lone log.issues.json"][0],
        race_issues[0][0],
        race_issues[1],
    ]
    assert [json.loads(row.record_json) for row in athlete_df.collect()] == [
        ATHLETE_FILES["hill run 100%.athletes.json"][1]
    ]
    assert [
        json.loads(row.record_json) for row in issues_df.collect()
    ] == expected_issues
    assert (
        json.loads(extract_df.filter("athlete_id = '45'").first().issues_json)
        == expected_issues
    )
    assert "PartitionFilters" in get_physical_plan(issues_df)


def test_extract_filters_by_race_and_rejects_unknown_ids(spark, odd_exports):
    extract_df = deliveries.athlete_extract(
        spark, odd_exports, athlete_ids=["45"], race_id="hill run 100%"
    )
    assert_same_rows(to_sorted_rows(extract_df, "n_issues"), [(2,)])
    with pytest.raises(LookupError, match="No athlete has the id 0045"):
        deliveries.athlete_extract(spark, odd_exports, athlete_ids=["45", "0045"])
