from __future__ import annotations

import csv
import gzip
import itertools
import math
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, length

from splitline.functions.times import seconds_to_duration
from splitline.operators.audits import compare_copies
from splitline.plans.deliveries import export_tables
from splitline.sources import storage
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.lossless_csv import read_csv_gzip, write_csv_gzip
from splitline.sources.schemas import SCHEMAS, WORKING_TABLES
from splitline.sources.tables import SchemaError, read_table
from splitline.workspace import materialize, get_checkpoint_dir
from tests.builders import RACE_START_TIME, create_dataframe, read_rows, write_rows
from tests.support import assert_same_rows, to_sorted_rows, get_sample_dir, stage_totals


def test_read_table_reports_missing_table_and_schema_mismatches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Table entries is absent"):
        read_table(spark, str(tmp_path), "entries")
    create_dataframe(spark, "event_id string, distance_m int", []).write.parquet(
        str(tmp_path / "course_splits.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="column split_name is absent; column distance_m is int, not double",
    ):
        read_table(spark, str(tmp_path), "course_splits")


def test_export_rejects_input_dir_as_output_dir(spark, tmp_path):
    write_rows(tmp_path / "entries.parquet", "entries", [])
    with pytest.raises(ValueError, match="can't be the data folder"):
        export_tables(spark, str(tmp_path), f"file://{tmp_path}/", names=["entries"])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert get_checkpoint_dir(spark).removeprefix("file:") in checkpoint_dir
    assert storage.glob_paths(spark, f"{checkpoint_dir}/rdd-*/part-*")
    assert materialize(materialized_df) is materialized_df


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "007", "null", "é😀"]
    strings = [
        None,
        *("".join(parts) for parts in itertools.product(fragments, repeat=3)),
    ]
    arrays = itertools.cycle([None, [], [None], ["", 'a,"b"\n']])
    numbers = itertools.cycle([None, 0.1, 1e-300, -math.inf, math.inf])
    timestamps = itertools.cycle([None, RACE_START_TIME + timedelta(microseconds=1)])
    schema = (
        "first string, items array<string>, number double, at timestamp, last string"
    )
    source_df = create_dataframe(
        spark, schema, zip(strings, arrays, numbers, timestamps, strings)
    )
    source_df = source_df.select(
        seconds_to_duration(length("first") / 8).alias("took"), "*"
    )
    for df in (source_df, source_df.select("first", "last")):
        write_csv_gzip(df, str(tmp_path / "t.csv.gz"))
        assert to_sorted_rows(
            read_csv_gzip(spark, str(tmp_path / "t.csv.gz"), df.schema)
        ) == to_sorted_rows(df)


def test_exported_tables_match_source(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    output_dir = tmp_path / "new" / "folder"
    report = export_tables(spark, data_dir, str(output_dir)).collect()
    sources = {name: read_rows(data_dir, name) for name in WORKING_TABLES}
    expected = [
        (
            name,
            file_format,
            len(rows),
            len(SCHEMAS[name]),
            sum(value is None for row in rows for value in row.values()),
            0,
            sum(
                part.stat().st_size
                for part in (output_dir / f"{name}.{file_format}").glob("part-*")
            ),
        )
        for name, rows in sources.items()
        for file_format in ("parquet", "csv.gz")
    ]
    assert_same_rows(report, expected)

    clubs = []
    for part in (output_dir / "athletes.csv.gz").glob("part-*"):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as csv_file:
            clubs += [row["club"] for row in csv.DictReader(csv_file)]
    assert sorted(clubs) == sorted(row["club"] or "" for row in sources["athletes"])


def test_compare_copies_detects_mismatched_rows(spark):
    schema = "a string, b string, items array<string>"
    source_df = create_dataframe(
        spark, schema, [("x", None, []), ("x", None, []), ("y", "", ["z", None])]
    )
    copy_df = create_dataframe(
        spark, schema, [("x", None, []), (None, "x", []), ("y", "", [None, "z"])]
    )
    assert to_sorted_rows(
        compare_copies({"t": source_df}, {("t", "f"): copy_df}), "n_mismatched"
    ) == [(4,)]


def test_compare_copies_checks_each_copy_with_duplicates_nulls_and_empty_tables(spark):
    def build_df(*values):
        return create_dataframe(spark, "a string", [(value,) for value in values])

    sources = {
        "kept": build_df("x", "x", None),
        "pairs": build_df("x", "x"),
        "lost": build_df(None),
        "empty": build_df(),
    }
    copies = {
        ("kept", "f"): build_df(None, "x", "x"),
        ("pairs", "f"): build_df("y", "y"),
        ("pairs", "g"): build_df("x", "x"),
        ("lost", "f"): build_df(),
        ("empty", "f"): build_df(),
    }
    assert to_sorted_rows(compare_copies(sources, copies)) == [
        ("empty", "f", 0, 0, 0),
        ("kept", "f", 3, 1, 0),
        ("lost", "f", 0, 0, 1),
        ("pairs", "f", 2, 0, 4),
        ("pairs", "g", 2, 0, 0),
    ]


def test_export_scans_source_and_each_copy_once(spark, tmp_path):
    rows = [
        {"issue_no": i // 2, "split_name": None if i % 3 else ""} for i in range(100)
    ]
    write_rows(tmp_path / "issue_times.parquet", "issue_times", rows)
    with stage_totals(spark, "inputRecords", "shuffleWriteRecords") as metrics:
        report_df = export_tables(
            spark, str(tmp_path), str(tmp_path / "out"), ["issue_times"]
        )
        assert (
            to_sorted_rows(report_df, "n_rows", "n_null_cells", "n_mismatched")
            == [(100, 266, 0)] * 2
        )
    assert (
        metrics["inputRecords"] == 3 * len(rows) and metrics["shuffleWriteRecords"] < 10
    )


def test_parquet_precision_loss_does_not_affect_csv_export(spark, tmp_path):
    millis_session = spark.newSession()
    millis_session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS")
    write_rows(
        tmp_path / "athletes.parquet",
        "athletes",
        [{"loaded_at": RACE_START_TIME + timedelta(microseconds=1)}],
    )
    report_df = export_tables(
        millis_session, str(tmp_path), str(tmp_path / "out"), ["athletes"]
    )
    assert to_sorted_rows(report_df, "file_format", "n_rows", "n_mismatched") == [
        ("csv.gz", 1, 0),
        ("parquet", 1, 2),
    ]


class TestKeyedTable:
    COLUMNS = "race_id string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path / "table [1]"), self.COLUMNS, ["race_id"])

    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: create_dataframe(spark, self.COLUMNS, rows)

    def test_commit_replaces_or_deletes_all_rows_for_a_key(self, table, rows):
        assert to_sorted_rows(table.read()) == []
        table.commit(0, rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
        table.commit(1, rows(("a", 5)), replacing=rows(("a", 0), ("b", 0)))
        assert to_sorted_rows(table.read()) == [("a", 5), ("c", 4)]
        assert to_sorted_rows(
            table.read(before=1, only=rows(("a", 0)).select("race_id"))
        ) == [("a", 1), ("a", 2)]

    def test_commit_is_idempotent(self, table, rows):
        table.commit(0, rows(("a", 1)))
        table.commit(0, rows(("a", 2)))
        assert to_sorted_rows(table.read()) == [("a", 1)]

    def test_failed_commit_is_not_visible_and_can_be_retried(self, table, rows):
        table.commit(0, rows(("a", 1)))
        with pytest.raises(Exception, match="executor lost"):
            table.commit(
                1,
                rows(("a", 2), ("b", 3)).withColumn(
                    "value", expr("if(value = 3, raise_error('executor lost'), 2)")
                ),
            )
        assert (to_sorted_rows(table.read()), table.next_commit()) == ([("a", 1)], 1)
        table.commit(1, rows(("b", 3)))
        assert to_sorted_rows(table.read()) == [("a", 1), ("b", 3)]

    def test_compaction_preserves_rows_and_supersedes_old_commits(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(
            "splitline.sources.keyed_table.COMMITS_BEFORE_COMPACTION", 2
        )
        table.commit(0, rows(("a", 1), ("b", 2), ("c", 3)))
        table.commit(1, rows(("a", 4)), replacing=rows(("b", 0)))
        table.commit(2, rows(("c", 5)))
        assert to_sorted_rows(table.read()) == [("a", 4), ("c", 5)]
        assert to_sorted_rows(table.read(before=2)) == [("a", 4), ("c", 3)]
        assert all("/from-2/" in path for path in table.read().inputFiles())
