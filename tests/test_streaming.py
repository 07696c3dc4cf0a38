"""Test that streaming jobs match their SQL specs regardless of arrival order, batching and restarts."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from splitline.model import ENTRY_KEY
from splitline.specs import spec_sql
from splitline.streaming.exports import LiveIssueFiles, LiveStructureProfile
from splitline.streaming.imputation import LiveImputation
from splitline.streaming.readings import (
    LiveAlerts,
    LiveFlow,
    LiveIngest,
    LiveLeaderboard,
    LiveSegments,
)
from splitline.streaming.timekeepers import LiveCorrectedTimes, LiveSessions
from splitline.workspace import PARTITIONS_SETTING
from tests.builders import (
    RACE_START_TIME,
    build_race_tables,
    build_dirty_tables,
    write_rows,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    to_sorted_rows,
    running_ahead,
    get_sample_dir,
)

# Job name -> (job class, streaming input tables).
STREAMS = {
    "stream_live_imputation": (LiveImputation, ["passings"]),
    "stream_structure_profile": (LiveStructureProfile, ["athlete_files"]),
    "stream_corrected_times": (
        LiveCorrectedTimes,
        ["passings", "issues", "issue_times"],
    ),
    "stream_leaderboard": (LiveLeaderboard, ["passings"]),
    "stream_ingest_passings": (LiveIngest, ["passings"]),
    "stream_segment_times": (LiveSegments, ["passings"]),
    "stream_checkpoint_flow": (LiveFlow, ["passings"]),
    "stream_missed_checkpoint_alerts": (LiveAlerts, ["passings"]),
    "stream_timekeeper_sessions": (LiveSessions, ["issues"]),
    "stream_issue_files": (LiveIssueFiles, ["issue_files"]),
}


class FileStreamSource:
    """A test input directory where each delivery appends one Parquet file to a streaming table."""

    def __init__(self, folder, tables, streaming_tables):
        self.data = folder / "data"
        self.out = folder / "out"
        self._n_files = 0
        for name, rows in tables.items():
            if name in streaming_tables:
                (self.data / f"{name}.parquet").mkdir(parents=True)
            else:
                write_rows(self.data / f"{name}.parquet", name, rows)

    def deliver(self, table, rows):
        self._n_files += 1
        write_rows(
            self.data / f"{table}.parquet" / f"part-{self._n_files}.parquet",
            table,
            rows,
        )

    def job(self, spark, job_class, **options):
        return job_class(spark, str(self.data), str(self.out), **options)


def with_stop_after_commits(job_class):
    class FailingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped before the stream recorded the batch as done")

    return FailingJob


@pytest.fixture(scope="module")
def tables():
    return build_dirty_tables(get_sample_dir("sf0.01"), seed=2)


@pytest.fixture(scope="module")
def whole_folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), **tables)


@pytest.fixture(scope="module")
def after_a_rough_ride(request, spark, tables, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("feeds")

    def run_with_failure_and_restart(name):
        job_class, streaming_tables = STREAMS[name]
        source = FileStreamSource(base_dir / name, tables, streaming_tables)
        rows_by_table = {table: tables[table] for table in streaming_tables}
        if job_class is LiveImputation:
            source.deliver(
                "passings",
                [row for row in tables["passings"] if row["received_at"].year < 2025],
            )
        for delivery_index in range(3):
            for table, rows in rows_by_table.items():
                source.deliver(table, rows[delivery_index::3])
            if delivery_index == 1:
                with pytest.raises(StreamingQueryException, match="stopped before"):
                    source.job(spark, with_stop_after_commits(job_class)).catch_up()
            else:
                result_df = source.job(spark, job_class).catch_up()
        return result_df.toArrow()

    with running_ahead(request, run_with_failure_and_restart) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_after_out_of_order_data_and_restart(
    name, after_a_rough_ride, whole_folder
):
    assert_matches_sql(after_a_rough_ride[name].result(), spec_sql(name), whole_folder)


def test_voiding_leader_reranks_runners_and_deletes_empty_leaderboard(spark, tmp_path):
    tables = build_race_tables(
        {
            f"a{i:02d}": [None, 1000 + i, 2000 if i == 0 else None, None, None, None]
            for i in range(12)
        }
    )
    source = FileStreamSource(tmp_path, tables, ["passings"])
    source.deliver("passings", tables["passings"])
    source.deliver(
        "passings",
        [
            {**row, "passing_id": 100 + i, "time_ms": None}
            for i, row in enumerate(tables["passings"][:2])
        ],
    )
    leaderboard_df = source.job(spark, LiveLeaderboard, files_per_batch=1).catch_up()
    assert sorted(
        to_sorted_rows(leaderboard_df, "split_name", "place", "athlete_id")
    ) == [("5K", i, f"a{i:02d}") for i in range(1, 11)]


def test_imputed_time_is_retracted_when_late_passing_arrives(spark, tmp_path):
    tables = build_race_tables(
        {
            "past": [0, 1000, 2100, 3300, 4000, 4300],
            "live": [0, 1000, 2000, 3000, None, None],
        }
    )
    historical_rows = tables["passings"][:6]
    live_rows = [
        {**row, "received_at": RACE_START_TIME + timedelta(days=400)}
        for row in tables["passings"][6:]
    ]
    source = FileStreamSource(tmp_path, tables, ["passings"])
    job = source.job(spark, LiveImputation)
    source.deliver(
        "passings",
        historical_rows + [row for row in live_rows if row["split_name"] != "10K"],
    )
    assert to_sorted_rows(job.catch_up(), "split_name", "imputed_sec") == [
        ("10K", 1100),
        ("15K", 1200),
    ]
    source.deliver("passings", live_rows)
    assert to_sorted_rows(job.catch_up()) == []


def test_late_issue_merges_two_sessions(spark, tmp_path):
    def build_issue(issue_no, minutes):
        return {
            "issue_no": issue_no,
            "race_id": "r",
            "athlete_id": "a",
            "logged_at": RACE_START_TIME + timedelta(minutes=minutes),
        }

    source = FileStreamSource(tmp_path, {"issues": []}, ["issues"])
    job = source.job(spark, LiveSessions)
    assert to_sorted_rows(job.catch_up()) == []
    source.deliver(
        "issues", [build_issue(1, 0), build_issue(2, 60), build_issue(3, 90.001)]
    )
    assert to_sorted_rows(job.catch_up(), "n_issues") == [(1,), (1,), (1,)]
    source.deliver("issues", [build_issue(4, 30), build_issue(1, 0)])
    assert to_sorted_rows(job.catch_up(), "n_issues", "n_athletes") == [(1, 1), (3, 1)]


@pytest.mark.parametrize(
    "job_class", [LiveIngest, LiveFlow, LiveSessions, LiveCorrectedTimes]
)
def test_hot_key_duplicates_are_dropped_before_stateful_operator(
    spark, tmp_path, job_class
):
    tables = build_race_tables({"a": [0, 1000, 2000, 3000, 4000, 4200]})
    entry_key = {name: tables["passings"][0][name] for name in ENTRY_KEY}
    tables["issues"] = [{"issue_no": 1, "logged_at": RACE_START_TIME, **entry_key}]
    tables["issue_times"] = [
        {"issue_no": 1, "event_pos": 0, "split_name": "5K", "time_ms": 999}
    ]
    streaming_tables = ["passings", "issues", "issue_times"]
    source = FileStreamSource(tmp_path, tables, streaming_tables)
    for table in streaming_tables:
        source.deliver(table, tables[table][:1] * 20_000)

    job = source.job(spark, job_class)
    query = job.start()
    query.awaitTermination()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert (
        0
        < sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in state_operators
        )
        < 10
    )
    assert job.result().count() == 1


def test_running_stream_ingests_new_files_and_reports_unreadable_files(spark, tmp_path):
    input_dir = tmp_path / "data" / "issue_files"
    input_dir.mkdir(parents=True)

    def write_atomically(name, text):
        (tmp_path / name).write_text(text)
        (tmp_path / name).rename(input_dir / name)

    job = LiveIssueFiles(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    query = job.start(every="100 milliseconds")
    try:
        write_atomically("hill run.issues.json", json.dumps([[{"type": "a"}, {}]]))
        query.processAllAvailable()
        write_atomically("hill run.v2.issues.json", json.dumps([{"type": "a"}]))
        write_atomically("cut.issues.json", "[{")
        write_atomically("empty.issues.json", "")
        query.processAllAvailable()
    finally:
        query.stop()
    counts = to_sorted_rows(
        job.result(), "race_id", "issue_type", "n_issues", "n_files"
    )
    assert counts == [("hill run", "a", 2, 2), ("hill run", "unknown", 1, 1)]
    assert job.records.read().count() == 3
    assert to_sorted_rows(job.unreadable_files()) == [
        ("cut.issues.json",),
        ("empty.issues.json",),
    ]


def test_state_partition_count_falls_back_to_default_parallelism(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(PARTITIONS_SETTING)
    source = FileStreamSource(tmp_path, {"passings": []}, ["passings"])
    source.deliver("passings", build_race_tables({"a": [0, 1, 2, 3, 4, 5]})["passings"])
    assert source.job(session, LiveFlow).catch_up().count() == 6
    partition_dirs = list(source.out.glob("flow/checkpoint/state/0/[0-9]*"))
    assert len(partition_dirs) == max(2, spark.sparkContext.defaultParallelism)
    assert session.conf.get(PARTITIONS_SETTING, None) is None
