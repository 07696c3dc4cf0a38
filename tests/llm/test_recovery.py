"""Test that results are unchanged when completed shuffle files are lost mid-run, as on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

import corpus_pipeline
from splitline.llm import jobs
from splitline.operators.joins import BROADCAST_ROWS_SETTING
from splitline.workspace import run_concurrently, get_checkpoint_dir
from tests.support import assert_same_rows, to_sorted_rows, get_sample_dir

FAILURE_INTERVAL_SECONDS = 2.5
MAX_INJECTED_FAILURES = 12
SHUFFLE_JOBS = [
    corpus_pipeline.run,
    jobs.document_shards,
    jobs.packed_pieces,
    jobs.frequent_line_removal,
    jobs.exact_copy_groups,
    jobs.simhash_components,
    jobs.repeated_span_removal,
]


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Repeatedly notify the scheduler that the worker holding all shuffle files was removed."""
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = context.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        for _ in range(MAX_INJECTED_FAILURES):
            if not stop_event.wait(FAILURE_INTERVAL_SECONDS):
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def get_retried_stages(spark: SparkSession) -> set[int]:
    tracker = spark.sparkContext.statusTracker()
    known_jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage for job in known_jobs for stage in job.stageIds},
        ),
    )
    return {stage.stageId for stage in stages if stage.currentAttemptId > 0}


def test_results_unchanged_after_shuffle_file_loss_with_broadcast_joins_disabled(spark):
    def run_jobs(session: SparkSession) -> list[list[tuple]]:
        def collect_rows(job) -> list[tuple]:
            return to_sorted_rows(job(session, get_sample_dir("sf0.01")))

        return run_concurrently(
            session, (partial(collect_rows, job) for job in SHUFFLE_JOBS)
        )

    get_checkpoint_dir(spark)
    baseline_results = run_jobs(spark)
    shuffle_session = spark.newSession()
    shuffle_session.conf.set(BROADCAST_ROWS_SETTING, "0")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_files(shuffle_session):
        recovered_results = run_jobs(shuffle_session)
    assert get_retried_stages(spark)
    for actual, expected in zip(recovered_results, baseline_results):
        assert_same_rows(actual, expected)
