"""Utilities for checkpointing intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TASK_ROWS_SETTING = "spark.splitline.taskRowLimit"
DEFAULT_TASK_ROWS = 200_000
MIN_ROWS_PER_TASK = 3_000
MAX_CONCURRENT_ACTIONS = 8

_row_counts: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    A cluster session without it is an error, since no other machine could read that folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="splitline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint, so that it is computed only once when read multiple times."""
    return rows if rows in _row_counts else materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
    materialized_df = rows.observe(
        observation, F.expr("count(*) AS _n_rows"), *metric_exprs
    ).checkpoint()
    metrics = observation.get
    _row_counts[materialized_df] = metrics.pop("_n_rows")
    return materialized_df, metrics


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the session configures it explicitly."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def get_row_count(materialized_df: DataFrame) -> int:
    """Return the row count recorded when `materialize` wrote this DataFrame."""
    return _row_counts[materialized_df]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE won't resize: the configured value, or one based on cores."""
    configured_partitions = spark.conf.get(PARTITIONS_SETTING, None)
    if configured_partitions is not None:
        return int(configured_partitions)
    # A cluster may still be acquiring executors, so use Spark's default as the lower bound there.
    min_partitions = 2 if _is_local(spark) else int(spark.conf.get(PARTITIONS_SETTING))
    return max(spark.sparkContext.defaultParallelism, min_partitions)


def get_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a shuffle partition count for `n_rows` that keeps the cores busy and respects the per-task row limit."""
    task_row_limit = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        min(get_shuffle_partitions(spark), 2 + n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows / task_row_limit),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
