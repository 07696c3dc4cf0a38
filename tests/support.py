"""Helpers for running jobs and comparing their results."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from splitline.sources.schemas import SCHEMAS

# Two engines can round a halfway value in opposite directions at the sixth decimal place.
ROUNDING_TOLERANCE = 1.01e-6
SMALL_TASK_ROW_LIMIT = 100


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `compute(name)` to a thread pool for each selected test that uses the calling fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compute, name) for name in dict.fromkeys(names)}
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def stage_totals(spark: SparkSession, *counters: str) -> Iterator[Counter]:
    """Sum the given Spark metrics (e.g. `inputRecords`) over stages run in this context. Totals are populated on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            totals.update(
                {
                    name: getattr(store.lastStageAttempt(stage_id), name)()
                    for name in counters
                }
            )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = (
                    sorted(map(str, path.glob("*.parquet")))
                    if path.is_dir()
                    else [str(path)]
                )
                connection.read_parquet(files).create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    found, expected = _sort_rows(found), _sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(found, expected)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        len(found) == len(expected) and not mismatches
    ), f"{len(found)} rows against {len(expected)} expected; first differences: {mismatches[:2]}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    found = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_sorted_rows(found), to_sorted_rows(expected))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=ROUNDING_TOLERANCE)
    return found == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so rounding differences don't affect the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            (row[i] is None, row[i] or 0) for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)
