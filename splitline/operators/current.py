"""Deduplication and selection of the latest version of each record.

These operators aggregate before they shuffle, so heavily duplicated records do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, when

from splitline.kernels.arrays import deduplicate_batch
from splitline.model import ENTRY_KEY, PASSING_KEY
from splitline.operators.groups import top_n_per_group
from splitline.operators.joins import HotKeySalter
from splitline.workspace import get_partitions_for_rows

MAX_ENTRY_ROWS = 2000


def deduplicate(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on `key`, which defaults to all columns.

    In a stream, Spark shuffles every duplicate to the task that holds its key. To limit that, each Arrow batch
    (thousands of rows) is first deduplicated map-side.
    """
    key = list(key or df.columns)
    if df.isStreaming:
        df = df.mapInArrow(
            lambda batches: (deduplicate_batch(batch, key) for batch in batches),
            df.schema,
        )
    return df.dropDuplicates(key)


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, taking `columns` (all by default) from the row with the highest `version_col`.

    Rows with the same key and version must be exact duplicates.
    """
    columns = columns or [column for column in df.columns if column not in key]
    return df.groupBy(*key).agg(
        *(
            expr(f"max_by(`{column}`, {version_col}) AS `{column}`")
            for column in columns
        )
    )


def current_passings(passings: DataFrame, *columns: str) -> DataFrame:
    """Return the reading with the highest `passing_id` per entry and split; revisions supersede earlier readings."""
    return get_latest_records(passings, PASSING_KEY, "passing_id", columns)


def repartition_by_entry(passings: DataFrame) -> DataFrame:
    """Repartition by entry so that selecting current passings and later per-entry steps share a single shuffle.

    The partition count is based on the row count. Adaptive query execution would use compressed bytes, which greatly
    underestimate a task's memory use once the rows are grouped, joined and sorted.

    Entries with too many rows for one task are first salted across several partitions, in an extra shuffle that
    drops duplicates and superseded readings.
    """
    return _repartition_with_skew_handling(
        passings,
        lambda df: get_latest_records(df, [*PASSING_KEY, "_lane"], "passing_id"),
    )


def current_passings_by_entry(passings: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of `current_passings`, partitioned and sorted by entry for downstream steps.

    A single sort finds the latest readings and is reused by a later join on the entry key. An aggregation would
    hold a task's passings in two hash tables, which gives no benefit once the rows are shuffled.
    """
    partitioned = repartition_by_entry(
        passings.select(*dict.fromkeys([*PASSING_KEY, "passing_id", *columns]))
    )
    latest = top_n_per_group(partitioned, PASSING_KEY, [desc("passing_id")])
    # As in `get_latest_records`, a reading with a null version yields null values.
    return latest.select(
        *PASSING_KEY, *(when(isnotnull("passing_id"), col(c)).alias(c) for c in columns)
    )


def current_athletes(athletes: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently loaded record for each athlete."""
    return get_latest_records(athletes, ["athlete_id"], "loaded_at", columns)


def distinct_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Select the entry key and `columns`, dropping duplicate rows."""
    return entries.select(*ENTRY_KEY, *columns).distinct()


def distinct_entries_by_entry(entries: DataFrame, *columns: str) -> DataFrame:
    """Return `distinct_entries` partitioned by entry, sizing partitions by row count like `repartition_by_entry`."""
    return distinct_entries(
        _repartition_with_skew_handling(
            entries.select(*ENTRY_KEY, *columns), DataFrame.distinct
        ),
        *columns,
    )


def _repartition_with_skew_handling(
    df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by entry, sizing partitions by row count.

    If any entry is a hot key, `reduce_fn` first reduces the rows within each salt bucket (`_lane`).
    """
    salter = HotKeySalter(df, ENTRY_KEY, MAX_ENTRY_ROWS)
    n_partitions = get_partitions_for_rows(df.sparkSession, salter.n_rows)
    if salter.found:
        df = reduce_fn(
            salter.deal(df).repartition(n_partitions, *ENTRY_KEY, "_lane")
        ).drop("_lane")
    return df.repartition(n_partitions, *ENTRY_KEY)
