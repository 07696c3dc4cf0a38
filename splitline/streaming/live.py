"""Base class for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from splitline.operators.cohort import prune_to_changed_races
from splitline.operators.course import Courses
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.sinks import resolve_output_folder
from splitline.sources.tables import read_table, stream_table
from splitline.workspace import (
    PARTITIONS_SETTING,
    materialize,
    get_row_count,
    get_shuffle_partitions,
)

MIN_ROWS_PER_FILE = 10_000


class LiveJob(ABC):
    """A job that applies a stream of changes to its output tables.

    Offsets and state are checkpointed in the job's directory. Each micro-batch is committed under its
    batch ID, so replaying it after a restart is idempotent. There is no watermark because readings can
    arrive days late and must still be processed. State is retained per key and is intended for a disk-backed
    state store. Course definitions must not change for the lifetime of a streaming checkpoint.
    """

    name: str
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch
        self.folder = f"{resolve_output_folder(spark, data_dir, out_dir)}/{self.name}"

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame of changes to apply."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of `changes` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. It can be read while the stream is running."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `"10 seconds"`), or with `availableNow` if omitted."""
        writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _state_partitions_from_cores(self.spark):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start().awaitTermination()
        return self.result()

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, table_name, self.files_per_batch)

    def entries_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the current entries for the races in `batch_df`. The result may also include other races."""
        return prune_to_changed_races(
            read_table(self.spark, self.data_dir, "entries"), batch_df
        )

    @cached_property
    def course_splits(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "course_splits")

    @cached_property
    def courses(self) -> Courses:
        return Courses(self.course_splits)

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the streaming state, so materialize it fully and exactly once,
        # no matter how often `apply` reads it, and even when a replayed batch is already committed.
        # A global temp view passes it to the job's session, since stateful streams disable adaptive query execution.
        view_name = f"batch_{uuid.uuid4().hex}"
        materialized_df = materialize(batch_df)
        materialized_df.coalesce(
            2 + get_row_count(materialized_df) // MIN_ROWS_PER_FILE
        ).createGlobalTempView(view_name)
        try:
            self.apply(
                self.spark.table(
                    f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                ),
                batch_id,
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _state_partitions_from_cores(spark: SparkSession) -> Iterator[None]:
    """Temporarily default shuffle partitions to suit the cluster, as a query's first run fixes its state partitions."""
    if spark.conf.get(PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(PARTITIONS_SETTING, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(PARTITIONS_SETTING)
