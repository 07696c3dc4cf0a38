"""Streaming ingestion of export directories. Each file is read once, in the micro-batch that discovers it."""

from __future__ import annotations

from abc import abstractmethod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from splitline.functions.text import UNKNOWN
from splitline.operators.json_profile import (
    describe_profile,
    json_profile,
    merge_profiles,
)
from splitline.sources import storage
from splitline.sources.exports import (
    ATHLETES,
    CHUNK_KEY,
    ISSUE_FIELDS,
    ISSUES,
    ExportSource,
    bad_files,
    repartition_into_chunks,
    select_records,
    parse_issues,
)
from splitline.sources.files import list_empty_files, list_hidden_files
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.schemas import SCHEMAS, to_ddl
from splitline.streaming.live import LiveJob
from splitline.workspace import run_concurrently


class ExportWatcher(LiveJob):
    """Base class for jobs that process incoming exports. Bad files are recorded by name without failing the job."""

    export: ExportSource
    output_mode = "append"

    @abstractmethod
    def apply_records(self, records_df: DataFrame, batch_id: int) -> None:
        """Commit the records of one micro-batch."""

    def changes(self) -> DataFrame:
        return self.export.contents(
            self.export.stream(self.spark, self.data_dir, self.files_per_batch)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self._rejected.commit(batch_id, bad_files(batch_df)),
                lambda: self.apply_records(select_records(batch_df), batch_id),
            ],
        )

    def unreadable_files(self) -> DataFrame:
        """Return the names of files rejected so far, plus empty and hidden files, which never reach a batch."""
        rejected_df = self._rejected.read()
        export_dir = f"{self.data_dir}/{self.export.file_set}"
        if not storage.exists(self.spark, export_dir):
            return rejected_df
        hidden_names = [
            path.rsplit("/", 1)[-1]
            for path in list_hidden_files(self.spark, export_dir, self.export.ending)
        ]
        hidden_df = self.spark.createDataFrame(
            pa.table({"file_name": pa.array(hidden_names, pa.string())})
        )
        return rejected_df.union(hidden_df).union(
            list_empty_files(self.spark, export_dir, self.export.ending).select(
                "file_name"
            )
        )

    @property
    def _rejected(self) -> KeyedTable:
        return self.table("bad_files", "file_name string")


class LiveIssueFiles(ExportWatcher):
    """Ingest typed issue records and maintain running counts per race and issue type."""

    name = "issue_files"
    export = ISSUES
    _KEY = ("race_id", "issue_type")

    @property
    def records(self) -> KeyedTable:
        fields_ddl = to_ddl(
            {name: SCHEMAS["issues"][name] for name in ("race_id", *ISSUE_FIELDS)}
        )
        return self.table(
            "records",
            f"file_name string, pos int, inner_pos int, {fields_ddl}, record_json string",
        )

    @property
    def counts(self) -> KeyedTable:
        values_ddl = "n_issues bigint, n_files bigint, first_logged_at timestamp, last_logged_at timestamp"
        return self.table(
            "counts", f"race_id string, issue_type string, {values_ddl}", self._KEY
        )

    def apply_records(self, records_df: DataFrame, batch_id: int) -> None:
        issues_df = parse_issues(records_df)
        file_counts_df = (
            issues_df.fillna({"issue_type": UNKNOWN})
            .groupBy(*self._KEY, "file_name")
            .agg(
                expr("count(*) AS n_issues"),
                expr("1L AS n_files"),
                expr("min(logged_at) AS first_logged_at"),
                expr("max(logged_at) AS last_logged_at"),
            )
        )
        existing_df = self.counts.read(
            before=batch_id, only=records_df.select("race_id")
        )
        totals_df = (
            file_counts_df.drop("file_name")
            .unionByName(existing_df)
            .groupBy(*self._KEY)
            .agg(
                expr("sum(n_issues) AS n_issues"),
                expr("sum(n_files) AS n_files"),
                expr("min(first_logged_at) AS first_logged_at"),
                expr("max(last_logged_at) AS last_logged_at"),
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.records.commit(batch_id, issues_df),
                lambda: self.counts.commit(batch_id, totals_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveStructureProfile(ExportWatcher):
    """Maintain a structure profile of all athlete exports by incrementally merging each new file's profile."""

    name = "structure_profile"
    export = ATHLETES

    @property
    def profile(self) -> KeyedTable:
        return self.table(
            "profile",
            "path string, types int, n_nodes bigint, n_files bigint, values array<string>",
            ["path"],
        )

    def apply_records(self, records_df: DataFrame, batch_id: int) -> None:
        file_profiles_df = json_profile(
            repartition_into_chunks(records_df), ["file_name"], CHUNK_KEY, ["pos"]
        )
        updates_df = file_profiles_df.drop("file_name", "n_records").selectExpr(
            "*", "1L AS n_files"
        )
        existing_df = self.profile.read(before=batch_id, only=updates_df.select("path"))
        self.profile.commit(
            batch_id,
            merge_profiles(
                updates_df.unionByName(existing_df),
                by=[],
                counts=["n_nodes", "n_files"],
            ),
        )

    def result(self) -> DataFrame:
        return describe_profile(self.profile.read()).selectExpr(
            "path",
            "n_nodes",
            "n_files",
            "has_conflict",
            "if(has_overflow, NULL, size(values)) AS n_values",
        )


def stream_issue_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each new issue export once and maintain running counts per race and issue type."""
    return LiveIssueFiles(spark, data_dir, out_dir).catch_up()


def stream_structure_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each new athlete export into the stored structure profile without rereading earlier files."""
    return LiveStructureProfile(spark, data_dir, out_dir).catch_up()
