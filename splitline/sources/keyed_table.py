"""A merge-on-read Parquet table, updated by appending commits rather than rewriting files in place.

A commit is a folder that becomes visible once Spark writes its `_SUCCESS` marker. A job can therefore be
interrupted safely at any point, and write cost scales with the size of the change rather than the table.
Concurrent writers are not supported.

    <path>/from-0/commit-0, commit-1, ...
    <path>/from-40/base, commit-40, ...     after a compaction; `from-0` is no longer read
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, rank, struct, xxhash64

from splitline.operators.cohort import prune_to_changed_races
from splitline.operators.groups import add_global_row_number
from splitline.operators.joins import null_safe_join, salted_join
from splitline.sources import storage
from splitline.sources.schemas import to_ddl
from splitline.workspace import materialize, materialize_with_metrics

KEPT = "kept"
COMMITS_BEFORE_COMPACTION = 20
MAX_COMMITS = 500


class KeyedTable:
    """A table where each commit replaces all rows for the keys it contains. Append-only if `key` is empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._stored_schema = f"{schema}, _commit bigint, _withdrawn boolean"

    def next_commit(self) -> int:
        start, commits = self._generation()
        return max(commits, default=start - 1) + 1

    def commit(
        self, commit_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Write `df` as commit `commit_id`. Does nothing if already committed, so batch replays are idempotent.

        Existing rows for the keys in `replacing` are deleted even if `df` has no rows for them.
        """
        start, commits = self._generation()
        if commit_id in commits or commit_id < start:
            return
        changes = df.withColumn("_withdrawn", lit(False))
        if replacing is not None and (start or commits):
            tombstones = replacing.selectExpr(
                *self._key, "true AS _withdrawn"
            ).distinct()
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if self._needs_compaction(start, len(commits)):
            self._compact(commit_id)
            start = commit_id
        self._write(
            changes.selectExpr("*", f"{commit_id}L AS _commit"),
            f"{self._path}/from-{start}/commit-{commit_id}",
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the in-progress commit `before`.

        `only` holds a subset of the key columns and filters the read to matching rows.
        """
        return self.read_with_commit(before, only).drop("_commit", "_withdrawn")

    def read_with_commit(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but include the `_commit` that wrote each row."""
        folders = self._parts(before)
        df = self._scan(folders)
        if not folders:
            return df.limit(0)
        if only is not None:
            df = prune_to_changed_races(df, only) if "race_id" in only.columns else df
            # A full key matches few rows, but a partial key such as the race can be heavily skewed, so salt it.
            join = (
                null_safe_join if set(only.columns) == set(self._key) else salted_join
            )
            df = join(df, only.distinct(), only.columns, "left_semi")
        if self._key and len(folders) > 1:
            latest_first = Window.partitionBy(*self._key).orderBy(desc("_commit"))
            df = (
                df.withColumn("_age", rank().over(latest_first))
                .filter("_age = 1")
                .drop("_age")
            )
        return df.filter("NOT _withdrawn")

    def highest(self, column: str) -> int | None:
        """Return the maximum stored value of `column`, which may come from a superseded row."""
        folders = self._parts()
        return self._scan(folders).agg(F.max(column)).first()[0] if folders else None

    def _parts(self, before: int | None = None) -> list[str]:
        start, commits = self._generation()
        folder_names = ["base"] if start else []
        folder_names += [
            f"commit-{commit_id}"
            for commit_id in commits
            if before is None or commit_id < before
        ]
        return [f"{self._path}/from-{start}/{name}" for name in folder_names]

    def _generation(self) -> tuple[int, list[int]]:
        """Return the commit ID at the latest completed compaction and the IDs of the commits completed since."""
        start = max(self._numbers("from-*/base"), default=0)
        return start, self._numbers(f"from-{start}/commit-*")

    def _numbers(self, pattern: str) -> list[int]:
        markers = storage.glob_paths(
            self._spark, f"{storage.literal_glob(self._path)}/{pattern}/_SUCCESS"
        )
        return sorted(int(re.findall(r"\d+", marker)[-1]) for marker in markers)

    def _needs_compaction(self, start: int, n_commits: int) -> bool:
        """Check whether the commits exceed the base in size, which amortizes compaction, or reach `MAX_COMMITS`."""
        if n_commits < COMMITS_BEFORE_COMPACTION:
            return False
        generation_path = f"{self._path}/from-{start}"
        base_bytes = (
            storage.size_bytes(self._spark, f"{generation_path}/base") if start else 0
        )
        return (
            n_commits >= MAX_COMMITS
            or storage.size_bytes(self._spark, generation_path) > 2 * base_bytes
        )

    def _compact(self, commit_id: int) -> None:
        """Write the current snapshot as a new base, clustered by race to enable data skipping."""
        df = self.read_with_commit()
        if "race_id" in df.columns:
            df = df.orderBy("race_id", xxhash64(*df.columns))
        self._write(df, f"{self._path}/from-{commit_id}/base")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(
            *map(storage.literal_glob, folders)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.select(*self._scan([]).columns).write.mode("overwrite")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)


def merge_into(
    path: str,
    key: Sequence[str],
    seed: DataFrame,
    source: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    id_column: str | None = None,
) -> DataFrame:
    """Upsert `source` into the table at `path`, initialized from `seed`, and return the full table.

    `merge_fn(target, source)` returns the merged rows of both inputs, each with an `outcome`. After the first
    merge it receives only the stored rows whose keys are in `source`; all others are reported as `KEPT`.
    Merged rows with a null `id_column` are assigned sequential IDs after the current maximum.
    """
    merged = merge_fn(seed, source)
    columns = dict(merged.dtypes)
    table = KeyedTable(seed.sparkSession, path, to_ddl(columns), key)
    commit_id = table.next_commit()
    if commit_id:
        source = materialize(source)
        merged = merge_fn(
            table.read(only=source.select(*key)).select(*seed.columns), source
        )
    if id_column:
        merged, metrics = materialize_with_metrics(merged, highest=F.max(id_column))
        max_id = max(metrics["highest"] or 0, table.highest(id_column) or 0)
        numbered = add_global_row_number(
            merged.filter(isnull(id_column)), key, id_column
        )
        merged = merged.dropna(subset=id_column).unionByName(
            numbered.withColumn(id_column, col(id_column) + max_id)
        )
    table.commit(commit_id, merged)
    outcome = expr(f"if(_commit = {commit_id}, outcome, '{KEPT}')")
    return table.read_with_commit().withColumn("outcome", outcome).select(*columns)


def mirror_into(path: str, key: Sequence[str], source: DataFrame) -> DataFrame:
    """Sync the table at `path` to match `source` (one row per `key`) and return it. Only changes are written."""
    table = KeyedTable(source.sparkSession, path, to_ddl(dict(source.dtypes)), key)
    commit_id = table.next_commit()
    if commit_id == 0:
        table.commit(commit_id, source)
        return table.read()
    old, new = (
        df.select(*key, struct("*").alias(name))
        for name, df in (("old", table.read()), ("new", source))
    )
    changes = materialize(
        old.join(new, list(key), "full").filter("old IS DISTINCT FROM new").drop("old")
    )
    table.commit(
        commit_id,
        changes.filter("new IS NOT NULL").select("new.*"),
        replacing=changes.filter("new IS NULL"),
    )
    return table.read()
