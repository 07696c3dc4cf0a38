"""Incrementally refresh the imputation error report from raw athlete exports. Safe to rerun as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from splitline.model import ENTRY_KEY, PASSING_KEY
from splitline.operators import evaluation, merges, normalize
from splitline.operators.cohort import filter_race
from splitline.operators.current import current_passings
from splitline.operators.holdout import Holdout
from splitline.operators.joins import Lookup
from splitline.operators.knn import DEFAULT_K
from splitline.operators.matrix import missingness_summary, study_matrix
from splitline.sources.exports import (
    ATHLETES,
    bad_files,
    select_records,
    parse_athletes,
)
from splitline.sources.keyed_table import KEPT, KeyedTable, merge_into
from splitline.sources.schemas import SCHEMAS, to_ddl
from splitline.sources.sinks import resolve_output_folder, write_table
from splitline.sources.tables import STORED_KEYS, read_tables
from splitline.workspace import materialize, run_concurrently

_RACE_KEY = ["race_id"]
_REPORT_SCHEMA = "race_id string, split_name string, n_rows bigint, n_hidden bigint, mae_scaled double, mae_sec double"


def refresh_studies_from_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the athlete exports into the stored entries and passings, and rerun the study for affected races.

    Maintains `stored_entries` and `stored_passings`, which other jobs read when given `out_dir` as their
    `data_dir`, and the report read by `read_stored_report`. Unreadable files are listed in `bad_athlete_files`.

    A race is reprocessed when the digest of its exported records differs from the one in `studied_exports`.
    Digests are committed last, so a rerun after an interruption completes the remaining work.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    entries, passings = read_tables(spark, data_dir, "entries", "passings")
    contents = materialize(ATHLETES.contents(ATHLETES.read(spark, data_dir)))
    write_table(bad_files(contents), folder, "bad_athlete_files")

    state = KeyedTable(
        spark,
        f"{folder}/studied_exports",
        "race_id string, digest bigint, n_entries bigint",
        _RACE_KEY,
    )
    digest = bit_xor(xxhash64(*ATHLETES.place, "record_json")).alias("digest")
    digests = select_records(contents).groupBy("race_id").agg(digest)
    changed_races = Lookup(
        digests.join(state.read(), ["race_id", "digest"], "left_anti"), _RACE_KEY
    )
    events = materialize(
        normalize.extract_entries(
            parse_athletes(changed_races.onto(select_records(contents), "left_semi"))
        )
    )
    _merge(folder, entries, passings, events)

    report = _report_table(spark, folder)
    races = changed_races.table.select("race_id") if state.next_commit() else None
    stale_races = report.read() if races is None else races
    report.commit(
        report.next_commit(), _run_study(spark, folder, races), replacing=stale_races
    )
    entry_counts = events.groupBy("race_id").agg(count("*").alias("n_entries"))
    state.commit(
        state.next_commit(), changed_races.table.join(entry_counts, "race_id", "left")
    )

    input_races = (
        entries.select("race_id")
        .union(passings.select("race_id"))
        .distinct()
        .withColumn("is_given", lit(True))
    )
    affected_races = (
        state.read()
        .join(digests, "race_id", "left_semi")
        .filter("n_entries > 0")
        .join(input_races, "race_id", "left")
    )
    outcomes = affected_races.selectExpr(
        "race_id", "if(is_given, 'refreshed', 'new') AS outcome"
    )
    return report.read().join(outcomes, "race_id", "left").fillna({"outcome": KEPT})


def read_stored_report(
    spark: SparkSession, out_dir: str, race_id: str | None = None
) -> DataFrame:
    """Read the report that `refresh_studies_from_exports` maintains in `out_dir`, optionally filtered to one race."""
    return filter_race(_report_table(spark, out_dir).read(), race_id)


def _report_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/study_report", _REPORT_SCHEMA, _RACE_KEY)


def _merge(
    folder: str, entries: DataFrame, passings: DataFrame, events: DataFrame
) -> None:
    def merge_entries() -> DataFrame:
        seed = entries.select(*SCHEMAS["entries"]).distinct()
        source = normalize.build_entry_table(events)
        return merge_into(
            f"{folder}/stored_entries",
            ENTRY_KEY,
            seed,
            source,
            merges.merge_exported_entries,
        )

    def merge_passings() -> DataFrame:
        seed = current_passings(passings)
        source = normalize.extract_passings(events)
        path = f"{folder}/stored_passings"
        return merge_into(
            path,
            PASSING_KEY,
            seed,
            source,
            merges.merge_exported_passings,
            id_column="passing_id",
        )

    run_concurrently(events.sparkSession, [merge_entries, merge_passings])


def _run_study(spark: SparkSession, folder: str, races: DataFrame | None) -> DataFrame:
    """Run the imputation study with fixed settings on the stored `races` (all if None), clustering output by race."""
    stored_tables = {
        name: KeyedTable(
            spark, f"{folder}/stored_{name}", to_ddl(SCHEMAS[name]), key
        ).read(only=races)
        for name, key in STORED_KEYS.items()
    }
    matrix = materialize(
        study_matrix(stored_tables["entries"], stored_tables["passings"])
    )
    errors = evaluation.impute_holdout_cells(
        Holdout(min_rows=0).cells(matrix, DEFAULT_K)
    )
    row_counts = (
        missingness_summary(matrix)
        .selectExpr("race_id", "n_complete AS n_rows")
        .filter("n_rows > 0")
    )
    return (
        evaluation.mae_by_split(errors, row_counts)
        .repartition("race_id")
        .sortWithinPartitions("race_id")
    )
