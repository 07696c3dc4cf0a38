"""Export jobs for full tables, correction logs and per-athlete extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from splitline.functions.json_values import text_at
from splitline.operators import extracts, normalize
from splitline.operators.audits import compare_copies, observe_totals
from splitline.sources import correction_logs, storage
from splitline.sources.exports import (
    ATHLETES,
    ISSUES,
    RECORDS_PER_CHUNK,
    repartition_into_chunks,
    filter_by_race,
    parse_records,
    select_records,
    parse_athletes,
    parse_issues,
)
from splitline.sources.lossless_csv import read_csv_gzip, write_csv_gzip
from splitline.sources.schemas import WORKING_TABLES
from splitline.sources.sinks import (
    resolve_output_folder,
    read_sharded,
    write_sharded,
    write_table,
)
from splitline.sources.tables import load_tables, repartition_if_small
from splitline.workspace import materialize, run_concurrently

PARQUET = "parquet"
GZIP_CSV = "csv.gz"


def export_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = WORKING_TABLES,
) -> DataFrame:
    """Export each table to `<name>.parquet` and `<name>.csv.gz`, read both back, and report mismatches and size.

    Each table and copy is scanned once unless a copy fails validation: the Parquet read-back feeds the CSV write.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    tables = load_tables(spark, data_dir, names)
    copies, totals = {}, {}

    def export_table(name: str) -> None:
        df = repartition_if_small(tables[name])
        csv_path = f"{folder}/{name}.{GZIP_CSV}"
        source, source_totals = observe_totals(df)
        copies[name, PARQUET] = write_table(source, folder, name)
        parquet_df, parquet_totals = observe_totals(copies[name, PARQUET])
        write_csv_gzip(parquet_df, csv_path)
        totals[name, None], totals[name, PARQUET] = (
            source_totals.get,
            parquet_totals.get,
        )
        # On a mismatch, rewrite the CSV from the source so errors in the Parquet copy don't propagate.
        if totals[name, PARQUET] != totals[name, None]:
            write_csv_gzip(df, csv_path)
        copies[name, GZIP_CSV] = read_csv_gzip(spark, csv_path, df.schema)

    run_concurrently(spark, (partial(export_table, name) for name in tables))
    manifest = [
        {
            "table_name": name,
            "file_format": file_format,
            "n_columns": len(df.columns),
            "size_bytes": storage.size_bytes(spark, f"{folder}/{name}.{file_format}"),
        }
        for (name, file_format), df in copies.items()
    ]
    report = spark.createDataFrame(pa.Table.from_pylist(manifest)).join(
        compare_copies(tables, copies, totals), ["table_name", "file_format"], "left"
    )
    return report.fillna(0).selectExpr(
        "table_name",
        "file_format",
        "n_rows",
        "int(n_columns) AS n_columns",
        "n_null_cells",
        "n_mismatched",
        "size_bytes",
    )


def export_split_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the manual time corrections in the issue exports into `correction_files/<race_id>_splits.csv`.

    A rerun truncates the log of any race that no longer has a readable export.
    """
    contents = materialize(ISSUES.contents(ISSUES.read(spark, data_dir)))
    issues = parse_issues(repartition_into_chunks(select_records(contents)))
    changes = normalize.extract_entry_changes(
        issues, [*ISSUES.place, "race_id", "issue_id", "athlete_id"]
    )
    times = normalize.flatten_issue_splits(changes).filter("time_ms IS NOT NULL")
    lines = times.withColumns(
        {
            "split_time_ms": col("time_ms"),
            "issue_id": expr("nullif(issue_id, '')"),
            "athlete_id": expr("nullif(athlete_id, '')"),
            "event_name": lit(correction_logs.ANY_EVENT),
            "part": expr(f"inner_pos div {RECORDS_PER_CHUNK}"),
        }
    )
    correction_logs.write_logs(
        lines,
        races=contents.filter("is_good"),
        folder=f"{resolve_output_folder(spark, data_dir, out_dir)}/correction_files",
        run=["file_name", "pos", "part"],
        order=["inner_pos", "event_pos", "split_name"],
    )
    return lines.select("race_id", *correction_logs.FIELDS)


def athlete_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    athlete_ids: Sequence[str | int] | None = None,
    race_id: str | None = None,
) -> DataFrame:
    """Extract athlete documents with their full issue history, for all races or a single race.

    Writes `athletes.jsonl` and `athlete_issues.jsonl`, one record per line, for lookup by `read_stored_extract`.
    The files support histories of any length; the returned `issues_json` is a single string per athlete
    and is computed only if selected. Raises `LookupError` if a requested ID is not found in any export.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    athlete_files = filter_by_race(
        ATHLETES.read(spark, data_dir, required=True), race_id
    )
    issue_files = filter_by_race(ISSUES.read(spark, data_dir, required=True), race_id)
    requested_ids = (
        None if athlete_ids is None else [str(athlete_id) for athlete_id in athlete_ids]
    )
    athletes = materialize(
        extracts.find_athletes(
            parse_athletes(ATHLETES.records(athlete_files)), requested_ids
        )
    )
    if requested_ids:
        missing_ids = set(requested_ids) - {
            row.athlete_id
            for row in athletes.select("athlete_id").take(len(requested_ids))
        }
        if missing_ids:
            raise LookupError(f"No athlete has the id {', '.join(sorted(missing_ids))}")
    issues = materialize(
        extracts.get_athlete_issues(parse_issues(ISSUES.records(issue_files)), athletes)
    )

    run_concurrently(
        spark,
        [
            lambda: write_sharded(
                athletes, f"{folder}/athletes.jsonl", "athlete_id", text="record_json"
            ),
            lambda: write_sharded(
                issues,
                f"{folder}/athlete_issues.jsonl",
                "athlete_id",
                ISSUES.place,
                text="record_json",
            ),
        ],
    )
    extracted = athletes.join(
        extracts.build_issue_histories(issues), "athlete_id", "left"
    )
    return extracted.fillna(
        {"n_issues": 0, "n_issue_races": 0, "issues_json": "[]"}
    ).selectExpr(
        "athlete_id",
        *ATHLETES.place,
        "n_issues",
        "n_issue_races",
        "record_json AS athlete_json",
        "issues_json",
    )


def read_stored_extract(
    spark: SparkSession, out_dir: str, athlete_id: str | int
) -> tuple[DataFrame, DataFrame]:
    """Read one athlete's document and issues, as `record_json`, from the `athlete_extract` output in `out_dir`."""

    def read_records(name: str, id_path: str) -> DataFrame:
        lines = read_sharded(
            spark,
            f"{out_dir}/{name}.jsonl",
            "record_json string",
            str(athlete_id),
            "text",
        )
        return (
            parse_records(lines)
            .filter(text_at("record", id_path) == str(athlete_id))
            .select("record_json")
        )

    return read_records("athletes", "$.id"), read_records(
        "athlete_issues", "$.athlete_id"
    )
