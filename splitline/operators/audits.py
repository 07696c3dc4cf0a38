"""Table-level audits: redundant columns, referential integrity, misfiled logs, and source-to-copy reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import AtomicType

from splitline.functions.times import MICROS_PER_SECOND, parse_date
from splitline.model import CHECKPOINT_KEY, ENTRY_KEY, PASSING_KEY
from splitline.operators.groups import GroupOperations, apply_per_group
from splitline.operators.joins import balanced_join

# Column pairs in the passings table that are suspected to be redundant.
INTEGER_PAIRS = (
    ("net_time_ms", "time_ms"),
    ("original_time_ms", "raw_times_official_ms"),
    ("original_time_ms", "raw_times_real_ms"),
    ("raw_backup_offset_ms", "offset_ms"),
    ("raw_times_official_ms", "raw_times_real_ms"),
)
TIMESTAMP_PAIRS = (
    ("raw_times_raw_time", "raw_raw_time"),
    ("raw_time", "raw_raw_time"),
    ("raw_original_time", "raw_times_raw_time"),
)

_EMPTY_TOTALS = {"n_rows": 0, "n_null_cells": 0, "checksum": 0}
_COMPARISON_SCHEMA = pa.schema(
    dict.fromkeys(["table_name", "file_format"], pa.string())
    | dict.fromkeys(["n_rows", "n_null_cells", "n_mismatched"], pa.int64())
)


def audit_column_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare pairs of numeric or timestamp columns in one scan, ignoring rows where either value is null.

    Differences are in the columns' own unit, or in seconds for timestamps.
    """
    dtypes = dict(df.dtypes)
    pair_stats = []
    for left, right in pairs:
        if dtypes[left] == "timestamp":
            difference = f"(unix_micros(`{left}`) - unix_micros(`{right}`)) / {MICROS_PER_SECOND}"
        else:
            difference = f"coalesce(try_subtract(`{left}`, `{right}`), double(`{left}`) - `{right}`)"
        agg_exprs = (
            f"count(`{left}` = `{right}`) AS n_compared",
            f"count_if(`{left}` <> `{right}`) AS n_different",
            f"count_if(`{left}` <> `{right}`) = 0 AS exact_match",
            f"avg(abs({difference})) AS mean_abs_diff",
        )
        name_cols = (lit(left).alias("left_column"), lit(right).alias("right_column"))
        pair_stats.append(struct(*name_cols, *map(F.expr, agg_exprs)))
    return df.agg(array(*pair_stats).alias("findings")).select(inline("findings"))


def run_quality_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per quality check on the working tables, with checked and failed row counts.

    Each table is pre-aggregated by key, so duplicate keys reach the joins only once.
    """
    n_rows = F.count("*").alias("n")
    is_bad_date = isnotnull("birthdate") & parse_date(col("birthdate")).isNull()
    athletes = (
        tables["athletes"]
        .groupBy("athlete_id")
        .agg(n_rows, count_if(is_bad_date).alias("n_bad_dates"))
    )
    passings = (
        tables["passings"]
        .groupBy(*PASSING_KEY)
        .agg(n_rows, F.count("net_time_ms").alias("n_timed"))
    )
    passings = _count_orphans(
        passings, tables["course_splits"], CHECKPOINT_KEY, "n_off_course"
    )
    entries = _count_orphans(
        tables["entries"].groupBy(*ENTRY_KEY).agg(n_rows), athletes, ["athlete_id"]
    )
    issues = _count_orphans(
        tables["issues"].groupBy("athlete_id").agg(n_rows), athletes, ["athlete_id"]
    )

    reports = [
        _build_check_report(
            _count_orphans(passings, tables["entries"], ENTRY_KEY),
            passing_surplus="n - 1",
            passing_untimed="n - n_timed",
            passing_without_entry="n_orphans",
            passing_off_course="n_off_course",
        ),
        _build_check_report(
            entries, entry_surplus="n - 1", entry_without_athlete="n_orphans"
        ),
        _build_check_report(
            athletes, athlete_surplus="n - 1", bad_birthdate="n_bad_dates"
        ),
        _build_check_report(issues, issue_without_athlete="n_orphans"),
    ]
    for child, check in (
        ("issue_data", "data"),
        ("issue_events", "event"),
        ("issue_times", "time"),
    ):
        orphan_counts = _count_orphans(
            tables[child].groupBy("issue_no").agg(n_rows),
            tables["issues"],
            ["issue_no"],
        )
        reports.append(
            _build_check_report(
                orphan_counts, **{f"{check}_without_issue": "n_orphans"}
            )
        )
    return reduce(DataFrame.unionByName, reports)


def audit_logs(files: DataFrame, lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the valid `lines`, athletes, athletes with an entry, and duplicate files for each CSV log."""
    entrants = entries.selectExpr(
        "race_id", "athlete_id", "true AS is_entered"
    ).distinct()
    athletes = (
        lines.groupBy("race_id", "athlete_id")
        .count()
        .join(entrants, ["race_id", "athlete_id"], "left")
    )
    counts = {
        "n_lines": F.sum("count"),
        "n_athletes": F.count("*"),
        "n_entered": F.count("is_entered"),
    }
    race_counts = athletes.groupBy("race_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )

    def add_duplicate_stats(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        with_counts = group_ops.totals(
            df, n_alike=F.count("*"), lowest=F.min("file_name")
        )
        return group_ops.totals(
            with_counts, second_lowest=F.expr("min(nullif(file_name, lowest))")
        )

    digests = files.selectExpr(
        "file_name", "race_id", "coalesce(sha2(file_text, 256), file_name) AS digest"
    )
    audited = (
        apply_per_group(digests, ["digest"], add_duplicate_stats)
        .join(race_counts, "race_id", "left")
        .fillna(0)
    )
    same_as_expr = "if(file_name = lowest, second_lowest, lowest) AS same_as"
    return audited.selectExpr(
        "file_name", "race_id", *counts, "n_alike - 1 AS n_copies", same_as_expr
    )


def observe_totals(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the totals for `compare_copies` when the returned DataFrame is written."""
    observation = Observation()
    return (
        df.observe(observation, *_totals_aggregates(*_fingerprint_and_null_count(df))),
        observation,
    )


def compare_copies(
    sources: Mapping[str, DataFrame],
    copies: Mapping[tuple[str, str], DataFrame],
    observed: Mapping[tuple[str, str | None], dict[str, Any]] | None = None,
) -> DataFrame:
    """Reconcile each copy with its source, returning row, null cell and mismatched row counts.

    `copies` is keyed by table name and file format. Tables are compared as multisets of 64-bit row fingerprints.
    Equality is checked by row count and checksum, so fingerprints are shuffled only for tables with a mismatched
    copy. `observed` holds results of `observe_totals`, which avoid rescanning those tables; source totals use None
    as their file format.
    """
    spark = next(iter(sources.values())).sparkSession
    observed = dict(observed or {})
    tables = {(name, None): df for name, df in sources.items()} | dict(copies)
    totals = observed | _collect_totals(
        {key: df for key, df in tables.items() if key not in observed}
    )
    mismatched_tables = {
        name
        for name, file_format in copies
        if totals[name, file_format] != totals[name, None]
    }
    matching_results = [
        {
            "table_name": name,
            "file_format": file_format,
            **totals[name, file_format],
            "n_mismatched": 0,
        }
        for name, file_format in copies
        if name not in mismatched_tables
    ]
    report = spark.createDataFrame(
        pa.Table.from_pylist(matching_results, _COMPARISON_SCHEMA)
    )
    for name in mismatched_tables:
        table_copies = {key: df for key, df in copies.items() if key[0] == name}
        report = report.unionByName(_compare_rows({name: sources[name]}, table_copies))
    return report


def _collect_totals(
    tables: Mapping[tuple[str, str | None], DataFrame],
) -> dict[tuple[str, str | None], dict[str, Any]]:
    if not tables:
        return {}
    hashed = reduce(
        DataFrame.unionByName, (_fingerprints(df, *key) for key, df in tables.items())
    )
    summed = hashed.groupBy("table_name", "origin").agg(
        *_totals_aggregates(col("fingerprint"), col("n_nulls"))
    )
    totals = {
        (row.table_name, row.origin): {name: row[name] for name in _EMPTY_TOTALS}
        for row in summed.collect()
    }
    return dict.fromkeys(tables, _EMPTY_TOTALS) | totals


def _totals_aggregates(fingerprint: Column, n_nulls: Column) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        coalesce(F.sum(n_nulls), lit(0)).alias("n_null_cells"),
        coalesce(F.sum(fingerprint.cast("decimal(38, 0)")), lit(0)).alias("checksum"),
    ]


def _compare_rows(
    sources: Mapping[str, DataFrame], copies: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    formats = sorted({file_format for _, file_format in copies})
    hashed_dfs = [_fingerprints(df, name, None) for name, df in sources.items()]
    hashed_dfs += [
        _fingerprints(df, name, file_format)
        for (name, file_format), df in copies.items()
    ]
    counts_sql = ", ".join(
        f"named_struct('file_format', '{name}', 'n_copied', count_if(origin = '{name}'))"
        for name in formats
    )
    fingerprint_counts = (
        reduce(DataFrame.unionByName, hashed_dfs)
        .groupBy("table_name", "fingerprint", "n_nulls")
        .agg(
            F.expr("count_if(origin IS NULL) AS n_source"),
            F.expr(f"array({counts_sql}) AS tallies"),
        )
    )
    return (
        fingerprint_counts.selectExpr("*", "inline(tallies)")
        .groupBy("table_name", "file_format")
        .agg(
            F.expr("sum(n_copied) AS n_rows"),
            F.expr("sum(n_copied * n_nulls) AS n_null_cells"),
            F.expr("sum(abs(n_copied - n_source)) AS n_mismatched"),
        )
    )


def _fingerprints(df: DataFrame, table_name: str, origin: str | None) -> DataFrame:
    fingerprint, n_nulls = _fingerprint_and_null_count(df)
    return df.select(
        lit(table_name).alias("table_name"),
        lit(origin).cast("string").alias("origin"),
        fingerprint.alias("fingerprint"),
        n_nulls.alias("n_nulls"),
    )


def _fingerprint_and_null_count(df: DataFrame) -> tuple[Column, Column]:
    # xxhash64 skips nulls, so hash a null flag per column too, and serialize nested values to JSON to expose theirs.
    values = [
        f"`{f.name}`" if isinstance(f.dataType, AtomicType) else f"to_json(`{f.name}`)"
        for f in df.schema
    ]
    null_flags = [f"int(`{column}` IS NULL)" for column in df.columns]
    return F.expr(f"xxhash64({', '.join([*values, *null_flags])})"), F.expr(
        " + ".join(null_flags)
    )


def _count_orphans(
    counts: DataFrame, parents: DataFrame, key: Sequence[str], alias: str = "n_orphans"
) -> DataFrame:
    """Add the column `alias`: the row count `n` if the key is missing from `parents`, otherwise 0."""
    parent_keys = (
        parents.select(*key).dropna().distinct().withColumn("is_known", lit(True))
    )
    joined = balanced_join(counts, parent_keys, key, "left")
    return joined.withColumn(alias, F.expr("if(is_known, 0, n)")).drop("is_known")


def _build_check_report(counts: DataFrame, **failure_exprs: str) -> DataFrame:
    sum_exprs = (
        f"coalesce(sum({expr}), 0) AS {name}"
        for name, expr in {"n_rows": "n", **failure_exprs}.items()
    )
    checks = counts.selectExpr(*sum_exprs).unpivot(
        "n_rows", list(failure_exprs), "check_name", "n_failed"
    )
    return checks.select("check_name", "n_rows", "n_failed")
