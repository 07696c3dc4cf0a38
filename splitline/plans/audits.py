"""Data quality checks to run on the working tables before downstream use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from splitline.operators.audits import (
    INTEGER_PAIRS,
    TIMESTAMP_PAIRS,
    audit_column_pairs,
    run_quality_checks,
)
from splitline.sources.schemas import WORKING_TABLES
from splitline.sources.tables import load_tables, read_table


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the working tables' schemas and count data quality errors that would break or bias an analysis."""
    return run_quality_checks(
        load_tables(spark, data_dir, [*WORKING_TABLES, "course_splits"])
    )


def column_redundancy_audit(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[tuple[str, str]] = INTEGER_PAIRS + TIMESTAMP_PAIRS,
) -> DataFrame:
    """Check pairs of time columns in `passings` for redundancy before any are dropped."""
    return audit_column_pairs(read_table(spark, data_dir, "passings"), pairs)
