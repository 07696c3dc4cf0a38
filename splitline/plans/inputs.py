"""Input readers shared by several groups of jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from splitline.model import ROAD_KINDS
from splitline.operators.course import Courses
from splitline.operators.matrix import study_matrix
from splitline.sources.exports import ATHLETES, ISSUES, ExportSource
from splitline.sources.tables import read_tables
from splitline.workspace import run_concurrently


def read_matrix(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = ROAD_KINDS
) -> DataFrame:
    """Return the split matrix for complete entries of the given event kinds."""
    return study_matrix(*read_tables(spark, data_dir, "entries", "passings"), kinds)


def read_timelines(
    spark: SparkSession,
    data_dir: str,
    reading_columns: Sequence[str] = ("net_time_ms",),
) -> tuple[DataFrame, Courses]:
    """Return each entry's timeline of `reading_columns`, along with the course definitions."""
    entries, passings, course_splits = read_tables(
        spark, data_dir, "entries", "passings", "course_splits"
    )
    courses = Courses(course_splits)
    return courses.timelines(entries, passings, reading_columns), courses


def read_export_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the athlete and issue exports of all races, with a `kind` column identifying the source."""

    def read_contents(export: ExportSource) -> DataFrame:
        return export.contents(export.read(spark, data_dir)).withColumn(
            "kind", lit(export.kind)
        )

    athletes, issues = run_concurrently(
        spark, (partial(read_contents, export) for export in (ATHLETES, ISSUES))
    )
    return athletes.withColumn("inner_pos", lit(0)).unionByName(issues)
