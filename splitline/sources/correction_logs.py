"""CSV logs of manual time corrections, one per race, named `<race_id>_splits.csv`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    from_csv,
    isnull,
    lit,
    sort_array,
    struct,
    to_csv,
    when,
)

from splitline.sources.files import read_files
from splitline.sources.schemas import string_columns_ddl
from splitline.sources.sinks import replace_text_files

# Log format: file suffix, header line, and the wildcard used by logs that don't specify events.
FILE_SUFFIX = "_splits.csv"
HEADER = "split.time,issue_id,athlete_id,event,split_name"
ANY_EVENT = "*"

FIELDS = ["split_time_ms", "issue_id", "athlete_id", "event_name", "split_name"]

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",][^,]*+|)'
_FIVE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{4}}\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files and derive `race_id` from each file name."""
    files = read_files(spark, data_dir, "correction_files", FILE_SUFFIX)
    return files.selectExpr(
        "*", f"left(file_name, length(file_name) - {len(FILE_SUFFIX)}) AS race_id"
    )


def parse_log_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into `FIELDS`, adding `line_no` and a `fault` code if invalid."""
    lines = files.selectExpr(
        "file_name",
        "race_id",
        r"posexplode(split(file_text, '\r?\n')) AS (offset, line)",
    )
    fields = from_csv("line", string_columns_ddl(FIELDS), _CSV_OPTIONS)
    parsed = lines.filter("offset > 0 AND line <> ''").withColumn("fields", fields)
    time = col("fields.split_time_ms")
    typed = parsed.withColumn(
        "split_time_ms", when(time.rlike(_INTEGER_PATTERN), time.try_cast("bigint"))
    ).selectExpr(
        "file_name",
        "race_id",
        "offset + 1 AS line_no",
        "line",
        "split_time_ms",
        *(f"nullif(fields.{name}, '') AS {name}" for name in FIELDS[1:]),
    )
    fault = (
        when(~col("line").rlike(_FIVE_FIELDS_PATTERN), "not_five_fields")
        .when(isnull("split_time_ms"), "bad_time")
        .when(isnull("athlete_id"), "no_athlete")
        .when(isnull("split_name"), "no_split")
    )
    return typed.withColumn("fault", fault)


def valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("fault IS NULL")


def invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("fault IS NOT NULL").select(
        "file_name", "line_no", "line", "fault"
    )


def write_logs(
    corrections: DataFrame,
    races: DataFrame,
    folder: str,
    run: Sequence[str],
    order: Sequence[str],
) -> None:
    """Write one log per race in `races`. Logs with no `corrections` and stale logs are left with only the header.

    Lines are sorted by `run`, which must group them into small chunks, and then by `order`. Chunks are
    sorted and formatted in parallel, so the task that writes a race's file only concatenates them.
    """
    line = concat(to_csv(struct(*FIELDS), _CSV_OPTIONS), lit("\n")).alias("line")
    text = array_join(sort_array(collect_list(struct(*order, line)))["line"], "")
    line_chunks = corrections.groupBy("race_id", struct(*run).alias("run")).agg(
        text.alias("text")
    )
    headers = races.select("race_id", lit(f"{HEADER}\n").alias("text")).distinct()
    # Header rows have a null `run`, so they sort first.
    chunks = headers.unionByName(line_chunks, allowMissingColumns=True)
    file_chunks = chunks.withColumn("file_name", concat("race_id", lit(FILE_SUFFIX)))
    replace_text_files(file_chunks, folder, f"{HEADER}\n", ["run"])
