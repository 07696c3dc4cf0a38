"""Readers for the timing system's JSON exports: one array of athletes and one array of issues per race.

A file is valid (`is_good`) if it contains exactly one JSON array. Its records are the objects in that array
and, for issues, the objects directly inside its inner arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, get_json_object, when

from splitline.functions.json_values import (
    array_at,
    date_at,
    instant_at,
    int_at,
    is_object,
    text_at,
    to_variant,
)
from splitline.functions.text import race_id_from_path
from splitline.sources.files import read_files, stream_files
from splitline.workspace import get_shuffle_partitions

# Maps each personal string column to its JSON key in an athlete record or an issue's athlete update.
PERSONAL_TEXT_KEYS = {
    "first_name": "name",
    "surname": "surname",
    "gender": "gender",
    "nationality": "nationality",
    "club": "club",
}
ISSUE_FIELDS = [
    "issue_id",
    "issue_type",
    "athlete_id",
    "collection_name",
    "event_id",
    "logged_at",
    "priority",
]
RECORDS_PER_CHUNK = 200
SHORT_INNER_ARRAY = 10
CHUNK_KEY = ["file_name", "chunk"]

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


@dataclass(frozen=True)
class ExportSource:
    """Reads the files for one kind of export and extracts their records."""

    kind: str
    file_set: str
    has_inner_arrays: bool

    @property
    def ending(self) -> str:
        return f".{self.kind}.json"

    @property
    def place(self) -> list[str]:
        """The columns that identify a record's source position and serve as its sort key."""
        return (
            ["file_name", "pos", "inner_pos"]
            if self.has_inner_arrays
            else ["file_name", "pos"]
        )

    def read(
        self, spark: SparkSession, data_dir: str, required: bool = False
    ) -> DataFrame:
        """Read this export's files and derive `race_id` from each file name."""
        files = read_files(spark, data_dir, self.file_set, self.ending, required)
        return files.withColumn("race_id", race_id_from_path("file_name"))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        files = stream_files(
            spark, data_dir, self.file_set, self.ending, files_per_batch
        )
        return files.withColumn("race_id", race_id_from_path("file_name"))

    def contents(self, files: DataFrame) -> DataFrame:
        """Validate and explode `files` in one pass, returning at least one row per file with an `is_good` flag.

        `record_json` is null for rows that do not represent a record.
        """
        metadata_columns = ["file_name", "modified_at", "race_id"]
        items = files.selectExpr(
            *metadata_columns, f"{_array_items_sql('file_text')} AS items"
        )
        items = items.selectExpr("*", "items IS NOT NULL AS is_good").selectExpr(
            *metadata_columns, "is_good", "posexplode_outer(items) AS (pos, item)"
        )
        if self.has_inner_arrays:
            inner = (
                f"if(startswith(item, '['), {_array_items_sql('item')}, array(item))"
            )
            items = items.selectExpr(
                *metadata_columns,
                "is_good",
                "pos",
                f"posexplode_outer({inner}) AS (inner_pos, item)",
            )
        return items.withColumn(
            "record_json", expr("if(startswith(item, '{'), item, NULL)")
        ).drop("item")

    def records(self, files: DataFrame) -> DataFrame:
        """Return one row per record in `files`, with its file, race, position and JSON text (`record_json`)."""
        return select_records(self.contents(files))


ATHLETES = ExportSource("athletes", "athlete_files", has_inner_arrays=False)
ISSUES = ExportSource("issues", "issue_files", has_inner_arrays=True)


def select_records(contents: DataFrame) -> DataFrame:
    return contents.filter("record_json IS NOT NULL").drop("is_good")


def filter_by_race(df: DataFrame, race_id: str | None) -> DataFrame:
    """Filter files or their contents to `race_id`, if given. The `file_name` condition allows predicate pushdown."""
    if race_id is None:
        return df
    return df.filter(
        col("file_name").startswith(f"{race_id}.") & (col("race_id") == race_id)
    )


def repartition_into_chunks(records: DataFrame) -> DataFrame:
    """Assign consecutive records to a `chunk` and repartition so that large files are processed in parallel."""
    chunk = f"string(pos div {RECORDS_PER_CHUNK})"
    if "inner_pos" in records.columns:
        # Short inner arrays share a chunk. The remainder of a long one (e.g. from a bulk action) gets its own chunks.
        chunk = f"if(inner_pos < {SHORT_INNER_ARRAY}, {chunk}, pos || '/' || (inner_pos div {RECORDS_PER_CHUNK}))"
    chunked = records.selectExpr("*", f"{chunk} AS chunk")
    return chunked.repartition(get_shuffle_partitions(records.sparkSession), *CHUNK_KEY)


def bad_files(contents: DataFrame) -> DataFrame:
    return contents.filter("NOT is_good").select("file_name", "race_id")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse `record_json` into the variant column `record`."""
    return records.withColumn("record", to_variant("record_json"))


def unparseable_records(contents: DataFrame) -> DataFrame:
    """Return the records that fail to parse because they have duplicate keys or exceed the variant size limit."""
    return (
        parse_records(select_records(contents)).filter("record IS NULL").drop("record")
    )


def parse_athletes(records: DataFrame) -> DataFrame:
    """Add the variant `record` and extract the top-level athlete fields. Type mismatches become null."""
    text_columns = {
        column: text_at("record", f"$.{key}")
        for column, key in PERSONAL_TEXT_KEYS.items()
    }
    return parse_records(records).withColumns(
        {
            "athlete_id": text_at("record", "$.id"),
            **text_columns,
            "birthdate": date_at("record", "$.birthdate"),
            "n_events": array_size(array_at("record", "$.events")),
        }
    )


def parse_issues(records: DataFrame) -> DataFrame:
    """Add the variant `record` and extract the top-level issue fields. Type mismatches become null."""
    # Keep array or object events as JSON text. Extract them from the raw JSON, since a variant sorts keys.
    is_container = (
        is_object("record", "$.event") | array_at("record", "$.event").isNotNull()
    )
    event = when(is_container, get_json_object("record_json", "$.event")).otherwise(
        text_at("record", "$.event")
    )
    return parse_records(records).withColumns(
        {
            "issue_id": text_at("record", "$.id"),
            "issue_type": text_at("record", "$.type"),
            "athlete_id": text_at("record", "$.athlete_id"),
            "collection_name": text_at("record", "$.collection"),
            "event_id": event,
            "logged_at": instant_at("record", "$.time"),
            "priority": int_at("record", "$.priority"),
        }
    )


def _array_items_sql(column: str) -> str:
    """Build SQL that parses `column` into its array elements as strings, or null unless it is exactly one JSON array."""
    # Spark ignores trailing content after the first JSON value. Wrapping the input in an outer array
    # that ends with a sentinel forces the parser to consume all of it.
    sentinel = f"concat('end-', octet_length({column}))"
    wrapped = f"""from_json(concat('[', {column}, ',["', {sentinel}, '"]]'), 'array<array<string>>', {_STRICT_JSON_OPTIONS})"""
    # That parse unquotes strings, so one like "{}" could be mistaken for a record. In the rare case
    # that the input contains such a string anywhere, a second parse as variants distinguishes them.
    has_json_like_string = rf"""{column} RLIKE r'"([\[{{]|\\u00[57][bB])'"""
    variants = f"from_json({column}, 'array<variant>')"
    strings_nulled = f"zip_with(pair[0], {variants}, (piece, value) -> if(schema_of_variant(value) = 'STRING', NULL, piece))"
    items = f"if({has_json_like_string}, coalesce({strings_nulled}, pair[0]), pair[0])"
    return f"transform(array({wrapped}), pair -> if(slice(pair, 2, 2) = array(array({sentinel})), {items}, NULL))[0]"
