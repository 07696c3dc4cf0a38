"""Helpers for reading documents and passing their columns through operators unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct, xxhash64

from splitline.operators.joins import Lookup, balanced_join
from splitline.sources import storage
from splitline.sources.tables import repartition_if_small

WHITESPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when `doc_id` is null or shared by different texts.
ROW_KEY = ["doc_id", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open `documents.parquet`."""
    return repartition_if_small(
        spark.read.parquet(storage.literal_glob(f"{data_dir}/documents.parquet"))
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. The pattern skips existing single spaces."""
    return regexp_replace(
        text, rf"\x20{WHITESPACE_RUN}|[\x09-\x0D](?:{WHITESPACE_RUN})?", " "
    )


def row_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}


def wrap_rows(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `working_columns`."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `result_columns`, overwriting columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def join_row_results(
    docs: DataFrame, results_df: DataFrame, row_weight: str = "1"
) -> DataFrame:
    """Wrap `docs` and left join `results_df` on `ROW_KEY`. No text is shuffled if `results_df` is small."""
    return Lookup(results_df, ROW_KEY, row_weight, large=balanced_join).onto(
        wrap_rows(docs, **row_key()), "left"
    )
