"""Read raw files as rows of `file_name`, `modified_at` and `file_text`.

A file set such as `athlete_files` is either a folder of that name or the table
`athlete_files.parquet` with one row per file, which avoids listing millions of files.
`file_text` is null for files that are not valid UTF-8.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from splitline.sources import storage
from splitline.sources.sinks import write_text_files
from splitline.sources.tables import (
    read_table,
    repartition_if_small,
    stream_reader,
    stream_table,
)
from splitline.workspace import run_concurrently, get_checkpoint_dir

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(
    spark: SparkSession, data_dir: str, name: str, suffix: str, required: bool = False
) -> DataFrame:
    """Read the files in file set `name` that end with `suffix`. If `required`, raise when none match."""
    folder = f"{data_dir}/{name}"
    is_folder = storage.exists(spark, folder)
    files = (
        read_folder(spark, folder, suffix)
        if is_folder
        else read_table(spark, data_dir, name)
    )
    files = files.filter(col("file_name").endswith(suffix))
    if required and files.isEmpty():
        raise FileNotFoundError(f"No file in {folder} is named *{suffix}")
    return files if is_folder else repartition_if_small(files)


def read_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read the files in `folder` non-recursively, including empty and hidden files."""
    files = _decode_files(_scan(spark.read, folder, suffix)).unionByName(
        list_empty_files(spark, folder, suffix)
    )
    hidden = list_hidden_files(spark, folder, suffix)
    return files.unionByName(_read_hidden_files(spark, hidden)) if hidden else files


def list_empty_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the zero-byte files. Spark lists them but produces no rows, and they must be reported as invalid."""
    scanned = _scan(spark.read, folder, suffix)
    name_expr = (
        "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B')) AS file_name"
    )
    empty_files = (
        storage.input_files(scanned)
        .selectExpr(name_expr)
        .join(_decode_files(scanned), "file_name", "left_anti")
    )
    return empty_files.selectExpr(
        "file_name", "timestamp(NULL) AS modified_at", "'' AS file_text"
    )


def list_hidden_files(spark: SparkSession, folder: str, suffix: str) -> dict[str, int]:
    """Return modification times (ms) by path for files that Spark skips because their names start with `_` or `.`."""
    return storage.modification_times_ms(
        spark, f"{storage.literal_glob(folder)}/[_.]*{suffix}"
    )


def stream_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    suffix: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_files` that emits each file once on arrival. Files must be written atomically."""
    folder = f"{data_dir}/{name}"
    if not storage.exists(spark, folder):
        return stream_table(spark, data_dir, name, files_per_batch).filter(
            col("file_name").endswith(suffix)
        )
    return _decode_files(_scan(stream_reader(spark, files_per_batch), folder, suffix))


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row of `files` as a file in `folder`. Modification times are reset to the current time."""
    write_text_files(files.selectExpr("file_name", "file_text AS text"), folder)


def _read_hidden_files(spark: SparkSession, hidden: Mapping[str, int]) -> DataFrame:
    """Read the files found by `list_hidden_files` via numbered copies in the shared checkpoint directory."""
    folder = f"{get_checkpoint_dir(spark)}/unhidden-{uuid.uuid4().hex}"
    copies = [f"{i}.copy" for i in range(len(hidden))]
    run_concurrently(
        spark,
        (
            partial(storage.copy, spark, path, f"{folder}/{copy}")
            for path, copy in zip(hidden, copies)
        ),
    )
    metadata = spark.createDataFrame(
        pa.table({"file_name": copies, "path": [*hidden], "millis": [*hidden.values()]})
    )
    return metadata.join(read_folder(spark, folder, ".copy"), "file_name").selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "timestamp_millis(millis) AS modified_at",
        "file_text",
    )


def _scan(
    reader: DataFrameReader | DataStreamReader, folder: str, suffix: str
) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", f"*{suffix}")
    )
    return reader.load(storage.literal_glob(folder))


def _decode_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        "try_validate_utf8(string(content)) AS file_text",
    )
