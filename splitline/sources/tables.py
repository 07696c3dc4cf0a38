"""Readers for the working tables, stored as `<name>.parquet` in one directory and schema-validated on read."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from splitline.model import ENTRY_KEY, PASSING_KEY
from splitline.sources import storage
from splitline.sources.keyed_table import KeyedTable
from splitline.sources.schemas import SCHEMAS, WORKING_TABLES, to_ddl
from splitline.workspace import run_concurrently

MIN_TASK_BYTES = 128 << 10
MAX_TASK_BYTES = 4 << 20
BATCH_BYTES_PER_CORE = 256 << 20
STORED_KEYS = {"entries": ENTRY_KEY, "passings": PASSING_KEY}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its schema. Extra columns are preserved.

    If the Parquet table is missing, fall back to `stored_<name>`, which the export merge jobs maintain.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    stored_path = f"{data_dir}/stored_{name}"
    if (
        name in STORED_KEYS
        and not storage.exists(spark, parquet_path)
        and storage.exists(spark, stored_path)
    ):
        return KeyedTable(
            spark, stored_path, to_ddl(SCHEMAS[name]), STORED_KEYS[name]
        ).read()
    path = _table_path(spark, data_dir, name)
    df = spark.read.parquet(storage.literal_glob(path))
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"column {column} is absent"
        )
        for column, expected_type in SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"Table {name} at {path}: {'; '.join(errors)}")
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables concurrently and return them in the order of `names`."""
    return run_concurrently(
        spark, (partial(read_table, spark, data_dir, name) for name in names)
    )


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WORKING_TABLES
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    names = list(names)
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to be scanned in parallel, to parallelize expensive per-row work."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(files) >= n_cores:
        return df
    total_bytes = sum(storage.size_bytes(spark, unquote(file)) for file in files)
    n_partitions = min(n_cores, total_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > len(files) and total_bytes < n_cores * MAX_TASK_BYTES
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing files and any files added later."""
    _table_path(spark, data_dir, name)
    reader = stream_reader(spark, files_per_batch).schema(to_ddl(SCHEMAS[name]))
    # File streams require a directory or a glob. Braces turn the name into a glob, so a single file works too.
    return reader.parquet(f"{storage.literal_glob(data_dir)}/{{{name}.parquet}}")


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, doesn't skip files with old timestamps.

    Unless `files_per_batch` is set, a backlog is processed in micro-batches sized by the cluster's core count.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"Table {name} is absent: there is no {path}")
    return path
