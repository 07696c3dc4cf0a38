"""Output writers. Each writer overwrites any output of the same name from a previous run."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from splitline.kernels.text_files import resolve_filesystem, write_files
from splitline.sources import storage
from splitline.workspace import materialize, run_concurrently, get_checkpoint_dir


def resolve_output_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    """Return `out_dir`, or a unique path under the checkpoint directory if it is None."""
    if out_dir is None:
        return f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    if storage.qualify_path(spark, out_dir) == storage.qualify_path(spark, data_dir):
        raise ValueError(
            f"The output folder can't be the data folder {data_dir}, whose tables it could replace"
        )
    return out_dir


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<name>.parquet` and read it back, so that downstream steps don't recompute it."""
    path = f"{folder}/{name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        storage.literal_glob(path)
    )


def write_parquet(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with `write_table`."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, (partial(write_table, df, folder, name) for name, df in tables.items())
    )
    return dict(zip(tables, written_dfs))


def write_sharded(
    rows: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[str] = (),
    text: str | None = None,
) -> None:
    """Write `rows` hash-partitioned by `key`, so that a lookup by key scans only one shard.

    There is one shard directory per cluster core, and rows are sorted within files. Partitioning directly
    by key would create millions of small files. Adaptive query execution splits shards skewed by a hot key.
    The output is Parquet, unless `text` names a column to write as plain text lines.
    """
    n_shards = rows.sparkSession.sparkContext.defaultParallelism
    sharded_df = rows.withColumn("shard", _shard_name(col(key), lit(n_shards))).hint(
        "rebalance", "shard"
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", key, *order_by)
    output_df = sorted_df.select("shard", text) if text else sorted_df
    writer = (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("shard")
    )
    writer.format("text" if text else "parquet").save(path)


def read_sharded(
    spark: SparkSession,
    path: str,
    schema: str,
    key_value: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the output of `write_sharded`, pruning to the shard that contains `key_value` if one is given."""
    df = spark.read.schema(f"{schema}, shard string").load(
        storage.literal_glob(path), file_format
    )
    if key_value is not None:
        n_shards = substring_index("shard", "-", -1).cast("int")
        df = df.filter(col("shard") == _shard_name(lit(key_value), n_shards))
    return df.drop("shard")


def write_text_files(
    fragments_df: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> None:
    """Write one UTF-8 file per `file_name` from its `text` values, sorted by `order_by`. Tasks stream the writes."""
    target_dir = storage.qualify_path(fragments_df.sparkSession, folder)
    resolve_filesystem(target_dir)
    sorted_df = (
        fragments_df.repartition("file_name")
        .sortWithinPartitions("file_name", *order_by)
        .select("file_name", "text")
    )
    sorted_df.mapInArrow(
        lambda batches: write_files(batches, target_dir), "file_name string"
    ).count()


def replace_text_files(
    fragments_df: DataFrame, folder: str, blank: str, order_by: Sequence[str] = ()
) -> None:
    """Write files with `write_text_files`, overwriting stale files from previous runs with the text `blank`.

    A file is stale if `fragments_df` no longer lists it. No files are deleted. File names are recorded in
    the manifest `<folder>_names.parquet` before writing, so that unrelated files in the folder are untouched.
    """
    spark = fragments_df.sparkSession
    manifest_path = f"{folder}_names.parquet"
    resolve_filesystem(storage.qualify_path(spark, folder))
    fragments_df = materialize(fragments_df)
    names_df = fragments_df.select("file_name").distinct()
    if storage.exists(spark, manifest_path):
        manifest_df = spark.read.schema("file_name string").parquet(
            storage.literal_glob(manifest_path)
        )
        stale_df = materialize(manifest_df.subtract(names_df)).withColumn(
            "text", lit(blank)
        )
        fragments_df = fragments_df.unionByName(stale_df, allowMissingColumns=True)
        names_df = names_df.subtract(manifest_df)
    names_df.write.mode("append").parquet(manifest_path)
    write_text_files(fragments_df, folder, order_by)


def _shard_name(key: Column, n_shards: Column) -> Column:
    """Build a shard name such as `3-of-8`. Including the count lets readers locate a key from the names alone."""
    return format_string("%d-of-%d", pmod(xxhash64(key), n_shards), n_shards)
