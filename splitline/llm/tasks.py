"""Utilities for passing Arrow batches and lookup data to Python code running in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnull, struct

from splitline.llm.kernels.texts import CHUNK_BYTES, chunks, run_starts
from splitline.operators.joins import HotKeySalter

# Minimum number of probe rows that justifies the cost of loading another replica of a shard.
MIN_PROBES_PER_REPLICA = 8000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Shared:
    """A broadcast object of bounded size. Each worker process deserializes it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk of text, unless the session already configures a size.

    Spark's default suits narrow rows. With documents, it grows both the JVM and Python buffers to hundreds of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(CHUNK_BYTES * 15 // 16))


def map_texts(
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to `texts` in chunks of about `chunk_bytes`, producing one `return_type` value per text."""

    def apply_kernel(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in chunks(batch, chunk_bytes)]
        )
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain each worker's peak memory.
        pa.default_memory_pool().release_unused()
        return results

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_kernel, return_type)(texts)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each group, in input order. Rows must be sorted by the integer `keys`."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*run_starts(*columns), len(batch)]):
                yield [column[start] for column in columns], batch[start:stop]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def cogroup_shards(
    shards: DataFrame,
    probes: DataFrame,
    load_fn: Callable[[pa.Table], Any],
    probe_fn: Callable[[Any, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup `shards` and `probes` by `shard`, and apply `probe_fn` to each loaded shard and its probe batches.

    Each task holds one shard in memory at a time, loaded by `load_fn`, and streams its probe rows. Hot shards
    are replicated across several tasks. `probes` should be cheap to read twice.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for salted_group in iter_sorted_groups(batches, "shard", "_lane"):
            shard_batches, loaded_shard = [], None
            for batch in salted_group:
                n_shard_rows = batch["visitor"].null_count
                if n_shard_rows:
                    shard_batches.append(
                        pa.RecordBatch.from_struct_array(batch["held"][:n_shard_rows])
                    )
                if shard_batches and n_shard_rows < len(batch):
                    if loaded_shard is None:
                        loaded_shard = load_fn(pa.Table.from_batches(shard_batches))
                    yield from probe_fn(
                        loaded_shard,
                        pa.RecordBatch.from_struct_array(
                            batch["visitor"][n_shard_rows:]
                        ),
                    )

    salter = HotKeySalter(probes, ["shard"], MIN_PROBES_PER_REPLICA)
    build_side = salter.copy(shards).select(
        "shard", "_lane", struct(*shards.columns).alias("held")
    )
    probe_side = salter.deal(probes).select(
        "shard", "_lane", struct(*probes.columns).alias("visitor")
    )
    combined = build_side.unionByName(probe_side, allowMissingColumns=True).repartition(
        "shard", "_lane"
    )
    return combined.sortWithinPartitions("shard", "_lane", isnull("held")).mapInArrow(
        process_partition, schema
    )
