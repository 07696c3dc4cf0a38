"""Stable shards by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Every shard draws a score for a key from their joint hash, and the highest wins. A score doesn't depend
on the other shards, so adding a shard or raising its weight moves records only into it, and retiring
one moves only its own. Built-in functions do all the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from splitline.llm.documents import unwrap_rows, wrap_rows
from splitline.llm.numbering import add_group_row_numbers

_HASH_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """The position in `weights` of the shard that wins `key`. Each wins a share in proportion to its weight.

    Keys are hashed as text, so widening a column moves nothing; null is a key like any other. To retire a
    shard other than the last, give it the weight 0.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("Shard weights can't be negative, and one must be positive")

    def bid(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key.cast("string"), shard), 64 - _HASH_BITS)
        return struct(
            (-weight / log((bits + 0.5) / 2**_HASH_BITS)).alias("score"),
            shard.alias("shard"),
        )

    return array_max(transform(lit([float(weight) for weight in weights]), bid))[
        "shard"
    ]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's `shard`, and its `slot` there: gapless from 0, in a shuffled order that the keys decide.

    Every row is kept. Rows with the same key, null included, share a shard and get different slots.
    """
    rows = wrap_rows(records, key=col(key), group=shard_for_key(col(key), weights))
    sizes = dict(rows.groupBy("group").count().collect())
    return unwrap_rows(
        add_group_row_numbers(rows, sizes), shard=col("group"), slot=col("number")
    )


def write_shards(
    records: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id"
) -> None:
    """Write the result of `assign_shards` to the new folder `path`, as a subfolder `shard=N` of Parquet files each."""
    assign_shards(records, weights, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
