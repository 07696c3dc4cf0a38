from __future__ import annotations

import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from splitline.llm.numbering import MAX_KEY_REPEATS
from splitline.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows

WEIGHTS = [1, 2, 0, 5]


def reference_shard(key: int, weights: list[float]) -> int:
    def score(shard: int) -> float:
        hash_value = xxhash.xxh64_intdigest(
            struct.pack("<i", shard), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        return -weights[shard] / math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=score)


def assert_contiguous_slots(sharded_df) -> None:
    rows = to_sorted_rows(sharded_df, "shard", "slot")
    assert_same_rows(
        rows,
        [
            (shard, slot)
            for shard, n in Counter(s for s, _ in rows).items()
            for slot in range(n)
        ],
    )


def test_rendezvous_hashing_matches_reference_and_respects_weights(spark):
    shards = dict(
        spark.range(20_000).select("id", shard_for_key(col("id"), WEIGHTS)).collect()
    )
    assert shards == {key: reference_shard(key, WEIGHTS) for key in range(20_000)}
    sizes = Counter(shards.values())
    assert [sizes[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [w / 8 for w in WEIGHTS], abs=0.01
    )


def test_changing_one_shard_only_moves_records_to_or_from_that_shard(spark):
    def get_reassignments(weights: list[float]) -> list[tuple]:
        assignments_df = (
            spark.range(20_000)
            .select(*(shard_for_key(col("id"), w) for w in (WEIGHTS, weights)))
            .toDF("old", "new")
        )
        return to_sorted_rows(assignments_df.filter("old <> new"))

    reassignments = get_reassignments([*WEIGHTS, 2])
    assert {new for _, new in reassignments} == {4} and len(
        reassignments
    ) == pytest.approx(4000, rel=0.05)
    assert {old for old, _ in get_reassignments([1, 0, 0, 5])} == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, cramped_spark):
    sharded_df = assign_shards(spark.range(3000), WEIGHTS, "id")
    assert_contiguous_slots(sharded_df)
    assert to_sorted_rows(sharded_df) == to_sorted_rows(
        assign_shards(cramped_spark.range(3000).repartition(7), WEIGHTS, "id")
    )
    assert "Python" not in get_physical_plan(sharded_df)


def test_skewed_key_is_numbered_across_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sharded_df = assign_shards(
        session.range(3 * MAX_KEY_REPEATS).selectExpr(
            "if(id % 3 = 0, id, NULL) AS doc_id"
        ),
        [1, 1],
    )
    assert_contiguous_slots(sharded_df)
    assert (
        sharded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1.2 * MAX_KEY_REPEATS
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(create_corpus(spark, EDGE_CASE_DOCUMENTS)).withColumn(
            "Slot", lit("old")
        ),
        [1, 1],
    )
    assert_same_rows(to_sorted_rows(sharded_df, "doc_id", "text"), EDGE_CASE_DOCUMENTS)
    assert_contiguous_slots(sharded_df)
    assert_preserves_conflicting_columns(sharded_df)
    assert assign_shards(create_corpus(spark, []), [1, 1]).count() == 0


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(500), WEIGHTS, str(tmp_path / "out"), "id")
    shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=1"))
    assert {row.id for row in shard_df.collect()} == {
        key for key in range(500) if reference_shard(key, WEIGHTS) == 1
    }


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)
