"""Compare the small- and large-group operators with plain Python on skewed data, where one key has most rows."""

from __future__ import annotations

import hashlib
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from splitline.operators.groups import (
    LargeGroups,
    RunningAggregate,
    SmallGroups,
    top_n_per_group,
    add_global_row_number,
    apply_per_group,
)
from splitline.operators.joins import Lookup, balanced_join, salted_join
from tests.builders import create_dataframe
from tests.support import (
    SMALL_TASK_ROW_LIMIT,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    count_rows_per_partition,
)

_rng = random.Random(3)
ROWS = [
    (
        i,
        _rng.choice(["hot"] * 8 + ["warm", None]),
        _rng.choice([None, 7, 7, _rng.randint(-50, 50)]),
    )
    for i in range(400)
] + [(400, "single", 1), (401, "blank", None)]
COLUMNS = "id int, key string, value int"

parametrize_group_strategies = pytest.mark.parametrize(
    "groups", [SmallGroups(["key"]), LargeGroups(["key"])], ids=["small", "large"]
)


def get_group_values(key, end_index=None):
    return [v for i, k, v in ROWS[:end_index] if k == key and v is not None]


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with partition coalescing disabled, so even a small group can span several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


@pytest.fixture
def rows(uncoalesced):
    return create_dataframe(uncoalesced, COLUMNS, ROWS).repartition(3)


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id())
        .agg(count(F.hash("*")).alias("count"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@parametrize_group_strategies
def test_rank(rows, groups):
    expected = [
        (i, None if v is None else 1 + sum(other < v for other in get_group_values(k)))
        for i, k, v in ROWS
    ]
    assert_same_rows(
        to_sorted_rows(groups.rank(rows, "value", "rank"), "id", "rank"), expected
    )


@parametrize_group_strategies
def test_row_number(rows, groups):
    expected = [(i, sum(other[1] == k for other in ROWS[i:])) for i, k, _ in ROWS]
    assert_same_rows(
        to_sorted_rows(groups.number(rows, [desc("id")], "n"), "id", "n"), expected
    )


@parametrize_group_strategies
def test_running_aggregates_over_preceding_rows(rows, groups):
    aggregates = {
        "total": RunningAggregate.sum("value"),
        "low": RunningAggregate.min("value"),
        "high": RunningAggregate.max("value"),
    }
    expected = [
        (
            i,
            *(
                f(get_group_values(k, i)) if get_group_values(k, i) else None
                for f in (sum, min, max)
            ),
        )
        for i, k, _ in ROWS
    ]
    assert_same_rows(
        to_sorted_rows(groups.preceding(rows, ["id"], **aggregates), "id", *aggregates),
        expected,
    )


@parametrize_group_strategies
def test_median_with_other_aggregates(rows, groups):
    keys = {k for _, k, _ in ROWS}
    expected = [
        (
            k,
            len(get_group_values(k)),
            (
                float(statistics.median(get_group_values(k)))
                if get_group_values(k)
                else None
            ),
        )
        for k in keys
    ]
    summary_df = groups.summarize(rows, "value", "median", count("value").alias("n"))
    assert_same_rows(to_sorted_rows(summary_df, "key", "n", "median"), expected)


@parametrize_group_strategies
@pytest.mark.parametrize("quota", ["n_rows div 3", "5"])
def test_choose_flags_exactly_the_rows_with_lowest_hashes(rows, groups, quota):
    expected = []
    for key in {k for _, k, _ in ROWS}:
        ids = sorted(
            (i for i, k, _ in ROWS if k == key),
            key=lambda i: hashlib.md5(str(i).encode()).hexdigest(),
        )
        expected += [(i,) for i in ids[: 5 if quota == "5" else len(ids) // 3]]
    flagged_df = groups.choose(
        rows.selectExpr("*", "md5(string(id)) AS draw"), "draw", ["id"], quota, "chosen"
    )
    assert_same_rows(to_sorted_rows(flagged_df.filter("chosen"), "id"), expected)


def test_median_is_exact_when_bounded_by_quantile_sketch(spark):
    rng = random.Random(5)
    groups = {
        "odd": [rng.lognormvariate(0, 2) for _ in range(20_001)],
        "gap in the middle": [rng.random() + 1000 * (i % 2) for i in range(20_000)],
    }
    df = create_dataframe(
        spark,
        "key string, value double",
        [(k, v) for k, values in groups.items() for v in values],
    )
    medians = dict(LargeGroups(["key"]).summarize(df, "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_apply_per_group_selects_strategy_by_group_size(crowded_spark):
    tagged_df = apply_per_group(
        create_dataframe(crowded_spark, COLUMNS, ROWS),
        ["key"],
        lambda subset_df, groups: subset_df.withColumn(
            "by", lit(type(groups).__name__)
        ),
    )
    expected = [
        (i, "SmallGroups" if k in ("single", "blank") else "LargeGroups")
        for i, k, _ in ROWS
    ]
    assert_same_rows(to_sorted_rows(tagged_df, "id", "by"), expected)


def test_large_group_is_distributed_across_partitions(rows):
    assert get_max_partition_fraction(rows.repartition("key")) > 0.75
    assert (
        get_max_partition_fraction(LargeGroups(["key"]).number(rows, ["id"], "n")) < 0.3
    )
    assert (
        get_max_partition_fraction(
            salted_join(
                rows, rows.groupBy("key").agg(F.max("id").alias("last")), ["key"]
            )
        )
        < 0.4
    )


@pytest.fixture(scope="module")
def unaided_spark(spark):
    """Return a session with AQE and auto-broadcast disabled, so any skew handling comes from the library."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize(
    "hot_row", ["id", "0L"], ids=["different rows", "copies of one row"]
)
def test_balanced_join_distributes_skewed_key_across_partitions(unaided_spark, hot_row):
    ids_df = unaided_spark.range(0, 30_000, numPartitions=16)
    df = ids_df.selectExpr(
        f"if(id % 3 = 0, {hot_row}, id) AS id", "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = balanced_join(
        df, df.groupBy(col("key").cast("int").alias("key")).count(), ["key"]
    )
    assert get_max_partition_fraction(joined_df) < 0.17
    assert_same_rows(
        joined_df.groupBy("count").agg(count("*")).collect(),
        [(1, 20_000), (10_000, 10_000)],
    )


def test_rank_distributes_tied_rows_across_partitions(unaided_spark):
    df = unaided_spark.range(30_000).selectExpr(
        "id", "'race' AS key", "if(id % 3 = 0, 0, id) AS value"
    )
    assert (
        get_max_partition_fraction(LargeGroups(["key"]).rank(df, "value", "place"))
        < 0.17
    )


def test_global_row_numbers_are_consecutive(rows):
    assert_same_rows(
        to_sorted_rows(add_global_row_number(rows, ["id"], "n"), "id", "n"),
        [(i, i + 1) for i, _, _ in ROWS],
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert ", Partial" in get_physical_plan(top_n_per_group(rows, ["key"], ["id"], 3))


def test_lookup_is_broadcast_only_within_size_limit(spark, cramped_spark):
    for session, is_broadcast in ((spark, True), (cramped_spark, False)):
        df = create_dataframe(session, COLUMNS, ROWS)
        joined_df = Lookup(df.groupBy("key").count(), ["key"]).onto(df)
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == len(ROWS)


def test_partition_size_stays_bounded_with_many_small_groups(narrow_spark):
    df = narrow_spark.range(2000).selectExpr("id", "id div 4 AS key")
    partition_sizes = count_rows_per_partition(
        apply_per_group(
            df,
            ["key"],
            lambda subset_df, groups: groups.number(subset_df, ["id"], "place"),
        )
    )
    assert (
        sum(partition_sizes) == 2000
        and max(partition_sizes) <= 2 * SMALL_TASK_ROW_LIMIT
    )
