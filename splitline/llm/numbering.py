"""Assign row numbers within a small number of potentially very large groups."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64

from splitline.functions.arrays import integer_array
from splitline.operators.joins import sized_join
from splitline.workspace import materialize, materialize_with_metrics, get_row_count

MAX_KEY_REPEATS = 10_000


def add_group_row_numbers(df: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """Add `number`, a consecutive zero-based row number within each `group`.

    `group` is a small integer, and `sizes` maps each group to its row count.

    A group of n rows is hash-partitioned on `key` into about sqrt(n) buckets. A row's number is its position
    in its bucket plus the row count of all preceding buckets, so no sort exceeds about sqrt(n) rows and the
    order depends only on the keys. If a key is too skewed for one task, the keys are replaced with
    monotonically increasing ids and the rows are materialized.
    """
    n_buckets = integer_array(
        math.isqrt(sizes.get(group, 0)) + 1
        for group in range(max(sizes, default=0) + 1)
    )
    bucketed = df.withColumn("cell", pmod(xxhash64("key"), n_buckets[col("group")]))
    counts = bucketed.groupBy("group", "cell").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("cell")
    ) - col("count")
    excess = col("count") - 2 * n_buckets[col("group")]
    buckets, metrics = materialize_with_metrics(
        counts.withColumn("n_before", bucket_offset), excess=F.max(excess)
    )
    if (metrics["excess"] or 0) > MAX_KEY_REPEATS:
        return add_group_row_numbers(
            materialize(df.withColumn("key", monotonically_increasing_id())), sizes
        )

    # No bucket is skewed, so a plain join is enough, and the window reuses its shuffle.
    joined = sized_join(
        bucketed,
        buckets.drop("count"),
        ["group", "cell"],
        get_row_count(buckets),
        large=DataFrame.join,
    )
    row_number = F.row_number().over(Window.partitionBy("group", "cell").orderBy("key"))
    return joined.withColumn("number", col("n_before") + row_number - 1).drop(
        "cell", "n_before"
    )
