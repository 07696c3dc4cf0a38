"""Skew-resistant many-to-one joins, safe when a single key holds most of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from splitline.functions.arrays import integer_array
from splitline.workspace import (
    materialize_with_metrics,
    get_row_count,
    get_shuffle_partitions,
)

BROADCAST_ROWS_SETTING = "spark.splitline.broadcastRowLimit"
DEFAULT_BROADCAST_ROWS = 200_000
NUM_SALTS = 16
SALT_GROUPS_PER_TASK = 4
BUCKETS_PER_SALT_GROUP = 4
MIN_SALT_GROUP_ROWS = 100

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def broadcast_row_limit(rows: DataFrame) -> int:
    """Return the maximum row count at which a narrow table may be broadcast."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Salt `rows` and join to a much smaller lookup, replicated once per salt. The join is null-safe."""
    salted = rows.withColumn(
        "_salt", pmod(_row_hash(rows, keys), lit(NUM_SALTS)).cast("int")
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def balanced_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup of any size, salting and replicating only the hot keys. The join is null-safe.

    The keys of `rows` are counted first, so `rows` should be cheap to read twice.
    """
    salter = HotKeySalter(rows, keys)
    return null_safe_join(
        salter.deal(rows), salter.copy(lookup), [*keys, "_lane"], how
    ).drop("_lane")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def sized_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_lookup_rows: float,
    how: str = "inner",
    large: Join = salted_join,
) -> DataFrame:
    """Use a broadcast join if the upper bound `n_lookup_rows` is within the limit, otherwise fall back to `large`."""
    if n_lookup_rows <= broadcast_row_limit(rows):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    return large(rows, lookup, keys, how)


class Lookup:
    """A lookup table with one row per key, materialized and counted once for `sized_join` with larger tables.

    `row_weight` is a SQL expression for the size of a row, as a multiple of a narrow row.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_weight: str = "1",
        large: Join = salted_join,
    ):
        self._keys, self._large = list(keys), large
        self.table, metrics = materialize_with_metrics(
            table, weight=expr(f"sum({row_weight})")
        )
        self._weight = metrics["weight"] or 0
        self.is_empty = get_row_count(self.table) == 0

    def onto(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        return sized_join(rows, self.table, self._keys, self._weight, how, self._large)


class HotKeySalter:
    """Assigns each key enough salts to keep every salt group within a fraction of the average rows per task.

    Keys are counted by hash bucket, so the data collected to the driver scales with task count, not input size.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        min_rows_per_salt: int = MIN_SALT_GROUP_ROWS,
    ):
        self._keys = list(keys)
        n_salt_groups = SALT_GROUPS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        n_buckets = BUCKETS_PER_SALT_GROUP * n_salt_groups
        key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
        bucket = pmod(key_hash, lit(n_buckets)).cast("int")
        counts = dict(rows.groupBy(bucket).count().collect())
        self.n_rows = sum(counts.values())
        rows_per_salt = max(self.n_rows / n_salt_groups, min_rows_per_salt)
        self.found = any(count > rows_per_salt for count in counts.values())
        self._lanes = integer_array(
            math.ceil(counts.get(i, 1) / rows_per_salt) for i in range(n_buckets)
        )[bucket]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add each row's `_lane`. Its partition has a say, so that copies of one row are spread too."""
        if not self.found:
            return rows.withColumn("_lane", lit(0))
        salt_hash = xxhash64(_row_hash(rows, self._keys), spark_partition_id())
        return rows.withColumn("_lane", pmod(salt_hash, self._lanes).cast("int"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt (`_lane`) of its key."""
        salts = explode(sequence(lit(0), self._lanes - 1)) if self.found else lit(0)
        return lookup.withColumn("_lane", salts)


def _row_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key, string and integer columns. Doubles are excluded, as their last digits can vary on recompute."""
    stable_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    return expr(
        f"xxhash64({', '.join(f'`{column}`' for column in [*keys, *stable_columns])})"
    )
