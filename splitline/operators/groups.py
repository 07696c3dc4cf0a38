"""Skew-tolerant ranks, running aggregates, medians and totals per group.

A window function processes each group in one task. That is the cheapest plan for a small race, but
does not scale to a race that holds a third of the data. `apply_per_group` counts the rows per group
and runs the caller's logic with the matching strategy: `SmallGroups` uses windows over one shuffle,
while `LargeGroups` distributes every group across the cluster. Both return identical rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    row_number,
    when,
    zeroifnull,
)

from splitline.operators.joins import Lookup, balanced_join
from splitline.workspace import materialize, get_row_count, get_partitions_for_rows

GROUP_ROWS_SETTING = "spark.splitline.groupRowLimit"
DEFAULT_GROUP_ROWS = 50_000

Order = Sequence[Column | str]


def group_row_limit(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
    row_weight: int = 1,
) -> DataFrame:
    """Apply `transform(df, groups)` separately to the small groups and any large groups, and union the results.

    `row_weight` is the cost of one row relative to a narrow row, once `transform` has added its columns.
    """
    df = materialize(df)
    # Adaptive query execution coalesces by bytes, so it would put a few megabytes of expensive groups in one task.
    n_partitions = get_partitions_for_rows(
        df.sparkSession, row_weight * get_row_count(df)
    )

    def transform_small_groups(small_df: DataFrame) -> DataFrame:
        return transform(small_df.repartition(n_partitions, *keys), SmallGroups(keys))

    limit = group_row_limit(df)
    if get_row_count(df) <= limit:
        return transform_small_groups(df)
    large_keys = Lookup(
        df.groupBy(*keys).count().filter(f"count > {limit}").drop("count"), keys
    )
    if large_keys.is_empty:
        return transform_small_groups(df)
    return transform_small_groups(large_keys.onto(df, "left_anti")).unionByName(
        transform(large_keys.onto(df, "left_semi"), LargeGroups(keys))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int = 1, output_col: str = ""
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col` if given.

    Spark applies the limit in every task before the shuffle, so this is safe for groups of any size.
    """
    row_number_col = output_col or "_place"
    numbered = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(f"{row_number_col} <= {n}").drop("_place")


def add_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number in `order`, which must have no ties. The result is cheap to reuse."""
    return (
        LargeGroups(["_table"])
        .number(df.withColumn("_table", lit(True)), order, output_col)
        .drop("_table")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.sum, lambda a, b: coalesce(a + b, a, b))

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.max, greatest)


class GroupOperations(ABC):
    """Operations within the groups defined by `keys`."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def within(self, *keys: str) -> GroupOperations:
        """Return the same operations with additional grouping keys."""
        return type(self)([*self.keys, *keys])

    @abstractmethod
    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def preceding(
        self, df: DataFrame, order: Order, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the preceding rows in `order`, which must have no ties; null on the first row."""

    @abstractmethod
    def number(self, df: DataFrame, order: Order, output_col: str) -> DataFrame:
        """Add a 1-based row number in `order`, which must have no ties."""

    @abstractmethod
    def choose(
        self,
        df: DataFrame,
        hash_col: str,
        tiebreakers: Sequence[str],
        size_expr: str,
        output_col: str,
    ) -> DataFrame:
        """Add the group size `n_rows` and flag a sample: the rows with the lowest `hash_col`, a random hex string.

        `size_expr` is a SQL expression for the sample size, and may reference `n_rows`.
        """

    @abstractmethod
    def rank(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the rank: 1 plus the number of rows with a lower `value_col`. Null values get a null rank."""

    @abstractmethod
    def summarize(
        self, df: DataFrame, value_col: str, median_col: str, *aggregates: Column
    ) -> DataFrame:
        """Return one row per group with `aggregates` and the exact median of `value_col` as `median_col`."""

    @abstractmethod
    def with_median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the group's exact median of `value_col` to each row."""


class SmallGroups(GroupOperations):
    """Window-based operations for groups known to fit in a single task."""

    def totals(self, df, **aggregates):
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def preceding(self, df, order, **aggregates):
        window = _preceding_rows_window(self.keys, order)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    def number(self, df, order, output_col):
        return df.withColumn(
            output_col,
            row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*order))
            .cast("bigint"),
        )

    def choose(self, df, hash_col, tiebreakers, size_expr, output_col):
        counted = self.totals(df, n_rows=count("*"))
        return self.number(counted, [hash_col, *tiebreakers], output_col).withColumn(
            output_col, expr(f"{output_col} <= {size_expr}")
        )

    def rank(self, df, value_col, output_col):
        window = Window.partitionBy(*self.keys).orderBy(asc_nulls_last(value_col))
        return df.withColumn(
            output_col, when(isnotnull(value_col), F.rank().over(window).cast("bigint"))
        )

    def summarize(self, df, value_col, median_col, *aggregates):
        return df.groupBy(*self.keys).agg(
            *aggregates, median(value_col).alias(median_col)
        )

    def with_median(self, df, value_col, output_col):
        return self.totals(df, **{output_col: median(value_col)})


class LargeGroups(GroupOperations):
    """Distributed operations for groups of any size. Every step spreads a group's rows across tasks."""

    def totals(self, df, **aggregates):
        per_key = df.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return Lookup(per_key, self.keys).onto(df)

    def preceding(self, df, order, **aggregates):
        # Prefix scan: combine the aggregate of all earlier slices with the running aggregate within the row's slice.
        sliced = self._in_slices(df, order).drop("_row")
        slice_key = [*self.keys, "_slice"]
        prefix_cols = {name: f"_carried_{name}" for name in aggregates}
        per_slice = sliced.groupBy(*slice_key).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        slice_window = _preceding_rows_window(self.keys, ["_slice"])
        prefixes = per_slice.select(
            *slice_key,
            *(
                agg.aggregate(name).over(slice_window).alias(prefix_cols[name])
                for name, agg in aggregates.items()
            ),
        )
        row_window = _preceding_rows_window(slice_key, order)
        combined = {
            name: agg.combine(
                col(prefix_cols[name]), agg.aggregate(agg.value).over(row_window)
            )
            for name, agg in aggregates.items()
        }
        return (
            Lookup(prefixes, slice_key)
            .onto(sliced)
            .withColumns(combined)
            .drop("_slice", *prefix_cols.values())
        )

    def number(self, df, order, output_col):
        sliced = self._in_slices(df, order)
        slice_key = [*self.keys, "_slice"]
        per_slice = sliced.groupBy(*slice_key).agg(
            count("*").alias("_n"), F.min("_row").alias("_first_row")
        )
        n_before = zeroifnull(
            F.sum("_n").over(_preceding_rows_window(self.keys, ["_slice"]))
        )
        offsets = Lookup(
            per_slice.select(
                *slice_key, (n_before - col("_first_row")).alias("_shift")
            ),
            slice_key,
        )
        return (
            offsets.onto(sliced)
            .withColumn(output_col, expr("_row + _shift + 1"))
            .drop("_slice", "_row", "_shift")
        )

    def choose(self, df, hash_col, tiebreakers, size_expr, output_col):
        # The hash prefix splits the n rows evenly into about sqrt(n) bins, whose cumulative counts locate the
        # sample cutoff. Only that bin is sorted, to find the last sampled row; the other rows are not shuffled.
        df = self.totals(df, n_rows=count("*"))
        sort_key = f"struct({', '.join([hash_col, *tiebreakers])})"
        binned = df.selectExpr(
            *self.keys,
            f"left({hash_col}, int(ceil(log(16, n_rows) / 2))) AS _bin",
            f"{sort_key} AS _last",
            f"least({size_expr}, n_rows) AS _quota",
        )
        bins = binned.groupBy(*self.keys, "_bin").agg(
            count("*").alias("_n"), F.max("_quota").alias("_quota")
        )
        n_before = zeroifnull(
            F.sum("_n").over(_preceding_rows_window(self.keys, ["_bin"]))
        )
        cutoff_bins = bins.withColumn("_left", col("_quota") - n_before).filter(
            "_left BETWEEN 1 AND _n"
        )
        candidates = Lookup(cutoff_bins.drop("_quota"), [*self.keys, "_bin"]).onto(
            binned
        )
        cutoffs = (
            SmallGroups(self.keys)
            .number(candidates, ["_last"], "_place")
            .filter("_place = _left")
        )
        with_cutoff = Lookup(cutoffs.select(*self.keys, "_last"), self.keys).onto(
            df, "left"
        )
        return with_cutoff.withColumn(
            output_col, expr(f"coalesce({sort_key} <= _last, false)")
        ).drop("_last")

    def rank(self, df, value_col, output_col):
        df = materialize(df)
        ranks = self._distribution(df, value_col).selectExpr(
            *self.keys, value_col, f"_n_lower + 1 AS {output_col}"
        )
        return balanced_join(df, ranks, [*self.keys, value_col], "left")

    def summarize(self, df, value_col, median_col, *aggregates):
        summary = (
            df.groupBy(*self.keys).agg(count("*").alias("_n"), *aggregates).drop("_n")
        )
        return self._medians(df, value_col, median_col).onto(summary, "left")

    def with_median(self, df, value_col, output_col):
        return self._medians(df, value_col, output_col).onto(df, "left")

    def _in_slices(self, df: DataFrame, order: Order) -> DataFrame:
        """Range-partition the groups into evenly sized slices, with consecutive `_row` ids within each slice.

        The range boundaries come from sampling, so the result is materialized before anything depends on them.
        """
        sorted_df = df.repartitionByRange(*self.keys, *order).sortWithinPartitions(
            *self.keys, *order
        )
        id_exprs = (
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
        return materialize(sorted_df.selectExpr("*", *id_exprs))

    def _distribution(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return each group's distinct non-null values, with the number of rows equal to and lower than each."""
        counts = (
            df.filter(isnotnull(value_col))
            .groupBy(*self.keys, value_col)
            .agg(count("*").alias("_n_equal"))
        )
        return self.preceding(
            counts, [value_col], _n_lower=RunningAggregate.sum("_n_equal")
        ).fillna({"_n_lower": 0})

    def _medians(self, df: DataFrame, value_col: str, output_col: str) -> Lookup:
        # `percentile_approx` has a rank error of at most 0.0001 n, so with 10,000 rows or more its bounds always
        # contain the median. Clamping values to the bounds preserves the median and leaves few distinct ones to sort.
        values = df.selectExpr(*self.keys, f"double({value_col}) AS _value")
        with_bounds = self.totals(
            values,
            _n=count("_value"),
            _bracket=percentile_approx("_value", [0.499, 0.501], 10_000),
        )
        clamped = with_bounds.withColumn(
            "_value",
            expr(
                "if(_n < 10000 OR _value IS NULL, _value, least(greatest(_value, _bracket[0]), _bracket[1]))"
            ),
        )
        distribution = LargeGroups([*self.keys, "_n"])._distribution(clamped, "_value")
        middle_values = distribution.filter(
            "_n_lower <= _n div 2 AND _n_lower + _n_equal > (_n - 1) div 2"
        )
        return Lookup(
            middle_values.groupBy(*self.keys).agg(avg("_value").alias(output_col)),
            self.keys,
        )


def _preceding_rows_window(keys: Sequence[str], order: Order):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
