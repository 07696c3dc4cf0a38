"""Z-score standardization within groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from splitline.operators.groups import GroupOperations

_MOMENTS = ("avg", "stddev_pop", "min", "max")


def standardize(df: DataFrame, groups: GroupOperations, width: int) -> DataFrame:
    """Compute element-wise z-scores of the `seconds` array (at most `width` elements) within each group.

    Adds the arrays `z`, `means` and `scales`. Nulls are excluded from the statistics and stay null. The scale
    is the population standard deviation, or 1 where all values are equal.
    """
    moments = _moment_aggregates(width)
    with_stats = (
        groups.totals(df, **moments).withColumns(_scaling_columns(width)).drop(*moments)
    )
    return with_stats.withColumn("z", z_scores())


def fit_pool_scaling(df: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Return one row per group with the `means` and `scales` that `standardize` uses, for scaling other data."""
    stats = df.groupBy(*keys).agg(
        *(moment.alias(name) for name, moment in _moment_aggregates(width).items())
    )
    return stats.withColumns(_scaling_columns(width)).select(*keys, "means", "scales")


def z_scores() -> Column:
    """Standardize the `seconds` array using the `means` and `scales` columns."""
    return expr("transform(seconds, (value, i) -> (value - means[i]) / scales[i])")


def unstandardize(z: Column, mean: Column, scale: Column) -> Column:
    """Convert a z-score back to seconds."""
    return z * scale + mean


def _moment_aggregates(width: int) -> dict[str, Column]:
    return {
        f"_{moment}_{i}": expr(f"{moment}(get(seconds, {i}))")
        for i in range(width)
        for moment in _MOMENTS
    }


def _scaling_columns(width: int) -> dict[str, Column]:
    means = ", ".join(
        f"if(_min_{i} < _max_{i}, _avg_{i}, _min_{i})" for i in range(width)
    )
    scales = ", ".join(
        f"if(_min_{i} < _max_{i}, _stddev_pop_{i}, 1D)" for i in range(width)
    )
    return {"means": expr(f"array({means})"), "scales": expr(f"array({scales})")}
