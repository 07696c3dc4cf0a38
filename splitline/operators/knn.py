"""K-nearest-neighbour (KNN) imputation (Troyanskaya et al., 2001).

Each row has three arrays: `seconds`, its observed values; `z`, the standardized values used to
compute distances; and `wanted`, the positions to impute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, nanvl, size

from splitline.kernels.neighbours import DISTANCE_DECIMALS
from splitline.model import ENTRY_KEY
from splitline.operators.groups import GroupOperations, SmallGroups, apply_per_group
from splitline.operators.scaling import standardize
from splitline.operators.tiles import DonorIndex, search_groups
from splitline.workspace import materialize, get_row_count, get_partitions_for_rows

UNIFORM = "uniform"
DISTANCE = "distance"
WEIGHTINGS = (UNIFORM, DISTANCE)
DEFAULT_K = 5
MAX_APPROXIMATE_TILE_ROWS = 3000

_ZERO_DISTANCE = 0.5 * 10.0**-DISTANCE_DECIMALS


def nearest_donors(
    df: DataFrame,
    pools: GroupOperations,
    k: int,
    carry: Sequence[str] = (),
    rescale: bool = True,
) -> DataFrame:
    """Return one row per cell to impute: its pool, entry, `carry` columns, `position` and up to `k` ranked `donors`.

    A donor is any row in the pool with a value at the target position and another observed position in
    common with the recipient. Distance is Euclidean over the C positions observed in both rows. With
    `rescale`, the squared distance is multiplied by P / C to extrapolate to all P positions (Dixon, 1979).
    The search is exact, and ties to nine decimal places are broken by entry key.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    carry = list(dict.fromkeys([*pools.keys, *ENTRY_KEY, *carry]))
    if isinstance(pools, SmallGroups):
        return search_groups(df, pools.keys, k, carry, rescale)
    df = materialize(df.select(*carry, "z", "seconds", "wanted"))
    return DonorIndex(df, pools.keys, k, rescale, receivers=df).search(df, carry)


def find_approximate_donors(
    df: DataFrame, keys: Sequence[str], k: int, slack: float
) -> DataFrame:
    """Approximate `nearest_donors` at any input size by pruning tiles with `slack` (see `DonorIndex.search`).

    Tiling determines which donors are missed, so tile size depends only on the row count, not on configuration.
    """
    carry = list(dict.fromkeys([*keys, *ENTRY_KEY]))
    df = materialize(df.select(*carry, "z", "seconds", "wanted"))
    tile_rows = min(math.isqrt(get_row_count(df)) + 1, MAX_APPROXIMATE_TILE_ROWS)
    return DonorIndex(df, keys, k, tile_rows=tile_rows, receivers=df).search(
        df, carry, slack
    )


def donor_mean(donors: str, weights: str) -> Column:
    """Return the uniform or inverse-distance weighted mean of the seconds in `donors`, or null if the array is empty.

    With inverse-distance weighting, any donors at distance zero share all the weight.
    """
    if weights not in WEIGHTINGS:
        raise ValueError(f"weights must be one of {WEIGHTINGS}, not {weights!r}")
    weight = "1D"
    if weights == DISTANCE:
        weight = f"if({donors}[0].distance < {_ZERO_DISTANCE}, double(d.distance < {_ZERO_DISTANCE}), 1 / d.distance)"
    return expr(
        f"""try_divide(aggregate({donors}, 0D, (total, d) -> total + {weight} * d.seconds),
                       aggregate({donors}, 0D, (total, d) -> total + {weight}))"""
    )


def explode_donors(cells: DataFrame, *columns: str) -> DataFrame:
    """Return one row per cell and donor: `columns`, a 1-based `donor_rank`, and the donor's key, time and distance."""
    return cells.selectExpr(
        *columns, "posexplode(donors) AS (place, donor)"
    ).selectExpr(
        *columns,
        "place + 1 AS donor_rank",
        *(f"donor.{name} AS donor_{name}" for name in ENTRY_KEY),
        "donor.seconds AS donor_sec",
        f"round(donor.distance, {DISTANCE_DECIMALS}) AS distance",
    )


def missing_positions() -> Column:
    """Return the positions at which `seconds` is null."""
    return expr(
        "array_compact(transform(seconds, (value, i) -> if(value IS NULL, i, NULL)))"
    )


def estimate_missing_values(
    df: DataFrame,
    by: Sequence[str],
    n_features: int,
    k: int = DEFAULT_K,
    weights: str = DISTANCE,
) -> DataFrame:
    """Return one row per missing value in the `seconds` array: its entry, `position`, `n_donors` and `imputed_sec`.

    Each donor pool defined by `by` is standardized and searched independently. A cell without donors falls back
    to the pool mean, or stays null if the pool has no value at that position. Estimates use only observed values.
    """

    def search_pools(pool_df: DataFrame, pools: GroupOperations) -> DataFrame:
        scaled = standardize(pool_df, pools, n_features).withColumn(
            "wanted", missing_positions()
        )
        return nearest_donors(scaled, pools, k, carry=["means"])

    df, by = ensure_pool_keys(df, by)
    estimate = coalesce(donor_mean("donors", weights), get("means", "position"))
    return apply_per_group(df, by, search_pools, row_weight=n_features).select(
        *ENTRY_KEY,
        "position",
        size("donors").alias("n_donors"),
        estimate.alias("imputed_sec"),
    )


def collect_imputations_by_entry(estimates: DataFrame) -> DataFrame:
    """Aggregate the output of `estimate_missing_values` into one `fills` map per entry, from position to seconds."""
    imputations = expr(
        "map_from_entries(collect_list(struct(position, imputed_sec))) AS fills"
    )
    return estimates.groupBy(*ENTRY_KEY).agg(imputations)


def knn_impute(
    matrix: DataFrame,
    columns: Sequence[str],
    k: int = DEFAULT_K,
    weights: str = DISTANCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Impute null and NaN values in `columns` of a matrix with one row per entry. Observed values are unchanged."""
    observed = (nanvl(col(column).cast("double"), lit(None)) for column in columns)
    df = materialize(matrix.withColumn("seconds", array(*observed)))
    # The join sorts the whole matrix, so size the partitions by row count rather than compressed bytes.
    n_partitions = get_partitions_for_rows(df.sparkSession, get_row_count(df))
    imputations = collect_imputations_by_entry(
        estimate_missing_values(df, by, len(columns), k, weights).repartition(
            n_partitions, *ENTRY_KEY
        )
    )
    imputed_columns = {
        column: expr(f"coalesce(seconds[{i}], fills[{i}])")
        for i, column in enumerate(columns)
    }
    joined = df.repartition(n_partitions, *ENTRY_KEY).join(
        imputations, ENTRY_KEY, "left"
    )
    return joined.withColumns(imputed_columns).select(*matrix.columns)


def ensure_pool_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return `df` and its donor pool keys, adding a constant `pool` key if `by` is empty."""
    return (df, list(by)) if by else (df.withColumn("pool", lit("all")), ["pool"])
