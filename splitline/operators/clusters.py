"""K-means clustering of pacing profiles (Lloyd, 1982).

Clusters are initialized as equal-sized buckets ordered by the first segment's share, and iterations can only improve
them. Initialization is deterministic, so unlike random sampling the result doesn't depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from splitline.model import ENTRY_KEY
from splitline.operators.groups import add_global_row_number
from splitline.workspace import materialize, get_row_count

CONVERGENCE_FRACTION = 0.005
MAX_ITERATIONS = 200
# Floating-point sums vary in their last digits with row order, so centroids are rounded to remove that noise.
_CENTRE_DECIMALS = 12

Centres = dict[int, Sequence[float]]


@dataclass(frozen=True)
class Clusters:
    """K-means clustering result.

    `members` holds each entry's `cluster_no` and `centre_distance`. `centres` holds each cluster's size and mean
    shares.
    """

    members: DataFrame
    centres: DataFrame


def cluster_profiles(matrix: DataFrame, columns: Sequence[str], k: int = 4) -> Clusters:
    """Cluster rows whose `columns` are all positive, using each column's share of the row total as a feature."""
    features = [f"{column}_share" for column in columns]
    total_expr = " + ".join(columns)
    profiles = matrix.filter(
        " AND ".join(f"{column} > 0" for column in columns)
    ).selectExpr(
        *ENTRY_KEY,
        *(
            f"{column} / ({total_expr}) AS {feature}"
            for column, feature in zip(columns, features)
        ),
    )
    profiles = materialize(profiles)
    n_profiles = get_row_count(profiles)
    profiles = add_global_row_number(profiles, [features[0], *ENTRY_KEY], "place")

    cluster_expr = f"int((place - 1) * {k} div {max(n_profiles, 1)})"
    centroids, _ = _update_centres(profiles, features, cluster_expr, cluster_expr)
    for _ in range(MAX_ITERATIONS):
        reseeded_centroids = _reseed_empty_clusters(profiles, features, centroids, k)
        nearest_expr = _nearest_cluster(features, reseeded_centroids)
        new_centroids, n_reassigned = _update_centres(
            profiles, features, cluster_expr, nearest_expr
        )
        if (
            reseeded_centroids == centroids
            and n_reassigned <= CONVERGENCE_FRACTION * n_profiles
        ):
            break
        cluster_expr = nearest_expr
        centroids = new_centroids
    else:
        raise RuntimeError(
            f"The clusters did not settle in {MAX_ITERATIONS} iterations"
        )

    assigned = profiles.selectExpr("*", f"{cluster_expr} AS cluster_no")
    distance_expr = f"sqrt(get({_squared_distances(features, centroids)}, cluster_no)) AS centre_distance"
    means = (avg(feature).alias(feature) for feature in features)
    return Clusters(
        members=assigned.selectExpr(*ENTRY_KEY, "cluster_no", distance_expr),
        centres=assigned.groupBy("cluster_no").agg(
            count("*").alias("n_entries"), *means
        ),
    )


def _update_centres(
    profiles: DataFrame, features: Sequence[str], old_expr: str, new_expr: str
) -> tuple[Centres, int]:
    """Return the centroids for the assignment `new_expr` and the number of reassigned rows. Collects up to k rows."""
    centroid_sql = ", ".join(
        f"round(avg({feature}), {_CENTRE_DECIMALS})" for feature in features
    )
    rows = (
        profiles.selectExpr(*features, f"{old_expr} AS before", f"{new_expr} AS after")
        .groupBy("after")
        .agg(
            expr(f"array({centroid_sql}) AS centre"),
            expr("count_if(before <> after) AS n_moved"),
        )
        .collect()
    )
    return {row.after: row.centre for row in rows}, sum(row.n_moved for row in rows)


def _reseed_empty_clusters(
    profiles: DataFrame, features: Sequence[str], centroids: Centres, k: int
) -> Centres:
    """Reseed each empty cluster with the profile furthest from its nearest centroid, unless all lie on a centroid."""
    centroids = dict(centroids)
    for cluster_no in sorted(set(range(k)) - set(centroids)):
        dist_expr = (
            f"array_min({_squared_distances(features, centroids)}) AS remoteness"
        )
        furthest = profiles.selectExpr(
            f"max(struct({dist_expr}, array({', '.join(features)}) AS profile))"
        ).first()[0]
        if furthest is not None and furthest.remoteness > 10.0 ** (
            2 - 2 * _CENTRE_DECIMALS
        ):
            centroids[cluster_no] = furthest.profile
    return centroids


def _squared_distances(features: Sequence[str], centroids: Centres) -> str:
    """Build SQL for an array of squared distances indexed by cluster number, with infinity for empty clusters."""
    distances = ["double('inf')"] * (max(centroids, default=0) + 1)
    for cluster_no, centroid in centroids.items():
        distances[cluster_no] = " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(features, centroid)
        )
    return f"array({', '.join(distances)})"


def _nearest_cluster(features: Sequence[str], centroids: Centres) -> str:
    distances = _squared_distances(features, centroids)
    return f"int(array_position({distances}, array_min({distances}))) - 1"
