"""Connected components within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from splitline.kernels.components import label_components
from splitline.operators.groups import GroupOperations, SmallGroups, apply_per_group
from splitline.operators.joins import balanced_join
from splitline.workspace import materialize


def connected_components(
    edges: DataFrame, key: Sequence[str], seed: int = 0
) -> DataFrame:
    """Label each `node` with its `component` id, given edges between distinct nodes `a` and `b`.

    A group with few edges is processed in one task. A large group is reduced by randomized contraction
    (Bögeholz, Brand and Todor, 2020) until it is small: every node merges into the neighbour with the
    lowest hash. This takes a logarithmic number of iterations, even on one long chain.
    """
    key = list(key)

    def label_nodes(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        if isinstance(group_ops, SmallGroups):
            schema = df.selectExpr(*key, "a AS node", "a AS component").schema
            return df.groupBy(*key).applyInArrow(
                lambda table: label_components(table, key), schema
            )

        adjacency = df.selectExpr(
            *key, "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = expr(
            f"min_by(neighbour, struct(xxhash64(neighbour, {seed}), neighbour)) AS merged"
        )
        node_mapping = materialize(adjacency.groupBy(*key, "node").agg(representative))
        for endpoint in ("a", "b"):
            endpoint_mapping = node_mapping.selectExpr(
                *key, f"node AS {endpoint}", f"merged AS new_{endpoint}"
            )
            df = balanced_join(materialize(df), endpoint_mapping, [*key, endpoint])
        contracted = df.selectExpr(
            *key, "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        ).filter("a <> b")
        components = connected_components(
            contracted.distinct(), key, seed + 1
        ).withColumnRenamed("node", "merged")
        labelled = balanced_join(node_mapping, components, [*key, "merged"], "left")
        return materialize(
            labelled.selectExpr(
                *key, "node", "coalesce(component, merged) AS component"
            )
        )

    return apply_per_group(edges.select(*key, "a", "b"), key, label_nodes)
