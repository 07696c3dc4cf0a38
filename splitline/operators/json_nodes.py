"""Flatten arbitrarily nested JSON records into nodes.

Every value nested in a record is a *node*. Its *path* appends `/` and the key for each level, with `~`
and `/` escaped as in RFC 6901. All elements of an array share the path segment `/[]`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from splitline.functions.json_values import to_variant
from splitline.workspace import materialize, materialize_with_metrics, get_row_count

LEVELS_PER_PASS = 8
ITEMS_KEY = "[]"

TYPE_BITS = {
    name: 1 << i
    for i, name in enumerate(("array", "boolean", "null", "number", "object", "string"))
}
CONTAINER_TYPE_MASK = TYPE_BITS["array"] | TYPE_BITS["object"]
_SPARK_TYPE_NAMES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def summarize_nodes(
    records: DataFrame,
    carry: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    column: str = "record_json",
) -> DataFrame:
    """Apply `summarize` to all nodes of the JSON strings in `column`. It must not aggregate across paths.

    Each node has its record's pass-through `carry` columns, its `path` and a `TYPE_BITS` flag in `types`.
    Scalars also have a `value`: the JSON text, except that strings are unescaped with only a leading quote.

    Each pass traverses `LEVELS_PER_PASS` levels without materializing nodes. Deeper nesting takes more passes.
    """
    frontier = _root_nodes(records, carry, column)
    summaries = []
    while True:
        nodes = _expand_frontier(frontier, carry)
        # Give unexpanded nodes a null path, so the summary shows whether another pass is needed.
        marked = nodes.withColumn("path", expr("if(node IS NULL, path, NULL)")).drop(
            "node"
        )
        summary, metrics = materialize_with_metrics(
            summarize(marked), n_left=expr("count_if(path IS NULL)")
        )
        if not metrics["n_left"]:
            return reduce(DataFrame.unionByName, summaries, summary)
        summaries.append(summary.filter("path IS NOT NULL"))
        frontier = _materialize_frontier(nodes, carry)


def json_paths(
    records: DataFrame, carry: Sequence[str], column: str = "record_json"
) -> DataFrame:
    """Return one row per node with its `path`, `json_type` and, for scalars, `value_json`.

    Only containers nested too deeply for a pass are materialized, never the flattened nodes.
    """
    passes = [_expand_frontier(_root_nodes(records, carry, column), carry)]
    while get_row_count(frontier := _materialize_frontier(passes[-1], carry)):
        passes.append(_expand_frontier(frontier, carry))
    nodes = reduce(DataFrame.unionByName, passes).filter("node IS NULL")
    return nodes.selectExpr(
        *carry,
        "path",
        f"{type_names_sql()} AS json_type",
        f"{value_json_sql('value')} AS value_json",
    )


def type_names_sql() -> str:
    """Return SQL that decodes the `types` bitmask into comma-separated type names."""
    names = ", ".join(
        f"if(types & {bit} > 0, '{name}', NULL)" for name, bit in TYPE_BITS.items()
    )
    return f"concat_ws(',', {names})"


def json_quote_sql(text: str) -> str:
    """Return SQL that encodes `text` as a JSON string."""
    return f"to_json(cast({text} AS variant))"


def value_json_sql(value: str) -> str:
    """Return SQL that renders a node's `value` as JSON. Spark uses scientific notation sooner than JSON writers do."""
    return rf"""CASE WHEN startswith({value}, '"') THEN {json_quote_sql(f"substring({value}, 2)")}
                     WHEN {value} RLIKE 'E(-4|[7-9]|1[0-5])$'
                         THEN regexp_replace(string(cast({value} AS decimal(38, 21))), r'\.?0+$', '')
                     ELSE {value} END"""


def _root_nodes(records: DataFrame, carry: Sequence[str], column: str) -> DataFrame:
    return records.select(
        *carry, lit("").alias("path"), to_variant(column).alias("node")
    )


def _materialize_frontier(nodes: DataFrame, carry: Sequence[str]) -> DataFrame:
    return materialize(nodes.filter("node IS NOT NULL").select(*carry, "path", "node"))


def _expand_frontier(frontier: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Expand `frontier` by `LEVELS_PER_PASS` levels. Rows that still need expanding keep their `node`.

    At each level, a container emits one row per child, plus its own row alongside the first child.
    A node without children becomes a `leaf`. Fully expanded rows pass through the remaining levels.
    """
    carry_sql = "".join(f"`{column}`, " for column in carry)
    path_segment = (
        f"coalesce(replace(replace(child_key, '~', '~0'), '/', '~1'), '{ITEMS_KEY}')"
    )
    query = (
        "SELECT *, int(NULL) AS types, cast(NULL AS variant) AS leaf FROM {frontier}"
    )
    for _ in range(LEVELS_PER_PASS):
        query = f"""
            SELECT {carry_sql}
                   if(is_child, concat(path, '/', {path_segment}), path) AS path,
                   if(is_child, child, NULL) AS node,
                   CASE WHEN is_child OR child_no IS NULL THEN types
                        WHEN child_key IS NULL THEN {TYPE_BITS["array"]} ELSE {TYPE_BITS["object"]} END AS types,
                   if(child_no IS NULL, coalesce(node, leaf), NULL) AS leaf
            FROM ({query}), LATERAL variant_explode_outer(node) AS children (child_no, child_key, child)
            LATERAL VIEW explode(CASE WHEN child_no > 0 THEN array(true) WHEN child_no = 0 THEN array(false, true)
                                      ELSE array(false) END) AS is_child"""
    type_map = ", ".join(
        f"'{spark_name}', {TYPE_BITS[name]}"
        for spark_name, name in _SPARK_TYPE_NAMES.items()
    )
    leaf_type = f"coalesce(map({type_map})[substring_index(schema_of_variant(leaf), '<', 1)], {TYPE_BITS['number']})"
    value = f"""CASE WHEN types & {CONTAINER_TYPE_MASK} > 0 THEN NULL
                     WHEN types = {TYPE_BITS["string"]} THEN '"' || string(leaf)
                     ELSE coalesce(string(leaf), 'null') END"""
    expanded = frontier.sparkSession.sql(query, frontier=frontier)
    typed = expanded.withColumn("types", expr(f"coalesce(types, {leaf_type})"))
    return typed.selectExpr(
        *carry, "path", "types", f"{value} AS value", "node"
    ).filter("path <> ''")
