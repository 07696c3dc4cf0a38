"""Schema and value profiling for JSON records.

A profile aggregates the nodes at each path. Profiles are independent of record order and can be
merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from splitline.operators.groups import (
    GroupOperations,
    SmallGroups,
    top_n_per_group,
    apply_per_group,
)
from splitline.operators.joins import null_safe_join, salted_join
from splitline.operators.json_nodes import (
    CONTAINER_TYPE_MASK,
    ITEMS_KEY,
    TYPE_BITS,
    json_quote_sql,
    summarize_nodes,
    type_names_sql,
    value_json_sql,
)
from splitline.workspace import materialize

MAX_VALUES = 50

# Placeholders in a rendered profile for paths with too many distinct values, or with both scalars and containers.
OVERFLOW_MARKER = "*"
CONFLICT_MARKER = "*|dict_or_list"


def path_types(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and path, with the observed type names in `json_types`."""
    masks = summarize_nodes(
        records,
        by,
        lambda nodes: nodes.groupBy(*by, "path").agg(bit_or("types").alias("types")),
    )
    return masks.selectExpr(*by, "path", f"{type_names_sql()} AS json_types")


def json_profile(
    records: DataFrame,
    by: Sequence[str],
    chunk_key: Sequence[str],
    record_key: Sequence[str],
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Profile each group and path: `n_nodes`, `n_records`, the observed `types` and up to `max_values` + 1 `values`.

    `chunk_key` must split the records into chunks of bounded size, and `record_key` must be unique
    within a chunk. Each chunk is profiled separately before merging. If the records are partitioned by
    chunk, nodes are never shuffled.
    """

    def profile_chunks(nodes: DataFrame) -> DataFrame:
        keys = [*dict.fromkeys([*chunk_key, *by]), "path"]
        # Paths share long prefixes, so lead with a hash to avoid most string comparisons during the sort.
        return nodes.groupBy(xxhash64(*keys).alias("key_hash"), *keys).agg(
            expr("bit_or(types) AS types"),
            expr("count(*) AS n_nodes"),
            expr("size(collect_set(record_id)) AS n_records"),
            expr(f"slice(collect_set(value), 1, {max_values + 1}) AS values"),
        )

    with_ids = records.withColumn("record_id", concat_ws(",", *record_key))
    chunk_profiles = summarize_nodes(
        with_ids, [*dict.fromkeys([*chunk_key, *by]), "record_id"], profile_chunks
    )
    return merge_profiles(chunk_profiles, by, ["n_nodes", "n_records"], max_values)


def merge_profiles(
    profiles: DataFrame,
    by: Sequence[str],
    counts: Sequence[str],
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Merge profiles into one row per group and path, summing the `counts` columns."""
    keys = [*by, "path"]
    totals = [
        expr("bit_or(types) AS types"),
        *(expr(f"sum({name}) AS {name}") for name in counts),
    ]

    def merge(df: DataFrame, groups: GroupOperations) -> DataFrame:
        if isinstance(groups, SmallGroups):
            values = expr(
                f"slice(array_distinct(flatten(collect_list(values))), 1, {max_values + 1}) AS values"
            )
            return df.groupBy(*keys).agg(*totals, values)
        return null_safe_join(
            df.groupBy(*keys).agg(*totals),
            capped_value_sets(df, keys, max_values + 1),
            keys,
        )

    return apply_per_group(profiles, keys, merge)


def capped_value_sets(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Collect up to `limit` distinct elements of the `values` arrays per key, applying the limit before collecting."""
    distinct = df.select(*keys, explode_outer("values").alias("value")).distinct()
    limited = top_n_per_group(distinct, keys, [asc_nulls_last("value")], limit)
    return limited.groupBy(*keys).agg(collect_list("value").alias("values"))


def describe_profile(profile: DataFrame, max_values: int = MAX_VALUES) -> DataFrame:
    """Add the human-readable columns `json_types`, `has_conflict`, `has_overflow` and `values_json`."""
    values_json = f"'[' || array_join(sort_array(transform(values, v -> {value_json_sql('v')})), ',') || ']'"
    return profile.selectExpr(
        "*",
        f"{type_names_sql()} AS json_types",
        f"types & {CONTAINER_TYPE_MASK} NOT IN (0, types) AS has_conflict",
        f"size(values) > {max_values} AS has_overflow",
        f"if(size(values) > {max_values}, NULL, {values_json}) AS values_json",
    )


def render_profile(described_profile: DataFrame, by: Sequence[str]) -> DataFrame:
    """Render each group's profile as `profile_json`, a compact nested JSON document with sorted keys.

    Sorting the paths by their keys puts them in document order. Each path contributes one JSON
    fragment, and the depth of the next path determines how many objects to close after it.
    """
    leaf = f"""CASE WHEN has_conflict THEN '"{CONFLICT_MARKER}"'
                    WHEN has_overflow THEN '"{OVERFLOW_MARKER}"'
                    WHEN types & {CONTAINER_TYPE_MASK} = 0 THEN values_json
                    ELSE '{{}}' END"""
    grouped = described_profile.groupBy(*by).agg(
        expr(f"collect_list(struct(path, {leaf} AS leaf)) AS seen"),
        expr(
            f"collect_list(if(types & {TYPE_BITS['array']} > 0, path || '/{ITEMS_KEY}', NULL)) AS item_paths"
        ),
        expr("collect_list(if(has_conflict, path || '/', NULL)) AS hidden"),
    )
    empty_array_paths = "transform(array_except(item_paths, seen.path), p -> struct(p AS path, '{}' AS leaf))"
    visible = f"filter(seen || {empty_array_paths}, p -> NOT exists(hidden, prefix -> startswith(p.path, prefix)))"
    keys = "transform(split(substring(p.path, 2), '/'), key -> replace(replace(key, '~1', '/'), '~0', '~'))"
    ordered = grouped.selectExpr(
        *by,
        f"sort_array(transform({visible}, p -> struct({keys} AS keys, p.leaf))) AS places",
    )
    next_depth = "coalesce(array_size(get(places, i + 1).keys), 0)"
    fragment = f"""{json_quote_sql("element_at(p.keys, -1)")} || ':' || if(
        {next_depth} > size(p.keys), '{{',
        p.leaf || repeat('}}', size(p.keys) - {next_depth}) || if({next_depth} > 0, ',', ''))"""
    return ordered.selectExpr(
        *by,
        f"'{{' || array_join(transform(places, (p, i) -> {fragment}), '') AS profile_json",
    )


def detect_schema_drift(paths: DataFrame) -> DataFrame:
    """Compare each race's `path_types` with the majority of races and report `missing`, `rare` or `retyped` paths."""
    races = paths.select("race_id", "kind").distinct()
    type_counts = paths.groupBy("kind", "path", "json_types").count()
    baseline = type_counts.groupBy("kind", "path").agg(
        expr("min_by(json_types, struct(-count, json_types)) AS usual_types"),
        expr("sum(count) AS n_races_with_path"),
    )
    baseline = salted_join(
        baseline, races.groupBy("kind").agg(count("*").alias("n_races")), ["kind"]
    )
    baseline = materialize(
        baseline.selectExpr("*", "2 * n_races_with_path > n_races AS is_usual")
    )

    # Each expected path occurs in more than half of the races, so this is less than twice the size of the profile.
    expected = salted_join(races, baseline.filter("is_usual"), ["kind"])
    missing = expected.join(paths, ["race_id", "kind", "path"], "left_anti").withColumn(
        "drift", lit("missing")
    )
    types_differ = "array_remove(split(json_types, ','), 'null') <> array_remove(split(usual_types, ','), 'null')"
    return (
        salted_join(paths, baseline, ["kind", "path"])
        .filter(f"NOT is_usual OR {types_differ}")
        .selectExpr("*", "if(is_usual, 'retyped', 'rare') AS drift")
        .unionByName(missing, allowMissingColumns=True)
        .select(
            "race_id",
            "kind",
            "path",
            "drift",
            "json_types",
            "usual_types",
            "n_races_with_path",
            "n_races",
        )
    )
