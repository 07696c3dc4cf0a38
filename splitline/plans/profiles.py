"""Profile the schema and values of the exports by JSON path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
)

from splitline.operators import inventory
from splitline.operators.json_nodes import summarize_nodes
from splitline.operators.json_profile import (
    MAX_VALUES,
    describe_profile,
    json_profile,
    path_types,
    detect_schema_drift,
    render_profile,
)
from splitline.plans.inputs import read_export_contents
from splitline.sources.exports import (
    ATHLETES,
    CHUNK_KEY,
    ISSUES,
    repartition_into_chunks,
    select_records,
    unparseable_records,
)
from splitline.sources.sinks import (
    resolve_output_folder,
    replace_text_files,
    write_table,
)
from splitline.workspace import materialize, run_concurrently

# Profile file name template, formatted with the race ID and export kind.
PROFILE_FILE_NAME = "%s_structure_%s.json"
# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error below 1%.
SKETCH_BITS = 14

_RACE_KIND_KEY = ["race_id", "kind"]
_RECORD_POSITION_COLUMNS = ["pos", "inner_pos"]


def json_path_profile(
    spark: SparkSession, data_dir: str, max_values: int = MAX_VALUES
) -> DataFrame:
    """List every JSON path in each race's exports, with its types, conflicts and up to `max_values` distinct values."""
    profile = json_profile(
        _read_chunked_records(spark, data_dir),
        _RACE_KIND_KEY,
        CHUNK_KEY,
        _RECORD_POSITION_COLUMNS,
        max_values,
    )
    return describe_profile(profile, max_values).drop("types", "values")


def structure_profile_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Build a nested JSON profile of record structure and values for each race and export kind.

    Writes each profile to `profiles/<race_id>_structure_<kind>.json`, plus the tables `races_without_issues`
    and `unparsed_records`. Issues are profiled only for races whose athletes could be loaded. On a rerun,
    files for profiles that no longer exist are overwritten with `null`.
    """
    folder = resolve_output_folder(spark, data_dir, out_dir)
    contents = materialize(read_export_contents(spark, data_dir))
    races, profile, _ = run_concurrently(
        spark,
        [
            lambda: materialize(
                inventory.list_loadable_races(
                    inventory.pair_race_files(inventory.file_inventory(contents))
                )
            ),
            lambda: json_profile(
                repartition_into_chunks(select_records(contents)),
                _RACE_KIND_KEY,
                CHUNK_KEY,
                _RECORD_POSITION_COLUMNS,
                max_values,
            ),
            lambda: write_table(
                unparseable_records(contents), folder, "unparsed_records"
            ),
        ],
    )
    kinds_expr = f"array_compact(array('{ATHLETES.kind}', if(n_issue_files > 0, '{ISSUES.kind}', NULL)))"
    rendered = render_profile(describe_profile(profile, max_values), _RACE_KIND_KEY)
    expected_keys = races.selectExpr("race_id", f"explode({kinds_expr}) AS kind")
    documents = materialize(
        expected_keys.join(rendered, _RACE_KIND_KEY, "left").fillna(
            {"profile_json": "{}"}
        )
    )

    profile_files = documents.withColumn(
        "file_name", format_string(PROFILE_FILE_NAME, *_RACE_KIND_KEY)
    )
    replace_text_files(
        profile_files.withColumnRenamed("profile_json", "text"),
        f"{folder}/profiles",
        blank="null",
    )
    write_table(inventory.races_without_issues(races), folder, "races_without_issues")
    return documents


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where a race's export drifts from the usual schema: missing paths, rare paths and type mismatches."""
    return detect_schema_drift(
        path_types(_read_chunked_records(spark, data_dir), _RACE_KIND_KEY)
    )


def approx_path_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values at each JSON path across all races. Only sketches are shuffled."""

    def estimate_cardinality(nodes: DataFrame) -> DataFrame:
        estimate = hll_sketch_estimate(hll_sketch_agg("value", SKETCH_BITS))
        return nodes.groupBy("kind", "path").agg(
            count("value").alias("n_scalars"), estimate.alias("estimate")
        )

    path_stats = summarize_nodes(
        _read_chunked_records(spark, data_dir), ["kind"], estimate_cardinality
    )
    return path_stats.filter("n_scalars > 0").selectExpr(
        "kind",
        "path",
        "n_scalars",
        "least(greatest(estimate, 1), n_scalars) AS approx_distinct",
    )


def _read_chunked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_into_chunks(
        select_records(read_export_contents(spark, data_dir))
    )
