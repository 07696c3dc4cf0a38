"""Rebuild the version history of an athlete's document in a race by replaying issues on top of the export.

An issue's `data` is a patch with the same structure as the document. Objects are merged key by key,
other values are overwritten, and nulls are ignored. For example, a bib swap replaces the names and
the list of chips, while a time correction leaves the other fields of the reading unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)

from splitline.functions.patches import apply_issue
from splitline.model import GENERAL_RANKINGS
from splitline.operators.groups import (
    GroupOperations,
    RunningAggregate,
    top_n_per_group,
    apply_per_group,
)
from splitline.operators.joins import balanced_join
from splitline.sources.exports import ATHLETES, ISSUES
from splitline.workspace import materialize

VERSIONS_PER_CHUNK = 200

_DOCUMENT_KEY = ["race_id", "athlete_id"]
_ISSUE_METADATA_COLUMNS = ["issue_id", "issue_type", "event_id", "logged_at"]


def build_document_versions(
    athlete_records: DataFrame,
    issue_records: DataFrame,
    general_labels: Sequence[str] = GENERAL_RANKINGS,
    stretch: int = VERSIONS_PER_CHUNK,
) -> DataFrame:
    """Return one row per race, athlete and `version_no`: 0 for the export, then one per issue in time order.

    Identical issues are deduplicated. An athlete who has issues but no record in the race starts from a
    document containing only the id. Histories are replayed in parallel chunks of at most `stretch` versions,
    so that a placeholder athlete with millions of issues isn't processed by a single task.

    An issue's `outcome` is `applied`; `event_added` if it referenced an event missing from the document;
    `unplaced` if its entry changes have no target event; or `no_data`.
    """
    records = athlete_records.select(*_DOCUMENT_KEY, *ATHLETES.place, "record_json")
    deduped = top_n_per_group(records, _DOCUMENT_KEY, ATHLETES.place).filter(
        "athlete_id IS NOT NULL"
    )
    base_docs = materialize(
        deduped.selectExpr(*_DOCUMENT_KEY, "record_json AS base_json")
    )

    issues = materialize(_assign_version_numbers(issue_records)).selectExpr(
        "*", f"(version_no - 1) div {stretch} AS stretch"
    )
    sorted_issues = sort_array(
        collect_list(struct("version_no", *_ISSUE_METADATA_COLUMNS, "record_json"))
    )
    chunks = balanced_join(
        issues.groupBy(*_DOCUMENT_KEY, "stretch").agg(sorted_issues.alias("issues")),
        base_docs,
        _DOCUMENT_KEY,
        "left",
    )
    chunks = chunks.join(
        _compact_earlier_issues(issues, stretch), [*_DOCUMENT_KEY, "stretch"], "left"
    )

    initial_doc = (
        "parse_json(coalesce(base_json, to_json(named_struct('id', athlete_id))))"
    )
    next_state = apply_issue(
        "element_at(states, -1).document", "issue", "general_labels"
    )
    history = f"""aggregate(
        transform(coalesce(earlier.record_json, array()) || issues.record_json, text -> parse_json(text)),
        array(struct({initial_doc} AS document, string(NULL) AS outcome)),
        (states, issue) -> states || array({next_state})
    )"""
    versions = f"zip_with(issues, slice({history}, -size(issues), size(issues)), (issue, state) -> (issue, state))"
    replayed = chunks.withColumn(
        "general_labels", lit(list(general_labels))
    ).selectExpr(*_DOCUMENT_KEY, f"inline({versions})")
    serialized = replayed.selectExpr(
        *_DOCUMENT_KEY,
        "issue.*",
        "state.outcome",
        "to_json(state.document) AS document_json",
    )
    base_versions = base_docs.selectExpr(
        *_DOCUMENT_KEY, "0L AS version_no", "base_json AS document_json"
    )
    return serialized.drop("record_json").unionByName(
        base_versions, allowMissingColumns=True
    )


def _assign_version_numbers(issue_records: DataFrame) -> DataFrame:
    """Deduplicate issues and add `version_no`, the document's `n_versions`, and `shape`, a hash of the patch schema."""
    schema_hash = """md5(to_json(struct(
        variant_get(record, '$.event'),
        schema_of_variant(variant_get(record, '$.data')),
        transform(try_variant_get(record, '$.data.events', 'array<variant>'), change -> schema_of_variant(change))
    ))) AS shape"""
    issues = issue_records.selectExpr(
        *_DOCUMENT_KEY,
        *_ISSUE_METADATA_COLUMNS,
        *ISSUES.place,
        "record_json",
        schema_hash,
    )
    deduped = top_n_per_group(
        issues, [*_DOCUMENT_KEY, "record_json"], ISSUES.place
    ).filter("athlete_id IS NOT NULL")

    def add_version_columns(df: DataFrame, groups: GroupOperations) -> DataFrame:
        return groups.number(
            groups.totals(df, n_versions=count("*")),
            ["logged_at", *ISSUES.place],
            "version_no",
        )

    return apply_per_group(deduped, _DOCUMENT_KEY, add_version_columns)


def _compact_earlier_issues(issues: DataFrame, stretch: int) -> DataFrame:
    """For each chunk after the first, collect the `earlier` issues needed to rebuild its starting document.

    An issue overwrites every field set by an earlier issue with the same `shape`, so the latest per shape is
    enough. The first is also kept, because it may have added an event that later issues modified.
    """
    long_histories = issues.filter(f"n_versions > {stretch}")
    last_per_shape = top_n_per_group(
        long_histories, [*_DOCUMENT_KEY, "shape", "stretch"], [desc("version_no")]
    )
    superseded = apply_per_group(
        last_per_shape,
        [*_DOCUMENT_KEY, "shape"],
        lambda df, groups: groups.preceding(
            df, [desc("stretch")], superseded_in=RunningAggregate.min("stretch")
        ),
    )
    first_per_shape = top_n_per_group(
        long_histories, [*_DOCUMENT_KEY, "shape"], ["version_no"]
    )
    return (
        superseded.unionByName(first_per_shape, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"coalesce(superseded_in, (n_versions - 1) div {stretch}) AS last_stretch",
        )
        .filter("stretch < last_stretch")
        .withColumn("stretch", expr("explode(sequence(stretch + 1, last_stretch))"))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(
            expr("sort_array(collect_list(struct(version_no, record_json))) AS earlier")
        )
    )
