"""Exact deduplication using most-significant-digit radix partitioning.

All documents start in one group. Each group is split on the next chunk of bytes until it has one member
or its texts are exhausted. Texts are compared byte for byte, so hash collisions cannot cause false matches.

Each split is a Spark aggregation followed by a skew-tolerant join, so groups can be of any size.
Most documents are unique after the first few bytes, and their remaining text is never shuffled. The chunk
size grows at each level, so even the longest duplicates need only a few levels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, substr, substring

from splitline.llm.documents import collapse_whitespace, text_or_empty, unwrap_rows
from splitline.operators.joins import Lookup, balanced_join
from splitline.workspace import materialize, releasing_shuffles, get_row_count

INITIAL_CHUNK_BYTES = 32
CHUNK_GROWTH_FACTOR = 16
MAX_CHUNK_BYTES = 16 << 20

Normalizer = Callable[[Column], Column]


def group_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = collapse_whitespace,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return `columns` for every row, plus its duplicate group's `keep_id` and `group_size` and a `kept` flag.

    Rows are grouped by their text after `normalize`, treating null as empty. Exactly one row per group is
    kept: the one with the smallest `doc_id`, with ties broken arbitrarily. A row with a null id is kept
    only if all ids in the group are null, in which case `keep_id` is null.
    """
    result_columns = {name: col(name) for name in ("keep_id", "group_size", "kept")}
    return unwrap_rows(
        _resolve_duplicate_groups(docs, normalize, columns), **result_columns
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = collapse_whitespace
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` marks as `kept`, unchanged."""
    return unwrap_rows(_resolve_duplicate_groups(docs, normalize, ["*"]).filter("kept"))


def _resolve_duplicate_groups(
    docs: DataFrame, normalize: Normalizer, columns: Sequence[Column | str]
) -> DataFrame:
    # `serial` distinguishes identical rows but is set on materialization, so duplicates never resolve at the first level.
    pending_df = docs.select(
        struct(*columns).alias("row"),
        "doc_id",
        lit(None).cast("bigint").alias("serial"),
        lit(0).cast("bigint").alias("group"),
        normalize(text_or_empty()).cast("binary").alias("rest"),
    )
    resolved_dfs = []
    chunk_bytes = INITIAL_CHUNK_BYTES
    with releasing_shuffles(docs.sparkSession):
        while not resolved_dfs or get_row_count(pending_df):
            split_df = _split_by_next_chunk(pending_df, chunk_bytes)
            is_pending = expr("size IS NOT NULL AND (serial IS NULL OR NOT has_ended)")
            resolved_dfs.append(
                split_df.filter(~is_pending).selectExpr(
                    "row",
                    "if(size IS NULL, doc_id, first_id) AS keep_id",
                    "coalesce(size, 1) AS group_size",
                    "size IS NULL OR serial <=> first_serial AS kept",
                )
            )
            next_level_exprs = (
                "monotonically_increasing_id() AS serial",
                "subgroup AS group",
                "rest",
            )
            pending_df = materialize(
                split_df.filter(is_pending).selectExpr(
                    "row", "doc_id", *next_level_exprs
                )
            )
            chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
    return reduce(DataFrame.unionByName, resolved_dfs)


def _split_by_next_chunk(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Consume the next `chunk_bytes` bytes of `rest` and join each row's `subgroup` stats (null for unique rows)."""
    chunked_df = df.withColumns(
        {
            "digit": substring("rest", 1, chunk_bytes),
            "rest": substr("rest", lit(chunk_bytes + 1)),
        }
    )
    subgroups_df = chunked_df.groupBy("group", "digit").agg(
        expr("count(*) AS size"),
        expr("min(doc_id) AS first_id"),
        expr("coalesce(min_by(serial, doc_id), min(serial)) AS first_serial"),
    )
    candidate_groups_df = subgroups_df.filter("size > 1").selectExpr(
        "*",
        f"length(digit) < {chunk_bytes} AS has_ended",
        "monotonically_increasing_id() AS subgroup",
    )
    if chunk_bytes == INITIAL_CHUNK_BYTES:
        return Lookup(
            candidate_groups_df, ["group", "digit"], large=balanced_join
        ).onto(chunked_df, "left")
    # At deeper levels the join keys are about as large as their source rows, so they are never broadcast.
    return balanced_join(
        chunked_df, materialize(candidate_groups_df), ["group", "digit"], "left"
    )
