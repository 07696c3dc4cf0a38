"""Near-duplicate detection using SimHash, with an exact search for fingerprints within a small Hamming distance.

Fingerprints are deduplicated before the search, which runs over a single hierarchy of shared bit
patterns. Its lower nodes are Gray-order indexes inside tasks, and its upper nodes are Spark groups.

The bits are split into a ring of d + 1 blocks. If two codes differ in at most d bits, there is a rotation
in which the first n blocks contain fewer than n differences, for every n (Qin and Xiao, 2018). Each code
is therefore emitted once per rotation. The leading block must match exactly and serves as the node key,
and the index below it prunes using the cumulative distance budget. A node that is too large for one task
is split recursively on its remaining bits. Tasks return spanning trees rather than all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnull,
    lit,
    nvl,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from splitline.llm.documents import (
    ROW_KEY,
    row_key,
    unwrap_rows,
    join_row_results,
    wrap_rows,
)
from splitline.llm.kernels.gray_index import DistanceBudget, GrayIndex
from splitline.llm.kernels.simhashes import compute_simhashes
from splitline.llm.tasks import map_texts
from splitline.operators.components import connected_components
from splitline.operators.joins import Lookup, balanced_join
from splitline.workspace import materialize, materialize_with_metrics, get_row_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CODES_PER_TASK = 50_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`, after lowercasing A-Z.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles. Text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words returns 0.
    """
    return map_texts(
        coalesce(text, lit("")),
        lambda texts: compute_simhashes(texts, shingle_words, HASH_SEED),
        "long",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for every row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest ID in the connected component. Rows with a null ID are clustered like any other, but
    `component_id` is null only if every ID in the component is null.
    """
    return _assign_clusters(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per `cluster_near_duplicates` cluster, choosing one with the smallest `doc_id`."""
    is_first = "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first"
    cluster_members = (
        _assign_clusters(docs, shingle_words, max_distance)
        .filter("size > 1")
        .selectExpr(*ROW_KEY, is_first)
    )
    duplicates = (
        cluster_members.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, has_repeated_first=bool_or("is_first")
    )
    flagged = join_row_results(docs, duplicates)
    deduplicated = flagged.filter("is_first IS NULL")
    if metrics["has_repeated_first"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("is_first").dropDuplicates(ROW_KEY)
        )
    return unwrap_rows(deduplicated)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    codes_per_task: int = CODES_PER_TASK,
) -> DataFrame:
    """Return spanning edges (`a`, `b`) between distinct `fingerprint` values.

    The edges produce the same connected components as linking every pair within `max_distance` bits.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be from 0 to 15 bits")
    fingerprints = materialize(fingerprints)
    n_codes = get_row_count(fingerprints)
    ring = _BitBlockRing(64, max_distance)
    codes = fingerprints.selectExpr("fingerprint", "'' AS turns", "fingerprint AS code")
    edges = []
    while True:
        rotated_codes = ring.enter(codes)
        next_ring = _BitBlockRing(ring.free_bits - ring.block_bits, max_distance)
        should_split = (col("count") > codes_per_task) & lit(next_ring.block_bits > 0)
        oversized_nodes = Lookup(
            rotated_codes.groupBy("turns", "node").count().filter(should_split),
            ["turns", "node"],
        )
        edges.append(
            ring.search(
                oversized_nodes.onto(rotated_codes, "left_anti"),
                max(1, math.ceil(n_codes / codes_per_task)),
            )
        )
        if oversized_nodes.is_empty:
            return reduce(DataFrame.unionByName, edges).distinct()
        codes = materialize(oversized_nodes.onto(rotated_codes, "left_semi"))
        ring = next_ring
        n_codes = get_row_count(codes)


@dataclass(frozen=True)
class _BitBlockRing:
    """A ring of blocks over the lowest `free_bits` of a code. Higher bits are identical within a node."""

    free_bits: int
    max_distance: int

    @property
    def block_bits(self) -> int:
        return min(self.free_bits // (self.max_distance + 1), 32)

    def enter(self, codes: DataFrame) -> DataFrame:
        """Emit each `code` once per rotation, appending the rotation to `turns` and using the leading bits as `node`."""
        rotations = [
            struct(
                concat("turns", lit(f"{rotation:x}")).alias("turns"),
                self._turned(rotation).alias("code"),
            )
            for rotation in range(self.max_distance + 1)
        ]
        node = shiftrightunsigned("code", self.free_bits - self.block_bits)
        return codes.select("fingerprint", inline(array(*rotations))).withColumn(
            "node", node
        )

    def search(self, rotated_codes: DataFrame, n_groups: int) -> DataFrame:
        """Return spanning edges within each node. Small nodes share an index, whose top levels separate them."""
        distance_budget = self._allowance()

        def find_spanning_edges(members: pa.Table) -> pa.Table:
            index = GrayIndex(members["code"].to_numpy().view(np.uint64))
            fingerprints = members["fingerprint"].to_numpy()[index.order]
            roots = fingerprints[index.link(distance_budget)]
            return pa.table(
                {
                    "a": np.minimum(fingerprints, roots),
                    "b": np.maximum(fingerprints, roots),
                }
            ).filter(fingerprints != roots)

        group = pmod(xxhash64("node"), lit(n_groups)).alias("group")
        grouped = rotated_codes.select("turns", group, "code", "fingerprint").groupBy(
            "turns", "group"
        )
        return grouped.applyInArrow(find_spanning_edges, "a long, b long")

    def _blocks(self, start: int, stop: int) -> int:
        """Return the bitmask for blocks [`start`, `stop`), indexed from the most significant block."""
        return (1 << self.free_bits - start * self.block_bits) - (
            1 << self.free_bits - stop * self.block_bits
        )

    def _turned(self, rotation: int) -> Column:
        def apply_mask(mask: int) -> Column:
            return col("code").bitwiseAND(
                lit((mask + 2**63) % 2**64 - 2**63).cast("bigint")
            )

        n_blocks = self.max_distance + 1
        shifted_left = shiftleft(
            apply_mask(self._blocks(rotation, n_blocks)), rotation * self.block_bits
        )
        shifted_right = shiftrightunsigned(
            apply_mask(self._blocks(0, rotation)),
            (n_blocks - rotation) * self.block_bits,
        )
        return (
            apply_mask(~self._blocks(0, n_blocks))
            .bitwiseOR(shifted_left)
            .bitwiseOR(shifted_right)
        )

    def _allowance(self) -> DistanceBudget:
        fixed_mask = 2**64 - 2**self.free_bits
        prefix_budgets = [
            (fixed_mask | self._blocks(0, limit + 1), limit)
            for limit in range(self.max_distance)
        ]
        return [*prefix_budgets, (2**64 - 1, self.max_distance)]


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and `fingerprint`, with its cluster's `size` and the key of the cluster's `first` row."""
    fingerprints = materialize(
        wrap_rows(
            docs, **row_key(), fingerprint=simhash(col("text"), shingle_words)
        ).drop("row")
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        )
    )

    edges = build_similarity_edges(distinct_fingerprints, max_distance).withColumn(
        "corpus", lit(0)
    )
    components = connected_components(edges, ["corpus"]).selectExpr(
        "node AS fingerprint", "component"
    )
    with_components = Lookup(components, ["fingerprint"], large=balanced_join).onto(
        distinct_fingerprints, "left"
    )
    members = materialize(
        with_components.filter("component IS NOT NULL OR size > 1").withColumn(
            "component", nvl("component", "fingerprint")
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    clusters = Lookup(cluster_stats, ["component"], large=balanced_join).onto(
        members.select("fingerprint", "component")
    )
    clustered_rows = Lookup(clusters, ["fingerprint"], large=balanced_join).onto(
        fingerprints, "left"
    )
    return clustered_rows.withColumns(
        {"first": coalesce("first", sort_key), "size": coalesce("size", lit(1))}
    )
