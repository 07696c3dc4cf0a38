from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from splitline.kernels.components import union_components
from splitline.llm.jobs import simhash_components
from splitline.llm.kernels.gray_index import GrayIndex, gray_rank
from splitline.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    cluster_near_duplicates,
)
from tests.builders import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, get_sample_dir


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_cluster_roots(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    roots = np.arange(len(fingerprints))
    while (
        (min_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1))
        != roots
    ).any():
        roots = min_roots
    return roots.tolist()


def reference_simhash_clusters(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_cluster_roots(np.array(fingerprints, np.uint64), 4)
    return [
        (row[0], fingerprint, rows[root][0], roots.count(root))
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def generate_near_duplicate_hashes(n: int, max_flips: int) -> np.ndarray:
    """Generate hashes, most a few bits from an earlier one, so many pairs lie at the Hamming distance threshold."""
    rng = random.Random(max_flips)
    fingerprints = [0, 2**64 - 1]
    for _ in range(n):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.randint(max(max_flips - 2, 1), max_flips)
            )
        )
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(1).integers(0, 2**64, 100, dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


def test_each_fingerprint_bit_is_stored_in_exactly_one_ancestor_node():
    index = GrayIndex(generate_near_duplicate_hashes(500, 5))
    paths = [
        (level, np.arange(len(index.codes)) // level.span) for level in index.levels
    ]
    assert (sum(level.masks[nodes] for level, nodes in paths) == 2**64 - 1).all()
    assert (
        sum(level.masks[nodes] & level.patterns[nodes] for level, nodes in paths)
        == index.codes
    ).all()
    assert np.bitwise_count(index.levels[0].masks).mean() < 32


def test_index_clusters_match_brute_force():
    index = GrayIndex(generate_near_duplicate_hashes(3000, 5))
    assert index.link([(2**64 - 1, 4)]).tolist() == reference_cluster_roots(
        index.codes, 4
    )


def test_links_dense_cluster_without_enumerating_pairs():
    assert (
        not GrayIndex(np.arange(1 << 17, dtype=np.uint64)).link([(2**64 - 1, 4)]).any()
    )


@pytest.mark.parametrize(
    ("max_distance", "codes_per_task"),
    [(4, 50_000), (4, 40), (1, 100), (7, 50_000), (0, 10)],
)
def test_similarity_edge_components_match_brute_force(
    spark, max_distance, codes_per_task
):
    fingerprints = generate_near_duplicate_hashes(1500, max_distance + 1)
    fingerprints_df = create_dataframe(
        spark,
        "fingerprint bigint",
        [(fingerprint,) for fingerprint in fingerprints.view(np.int64).tolist()],
    )
    edges = build_similarity_edges(
        fingerprints_df, max_distance, codes_per_task
    ).toArrow()
    a, b = (
        np.searchsorted(fingerprints, edges[endpoint].to_numpy().view(np.uint64))
        for endpoint in "ab"
    )
    assert union_components(
        np.arange(len(fingerprints)), a, b
    ).tolist() == reference_cluster_roots(fingerprints, max_distance)


def test_job_clusters_match_brute_force(spark):
    expected = [
        (i, f"{fingerprint:016x}", *rest)
        for i, fingerprint, *rest in reference_simhash_clusters(
            load_sample_documents("sf0.001")
        )
    ]
    assert_same_rows(
        to_sorted_rows(simhash_components(spark, get_sample_dir("sf0.001"))), expected
    )


def test_clusters_edge_cases_and_near_duplicates_and_keeps_one_row_per_cluster(
    spark, cramped_spark
):
    base_text = generate_text("base", 900)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, f"{base_text} {generate_text(i, i % 9)}".upper()) for i in range(60)),
        (-1, base_text),
    ]
    expected = reference_simhash_clusters(rows)
    actual = to_sorted_rows(cluster_near_duplicates(create_corpus(cramped_spark, rows)))
    assert_same_rows(
        [(i, fingerprint % 2**64, *rest) for i, fingerprint, *rest in actual], expected
    )

    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_corpus(spark, rows))
    ).cache()
    assert_same_rows(
        to_sorted_rows(deduplicated_df, "doc_id"),
        [row[:1] for row in set(expected) if row[0] == row[2]],
    )
    assert set(to_sorted_rows(deduplicated_df, "doc_id", "text")) <= set(rows)
    assert_preserves_conflicting_columns(deduplicated_df)


def test_empty_corpus_has_no_clusters(spark):
    assert drop_near_duplicates(create_corpus(spark, [])).count() == 0
