from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from splitline.llm.kernels.perfect_hash import CountShard, MinimalPerfectHash
from splitline.llm.line_dedup import (
    BROADCAST_BYTES,
    build_line_index,
    remove_frequent_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows

parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, -1], ids=["index travels", "hashes travel"]
)


def reference_line_dedup(rows, min_documents: int, min_length: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        k
        for _, lines in doc_lines
        for k in set(map(normalize, lines))
        if len(k) >= min_length
    )
    filtered = [
        [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for _, lines in doc_lines
    ]
    return [
        (i, "\n".join(retained), len(lines), len(lines) - len(retained))
        for (i, lines), retained in zip(doc_lines, filtered)
    ]


@pytest.mark.parametrize("n", [1, 2, 63, 64, 50_000])
def test_hash_is_minimal_perfect_and_unknown_keys_have_zero_count(n):
    keys = np.random.default_rng(n).integers(-(2**63), 2**63, (2 * n, 2))
    keys[: n // 2, 0] = 7
    assert sorted(MinimalPerfectHash(keys[:n]).slots(keys[:n])) == list(range(n))
    assert CountShard(keys[:n], np.arange(1, n + 1) ** 2).probe(keys).tolist() == [
        *(i * i for i in range(1, n + 1)),
        *[0] * n,
    ]


@parametrize_join_strategies
@pytest.mark.parametrize(("min_documents", "min_length"), [(3, 1), (1, 5)])
def test_line_dedup_matches_reference(cramped_spark, limit, min_documents, min_length):
    rng = random.Random(5)
    lines = [
        "Menu",
        " menu\t\r",
        "MENÚ",
        "menú",
        "\u00a0menu",
        "",
        "  ",
        "é",
        *(generate_text(i, 3) for i in range(250)),
    ]
    rows = [
        (i, "\n".join(rng.choices(lines, [8] * 8 + [1] * 250, k=rng.randint(1, 9))))
        for i in range(150)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (200, "\n".join(["only here", "menu"] * 20_000))]
    docs = with_conflicting_columns(create_corpus(cramped_spark, rows))
    index = build_line_index(docs, floor=1, lines_per_shard=40)
    cleaned = remove_frequent_lines(
        docs, min_documents, min_length, index, limit
    ).cache()
    assert index.n_shards > 3
    expected = reference_line_dedup(rows, min_documents, min_length)
    assert_same_rows(
        to_sorted_rows(cleaned, "doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert_preserves_conflicting_columns(cleaned)


def test_removes_lines_found_in_ten_documents_without_shuffling_text(spark):
    rows = [(i, "in ten\nin nine\nin nine") for i in range(9)] + [(9, "In Ten ")]
    cleaned = remove_frequent_lines(create_corpus(spark, rows))
    assert "Exchange" not in get_physical_plan(cleaned)
    assert_same_rows(
        to_sorted_rows(cleaned),
        [*((i, "in nine\nin nine", 3, 1) for i in range(9)), (9, "", 1, 1)],
    )


def test_prunes_infrequent_lines_from_index_to_fit_broadcast_limit(spark):
    rows = [
        (i, "\n".join(["menu", *(f"line {j} of pair {i // 2}" for j in range(500))]))
        for i in range(20)
    ]
    docs = create_corpus(spark, rows)
    cleaned = remove_frequent_lines(
        docs, broadcast_bytes=build_line_index(docs).n_bytes // 2
    )
    assert "Exchange" not in get_physical_plan(cleaned)
    assert_same_rows(to_sorted_rows(cleaned), reference_line_dedup(rows, 10, 1))


@parametrize_join_strategies
def test_empty_or_duplicate_free_corpus_is_unchanged(spark, limit):
    assert (
        remove_frequent_lines(create_corpus(spark, []), broadcast_bytes=limit).count()
        == 0
    )
    assert to_sorted_rows(
        remove_frequent_lines(
            create_corpus(spark, [(1, "a\nb")]), broadcast_bytes=limit
        )
    ) == [(1, "a\nb", 2, 0)]


def test_rejects_index_with_floor_above_min_documents(spark):
    docs = create_corpus(spark, [(1, "a\nb")])
    with pytest.raises(ValueError, match="fewer than 2 documents"):
        remove_frequent_lines(docs, min_documents=1, index=build_line_index(docs))
