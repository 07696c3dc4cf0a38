from __future__ import annotations

import re
from collections import defaultdict

import pytest

from splitline.llm.exact_dedup import (
    CHUNK_GROWTH_FACTOR,
    INITIAL_CHUNK_BYTES,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_distinguishes_texts_that_end_or_differ_at_chunk_boundaries(request, session):
    boundaries = (INITIAL_CHUNK_BYTES, INITIAL_CHUNK_BYTES * (1 + CHUNK_GROWTH_FACTOR))
    texts = [
        "x" * (n + offset) + suffix
        for n in boundaries
        for offset in (-1, 0, 1)
        for suffix in ("", "", "é", "è", " ", "\n\t")
    ]
    long_text = generate_text("long", 4000)
    texts += [
        long_text,
        long_text.replace(" ", " \n"),
        long_text + ".",
        "." + long_text,
        *["a common text"] * 400,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *((2000 - i, text) for i, text in enumerate(texts))]
    grouped = group_exact_duplicates(
        with_conflicting_columns(create_corpus(request.getfixturevalue(session), rows))
    ).cache()
    assert_same_rows(
        to_sorted_rows(grouped, "doc_id", "keep_id", "group_size", "kept"),
        reference_exact_dedup(rows),
    )
    assert_same_rows(to_sorted_rows(grouped, "doc_id", "text"), rows)
    assert_preserves_conflicting_columns(grouped)


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs = create_corpus(spark, [(2, "a b"), (1, "a\n b"), (1, "a\n b"), (3, "A b")])
    assert to_sorted_rows(drop_exact_duplicates(docs)) == [(1, "a\n b"), (3, "A b")]
    assert to_sorted_rows(drop_exact_duplicates(docs, normalize=lambda text: text)) == [
        (1, "a\n b"),
        (2, "a b"),
        (3, "A b"),
    ]
    assert drop_exact_duplicates(create_corpus(spark, [])).count() == 0
