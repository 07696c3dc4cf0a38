from __future__ import annotations

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from splitline.llm.kernels.suffix_automaton import SuffixAutomaton
from splitline.llm.kernels.texts import split_words
from splitline.llm.kernels.windows import (
    OCCURRENCE_DTYPE,
    find_candidate_pairs,
    find_window_occurrences,
)
from splitline.llm.substring_dedup import (
    BROADCAST_SHARD_BYTES,
    SEGMENT_WINDOWS,
    remove_repeated_spans,
)
from splitline.llm.tasks import Shared
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, to_sorted_rows

passages = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", max_size=25)), min_size=1, max_size=5
)


def reference_substring_dedup(rows, n: int) -> list[tuple]:
    tokenized = [(doc_id, words_of(text)) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - n + 1):
            first_doc_ids.setdefault(tuple(words[i : i + n]), doc_id)
    results = []
    for doc_id, words in tokenized:
        starts = range(0 if doc_id is None else len(words) - n + 1)
        removed_positions = {
            j
            for i in starts
            if first_doc_ids[tuple(words[i : i + n])] < doc_id
            for j in range(i, i + n)
        }
        remaining_words = [
            word for j, word in enumerate(words) if j not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(words), sorted(removed_positions)))
    return results


@settings(deadline=None)
@given(passages, passages)
def test_matching_statistics_return_longest_matches_in_earlier_passages(
    reference, queries
):
    def to_columns(rows):
        return pa.array([" ".join(letters) for _, letters in rows]), np.array(
            [doc_id for doc_id, _ in rows]
        )

    texts, doc_ids = to_columns(queries)
    actual = SuffixAutomaton(*to_columns(reference)).matching_statistics(
        *split_words(texts), doc_ids
    )
    assert actual.tolist() == [
        max(
            n
            for n in range(end + 1)
            if not n
            or any(query[end - n : end] in text for j, text in reference if j < i)
        )
        for i, query in queries
        for end in range(1, len(query) + 1)
    ]


@pytest.mark.parametrize(
    ("session", "min_words", "segments_per_shard", "broadcast_shards"),
    [("spark", 13, 800, 8), ("cramped_spark", 13, 5, 2), ("spark", 3, 20, 0)],
)
def test_span_removal_matches_brute_force(
    request, session, min_words, segments_per_shard, broadcast_shards
):
    rng = random.Random(6)
    texts = [generate_text("source", 2000).split()]
    for i in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += generate_text(
                rng.random(), rng.choice([1, 5, SEGMENT_WINDOWS - 6])
            ).split()
            words += source[start : start + rng.choice([12, 13, 14, 60, 400])]
        texts.append(
            words + generate_text("a footer in half of them", 20).split() * (i % 2)
        )
    ids = rng.sample(range(1000), len(texts))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (i, rng.choice([" ", "\n", " \t"]).join(words))
            for i, words in zip(ids, texts)
        ),
    ]
    rows += [(1001, "again " * 3000), (1002, "again " * 13)]

    docs = with_conflicting_columns(
        create_corpus(request.getfixturevalue(session), rows)
    ).repartition(3)
    cleaned_df = remove_repeated_spans(
        docs, min_words, segments_per_shard, broadcast_shards
    ).cache()
    actual = []
    for row in cleaned_df.collect():
        removed_positions = [
            position for span in row.removed_spans for position in range(*span)
        ]
        assert row.n_removed == len(removed_positions)
        actual.append((row.doc_id, words_of(row.text), row.n_words, removed_positions))
    assert_same_rows(actual, reference_substring_dedup(rows, min_words))
    assert_preserves_conflicting_columns(cleaned_df)


def test_preserves_remaining_whitespace_and_reports_maximal_spans(spark):
    rows = [(1, "a b c d"), (2, " Title\n\na  b c\nd end.\nb c d\n"), (3, "b c d")]
    assert remove_repeated_spans(create_corpus(spark, rows).coalesce(1), 3).sort(
        "doc_id"
    ).collect() == [
        (1, "a b c d", 4, 0, []),
        (2, " Title\n\nend.\n", 9, 7, [(1, 5), (6, 9)]),
        (3, "", 3, 3, [(0, 3)]),
    ]
    assert remove_repeated_spans(create_corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("word_bytes", "n_broadcast"), [(10, 1), (BROADCAST_SHARD_BYTES, 0)]
)
def test_oversized_shard_is_matched_without_broadcast(spark, word_bytes, n_broadcast):
    passage = f"a {'b' * word_bytes} c"
    with patch("splitline.llm.substring_dedup.Shared", wraps=Shared) as broadcast_spy:
        cleaned_df = remove_repeated_spans(
            create_corpus(spark, [(1, passage), (2, f"{passage} d")]), 3
        )
    assert len(broadcast_spy.call_args.args[1]) == n_broadcast
    assert to_sorted_rows(cleaned_df, "doc_id", "text") == [(1, passage), (2, "d")]


def test_window_shared_by_all_texts_is_deduplicated_within_batch():
    occurrences = find_window_occurrences(
        pa.array([generate_text("common", 13)] * 1000),
        np.arange(1000),
        13,
        SEGMENT_WINDOWS,
    )
    assert np.unique(occurrences["hash"], return_counts=True)[1].max() == 2


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(-2, 4), st.integers(0, 2)), max_size=60
    ),
    st.integers(1, 70),
)
def test_every_duplicate_has_valid_candidate_pair_for_any_step_size(occurrences, step):
    input_batches = (
        pa.array([np.array([occurrence], OCCURRENCE_DTYPE).tobytes()])
        for occurrence in occurrences
    )
    candidate_pairs = {
        tuple(pair.values())
        for batch in find_candidate_pairs(input_batches, step)
        for pair in batch.to_pylist()
    }
    valid_pairs = [
        {(*a[1:], *b[1:]) for b in occurrences if a[0] == b[0] and b[1] < a[1]}
        for a in occurrences
    ]
    assert candidate_pairs <= set().union(*valid_pairs) and all(
        candidate_pairs & pairs for pairs in valid_pairs if pairs
    )


def test_skewed_bucket_uses_bounded_memory():
    def generate_batches():
        for start in reversed(range(0, 500_000, 1000)):
            occurrences = np.zeros(1000, OCCURRENCE_DTYPE)
            occurrences["doc_id"] = np.arange(start, start + 1000)
            yield pa.array([occurrences.tobytes()])

    tracemalloc.start()
    n_pairs = sum(map(len, find_candidate_pairs(generate_batches(), step=2000)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_pairs == 499_999 and peak_bytes < 100_000 * OCCURRENCE_DTYPE.itemsize
