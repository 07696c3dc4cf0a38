from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer

from splitline.llm.bpe import BpeTokenizer
from splitline.llm.jobs import packed_pieces
from splitline.llm.kernels.best_fit import best_fit_decreasing
from splitline.llm.kernels.word_cache import pack_ids
from splitline.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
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


def encode_with_eos(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted token counts per sequence, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def reference_sequence_lengths(chunk_lengths: list[int], capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(chunk_lengths, reverse=True):
        best_fit_length = max(
            (
                n_tokens
                for n_tokens in sequence_lengths
                if n_tokens + length <= capacity
            ),
            default=0,
        )
        if best_fit_length:
            sequence_lengths.remove(best_fit_length)
        sequence_lengths.append(best_fit_length + length)
    return sorted(sequence_lengths)


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=120))
    )
)
def test_best_fit_decreasing_matches_reference(case):
    capacity, chunk_lengths = case
    placements = [
        (
            step.first_window + i // step.each,
            step.first_offset + i % step.each * step.length,
            step.length,
        )
        for step in best_fit_decreasing(Counter(chunk_lengths), capacity)
        for i in range(step.stop - step.first)
    ]
    assert get_sequence_lengths(placements) == reference_sequence_lengths(
        chunk_lengths, capacity
    )


def test_packing_plan_stays_small_for_billions_of_chunks():
    rng = np.random.default_rng(1)
    counts = {
        length: int(rng.uniform(0.5, 1) * 10**10 / (length + 300))
        for length in range(1, 4097)
    }
    assert len(list(best_fit_decreasing(counts, 4096))) < 50_000


def test_job_packs_every_token_once_with_best_fit_padding(spark):
    documents = load_sample_documents("sf0.01")
    packed = packed_pieces(spark, get_sample_dir("sf0.01")).toArrow()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(pack_ids(ids[start : start + 4096])),
            len(ids),
        )
        for (doc_id, _), ids in zip(
            documents, encode_with_eos([text for _, text in documents])
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        to_sorted_rows(packed, "doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        expected,
    )
    sequence_lengths = get_sequence_lengths(
        to_sorted_rows(packed, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_sequence_lengths(
        [chunk[2] for chunk in expected], 4096
    )
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_assembled_sequences(cramped_spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text("long", 3000))]
    ids = BpeTokenizer(cramped_spark).encode_with_library(col("text"))
    packed = pack_chunks(
        with_conflicting_columns(
            split_into_chunks(create_corpus(cramped_spark, rows), ids, 64, 2)
        ),
        64,
    )
    assert_preserves_conflicting_columns(packed)

    actual = []
    for sequence in assemble_sequences(packed, 64, pad_id=7).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (64 - sequence.n_tokens)
        actual += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    encoded = zip(rows, encode_with_eos([text for _, text in rows]))
    assert_same_rows(
        actual,
        [
            (row[0], ids[i : i + 64])
            for row, ids in encoded
            for i in range(0, len(ids), 64)
        ],
    )


def test_pack_chunks_handles_empty_input_and_rejects_oversized_chunks(spark):
    schema = "doc_id bigint, start bigint, length bigint"
    assert pack_chunks(create_dataframe(spark, schema, []), 8).count() == 0
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(create_dataframe(spark, schema, [(1, 0, 9)]), 8)


def test_splits_multimillion_token_document_without_losing_tokens(spark):
    n_tokens = 2000 * 4096
    docs = spark.range(1).selectExpr(
        "id AS doc_id", f"binary(repeat('abcd', int(id) + {n_tokens})) AS ids"
    )
    chunks = split_into_chunks(docs.repartition(1), col("ids"), 4096, 2)
    expected = [
        (1, zlib.crc32(pack_ids([2])), 1),
        (4096, zlib.crc32(b"abcd" * 4096), 2000),
    ]
    assert (
        to_sorted_rows(chunks.groupBy("length", crc32("token_ids")).count()) == expected
    )
