from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer

from splitline.llm.bpe import BpeTokenizer, unpack_ids
from splitline.llm.jobs import token_round_trip
from splitline.llm.kernels import backtracking, word_cache
from splitline.llm.kernels.vocabulary import (
    BacktrackingMerges,
    WordEncoder,
    check_supported,
)
from splitline.llm.kernels.word_cache import WordCache, pack_ids
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_corpus,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, to_sorted_rows, get_sample_dir

EDGE_CASE_CHARS = [*"aeInst'.1É \n\t\x0b\x1c\x85\xa0\u0301\u2003\u3000Σİ—漢я"]
EDGE_CASE_CHARS += [
    *'#&="×÷ßÿ\u0338',
    "  ",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path) -> WordCache:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    return WordCache(WordEncoder(spec, BacktrackingMerges(spec)))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_backtracking_matches_reference_bpe_on_random_vocabularies():
    rng = random.Random(4)
    for _ in range(300):
        merges = []
        while len(merges) < 14:
            pair = tuple(rng.randrange(rng.randint(2, 2 + len(merges))) for _ in "lr")
            merges += [pair] * (pair not in merges)
        encoder = backtracking.BacktrackingEncoder("ab", merges)
        for _ in range(20):
            tokens = rng.choices([0, 1], [3, 1], k=rng.randint(1, 30))
            actual = encoder.encode("".join("ab"[token] for token in tokens))
            while candidates := [
                (merges.index(p), i)
                for i, p in enumerate(zip(tokens, tokens[1:]))
                if p in merges
            ]:
                rank, position = min(candidates)
                tokens[position : position + 2] = [2 + rank]
            assert actual == tokens


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_library_on_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        pack_ids(encode_text(library, text)) for text in texts
    ]


def test_encodes_long_words_correctly_when_caches_overflow(
    library, encoder, monkeypatch
):
    monkeypatch.setattr(backtracking, "MAX_TABLE_PAIRS", 50)
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 50)
    for text in (
        "a" * 100_001,
        generate_text("endless", 20_000).replace(" ", ""),
        generate_text("many", 2000),
        generate_text("more", 2000),
    ):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            pack_ids(encode_text(library, text))
        ]


def test_word_cache_uses_lru_eviction_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 2)
    cache_misses = []
    long_word = "x" * word_cache.MAX_ENTRY_SIZE

    def encode_word(word: str) -> list[int]:
        cache_misses.append(word)
        return [len(word)]

    cache = WordCache(encode_word)
    for word in ("a", "bb", "a", "ccc", long_word, long_word, "a", "bb"):
        assert (
            cache.encode(pa.array([word, word])).to_pylist()
            == [pack_ids([len(word)])] * 2
        )
    assert cache_misses == ["a", "bb", "ccc", long_word, long_word, "bb"]


def test_encode_and_decode_match_library_on_edge_cases(spark, path, library):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "".join(random.Random(1).choices(EDGE_CASE_CHARS, k=3000))),
    ]
    tokenizer = BpeTokenizer(spark, path)
    text = col("text")
    ids = col("ids")
    docs = create_corpus(spark, rows).withColumns(
        {"ids": tokenizer.encode(text), "same": tokenizer.encode_with_library(text)}
    )
    actual = docs.select(
        "doc_id",
        unpack_ids(ids),
        tokenizer.decode(concat("same", lit(pack_ids([999_999])))),
    )
    encoded = [(doc_id, encode_text(library, text)) for doc_id, text in rows]
    assert_same_rows(
        actual.collect(),
        [
            (i, ids, library.decode(ids, skip_special_tokens=False))
            for i, ids in encoded
        ],
    )
    assert (
        create_corpus(spark, [])
        .select(tokenizer.decode(tokenizer.encode(text)))
        .collect()
        == []
    )


def test_round_trip_job_digests_match_library(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    expected = []
    for doc_id, text in load_sample_documents("sf0.01"):
        ids = encode_text(tokenizer, text)
        values = (
            pack_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(value).hexdigest() for value in values))
        )
    assert_same_rows(
        to_sorted_rows(token_round_trip(spark, get_sample_dir("sf0.01"))), expected
    )


def test_rejects_tokenizer_with_add_prefix_space():
    spec = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k")).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="a space added in front"):
        check_supported(spec)
