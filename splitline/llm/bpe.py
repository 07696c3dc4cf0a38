"""Byte-pair encoding and decoding of text columns.

Token ids are stored *packed*: one binary value of little-endian unsigned 32-bit integers per text.
Training data loaders read this format, and Spark can count, slice and hash the ids without unpacking them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from splitline.llm.kernels.texts import as_lists, flatten_bytes
from splitline.llm.kernels.vocabulary import (
    BacktrackingMerges,
    LibraryMerges,
    WordEncoder,
    check_supported,
    build_decoding_table,
)
from splitline.llm.kernels.word_cache import ID_BYTES, ID_TYPE, WordCache
from splitline.llm.tasks import Shared, map_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "word_bpe_49k.json"


class BpeTokenizer:
    """Byte-level BPE tokenizer, loaded from a JSON vocabulary file that is only needed on the driver.

    Output matches the `tokenizers` library without added special tokens, truncation or padding.
    Nulls are treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
        )
        self._spark = spark
        self._spec = json.loads(vocab_path.read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        check_supported(self._spec)

    def encode(self, text: Column) -> Column:
        """Encode `text` to packed token ids with the backtracking encoder, in linear time even for very long words."""
        return self._encode_by_word(text, BacktrackingMerges(self._spec))

    def encode_with_library(self, text: Column) -> Column:
        """Return the same token ids as `encode`, using the `tokenizers` library to apply the merges."""
        return self._encode_by_word(text, LibraryMerges(self._spec))

    def decode(self, token_ids: Column) -> Column:
        """Decode packed `token_ids` to text, including special tokens. Unknown ids are skipped."""
        decoding_table = Shared(self._spark, build_decoding_table(self._spec))
        decoded = map_texts(
            coalesce(token_ids, lit(b"")),
            lambda packed: decoding_table.value.decode(packed),
            "binary",
        )
        return make_valid_utf8(decoded.cast("string"))

    def _encode_by_word(
        self, text: Column, merge_fn: Callable[[str], list[int]]
    ) -> Column:
        cache = Shared(self._spark, WordCache(WordEncoder(self._spec, merge_fn)))
        valid_text = make_valid_utf8(coalesce(text, lit("")))
        return map_texts(valid_text, lambda texts: cache.value.encode(texts), "binary")


def count_ids(token_ids: Column) -> Column:
    return (octet_length(token_ids) / ID_BYTES).cast("bigint")


def unpack_ids(token_ids: Column) -> Column:
    """Convert packed token ids to an array of integers."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return as_lists(data.view(ID_TYPE).astype(np.int32), offsets // ID_BYTES)

    return map_texts(coalesce(token_ids, lit(b"")), unpack, "array<int>")
