"""Load a byte-level BPE vocabulary from the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

from tokenizers import Tokenizer

from splitline.llm.kernels.backtracking import BacktrackingEncoder, OffsetTable
from splitline.llm.kernels.word_cache import WORD_TERMINATORS

# Byte-level vocabularies map these bytes to themselves, and all others, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Code point offset that maps a character to its end-of-word symbol.
_AT_WORD_END = 0x1000
# Latin, Greek and Cyrillic, whose letters are normalized independently of their neighbours.
_PLAIN_SCRIPTS = range(0x530)
# Split pattern for vocabularies that drop whitespace. Those that keep it use ByteLevel's built-in pattern.
_WORD_SPLIT = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def check_supported(spec: dict) -> None:
    """Raise `ValueError` unless the tokenizer encodes each word independently with plain byte-level BPE merges."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pre_tokenizers = list(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
    if model["type"] != "BPE":
        raise ValueError(f"The tokenizer is of type {model['type']}, not BPE")
    splits = [
        step.get("pattern", step["type"])
        for step in pre_tokenizers
        if step.get("use_regex", True)
    ]
    safe_normalizers = ("NFC", "NFD", "Lowercase")
    unsupported_features = {
        "no byte-level alphabet": all(
            step["type"] != "ByteLevel" for step in pre_tokenizers
        ),
        "an unknown split into words": splits
        not in (["ByteLevel"], [_WORD_SPLIT], [_WORD_SPLIT, "ByteLevel"]),
        "a space added in front": any(
            step.get("add_prefix_space") for step in pre_tokenizers
        ),
        "dropout, subword prefixes or skipped merges": any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "a normalizer that can change the borders of words": any(
            step["type"] not in safe_normalizers
            and step.get("pattern") != {"Regex": r"\s+"}
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ),
        "added tokens that read as words": any(
            added["content"].isalpha()
            or re.search(rf"[\s{re.escape(WORD_TERMINATORS)}]", added["content"])
            for added in added_tokens
        ),
        "added tokens that depend on their surroundings": any(
            added[option]
            for added in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "a decoder that isn't byte-level": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
    }
    if violations := [
        feature for feature, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(f"The tokenizer has {'; '.join(violations)}")


class BacktrackingMerges:
    """Encode a pre-token, written in the vocabulary's alphabet, to token ids with the backtracking encoder."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merged_tokens = dict.fromkeys(left + right for left, right in merges)
        symbols = [token for token in model["vocab"] if token[1:] in ("", self._suffix)]
        ranks = {token: rank for rank, token in enumerate([*symbols, *merged_tokens])}
        pairs = [(ranks[left], ranks[right]) for left, right in merges]
        if len(merged_tokens) < len(merges) or any(
            max(pair) >= rank for rank, pair in enumerate(pairs, len(symbols))
        ):
            raise ValueError("Each merge must make a new token from earlier ones")
        self._encoder = BacktrackingEncoder(
            [self._ended(s[0]) if s[1:] else s for s in symbols], pairs
        )
        self._ids = [model["vocab"][token] for token in ranks]

    def __call__(self, piece: str) -> list[int]:
        return [
            self._ids[token]
            for token in self._encoder.encode(
                self._ended(piece) if self._suffix else piece
            )
        ]

    @staticmethod
    def _ended(piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + _AT_WORD_END)


class LibraryMerges:
    """Equivalent of `BacktrackingMerges` backed by the `tokenizers` library."""

    def __init__(self, spec: dict):
        self._model = Tokenizer.from_str(json.dumps(spec)).model

    def __call__(self, piece: str) -> list[int]:
        return [token.id for token in self._model.tokenize(piece)]


class WordEncoder:
    """Extract added tokens, normalize and pre-tokenize the rest per `spec`, and encode each piece with `merges`."""

    def __init__(self, spec: dict, merges: Callable[[str], list[int]]):
        self._merges = merges
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        self._preparer = Tokenizer.from_str(json.dumps(empty_vocab_spec))

        # Fast path: most words are plain letters forming one pre-token, so preprocess each such letter once up front.
        probes = {
            letter: self._pieces(f"a{letter}a")
            for letter in map(chr, _PLAIN_SCRIPTS)
            if letter.isalpha()
        }
        letters = {
            letter: pieces[0][1:-1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        self._plain_word = re.compile(f" ?[{''.join(letters)}]+")
        self._spelling = str.maketrans(letters | {" ": self._pieces(" a")[0][:-1]})

    def __call__(self, word: str) -> list[int]:
        if self._plain_word.fullmatch(word):
            return self._merges(word.translate(self._spelling))
        ids = []
        for part in self._added_pattern.split(word):
            ids += (
                [self._added[part]]
                if part in self._added
                else chain(*map(self._merges, self._pieces(part)))
            )
        return ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._preparer.normalizer
        splitter = self._preparer.pre_tokenizer
        return [
            piece
            for piece, _ in splitter.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]


def build_decoding_table(spec: dict) -> OffsetTable:
    """Build the lookup table from token id to bytes.

    A byte-level decoder restores the original bytes. Without a decoder, tokens are joined with spaces.
    """
    tokens = {id_: token for token, id_ in spec["model"]["vocab"].items()}
    tokens |= {added["id"]: added["content"] for added in spec["added_tokens"]}
    by_id = [tokens[id_] for id_ in range(len(tokens))]
    if spec["decoder"] is None:
        return OffsetTable([token.encode() for token in by_id], b" ")
    byte_map = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    byte_map |= {
        chr(0x100 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    }
    decoded = [
        (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )
        for token in by_id
    ]
    return OffsetTable(decoded, b"")


def _flatten_steps(stage: dict | None, steps_key: str) -> Iterator[dict]:
    if stage and stage["type"] == "Sequence":
        for step in stage[steps_key]:
            yield from _flatten_steps(step, steps_key)
    elif stage:
        yield stage
