from __future__ import annotations

import math
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql.functions import lit

from splitline.llm.fingerprints import (
    MAX_FINGERPRINT_DISTANCE,
    add_fingerprints,
    fingerprint_distance,
    fingerprint_similarity,
)
from splitline.llm.kernels import quartiles
from tests.builders import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def reference_digest(text: str | None) -> str:
    data = (text or "").encode()
    padded = bytes(4) + data + bytes(4)
    counts = [0] * 256
    for start in range(len(data) + 4):
        for (i, j), multiplier in zip(
            combinations(range(1, 5), 2), quartiles.MULTIPLIERS.tolist()
        ):
            triplet = sum(padded[start + k] << 8 * k for k in (0, i, j))
            counts[triplet * multiplier % 2**64 >> 56] += 1
    thresholds = sorted(counts)[63:192:64]
    levels = [sum(count > threshold for threshold in thresholds) for count in counts]
    high, low = (
        int("".join(str(level >> bit & 1) for level in levels), 2) for bit in (1, 0)
    )
    q1_ratio, q2_ratio = (
        15 * threshold // max(thresholds[2], 1) for threshold in thresholds[:2]
    )
    return f"{int(4 * math.log2(len(data) + 1)):02x}{q1_ratio:x}{q2_ratio:x}{high:064x}{low:064x}"


def reference_digest_distance(left: str, right: str) -> int:
    def parse_digest(digest: str) -> list[int]:
        high = int(digest[4:68], 16)
        low = int(digest[68:], 16)
        header = [int(part, 16) for part in (digest[:2], digest[2], digest[3])]
        return header + [
            2 * (high >> bucket & 1) + (low >> bucket & 1) for bucket in range(256)
        ]

    diffs = [abs(a - b) for a, b in zip(parse_digest(left), parse_digest(right))]
    return min(
        sum(max(diff, 8 * diff - 7) for diff in diffs[:3])
        + sum((0, 1, 2, 6)[diff] for diff in diffs[3:]),
        416,
    )


def test_fingerprints_match_reference(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text("spans several blocks", 15_000)),
        (2, "a" * 500),
    ]
    fingerprinted = add_fingerprints(
        with_conflicting_columns(create_corpus(spark, rows)).coalesce(1)
    )
    assert_same_rows(
        to_sorted_rows(fingerprinted, "doc_id", "fingerprint"),
        [(i, reference_digest(text)) for i, text in rows],
    )
    assert_preserves_conflicting_columns(fingerprinted)
    assert add_fingerprints(create_corpus(spark, [])).count() == 0


def test_fingerprint_distances_match_reference(spark):
    texts = [
        "",
        "a",
        "漢字" * 99,
        *(generate_text(seed, n) for seed in (1, 2) for n in (20, 300, 330, 9000)),
    ]
    pairs = list(product(quartiles.digest(pa.array(texts)).to_pylist(), repeat=2))
    pairs_df = create_dataframe(
        spark, "a string, b string", [*pairs, (pairs[0][0], None)]
    )
    expected = [(a, b, reference_digest_distance(a, b)) for a, b in pairs]
    assert_same_rows(
        pairs_df.select("*", fingerprint_distance(pairs_df.a, pairs_df.b)).collect(),
        [*expected, (pairs[0][0], None, None)],
    )
    assert {0, MAX_FINGERPRINT_DISTANCE} <= {distance for _, _, distance in expected}


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text("original", 1000)
    replacement = generate_text("other", 1000)
    variants = [replacement[:n] + text[n:] for n in (0, 50, 500, 2000, len(text))]
    digests = create_dataframe(
        spark,
        "a string",
        [(digest,) for digest in quartiles.digest(pa.array(variants)).to_pylist()],
    )
    scores = [
        row[0]
        for row in digests.select(
            fingerprint_similarity(digests.a, lit(digests.first().a))
        ).collect()
    ]
    assert (
        scores[0] == 1
        and scores[1] > 0.9
        and scores == sorted(set(scores), reverse=True)
    )
