"""Fuzzy fingerprints of whole documents, in the manner of Oliver, Cheng and Chen (2013).

Triplets of nearby bytes are hashed into 256 buckets. The digest says in which quartile each bucket's
count lies, how the quartiles relate, and roughly how long the text is. An edit moves few buckets across
a quartile, so similar texts have similar digests. Nothing is shuffled, and built-in functions compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    conv,
    lit,
    substring,
    when,
    zip_with,
)

from splitline.functions.arrays import bind_once
from splitline.llm.kernels.quartiles import N_BUCKETS, digest
from splitline.llm.tasks import map_texts

# A step in the length or in a ratio costs one point, and any further step this many.
EXTRA_STEP_PENALTY = 8
# A bucket costs a point for each quartile that it has moved, and this many more for going from end to end.
REVERSAL_PENALTY = 3
# Unrelated texts of one length differ by 1.625 points a bucket on average.
MAX_FINGERPRINT_DISTANCE = round(1.625 * N_BUCKETS)

_HEADER_FIELDS = ((1, 2), (3, 1), (4, 1))
_HIGH_BITS_OFFSET = 5
_PLANE_DIGITS = N_BUCKETS // 4
_WORD_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """The digest of a whole text of any length, as 132 hexadecimal digits. Null counts as empty."""
    return map_texts(coalesce(text, lit("")), digest, "string")


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add every row's `fingerprint`, which depends on nothing but its text."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint_distance(one: Column, other: Column) -> Column:
    """Points from 0, for equal fingerprints, to `MAX_DIFFERENCE`, for unrelated ones. Null if either is null."""

    def number(digits: Column, start: Column | int, size: int) -> Column:
        return conv(substring(digits, start, size), 16, 10).cast("bigint")

    def header_points(start: int, size: int) -> Column:
        steps = F.abs(number(one, start, size) - number(other, start, size))
        return bind_once(
            steps, lambda n: when(n <= 1, n).otherwise(1 + (n - 1) * EXTRA_STEP_PENALTY)
        )

    def above_quartiles(digits: Column, start: Column) -> Column:
        """Three words with a bit per bucket: whether it is above the first, the second and the third quartile."""
        planes = array(
            number(digits, start, _WORD_DIGITS),
            number(digits, start + _PLANE_DIGITS, _WORD_DIGITS),
        )
        return bind_once(
            planes,
            lambda bits: array(
                bits[0].bitwiseOR(bits[1]), bits[0], bits[0].bitwiseAND(bits[1])
            ),
        )

    def bucket_points(crossed: Column) -> Column:
        reversals = bit_count(crossed[0].bitwiseAND(crossed[2]))
        return (
            sum(bit_count(crossed[i]) for i in range(3)) + REVERSAL_PENALTY * reversals
        )

    def add_word(total: Column, start: Column) -> Column:
        crossed = zip_with(
            above_quartiles(one, start),
            above_quartiles(other, start),
            lambda a, b: a.bitwiseXOR(b),
        )
        return total + bind_once(crossed, bucket_points)

    words = lit(
        list(range(_HIGH_BITS_OFFSET, _HIGH_BITS_OFFSET + _PLANE_DIGITS, _WORD_DIGITS))
    )
    header = sum(header_points(*field) for field in _HEADER_FIELDS)
    return aggregate(
        words,
        header,
        add_word,
        lambda n: when(
            n > MAX_FINGERPRINT_DISTANCE, MAX_FINGERPRINT_DISTANCE
        ).otherwise(n),
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """`difference` on a scale from 1, for equal fingerprints, to 0."""
    return 1 - fingerprint_distance(one, other) / MAX_FINGERPRINT_DISTANCE
