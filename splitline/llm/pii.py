"""Format-preserving pseudonymization of PII, using only Spark built-in functions.

Each validated value is replaced by another valid value of the same format, chosen by a keyed permutation.
Equal values get equal pseudonyms in every document and different values get different ones, with no
lookup table and no shuffle. Values that fail validation, such as sixteen digits with a wrong check digit,
are left unchanged. The formats are defined in `pii_formats`.

Anyone with the key can reverse the pseudonyms. The key is a literal in the query plan, so restrict access
to the event logs too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    nvl,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from splitline.functions.arrays import bind_once
from splitline.llm.documents import unwrap_rows, wrap_rows
from splitline.llm.feistel import Feistel
from splitline.llm.pii_formats import FORMATS, KINDS, WORD_CHARACTER, PiiFormat

SECRET_CONFIG_KEY = "spark.splitline.pseudonymSecret"

# Every format contains one of these characters, and most texts contain none.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(docs: DataFrame, key: str, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Replace PII of the given `kinds` in `text` with pseudonyms, and add the replacement count as `n_pseudonyms`.

    Every row is kept, and its result depends on no other row or column. A null text stays null, with a count of 0.
    """
    return _replace_values(docs, Feistel(key), kinds)


def depseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Reverse `pseudonymize`.

    The round trip is exact, except for dates written month first or without leading zeros: their pseudonyms can
    also match a format that is tried earlier.
    """
    return _replace_values(docs, Feistel(key, inverse=True), kinds)


def get_pseudonym_key(docs: DataFrame) -> str:
    """Return the session's `spark.splitline.pseudonymSecret`, which keeps pseudonyms consistent across corpora.

    If it is unset, the key is a digest of the texts that could contain PII. Reruns are then deterministic,
    and deriving the key requires all of those original texts.
    """
    if secret := docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    digests = docs.filter(col("text").rlike(_PII_PREFILTER_PATTERN)).select(
        sha2("text", 256).alias("digest")
    )
    sums = (
        F.sum(conv(substring("digest", start, 16), 16, 10).cast("decimal(38)"))
        for start in range(1, 64, 16)
    )
    return hashlib.sha256(
        " ".join(map(str, digests.select(*sums).first())).encode()
    ).hexdigest()


def _replace_values(
    docs: DataFrame, cipher: Feistel, kinds: Sequence[str]
) -> DataFrame:
    if not cipher.key or not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(
            f"Pseudonyms need a key, and some of the kinds {', '.join(KINDS)}"
        )
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    pattern = (
        f"(?<!{WORD_CHARACTER})(?:"
        + "|".join(f"{f.before}(?:{f.pattern}){f.after}" for f in formats)
        + ")"
    )

    text = col("row.text")
    candidates = when(
        text.rlike(_PII_PREFILTER_PATTERN), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    replacements = transform(
        candidates,
        lambda value: struct(
            value.alias("old"), _pseudonymize_value(value, formats, cipher).alias("new")
        ),
    )
    interleaved = zip_with(
        split(text, pattern),
        "found",
        lambda prefix, match: concat_ws("", prefix, nvl(match.new, match.old)),
    )
    n_pseudonyms = size(array_compact("found.new")).cast("bigint")
    return unwrap_rows(
        wrap_rows(docs).withColumn("found", replacements),
        text=when(n_pseudonyms > 0, array_join(interleaved, "")).otherwise(text),
        n_pseudonyms=n_pseudonyms,
    )


def _pseudonymize_value(
    value: Column, formats: Sequence[PiiFormat], cipher: Feistel
) -> Column:
    """Return the pseudonym of `value` using the first format it is valid in, or null if there is none."""

    def apply_format(format_idx: Column) -> Column:
        def select_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_idx == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = select_by_format(lambda fmt: lit(fmt.kind))
        digits = bind_once(
            select_by_format(lambda fmt: fmt.digits(value)),
            lambda old: cipher.permute(old.digit, old.radix, kind),
        )
        return when(
            format_idx.isNotNull(),
            bind_once(
                digits, lambda new: select_by_format(lambda fmt: fmt.write(value, new))
            ),
        )

    format_matches = [
        value.rlike(f"^(?:{fmt.pattern})$") & fmt.is_valid(value) for fmt in formats
    ]
    return bind_once(
        coalesce(*(when(is_match, i) for i, is_match in enumerate(format_matches))),
        apply_format,
    )
