"""Expressions for normalizing names and labels and for deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    md5,
    substring_index,
    trim,
    when,
)

from splitline.model import ENTRY_KEY

UNKNOWN = "unknown"
GENDERS = ("female", "male", "mixed")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase `text`."""
    return lower(trim(text))


def normalize_gender(gender: Column | str) -> Column:
    """Normalize `gender` to one of `GENDERS`, falling back to `UNKNOWN`."""
    normalized = normalize_text(gender)
    return when(normalized.isin(*GENDERS), normalized).otherwise(UNKNOWN)


def race_id_from_path(path: Column | str) -> Column:
    """Extract the race id from an export path: the file name up to the first dot."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def entry_sampling_hash(seed: Column | int, salt: str) -> Column:
    """Return a pseudorandom hex hash per entry that is independent of row order and partitioning.

    Different salts produce independent samples from the same seed.
    """
    return md5(concat_ws("|", lit(seed).cast("string"), lit(salt), *ENTRY_KEY))
