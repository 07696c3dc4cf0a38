"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_dataframe
from tests.support import get_sample_dir

Document = tuple[int | None, str | None]


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join("aeioukmrst"[int(d)] for d in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ÀB İ ΟΔΟΣ e\u0301 no\u00a0break\u2028\x1c\x85 漢字 🏃‍♀️ \x00 end\n"),
    (9006, generate_text("repeated row", 40)),
    (9006, generate_text("repeated row", 40)),
    (9007, generate_text("one id", 30)),
    (9007, generate_text("two texts", 30)),
    (None, generate_text("repeated row", 40)),
    (None, generate_text("no id", 20)),
    (None, generate_text("no id", 20)),
    (None, None),
    (-(2**63), generate_text("lowest id", 20)),
    (2**63 - 1, generate_text("lowest id", 20)),
]


def create_corpus(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = "row key group cell number rest digit serial first count lines dropped found guess spans cut text_hash"
    return docs.withColumns(
        {name: lit(name) for name in [*names.split(), "_salt", "_lane", "a.b c"]}
    )


def assert_preserves_conflicting_columns(result: DataFrame) -> None:
    names = with_conflicting_columns(result.select("doc_id")).columns[1:]
    assert {tuple(row[name] for name in names) for row in result.collect()} == {
        tuple(names)
    }


def load_sample_documents(scale: str) -> list[Document]:
    table = pq.read_table(f"{get_sample_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
