from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from splitline.sources.sinks import write_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows, get_sample_dir


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    sample = pq.read_table(f"{get_sample_dir('sf0.001')}/documents.parquet").to_pylist()
    first, second = [row for row in sample if row["n_chars"] > 4000][:2]
    # The email address is synthetic. The duplicate differs from its original only by a frequent line.
    extra_rows = [
        first | {"doc_id": 1001, "text": "0101 ?! 42"},
        first
        | {
            "doc_id": 1002,
            "text": first["text"] + "\nAll rights reserved by the owner" * 400,
        },
        second
        | {
            "doc_id": 1003,
            "text": f"{second['text'][:500]} ana@example.org",
            "lang": None,
            "source": None,
        },
    ]
    for row in sample[-10:]:
        row["text"] += "\nAll rights reserved by the owner"
    pq.write_table(
        pa.Table.from_pylist(sample + extra_rows), tmp_path / "documents.parquet"
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    tables = [
        pq.read_table(tmp_path / "out" / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == list(first) for table in tables)
    identified, cleaned, deduplicated, pseudonymized = (
        {row["doc_id"]: row for row in table.to_pylist()} for table in tables
    )

    assert identified.keys() == {row["doc_id"] for row in sample + extra_rows} - {1001}
    assert cleaned.keys() == identified.keys() and not any(
        "by the owner" in row["text"] for row in cleaned.values()
    )
    assert 1002 not in deduplicated and len(
        {row["text"] for row in deduplicated.values()}
    ) == len(deduplicated) > 0.8 * len(sample)
    assert pseudonymized.keys() == deduplicated.keys() and all(
        row["n_chars"] == len(row["text"]) for row in pseudonymized.values()
    )
    assert (
        pseudonymized[1003]["text"].endswith(".org")
        and "ana@example" not in pseudonymized[1003]["text"]
    )
    assert {chunk.doc_id for chunk in chunks} == pseudonymized.keys()
    assert all(len(chunk.token_ids) == 4 * chunk.length for chunk in chunks)


def test_every_stage_handles_edge_cases_and_empty_input(spark, tmp_path):
    metadata_columns = {
        "lang": expr("if(doc_id % 2 = 0, 'xx', NULL)"),
        "n_chars": lit(None).cast("bigint"),
    }
    output_columns = {
        name: lit(name)
        for name in (
            "score",
            "n_lines",
            "fingerprint",
            "n_pseudonyms",
            "length",
            "offset",
        )
    }
    docs = with_conflicting_columns(
        create_corpus(spark, EDGE_CASE_DOCUMENTS)
    ).withColumns(metadata_columns | output_columns)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        assert_preserves_conflicting_columns(docs)
        assert (
            stage(
                spark, write_table(docs.limit(0), str(tmp_path), f"empty_{name}"), ""
            ).collect()
            == []
        )
        docs = write_table(stage(spark, docs, ""), str(tmp_path), name)
    assert [doc_id for (doc_id,) in to_sorted_rows(docs, "doc_id")] == [
        -(2**63),
        9004,
        9005,
        9006,
        9007,
        9007,
        None,
    ]
