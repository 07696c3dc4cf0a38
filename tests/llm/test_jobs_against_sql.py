from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from splitline.llm import jobs
from splitline.llm.specs import get_spec_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, load_sample_documents
from tests.support import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize(
    "job",
    [jobs.frequent_line_removal, jobs.exact_copy_groups, jobs.repeated_span_removal],
)
def test_job_output_matches_sql_spec(spark, tmp_path, job):
    texts = [
        text for _, text in [*load_sample_documents("sf0.01"), *EDGE_CASE_DOCUMENTS]
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", table).sql(get_spec_sql(job.__name__))
        )
    actual = job(spark, str(tmp_path)).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))
