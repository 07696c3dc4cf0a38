"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the full output of the previous stage. Results are written to Parquet and read back,
so losing an executor only reruns its own tasks and intermediate outputs can be inspected. All stages except
the last preserve the input columns, and those that modify the text also update `n_chars`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from splitline.llm import language_id, line_dedup, packing, pii, simhash
from splitline.llm.bpe import BpeTokenizer
from splitline.llm.documents import read_documents, unwrap_rows, wrap_rows
from splitline.llm.jobs import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
from splitline.session import build_session
from splitline.sources.sinks import resolve_output_folder, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on documents with a `lang` label, then drop documents with no letters or no likely language."""
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def strip_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents with no lines left are kept with empty text."""
    return _unwrap_with_updated_text(
        line_dedup.remove_frequent_lines(_wrap_documents(docs))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def pseudonymize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, numbers and dates with format-preserving pseudonyms. No documents are dropped."""
    return _unwrap_with_updated_text(
        pii.pseudonymize(_wrap_documents(docs), pii.get_pseudonym_key(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with token ids and positions in the packed sequences."""
    token_ids = BpeTokenizer(spark).encode_with_library(col("text"))
    chunks = packing.split_into_chunks(
        docs, token_ids, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_frequent_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", pseudonymize_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, write a table named after each stage, and return the last one."""
    output_folder = resolve_output_folder(spark, sf_dir, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_folder, name)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the original row in a struct so operators cannot overwrite its columns."""
    return wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    row_schema = wrapped_df.schema["row"].dataType
    length_columns = (
        {"n_chars": length("text").cast(row_schema["n_chars"].dataType)}
        if "n_chars" in row_schema.names
        else {}
    )
    return unwrap_rows(wrapped_df, text=col("text"), **length_columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
