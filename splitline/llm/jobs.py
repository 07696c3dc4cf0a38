"""One job per operator on the `documents` table. Most output hashes instead of text, so runs are cheap to compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, sha2, trim

from splitline.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    pii,
    sharding,
    simhash,
    substring_dedup,
)
from splitline.llm.bpe import BpeTokenizer, count_ids
from splitline.llm.documents import collapse_whitespace, read_documents, text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
RECORD_OVERHEAD_BYTES = 8


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot using equal weights, and report its shard if one more were added."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), [1] * (n_shards + 1))
    return sharding.assign_shards(records, [1] * n_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack tokenized documents into training sequences. Return one row per chunk, with a checksum of its token ids."""
    token_ids = BpeTokenizer(spark, vocabulary).encode_with_library(col("text"))
    chunks = packing.split_into_chunks(
        read_documents(spark, data_dir), token_ids, capacity, END_OF_DOCUMENT_ID
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(checksummed, capacity)


def frequent_line_removal(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Remove frequent lines. Return each document's total and dropped line counts and a hash of the remaining text."""
    cleaned = line_dedup.remove_frequent_lines(
        read_documents(spark, data_dir), min_documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text"), "kept")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalizing whitespace, and map each document to the one kept from its group."""
    text_hash = _sha256(collapse_whitespace(text_or_empty()), "text")
    groups = exact_dedup.group_exact_duplicates(
        read_documents(spark, data_dir), columns=["doc_id", text_hash]
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on about 75% of the documents and predict on all, flagging the held-out rows."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out)
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the number of replacements."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pii.pseudonymize(docs, pii.get_pseudonym_key(docs))


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document. Return the token count and hashes of the token ids and decoded text."""
    tokenizer = BpeTokenizer(spark, vocabulary)
    encoded = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode(col("text")).alias("ids")
    )
    ids = col("ids")
    return encoded.select(
        "doc_id",
        count_ids(ids).alias("n_tokens"),
        _sha256(ids, "ids"),
        _sha256(tokenizer.decode(ids), "decoded"),
    )


def repeated_span_removal(
    spark: SparkSession, data_dir: str, min_words: int = substring_dedup.MIN_WORDS
) -> DataFrame:
    """Remove spans seen in earlier documents. Return total and removed word counts and a hash of the remaining text."""
    cleaned = substring_dedup.remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), min_words
    )
    normalized_text = trim(collapse_whitespace(col("text")))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def _sha256(value: Column, prefix: str) -> Column:
    return sha2(value, 256).alias(f"{prefix}_sha256")
