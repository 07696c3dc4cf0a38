"""Substring deduplication against earlier documents, using matching statistics from suffix automata.

The reference text is split into shards, a suffix automaton is built for each, and documents are streamed
through them. At every word, this gives the longest match in a document with a smaller ID. Maximal
matches that meet the length threshold are removed.

Streaming every document through every shard would be quadratic. Instead, documents are split into
overlapping *segments*, and window hashes identify candidates that may share text with an earlier segment.
Only those earlier segments form the reference, and a segment probes only the shards that contain its
candidates. Hashes only select candidates: every removed span comes from an automaton, which compares the
actual words. A window is missed only if its 64-bit hash collides with that of an earlier, different window.

The automata of the most frequently probed shards are broadcast, subject to limits on shard count and
measured size. The others stay in the tasks that build them, and their probe rows are shuffled there.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from splitline.functions.arrays import bind_once
from splitline.llm.documents import ROW_KEY, WORD, row_key, unwrap_rows, wrap_rows
from splitline.llm.kernels.suffix_automaton import SuffixAutomaton
from splitline.llm.kernels.texts import chunks
from splitline.llm.kernels.windows import (
    pack_by_bucket,
    remove_spans,
    find_candidate_pairs,
    find_window_occurrences,
)
from splitline.llm.tasks import (
    Shared,
    configure_arrow_batch_size,
    iter_sorted_groups,
    cogroup_shards,
)
from splitline.operators.joins import balanced_join
from splitline.workspace import materialize, releasing_shuffles, get_row_count

MIN_WORDS = 13
SEGMENT_WINDOWS = 128
SEGMENTS_PER_SHARD = 500
BROADCAST_SHARDS = 4
# Words can be arbitrarily long, so the segment count alone does not bound a shard's size in bytes.
BROADCAST_SHARD_BYTES = 1 << 20
# Co-locate this many consecutive segments of a document, so that a duplicate of it probes only a few shards.
SEGMENTS_PER_RUN = 32
TEXT_BYTES_PER_BUCKET = 6 << 20

_SPANS_SCHEMA = "doc_id long, text_hash long, start long, stop long"
_SPAN_REMOVAL_SCHEMA = "struct<text string, n_words long, n_removed long, removed_spans array<struct<start long, stop long>>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
    broadcast_shards: int = BROADCAST_SHARDS,
) -> DataFrame:
    """Remove from `text` every span of at least `min_words` words that occurs in a document with a smaller `doc_id`.

    Words are delimited by ASCII whitespace, and removing a word also removes its trailing whitespace.
    Adds `n_words` (the original word count), `n_removed` and `removed_spans` (word ranges [`start`, `stop`)).
    `segments_per_shard` and `broadcast_shards` affect only the execution plan.

    All rows are preserved, and null text becomes an empty string. Matches within a text, or between rows with
    the same ID, are ignored. Rows with a null ID are excluded from matching.
    """

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [remove_spans(texts[chunk], spans[chunk]) for chunk in chunks(texts)]
        )

    if min_words < 1:
        raise ValueError("A repeated span must have at least one word")
    configure_arrow_batch_size(docs.sparkSession)
    non_null_docs = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    with releasing_shuffles(docs.sparkSession):
        candidate_pairs = materialize(
            _find_candidate_segment_pairs(non_null_docs, min_words)
        )
        passages = materialize(
            _extract_passages(
                non_null_docs,
                _assign_segments_to_shards(candidate_pairs, segments_per_shard),
                min_words,
            )
        )
        spans = _find_matching_spans(passages, min_words, broadcast_shards)
        spans_by_doc = materialize(
            spans.groupBy(*ROW_KEY).agg(
                collect_set(struct("start", "stop")).alias("spans")
            )
        )
    docs_with_spans = balanced_join(
        wrap_rows(docs, **row_key()), spans_by_doc, ROW_KEY, "left"
    )
    results = docs_with_spans.withColumn(
        "cut",
        arrow_udf(remove_batch_spans, _SPAN_REMOVAL_SCHEMA)(
            coalesce("row.text", lit("")), "spans"
        ),
    )
    return unwrap_rows(
        results,
        **{name: col("cut")[name] for name in results.schema["cut"].dataType.names},
    )


def _find_candidate_segment_pairs(docs: DataFrame, min_words: int) -> DataFrame:
    """Return (segment, earlier segment) pairs such that every repeated window occurs on both sides of some pair."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = (
        n_bytes // TEXT_BYTES_PER_BUCKET
        + docs.sparkSession.sparkContext.defaultParallelism
    )

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                texts = batch["text"][chunk]
                doc_ids = batch["doc_id"][chunk].to_numpy()
                yield pack_by_bucket(
                    find_window_occurrences(texts, doc_ids, min_words, SEGMENT_WINDOWS),
                    n_buckets,
                )

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in iter_sorted_groups(batches, "bucket"):
            yield from find_candidate_pairs(batch["sightings"] for batch in bucket)

    # Both sorts define a total order, so a retried task produces identical output.
    packed_occurrences = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        hash_windows, "bucket long, sightings binary"
    )
    by_bucket = packed_occurrences.repartition("bucket").sortWithinPartitions(
        "bucket", "sightings"
    )
    return by_bucket.mapInArrow(
        generate_pairs, "doc_id long, segment int, source_id long, source_segment int"
    ).distinct()


def _assign_segments_to_shards(
    candidate_pairs: DataFrame, segments_per_shard: int
) -> DataFrame:
    """Return each segment's `shard` assignments, with `is_reference` distinguishing reference rows from probe rows."""
    sources = materialize(
        candidate_pairs.select("source_id", "source_segment").distinct()
    )
    n_shards = max(1, math.ceil(get_row_count(sources) / segments_per_shard))
    shard_expr = f"pmod(xxhash64(source_id, source_segment div {SEGMENTS_PER_RUN}), {n_shards}) AS shard"
    references = sources.selectExpr(
        "source_id AS doc_id",
        "source_segment AS segment",
        shard_expr,
        "true AS is_reference",
    )
    return references.unionByName(
        candidate_pairs.selectExpr(
            "doc_id", "segment", shard_expr, "false AS is_reference"
        ).distinct()
    )


def _extract_passages(
    docs: DataFrame, shard_assignments: DataFrame, min_words: int
) -> DataFrame:
    """Return the shard assignments with each segment's text as `passage` and its word offset as `first_word`."""

    def extract_passage(words: Column, assignment: Column) -> Column:
        first_word = assignment["segment"] * SEGMENT_WINDOWS
        passage = array_join(
            F.slice(words, first_word + 1, SEGMENT_WINDOWS + min_words - 1), " "
        )
        return (
            assignment.withField("first_word", first_word)
            .withField("passage", passage)
            .dropFields("segment")
        )

    assignments_by_doc = shard_assignments.groupBy("doc_id").agg(
        collect_list(struct("segment", "shard", "is_reference")).alias("trips")
    )
    candidate_docs = balanced_join(docs, assignments_by_doc, ["doc_id"]).withColumns(
        row_key()
    )
    passages = bind_once(
        regexp_extract_all("text", lit(WORD), 0),
        lambda words: transform(
            "trips", lambda assignment: extract_passage(words, assignment)
        ),
    )
    return candidate_docs.select(*ROW_KEY, inline(passages))


def _find_matching_spans(
    passages: DataFrame, min_words: int, broadcast_shards: int
) -> DataFrame:
    """Return the maximal matches of each probe passage in its shard. Spans from adjacent segments can overlap."""

    def build_automaton(reference: pa.Table) -> SuffixAutomaton:
        return SuffixAutomaton(
            reference["passage"].combine_chunks(), reference["doc_id"].to_numpy()
        )

    def build_serialized_automaton(reference: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "automaton": [cloudpickle.dumps(build_automaton(reference))],
            }
        )

    def probe_automaton(
        automaton: SuffixAutomaton, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for rows in (batch[chunk] for chunk in chunks(batch["passage"])):
            row_indices, starts, stops = automaton.maximal_spans(
                rows["passage"], rows["doc_id"].to_numpy(), min_words
            )
            offsets = rows["first_word"].to_numpy()[row_indices]
            keys = {name: rows[name].take(row_indices) for name in ROW_KEY}
            yield pa.record_batch(
                keys | {"start": starts + offsets, "stop": stops + offsets}
            )

    def probe_broadcast_automata(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, automaton in automata.value.items():
                yield from probe_automaton(
                    automaton, batch.filter(pc.equal(batch["shard"], shard))
                )

    references = passages.filter("is_reference").distinct()
    probes = passages.filter("NOT is_reference")
    is_broadcast = col("shard").isin(
        _select_broadcast_shards(passages, broadcast_shards)
    )
    serialized_automata = (
        references.filter(is_broadcast)
        .groupBy("shard")
        .applyInArrow(build_serialized_automaton, "shard long, automaton binary")
    )
    automata = Shared(
        passages.sparkSession,
        {
            row.shard: pickle.loads(row.automaton)
            for row in serialized_automata.collect()
        },
    )

    broadcast_spans = probes.filter(is_broadcast).mapInArrow(
        probe_broadcast_automata, _SPANS_SCHEMA
    )
    shuffled_spans = cogroup_shards(
        references.filter(~is_broadcast),
        probes.filter(~is_broadcast),
        build_automaton,
        probe_automaton,
        _SPANS_SCHEMA,
    )
    return broadcast_spans.unionByName(shuffled_spans)


def _select_broadcast_shards(passages: DataFrame, n: int) -> list[int]:
    """Return the `n` most frequently probed shards among those whose reference text is small enough to broadcast."""
    shard_stats = passages.groupBy("shard").agg(
        expr("count_if(NOT is_reference) AS n_visitors"),
        expr("sum(if(is_reference, octet_length(passage), 0)) AS n_bytes"),
    )
    eligible_shards = shard_stats.filter(
        col("n_bytes").between(1, BROADCAST_SHARD_BYTES)
    )
    return [
        row.shard
        for row in eligible_shards.orderBy(desc("n_visitors"), "shard").take(n)
    ]
