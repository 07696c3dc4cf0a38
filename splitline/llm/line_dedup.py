"""Remove boilerplate lines that appear in many documents, such as menus, notices and footers.

Lines are split on "\\n" and compared after trimming ASCII whitespace and lowercasing A-Z. The corpus's
distinct line hashes are counted and stored in shards, each a minimal perfect hash with a fingerprint
and a count per slot, at about ten bytes per line. Documents probe those arrays, so the text of a line is
never shuffled or joined. Two different lines collide with probability 2^-64 per probe.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
)

from splitline.functions.arrays import bind_once
from splitline.llm.documents import (
    ROW_KEY,
    row_key,
    text_or_empty,
    unwrap_rows,
    join_row_results,
    wrap_rows,
)
from splitline.llm.kernels.perfect_hash import CountShard, hash_lines, probe_shards
from splitline.llm.kernels.texts import as_lists, parent_indices
from splitline.llm.tasks import Shared, map_texts, cogroup_shards
from splitline.workspace import materialize, materialize_with_metrics, get_row_count

LINES_PER_SHARD = 100_000
BYTES_PER_LINE = 10
BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the lines that appear in at least `floor` documents.

    `shards` has one row per `shard`, and `n_bytes` is the total size of its `arrays` column.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    floor: int


def build_line_index(
    docs: DataFrame, floor: int = 2, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Index the document frequency of each line. Lines in fewer than `floor` documents are omitted and report 0."""
    return _index_lines(_count_lines(docs, floor), floor, lines_per_shard)


def remove_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    index: LineIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop from `text` every line of at least `min_length` code points found in at least `min_documents` documents.

    Adds `n_lines` (the original line count) and `n_dropped`. Every row is kept. A null text is treated as one
    empty line and returned as an empty string. Each row counts as a document, including duplicate rows.

    Lines are counted in `docs` unless an `index` is given. An index of up to `broadcast_bytes` is broadcast. A
    larger one is cogrouped with the line hashes, and joining the results back shuffles the texts. To avoid that
    where possible, an index that would exceed the limit is built without the lines too rare to be dropped, which
    does not change the result.
    Raises `ValueError` if `index.floor` exceeds `min_documents`, as the index would lack lines that must be dropped.
    """
    if index is None:
        floor = min(2, min_documents)
        line_counts = _count_lines(docs, floor)
        if get_row_count(line_counts) * BYTES_PER_LINE > broadcast_bytes:
            floor = min_documents
            line_counts = materialize(line_counts.filter(col("count") >= floor))
        index = _index_lines(line_counts, floor, LINES_PER_SHARD)
    elif index.floor > min_documents:
        raise ValueError(
            f"The index lacks the lines of fewer than {index.floor} documents"
        )
    probe = (
        _probe_broadcast_index
        if index.n_bytes <= broadcast_bytes
        else _probe_partitioned_index
    )
    flagged = probe(docs, index, min_documents, min_length)
    with_lines = flagged.withColumn("lines", split(coalesce("row.text", lit("")), "\n"))

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(positions, lambda pos: lines[pos]), "\n")

    return unwrap_rows(
        with_lines,
        text=bind_once(col("lines"), join_remaining_lines),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
    )


def _count_lines(docs: DataFrame, floor: int) -> DataFrame:
    """Materialize the hash and document `count` of each line that appears in at least `floor` documents."""
    hashes = map_texts(
        text_or_empty(),
        _distinct_line_hashes,
        "array<struct<address long, fingerprint long>>",
    )
    lines = docs.select(inline_outer(hashes))
    return materialize(
        lines.groupBy("address", "fingerprint").count().filter(col("count") >= floor)
    )


def _index_lines(line_counts: DataFrame, floor: int, lines_per_shard: int) -> LineIndex:
    def build_shard(shard_key: tuple[pa.Scalar], lines: pa.Table) -> pa.Table:
        serialized = cloudpickle.dumps(
            CountShard(_keys(lines), lines["count"].to_numpy())
        )
        return pa.table({"shard": [shard_key[0].as_py()], "arrays": [serialized]})

    n_shards = max(1, math.ceil(get_row_count(line_counts) / lines_per_shard))
    by_shard = line_counts.withColumn("shard", pmod("address", lit(n_shards))).groupBy(
        "shard"
    )
    shards, metrics = materialize_with_metrics(
        by_shard.applyInArrow(build_shard, "shard long, arrays binary"),
        n_bytes=F.sum(octet_length("arrays")),
    )
    return LineIndex(shards, n_shards, metrics["n_bytes"] or 0, floor)


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_documents: int, min_length: int
) -> DataFrame:
    """Broadcast the index and return the wrapped documents with the positions of lines to remove in `dropped`."""
    shards = Shared(
        docs.sparkSession,
        {row.shard: pickle.loads(row.arrays) for row in index.shards.collect()},
    )
    n_shards = index.n_shards

    def find_frequent_lines(texts: pa.Array) -> pa.Array:
        keys, lengths, offsets = hash_lines(texts)
        lines = np.flatnonzero(
            (probe_shards(shards.value, n_shards, keys) >= min_documents)
            & (lengths >= min_length)
        )
        return as_lists(
            (lines - offsets[parent_indices(offsets)[lines]]).astype(np.int32),
            np.searchsorted(lines, offsets),
        )

    return wrap_rows(
        docs, dropped=map_texts(text_or_empty(), find_frequent_lines, "array<int>")
    )


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_documents: int, min_length: int
) -> DataFrame:
    """Like `_probe_broadcast_index`, but the index does not need to fit on a single machine."""

    def find_frequent_lines(
        shard: CountShard, probes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield probes.select([*ROW_KEY, "place"]).filter(
            shard.probe(_keys(probes)) >= min_documents
        )

    hashes = map_texts(
        text_or_empty(),
        _line_hashes,
        "array<struct<address long, fingerprint long, length long>>",
    )
    lines = wrap_rows(docs, **row_key(), lines=hashes).select(
        *ROW_KEY, posexplode_outer("lines").alias("place", "line")
    )
    probes = lines.filter(col("line.length") >= min_length).selectExpr(
        "bigint(doc_id)",
        "text_hash",
        "place",
        "line.*",
        f"pmod(line.address, {index.n_shards}) AS shard",
    )
    frequent_lines = cogroup_shards(
        index.shards,
        materialize(probes.drop("length")),
        lambda shard_rows: pickle.loads(shard_rows["arrays"][0].as_py()),
        find_frequent_lines,
        "doc_id long, text_hash long, place int",
    )
    dropped_positions = frequent_lines.groupBy(*ROW_KEY).agg(
        collect_set("place").alias("dropped")
    )
    flagged = join_row_results(docs, dropped_positions, "1 + size(dropped) / 8")
    return flagged.withColumn("dropped", coalesce("dropped", array()))


def _line_hashes(texts: pa.Array) -> pa.Array:
    keys, lengths, offsets = hash_lines(texts)
    return _as_structs(
        [*keys.T, lengths.astype(np.int64)],
        ["address", "fingerprint", "length"],
        offsets,
    )


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    keys, _, offsets = hash_lines(texts)
    text_idx, *key_columns = np.unique(
        np.column_stack([parent_indices(offsets), keys]), axis=0
    ).T
    return _as_structs(
        key_columns,
        ["address", "fingerprint"],
        np.searchsorted(text_idx, np.arange(len(offsets))),
    )


def _as_structs(
    fields: Iterable[np.ndarray], names: list[str], offsets: np.ndarray
) -> pa.Array:
    return as_lists(
        pa.StructArray.from_arrays(list(map(pa.array, fields)), names), offsets
    )


def _keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [lines["address"].to_numpy(), lines["fingerprint"].to_numpy()]
    )
