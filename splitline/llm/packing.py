"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Chunk placement depends only on the histogram of chunk
lengths, so the whole corpus is packed globally: Spark counts the chunks of each length, the plan is
built from those counts (at most `capacity` of them), and each chunk looks up its placement by its row
number among chunks of the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from splitline.functions.arrays import bind_once
from splitline.llm.bpe import count_ids
from splitline.llm.documents import unwrap_rows, wrap_rows
from splitline.llm.kernels.best_fit import Placement, best_fit_decreasing
from splitline.llm.kernels.word_cache import ID_BYTES, pack_ids
from splitline.llm.numbering import add_group_row_numbers
from splitline.operators.joins import sized_join
from splitline.workspace import materialize


def split_into_chunks(
    docs: DataFrame, token_ids: Column, capacity: int, end_id: int
) -> DataFrame:
    """Append `end_id` to each document's packed `token_ids` and split them into full-capacity chunks and a remainder.

    Returns one row per chunk: `doc_id`, the `start` within the document, `length`, `doc_tokens` and `token_ids`.
    Null `token_ids` are treated as empty, so every row produces at least one chunk.
    """
    terminated_ids = concat(coalesce(token_ids, lit(b"")), lit(pack_ids([end_id])))

    def split_ids(ids: Column) -> Column:
        n_tokens = count_ids(ids)
        return transform(
            sequence(lit(0), n_tokens - 1, lit(capacity)),
            lambda start: struct(
                start.alias("start"),
                least(n_tokens - start, lit(capacity)).alias("length"),
                n_tokens.alias("doc_tokens"),
                substring(
                    ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
                ).alias("token_ids"),
            ),
        )

    # Spark copies a binary column on every read, so reading it once per chunk would take quadratic time.
    chunks = bind_once(col("ids"), split_ids)
    return docs.select("doc_id", terminated_ids.alias("ids")).select(
        "doc_id", inline(chunks)
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Both start at 0 and leave no gaps.

    Chunks need `doc_id`, `start` and a `length` from 1 to `capacity`. Duplicate rows and rows with a null id
    each get their own placement. Chunks of equal length are assigned in pseudorandom order.
    """
    rows = materialize(
        wrap_rows(
            chunks, group=col("length").cast("int"), key=xxhash64("doc_id", "start")
        )
    )
    valid_length = when(col("group").between(1, capacity), col("group"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = np.array(
        list(best_fit_decreasing(counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )
    plan = plan.withColumn("group", col("length").cast("int"))
    joined = sized_join(
        add_group_row_numbers(rows, counts), plan, ["group"], len(placements)
    )
    return unwrap_rows(
        joined.filter("number >= first AND number < stop"),
        sequence_id=expr("first_window + (number - first) div each"),
        offset=expr("first_offset + (number - first) % each * length"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: `token_ids` padded to `capacity`, and the `doc_ids` and `lengths` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(concatenated_ids, capacity * ID_BYTES, lit(pack_ids([pad_id]))).alias(
            "token_ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
