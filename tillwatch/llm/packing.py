"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the packing is computed from a length histogram whose size
is bounded by the sequence capacity, regardless of corpus size. The result matches a single global pass
over all chunks, with no space wasted at partition boundaries. Spark then assigns row numbers within each
length and joins them to a slot lookup table.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from tillwatch.llm.arrays import binary_array, enumerate_items, lengths_to_offsets
from tillwatch.llm.documents import document_id, document_text
from tillwatch.llm.tasks import Batches, Columns, map_batches
from tillwatch.llm.tokenizing import tokenize_batches
from tillwatch.session import materialize, get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into training sequences."""
    return assemble_sequences(
        assign_chunks_to_sequences(
            chunk_documents(documents, tokenizer_file, end_id, capacity), capacity
        )
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and binary ``token_ids``.

    ``end_id`` is appended to every document, so null or empty text yields just that token. Only documents
    longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full. Each row
    is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    chunk_fn = partial(
        _chunk_batches, tokenizer_file=tokenizer_file, end_id=end_id, capacity=capacity
    )
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(
        documents.select(document_id(), document_text()), chunk_fn, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each chunk (``length`` 1 to ``capacity``) a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and have no gaps. Existing columns with these two names are overwritten; all
    others are preserved. Ties between equal-length chunks are broken arbitrarily. Empty input yields no rows.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    materialized = materialize(
        chunks.select(
            "length",
            struct("*").alias("row"),
            monotonically_increasing_id().alias("serial"),
        ),
        "pieces",
    )
    # Most chunks may have the same length, so salt the window key to avoid skew when numbering them.
    salted = materialized.withColumn(
        "share", pmod(xxhash64("serial"), lit(get_shuffle_partitions(spark)))
    )
    salt_window = Window.partitionBy("length").orderBy("share")
    buckets = salted.groupBy("length", "share").count()
    buckets = buckets.select(
        "length",
        "share",
        (F.sum("count").over(salt_window) - col("count")).alias("before"),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "share").orderBy("serial")) - 1
    )
    numbered = salted.join(buckets, ["length", "share"]).withColumn(
        "number", col("before") + index_in_bucket
    )

    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    slots = broadcast(spark.createDataFrame(_build_slot_table(histogram, capacity)))
    return (
        numbered.join(slots, "length")
        .filter(
            (col("first_number") <= col("number")) & (col("number") < col("end_number"))
        )
        .select(
            "row.*",
            expr("first_sequence + (number - first_number) div per_sequence").alias(
                "sequence_id"
            ),
            expr(
                "first_offset + (number - first_number) % per_sequence * length"
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id``, concatenating ``token_ids`` and listing chunk metadata in ``pieces``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            aggregate(
                "members.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            transform("members", lambda chunk: chunk.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) and the number of consecutive sequences that use it.

    A sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then replaced by
    the best-fitting pair of unpacked chunks, if that leaves less unused space.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        remaining = unpacked.copy()
        greedy = Counter()
        gap = capacity
        while len(candidate_lengths := np.flatnonzero(remaining[: gap + 1])):
            length = int(candidate_lengths[-1])
            greedy[length] = min(int(remaining[length]), gap // length)
            remaining[length] -= greedy[length]
            gap -= length * greedy[length]

        pattern, shortest = greedy, min(greedy)
        if (
            gap
            and greedy.total() > 1
            and sum(pair := _find_best_fit_pair(remaining, gap + shortest)) > shortest
        ):
            pattern = greedy - Counter([shortest]) + Counter(pair)

        required = greedy | pattern
        repeats = 1 + min(
            int(unpacked[length] - required[length]) // count
            for length, count in pattern.items()
        )
        unpacked[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _find_best_fit_pair(unpacked: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum within ``gap``.

    Ties go to the most balanced pair, to keep short chunks available.
    """
    lengths = np.flatnonzero(unpacked[: gap + 1])
    shorter = lengths[2 * lengths <= gap]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    is_feasible = (longer > shorter) | (unpacked[shorter] > 1)
    if not is_feasible.any():
        return ()
    shorter = shorter[is_feasible][::-1]
    longer = longer[is_feasible][::-1]
    best = np.argmax(shorter + longer)
    return int(longer[best]), int(shorter[best])


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length's row number ranges to slots. Table size is bounded by ``capacity``, not corpus size."""
    slots, assigned, n_sequences = [], Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * repeats,
                    count,
                    n_sequences,
                    offset,
                )
            )
            assigned[length] += count * repeats
            offset += length * count
        n_sequences += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _chunk_batches(
    batches: Batches, tokenizer_file: str, end_id: int, capacity: int
) -> Iterator[Columns]:
    for doc_ids, ids, offsets in tokenize_batches(batches, tokenizer_file, end_id):
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx, chunk_idx = enumerate_items(chunk_counts)
        ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        yield doc_ids.take(doc_idx), chunk_idx, starts, ends - starts, binary_array(
            ids, lengths_to_offsets(ends - starts)
        )
