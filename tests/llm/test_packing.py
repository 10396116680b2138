"""Tests that histogram-based best-two-fit matches a per-chunk reference and that packing preserves every token."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tillwatch.llm import queries, recipe
from tillwatch.llm.packing import (
    best_two_fit,
    pack_documents,
    assign_chunks_to_sequences,
)
from tillwatch.llm.tokenizing import TOKEN, vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(recipe.PACKING_VOCABULARY)


def reference_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        gap = capacity - sum(sequence[:-1])
        pair = max(
            (p for p in combinations(unpacked, 2) if sum(p) <= gap),
            key=lambda p: (sum(p), p[1]),
            default=(),
        )
        if len(sequence) > 1 and sum(pair) > sequence[-1]:
            unpacked = sorted(
                (Counter(unpacked) - Counter(pair) + Counter(sequence[-1:])).elements(),
                reverse=True,
            )
            sequence[-1:] = pair
        yield Counter(sequence)


def reference_chunks(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [
        (
            max(0, end - capacity),
            np.array(ids[max(0, end - capacity) : end], TOKEN).tobytes(),
        )
        for end in ends
    ]


def get_sequence_lengths(assignments):
    """Return the token count of each sequence, asserting that chunk offsets and sequence ids are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert sorted(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return list(map(sum, lengths_by_sequence.values()))


def test_best_two_fit_replaces_shortest_chunk_with_better_fitting_pair():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [
        (Counter([4, 3, 3]), 1),
        (Counter([4, 3, 3]), 1),
    ]


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=60)
    sequences = [
        pattern
        for pattern, count in best_two_fit(Counter(lengths), 40)
        for _ in range(count)
    ]
    assert sequences == list(reference_packing(lengths, 40))


def test_packing_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    plan = list(best_two_fit(histogram, 2048))
    assert len(plan) < 3 * 2048
    assert sum(pattern.total() * count for pattern, count in plan) == sum(
        histogram.values()
    )


@pytest.mark.usefixtures("at_scale")
def test_packing_preserves_all_tokens_of_edge_case_and_long_documents(
    spark, vocabulary
):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary)
    boundary_rows = [(500, " a" * 63), (501, " a" * 64), (502, " a" * 127)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        *((n, generate_text(rng, n)) for n in range(60)),
        (600, generate_text(rng, 30_000)),
    ]
    sequences = pack_documents(
        create_documents_df(spark, rows), vocabulary, 0, capacity=64
    ).collect()

    actual = Counter()
    for sequence in sequences:
        bounds = list(
            accumulate((chunk.length for chunk in sequence.pieces), initial=0)
        )
        assert [chunk.offset for chunk in sequence.pieces] == bounds[:-1]
        assert len(sequence.token_ids) == 4 * bounds[-1] <= 4 * 64
        for chunk in sequence.pieces:
            actual[
                chunk.doc_id,
                chunk.piece,
                bytes(sequence.token_ids[4 * chunk.offset :][: 4 * chunk.length]),
            ] += 1
    assert actual == Counter(
        (doc_id, index, ids)
        for doc_id, text in rows
        for index, (_, ids) in enumerate(reference_chunks(tokenizer, text, 64))
    )


def test_packing_handles_skewed_chunk_lengths(spark):
    chunks = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 40, 30) AS length", "'old' AS offset", "id AS serial"
    )
    assignments = assign_chunks_to_sequences(chunks, 100).collect()
    assert sorted(row.serial for row in assignments) == list(range(9000))
    assert get_sequence_lengths(assignments) == [100] * 3000


def test_empty_input_yields_no_sequences_and_oversized_chunks_raise(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary, 0).collect() == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        assign_chunks_to_sequences(spark.range(11, 12).toDF("length"), 10)


def test_packing_is_near_optimal_on_sample(
    spark, sample_dir, sample_documents, vocabulary
):
    assignments = queries.sequence_packing(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in assignments
    ) == [
        (document["doc_id"], index, start, len(ids) // 4, zlib.crc32(ids))
        for document in sample_documents
        for index, (start, ids) in enumerate(
            reference_chunks(tokenizer, document["text"], 2048)
        )
    ]
    sequence_lengths = get_sequence_lengths(assignments)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048
    )
