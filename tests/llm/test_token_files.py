"""Tests for patched frame-of-reference (PFOR) block encoding and lossless token shard round trips."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tillwatch.llm import queries, recipe
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.pfor import BLOCK_SIZE, WORD_DTYPE, decode_blocks, encode_blocks
from tillwatch.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tillwatch.llm.tokenizing import TOKEN, vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(recipe.EXPORT_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN
    ).tobytes()


def test_block_layout_matches_documented_format():
    values = np.array([1000, 1001, 1002, 1003] * (BLOCK_SIZE // 4), WORD_DTYPE)
    values[5] += 0x1234 << 2
    words, sizes = encode_blocks(values, 90)
    bit_width, num_exceptions, high_bytes = 2, 1, 2
    assert words.tolist() == [
        1000,
        bit_width | num_exceptions << 8 | high_bytes << 16,
        *[0xE4E4E4E4] * 16,
        0x123405,
    ]
    assert sizes.tolist() == [19]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, BLOCK_SIZE, 33 * BLOCK_SIZE - 7])
def test_values_of_every_bit_width_round_trip(percentile, count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 1 << np.arange(count) // BLOCK_SIZE).astype(WORD_DTYPE)
    values[rng.random(count) < 0.03] = 0xFFFFFFFF
    words, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(words, lengths_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, configure, folder, vocabulary, ids_of
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n * 37 % 101, generate_text(rng, n)) for n in range(101)),
        (50, generate_text(rng, 30_000)),
    ]
    write_token_files(
        create_documents_df(spark, rows), folder, vocabulary, 2, shard_tokens=500
    )

    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert_rows(
        [(row.doc_id, bytes(row.token_ids)) for row in actual],
        [(n, ids_of(text)) for n, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    all_tokens = np.frombuffer(b"".join(row.token_ids for row in actual), TOKEN)
    shards = read_manifest(spark, folder).collect()
    assert len(shards) > 8
    for entry in shards:
        with pa.OSFile(f"{folder}/{entry.file}") as file:
            start, stop = sorted(rng.randint(0, entry.n_tokens) for _ in range(2))
            assert (
                TokenShard(file).tokens(start, stop).tolist()
                == all_tokens[entry.first_token :][start:stop].tolist()
            )


def test_empty_corpus_round_trips_and_existing_output_is_rejected(
    spark, folder, vocabulary
):
    write_token_files(create_documents_df(spark, []), folder, vocabulary, 2)
    assert read_token_files(spark, folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), folder, vocabulary, 2)


def test_sample_uses_under_two_bytes_per_token_and_truncated_shard_is_rejected(
    spark, sample_dir, sample_documents, folder, ids_of
):
    encoded = [ids_of(document["text"]) for document in sample_documents]
    start_offsets = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    assert_rows(
        queries.token_file_export(spark, sample_dir, folder),
        [
            (document["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
            for document, ids, start in zip(
                sample_documents, encoded, start_offsets, strict=False
            )
        ],
    )
    shards = [path.read_bytes() for path in Path(folder).glob("*.tokens")]
    assert sum(map(len, shards)) < sum(map(len, encoded)) / 2
    with pytest.raises(ValueError, match="whole token shard"):
        TokenShard(pa.BufferReader(shards[0][:-1]))
