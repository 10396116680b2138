"""Read and write a tokenized corpus as compressed binary shards with random access by token offset.

A directory contains ``*.tokens`` shards and a Parquet ``_manifest``, which is written last and lists the
shards in order. Shard layout (little-endian):

    blocks          concatenated token IDs of all documents, encoded with ``pfor``
    block index     uint32: word offset of each block, followed by the end offset of the last block
    document index  int64: token offset of each document, followed by the end offset of the last document;
                    int64: document IDs; a null mask with one byte per document (1 if the ID is null)
    trailer         uint64: block word count, block count, document count; the magic bytes ``TWPFOR01``
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillwatch.llm.arrays import binary_array, lengths_to_offsets, slice_by_weight
from tillwatch.llm.documents import document_id, document_text
from tillwatch.llm.pfor import BLOCK_SIZE, WORD_DTYPE, decode_blocks, encode_blocks
from tillwatch.llm.storage import SharedFolder, repartition_by_file
from tillwatch.llm.tasks import Batches, Columns, map_batches
from tillwatch.llm.tokenizing import TOKEN, TokenizedBatch, tokenize_batches

_MAGIC = b"TWPFOR01"
_TRAILER = struct.Struct("<QQQ8s")
_LONG = np.dtype("<i8")
_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_TOKENS_PER_READ = 1 << 19


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90.0,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize documents and write them to a new directory in ascending ``doc_id`` order.

    Each document is stored as its token IDs followed by ``end_id``; null or empty text produces only
    ``end_id``. Null document IDs sort last, and rows with duplicate IDs are all written, ordered by text
    hash. Other columns are ignored. A shard rolls over at a document boundary shortly after reaching
    ``shard_tokens``. Empty input produces no shards.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be over 0 and at most 100")
    output_dir = SharedFolder.unused(documents.sparkSession, folder)
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    # Salt with the source partition ID so a heavily duplicated row can span several range partitions.
    tie_breakers = [
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    ]
    keyed_df = documents.select(document_id(), document_text(), *tie_breakers)
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    def write_shards(batches: Batches) -> Iterator[Columns]:
        tokenized = tokenize_batches(batches, tokenizer_file, end_id)
        for shard_index, first_batch in enumerate(tokenized):
            name = (
                f"part-{TaskContext.get().partitionId():07d}-{shard_index:05d}.tokens"
            )
            with output_dir.create(name) as stream:
                n_documents, n_tokens = _write_shard(
                    stream, chain([first_batch], tokenized), percentile, shard_tokens
                )
                n_bytes = stream.tell()
            yield [name], [n_documents], [n_tokens], [n_bytes]

    map_batches(sorted_df, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir.uri}/{_MANIFEST}"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``file``, sizes, ``file_no`` and global token offset (``first_token``)."""
    file_window = Window.orderBy("file")
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{_MANIFEST}")
    first_token = F.sum("n_tokens").over(file_window) - col("n_tokens")
    return shards.withColumns(
        {"file_no": row_number().over(file_window) - 1, "first_token": first_token}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``token_ids``."""
    read_shards = partial(_read_shards, folder=SharedFolder.at(spark, folder))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(
        repartition_by_file(read_manifest(spark, folder)), read_shards, schema
    )


class TokenShard:
    """Random-access reader for an open shard. Only the indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(_TRAILER.size, max(0, file.size() - _TRAILER.size))
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("Not a whole token shard")
        n_words, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        self._file = file
        file.seek(n_words * WORD_DTYPE.itemsize)
        self._block_starts = self._read(WORD_DTYPE, n_blocks + 1).astype(np.int64)
        self.offsets = self._read(_LONG, n_documents + 1)
        self.doc_ids = pa.array(
            self._read(_LONG, n_documents), mask=self._read(np.dtype(bool), n_documents)
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"The shard has {self.offsets[-1]} tokens, not those from {start} to {stop}"
            )
        bounds = self._block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        self._file.seek(bounds[0] * WORD_DTYPE.itemsize)
        values = decode_blocks(
            self._read(WORD_DTYPE, bounds[-1] - bounds[0]), bounds[:-1] - bounds[0]
        )
        return values[start % BLOCK_SIZE :][: stop - start]

    def _read(self, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read(count * dtype.itemsize), dtype)


def _write_shard(
    stream: pa.NativeFile,
    batches: Iterator[TokenizedBatch],
    percentile: float,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    block_sizes, doc_ids, lengths = [], [], []

    def write_blocks(ids: np.ndarray) -> None:
        words, sizes = encode_blocks(ids, percentile)
        stream.write(words.tobytes())
        block_sizes.append(sizes)

    pending_ids, n_tokens = np.empty(0, TOKEN), 0
    for batch in batches:
        ids = np.concatenate([pending_ids, batch.ids])
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        write_blocks(full_blocks)
        doc_ids.append(
            pa.concat_arrays([batch.doc_ids])
        )  # Copy so the batch's text buffers can be freed.
        lengths.append(np.diff(batch.offsets))
        n_tokens += len(batch.ids)
        if n_tokens >= shard_tokens:
            break
    write_blocks(pending_ids)

    block_starts = lengths_to_offsets(np.concatenate(block_sizes))
    all_doc_ids = pa.chunked_array(doc_ids)
    stream.write(block_starts.astype(WORD_DTYPE).tobytes())
    stream.write(lengths_to_offsets(np.concatenate(lengths)).astype(_LONG).tobytes())
    stream.write(all_doc_ids.fill_null(0).to_numpy().astype(_LONG).tobytes())
    stream.write(all_doc_ids.is_null().to_numpy().tobytes())
    stream.write(
        _TRAILER.pack(block_starts[-1], len(block_starts) - 1, len(all_doc_ids), _MAGIC)
    )
    return len(all_doc_ids), n_tokens


def _read_shards(batches: Batches, folder: SharedFolder) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open_seekable(entry["file"]) as file:
            shard = TokenShard(file)
            lengths = np.diff(shard.offsets)
            for rows in slice_by_weight(lengths, _TOKENS_PER_READ):
                ids = shard.tokens(shard.offsets[rows.start], shard.offsets[rows.stop])
                starts = entry["first_token"] + shard.offsets[rows]
                yield shard.doc_ids[rows], starts, lengths[rows], binary_array(
                    ids, lengths_to_offsets(lengths[rows])
                )
