"""Near-duplicate detection with SimHash (Charikar, 2002), indexed by deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs in at most one bit (Zhang et al., "HmSearch", 2013). For ``k = 3`` this gives two 32-bit segments
instead of four 16-bit ones, so unrelated documents rarely collide even in a corpus of billions.

Fingerprints are deduplicated first, and segments are deduplicated before generating variants, so the variant
join has no hot keys. Fingerprints that share a segment are verified in blocks of bounded size.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwatch.llm.arrays import enumerate_items, lengths_to_offsets, slice_by_weight
from tillwatch.llm.documents import document_key, to_keyed_rows, text_bytes
from tillwatch.llm.linking import label_components, find_local_components
from tillwatch.llm.tasks import Batches, Columns, map_batches, map_column
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512

_BITS = 64
_SEED = 42
_BLANK = re.compile(rb"\s|\Z")
_TEXT_BYTES_AT_ONCE = 1 << 20
_PAIRS_AT_ONCE = 1 << 19


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash fingerprint.

    Returns each row's ``doc_id``, ``document`` key, ``fingerprint`` (a long), ``component`` and ``component_id``.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component`` is a
    representative fingerprint of the group, and ``component_id`` is its smallest id (null only if all ids are).

    Null and blank texts have fingerprint zero and are matched normally. Rows with duplicate or null ids are all
    returned. Other columns are ignored. Empty input yields no rows. ``block_size`` limits per-task memory and
    does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"A shingle needs a word, and the distance must be from 0 to {_BITS - 1}"
        )
    hashed = materialize(
        documents.select(document_key(), fingerprint(shingle_words).alias("node")),
        "fingerprints",
    )
    nodes = materialize(
        hashed.groupBy("node").agg(F.min("document.doc_id").alias("first_id")),
        "distinct",
    )
    edges = materialize(
        find_fingerprint_edges(nodes, max_distance, block_size), "links"
    )
    return lookup(hashed, label_components(nodes, edges), ["node"]).select(
        "document.doc_id",
        "document",
        col("node").alias("fingerprint"),
        "component",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_by_simhash`` group, with all columns unchanged.

    Exactly one row is kept per group, even if that id is duplicated or all of the group's ids are null.
    """
    groups = group_by_simhash(documents, shingle_words, max_distance)
    min_id_rows = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives = min_id_rows.groupBy("component").agg(
        F.min("document").alias("document")
    )
    row_num = row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = (
        to_keyed_rows(documents)
        .withColumn("copy_no", row_num)
        .filter(col("copy_no") == 1)
    )
    return deduplicated.join(representatives, "document", "left_semi").select("row.*")


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: a bit is set if it is set in the XXH64 of over half the word shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts), "<i8"
        )

    return map_column(text_bytes(), fingerprint_batch, "long")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles one chunk of text at a time, to avoid splitting a long text all at once."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        stop = _BLANK.search(text, start + _TEXT_BYTES_AT_ONCE).end()
        new_words = text[start:stop].lower().split()
        words = words[max(0, len(words) - size + 1) :] + new_words
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
        )
        start, n_words = stop, n_words + len(new_words)
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return enough verified edges (``node``, ``other``) between distinct fingerprints to connect each component."""
    segments = fingerprints.select(
        "node", inline(_segments(col("node"), max_distance // 2 + 1))
    )
    counts = segments.groupBy("mask", "value").agg(count("*").alias("members"))
    segment_stats = materialize(
        counts.withColumn("blocks", ceil(col("members") / block_size)), "segments"
    )

    hot_segments = segment_stats.filter(col("blocks") > 1).drop("members")
    blocks = (
        lookup(segments, hot_segments, ["mask", "value"], "left")
        .groupBy(
            "mask",
            "value",
            pmod(xxhash64("node"), coalesce("blocks", lit(1))).alias("block"),
        )
        .agg(collect_list("node").alias("nodes"))
    )
    other_blocks = blocks.toDF("mask", "other_value", "other_block", "others")
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    block_pairs = (
        _find_matching_segments(segment_stats)
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .join(blocks, ["mask", "value", "block"])
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .filter(
            (col("value") != col("other_value")) | (col("block") <= col("other_block"))
        )
        .repartition(n_partitions, "mask", "other_value", "other_block")
        .join(other_blocks, ["mask", "other_value", "other_block"])
    )
    verify_fn = partial(_verify_candidates, max_distance=max_distance)
    return map_batches(
        block_pairs.select("nodes", "others"), verify_fn, "node long, other long"
    )


def _segments(bits: Column, n_segments: int) -> Column:
    """Split a fingerprint into an array of segments, each with its bit ``mask`` and masked ``value``."""
    bounds = [_BITS * i // n_segments for i in range(n_segments + 1)]
    masks = np.array(
        [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)], np.uint64
    ).view(np.int64)
    literals = [lit(mask).cast("long") for mask in masks.tolist()]
    return array(
        *(
            struct(mask.alias("mask"), bits.bitwiseAND(mask).alias("value"))
            for mask in literals
        )
    )


def _find_matching_segments(segments: DataFrame) -> DataFrame:
    """Return pairs of segment values that differ in one bit, plus self-pairs for values with multiple fingerprints.

    The wildcard bit is encoded as zero. Variants with the wildcard on a zero bit therefore all equal the
    original value, which is indexed once. Variants with the wildcard on a set bit are indexed individually.
    """
    wildcards = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(_BITS)))
    variants = (
        segments.withColumn("wildcard", explode(wildcards))
        .filter(col("value").bitwiseAND(col("wildcard")) != 0)
        .select(
            "mask",
            col("value").bitwiseXOR(col("wildcard")).alias("other_value"),
            "wildcard",
            "blocks",
        )
    )
    originals = segments.select(
        "mask", col("value").alias("other_value"), col("blocks").alias("other_blocks")
    )
    neighbors = variants.join(originals.hint("shuffle_hash"), ["mask", "other_value"])
    neighbors = neighbors.withColumn(
        "value", col("other_value").bitwiseOR(col("wildcard"))
    ).drop("wildcard")
    shared = segments.filter(col("members") > 1).drop("members")
    return neighbors.unionByName(
        shared.withColumns({"other_value": col("value"), "other_blocks": col("blocks")})
    )


def _verify_candidates(tiles: Batches, max_distance: int) -> Iterator[Columns]:
    """Check Hamming distances in each tile (block pair), and yield edges from matches to their local component root."""
    for batch in tiles:
        nodes, others = (column.flatten().to_numpy() for column in batch.columns)
        n_nodes, n_others = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        node_offsets = lengths_to_offsets(n_nodes)
        other_offsets = lengths_to_offsets(n_others)
        n_pairs = n_nodes * n_others
        for chunk in slice_by_weight(n_pairs, _PAIRS_AT_ONCE):
            tile_idx, pair_idx = enumerate_items(n_pairs[chunk])
            row, column = np.divmod(pair_idx, n_others[chunk][tile_idx])
            left = nodes[node_offsets[chunk][tile_idx] + row]
            right = others[other_offsets[chunk][tile_idx] + column]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            members, roots = find_local_components(left[is_match], right[is_match])
            yield members[members != roots], roots[members != roots]
