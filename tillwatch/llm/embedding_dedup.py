"""Group near-duplicate embeddings using projection forest candidates, exact verification and connected components.

Exact duplicates are merged first. A leaf that is too large for one task is split into tiles, which together
cover all of its comparisons. Pairs never leave a task: for each vector, it returns a link count and one edge
that preserves connectivity. A pair that shares several leaves is counted in the one with the lowest ID.
Vectors are not shuffled again after the search: rows are joined to their component on a 128-bit digest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import run_start_mask
from tillwatch.llm.linking import label_components, find_local_components
from tillwatch.llm.projection_forest import Forest
from tillwatch.llm.tasks import Batches, Columns, map_batches, map_groups
from tillwatch.llm.vectors import as_matrix, is_finite_vector, vector_id
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import materialize, releasing_shuffles

_ROUTING_BATCH_ELEMENTS = 1 << 20

# Larger tables need more trees. Searching a few trees at a time bounds shuffle disk usage.
_MAX_COPIES_PER_SHUFFLE = 16


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 512,
    spill: float = 0.08,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. At any table size,
    a pair at the threshold is found with probability at least ``recall``, and closer pairs with higher probability.
    Vectors that are null, empty or zero, or contain a null, NaN or infinity, are never linked. Duplicate rows
    are all returned and are linked to each other. Null IDs are skipped when labelling components: ``component_id``
    is null only if no member has an ID. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 0 <= spill < 1):
        raise ValueError("min_cosine, recall and spill must lie between 0 and 1")
    is_valid_vector = is_finite_vector() & exists("embedding", lambda x: x != 0)
    digest = struct(
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("low", "high"))
    )
    vectors = embeddings.select(vector_id(), "embedding")
    grouped = vectors.filter(is_valid_vector).groupBy(
        digest.alias("digest"), "embedding"
    )
    grouped = grouped.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct_vectors = materialize(
        grouped.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    n_vectors, width = distinct_vectors.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    forest = Forest.plan(n_vectors, width or 1, leaf_size, spill, min_cosine, recall)

    def find_edges(subforest: Forest) -> DataFrame:
        tiles = _assign_tiles(distinct_vectors, subforest, 2 * leaf_size)
        compare = partial(_compare_tile, forest=forest, min_cosine=min_cosine)
        tile_edges = map_groups(
            tiles,
            ["leaf", "low_block", "high_block"],
            compare,
            "node long, other long, links long",
        )
        return materialize(tile_edges, "links")

    with releasing_shuffles(embeddings.sparkSession):
        edges = union_by_name(map(find_edges, forest.groves(_MAX_COPIES_PER_SHUFFLE)))
    components = label_components(
        distinct_vectors.drop("embedding"), edges.filter(col("node") != col("other"))
    )
    components = components.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )

    digests = vectors.select("vec_id", when(is_valid_vector, digest).alias("digest"))
    component_id = coalesce("component_id", "vec_id")
    return lookup(digests, components, ["digest"], "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _assign_tiles(vectors: DataFrame, forest: Forest, block_size: int) -> DataFrame:
    """Replicate each vector to its tiles. A leaf split into several blocks has one tile per pair of blocks."""
    vectors = vectors.select("node", "copies", "embedding")
    leaf_counts = map_batches(
        vectors,
        partial(_count_leaf_assignments, forest=forest),
        "leaf long, visits long",
    )
    block_counts = leaf_counts.groupBy("leaf").agg(
        ceil(F.sum("visits") / block_size).alias("blocks")
    )
    oversized_leaves = materialize(
        block_counts.filter(col("blocks") > 1), "crowded-leaves"
    )

    schema = f"leaf long, node long, copies long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    assignments = lookup(
        map_batches(vectors, partial(_assign_leaves, forest=forest), schema),
        oversized_leaves,
        ["leaf"],
        "left",
    )
    return (
        assignments.fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            "leaf",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            "block",
            *vectors.columns,
        )
    )


def _route_batches(
    batches: Batches, forest: Forest
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    chunk_size = math.ceil(
        _ROUTING_BATCH_ELEMENTS / (forest.width * forest.leaves_per_vector)
    )
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors, norms = _scale_vectors(chunk["embedding"], forest.width)
            yield chunk, *forest.route(vectors / norms[:, None])


def _count_leaf_assignments(batches: Batches, forest: Forest) -> Iterator[Columns]:
    for _, _, leaves in _route_batches(batches, forest):
        yield np.unique(leaves, return_counts=True)


def _assign_leaves(batches: Batches, forest: Forest) -> Iterator[Columns]:
    for chunk, row_indices, leaves in _route_batches(batches, forest):
        yield leaves, *chunk.take(row_indices).columns


def _compare_tile(tile: pa.Table, forest: Forest, min_cosine: float) -> Columns:
    """Return the node, local component root and linked row count of each vector with edges counted in this tile."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    leaf, low_block, high_block = (
        tile[name][0].as_py() for name in ("leaf", "low_block", "high_block")
    )
    vectors, norms = _scale_vectors(tile["embedding"], forest.width)
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    adjacency = (
        vectors[low_rows]
        @ vectors[high_rows].T
        / np.outer(norms[low_rows], norms[high_rows])
        >= min_cosine
    )
    if low_block == high_block:
        adjacency = np.triu(adjacency, 1)

    matched_rows = np.union1d(
        low_rows[adjacency.any(axis=1)], high_rows[adjacency.any(axis=0)]
    )
    block_index = np.empty(len(nodes), np.int64)
    block_index[low_rows], block_index[high_rows] = np.arange(len(low_rows)), np.arange(
        len(high_rows)
    )
    for overlap in _find_earlier_leaf_overlaps(
        forest, vectors[matched_rows] / norms[matched_rows, None], leaf
    ):
        overlap = matched_rows[overlap]
        adjacency[
            np.ix_(
                block_index[overlap[blocks[overlap] == low_block]],
                block_index[overlap[blocks[overlap] == high_block]],
            )
        ] = False

    left, right = (
        rows[indices]
        for rows, indices in zip(
            (low_rows, high_rows), np.nonzero(adjacency), strict=True
        )
    )
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    members, roots = find_local_components(left, right)
    return nodes[members], nodes[roots], link_counts[members].astype(np.int64)


def _find_earlier_leaf_overlaps(
    forest: Forest, unit_vectors: np.ndarray, leaf: int
) -> Iterator[np.ndarray]:
    """Yield the indices of each group of vectors that share a leaf with an ID lower than ``leaf``."""
    row_indices, leaves = forest.route(unit_vectors)
    order = np.argsort(leaves)[: np.count_nonzero(leaves < leaf)]
    bounds = np.append(np.flatnonzero(run_start_mask(leaves[order])), len(order))
    for run_index in np.flatnonzero(np.diff(bounds) > 1):
        yield row_indices[order[bounds[run_index] : bounds[run_index + 1]]]


def _scale_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to avoid overflow without losing precision."""
    vectors = as_matrix(embeddings, width)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
