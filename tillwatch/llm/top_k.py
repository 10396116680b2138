"""Exact top-k inner-product search as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Queries and candidates are assigned to their nearest pivots. Cell statistics give each query cell a lower
bound on its k-th best score. Neighbouring query cells are grouped, and a candidate is replicated only to
the groups in which it could reach that bound. Each group is processed in tiles of bounded size, whose
top-k results are merged. Only pivots and cell summaries are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
)

from tillwatch.functions.literals import numeric_array_literal
from tillwatch.llm.lots import sample_by_hash
from tillwatch.llm.tasks import Batches, Columns, map_batches, map_groups
from tillwatch.llm.vectors import as_matrix, is_finite_vector, vector_id
from tillwatch.session import map_concurrently, materialize

_MAX_SCORES_PER_BATCH = 1 << 20
_EXACT_DOUBLE_LIMIT = 2.0**52
_LONG_RANGE = 2.0**63
_NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance for widening bounds, well above floating-point rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class JoinLimits:
    """Limits on pivots per side and on queries and candidates per tile. They affect memory use, not results."""

    pivots: int = 1024
    tile_queries: int = 4096
    tile_candidates: int = 8192


@dataclass(frozen=True, eq=False)
class Cells:
    """Statistics per Voronoi cell: pivot, row count, maximum distance to the pivot, and minimum and maximum norm."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def score_bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score of each vector (row) with any member of each cell (column).

        Each is the tighter of two bounds: Cauchy-Schwarz around the pivot, and the triangle inequality in
        ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``.
        """
        norms = np.linalg.norm(vectors, axis=1)[:, None]
        products = vectors @ self.pivots.T
        distances = _pairwise_distances(vectors, self.pivots)
        min_dist = np.maximum(distances - self.radii, 0)
        max_dist = distances + self.radii
        lower = np.maximum(
            products - self.radii * norms,
            (self.shortest**2 + norms**2 - max_dist**2) / 2,
        )
        upper = np.minimum(
            products + self.radii * norms,
            (self.longest**2 + norms**2 - min_dist**2) / 2,
        )
        margin = _TOLERANCE * (self.longest + self.radii + norms) ** 2
        return lower - margin, upper + margin


@dataclass(frozen=True, eq=False)
class _RoutingPlan:
    """The score threshold and group of each query cell, and an upper bound on each group's candidate count."""

    cells: Cells
    floors: np.ndarray
    groups: np.ndarray
    candidates: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize finite embeddings to ``floor(scale * x)`` per component, returning ``vec_id`` and ``vector``."""
    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return embeddings.filter(is_finite_vector()).select(
        vector_id(), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    limits: JoinLimits | None = None,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs use the output schema of ``quantize``. Ties are broken by ascending ``vec_id``. Each query is
    scored against every candidate row with a different id, so a duplicated candidate can occupy several ranks.
    Queries are deduplicated by id, keeping the greatest vector. Rows with a null id are dropped, and an empty
    vector scores 0. Other columns are ignored, and an empty input yields no rows. A score that overflows
    64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tiles, width = build_join_tiles(queries, candidates, k, limits or JoinLimits())
    top_k_fn = partial(_compute_tile_top_k, k=k, width=width)
    tile_top_k = map_groups(
        tiles,
        ["group", "query_block", "block"],
        top_k_fn,
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def build_join_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, limits: JoinLimits
) -> tuple[DataFrame, int]:
    """Return the input rows of each tile (``group``, ``query_block``, ``block``) and the vector width."""
    queries, candidates = (
        df.select(vector_id(), "vector").dropna() for df in (queries, candidates)
    )
    sides = [queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), candidates]
    spark = candidates.sparkSession
    shapes = map_concurrently(
        spark, lambda df: df.agg(count("*"), F.max(F.size("vector"))).first(), sides
    )
    width = max(max_length or 1 for _, max_length in shapes)

    def partition_side(side: int) -> tuple[DataFrame, Cells]:
        return _partition_by_pivot(sides[side], shapes[side][0], width, limits.pivots)

    (queries, query_cells), (candidates, candidate_cells) = map_concurrently(
        spark, partition_side, range(len(sides))
    )
    routes = _plan_routes(
        query_cells,
        candidate_cells,
        _find_pivot_neighbours(candidates, k, width),
        k,
        limits.tile_queries,
    )

    query_blocks = _blocks_per_group(
        np.bincount(routes.groups, query_cells.sizes), limits.tile_queries
    )
    candidate_blocks = _blocks_per_group(routes.candidates, limits.tile_candidates)
    query_rows = queries.withColumn(
        "group", get(numeric_array_literal(routes.groups.tolist(), "int"), col("cell"))
    )
    schema = "group int, vec_id long, vector array<long>, serial long"
    candidate_rows = map_batches(
        candidates.select("vec_id", "vector", "serial"),
        partial(_replicate_candidates, routes=routes),
        schema,
    )
    query_rows = _distribute_to_tiles(
        query_rows, ("query_block", query_blocks), ("block", candidate_blocks)
    ).withColumn("is_query", lit(True))
    candidate_rows = _distribute_to_tiles(
        candidate_rows, ("block", candidate_blocks), ("query_block", query_blocks)
    ).withColumn("is_query", lit(False))
    return query_rows.unionByName(candidate_rows), width


def _partition_by_pivot(
    vectors: DataFrame, n_vectors: int, width: int, max_pivots: int
) -> tuple[DataFrame, Cells]:
    """Sample pivots by hash. Return the rows with their ``cell`` and ``distance``, and the cell statistics."""
    sample = sample_by_hash(
        vectors, "vec_id", min(max_pivots, math.isqrt(4 * n_vectors)), n_vectors
    ).toArrow()
    pivots = (
        np.unique(as_matrix(sample["vector"], width), axis=0)
        if len(sample)
        else np.zeros((1, width))
    )
    schema = "vec_id long, vector array<long>, cell int, distance double, norm double"
    assigned = map_batches(vectors, partial(_assign_cells, pivots=pivots), schema)
    assigned = materialize(
        assigned.withColumn("serial", monotonically_increasing_id()), "cells"
    )
    cell_stats = np.zeros((4, len(pivots)))
    aggregates = count("*"), F.max("distance"), F.min("norm"), F.max("norm")
    for cell, *stats in assigned.groupBy("cell").agg(*aggregates).collect():
        cell_stats[:, cell] = stats
    return assigned, Cells(pivots, *cell_stats)


def _find_pivot_neighbours(candidates: DataFrame, k: int, width: int) -> np.ndarray:
    """Return the ``k + 1`` candidate vectors nearest to each pivot, deduplicated by id."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = (
        candidates.withColumn("place", rank)
        .filter(col("place") <= k + 1)
        .select("vec_id", "vector")
        .toArrow()
    )
    return as_matrix(nearest["vector"], width)[
        np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    ]


def _plan_routes(
    query_cells: Cells,
    candidate_cells: Cells,
    neighbours: np.ndarray,
    k: int,
    group_size: int,
) -> _RoutingPlan:
    # Keep k + 1 lower bounds, because one neighbour may be the query itself.
    lower_bounds = np.full((k + 1, len(query_cells.pivots)), -np.inf)
    for rows in _row_slices(len(neighbours), len(query_cells.pivots)):
        lower_bounds = np.sort(
            np.vstack([lower_bounds, query_cells.score_bounds(neighbours[rows])[0]]),
            axis=0,
        )[-k - 1 :]
    thresholds = np.where(query_cells.sizes > 0, lower_bounds[0], np.inf)

    groups = _group_neighbours(query_cells, group_size)
    may_match = (
        query_cells.score_bounds(candidate_cells.pivots)[1]
        + np.outer(candidate_cells.radii, query_cells.longest)
        >= thresholds
    )
    return _RoutingPlan(
        query_cells,
        thresholds,
        groups,
        candidate_cells.sizes @ _any_by_group(may_match, groups),
    )


def _group_neighbours(cells: Cells, group_size: int) -> np.ndarray:
    """Return each cell's group id, greedily grouping the largest unassigned cell with the nearest cells that fit."""
    groups = np.full(len(cells.pivots), -1)
    distances = _pairwise_distances(cells.pivots, cells.pivots)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(
                distances[unassigned[cells.sizes[unassigned].argmax()], unassigned]
            )
        ]
        n_cells = np.searchsorted(
            np.cumsum(cells.sizes[nearest]), group_size, side="right"
        )
        groups[nearest[: max(1, n_cells)]] = groups.max() + 1
    return groups


def _any_by_group(cell_mask: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Reduce a row-by-cell mask to a row-by-group mask with logical OR."""
    order = np.argsort(groups)
    return np.logical_or.reduceat(
        cell_mask[:, order], np.unique(groups[order], return_index=True)[1], axis=1
    )


def _blocks_per_group(row_counts: np.ndarray, block_size: int) -> Column:
    """Return the number of blocks that each row's ``group`` is split into."""
    return get(
        numeric_array_literal(
            [max(1, math.ceil(size / block_size)) for size in row_counts], "int"
        ),
        col("group"),
    )


def _distribute_to_tiles(
    df: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> DataFrame:
    """Hash-partition rows into this side's blocks, and replicate them across all blocks of the other side."""
    return df.select(
        "group",
        pmod(F.hash("serial"), this_side[1]).alias(this_side[0]),
        explode(sequence(lit(0), other_side[1] - 1)).alias(other_side[0]),
        "vec_id",
        "vector",
    )


def _assign_cells(batches: Batches, pivots: np.ndarray) -> Iterator[Columns]:
    for batch, vectors in _iter_matrix_batches(batches, pivots):
        cells = _pairwise_distances(vectors, pivots).argmin(axis=1)
        yield *batch.columns, cells, np.linalg.norm(
            vectors - pivots[cells], axis=1
        ), np.linalg.norm(vectors, axis=1)


def _replicate_candidates(batches: Batches, routes: _RoutingPlan) -> Iterator[Columns]:
    for batch, vectors in _iter_matrix_batches(batches, routes.cells.pivots):
        rows, groups = np.nonzero(
            _any_by_group(
                routes.cells.score_bounds(vectors)[1] >= routes.floors, routes.groups
            )
        )
        for chunk in _row_slices(len(rows), vectors.shape[1]):
            yield groups[chunk], *batch.take(rows[chunk]).columns


def _compute_tile_top_k(tile: pa.Table, k: int, width: int) -> Columns:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = as_matrix(tile["vector"], width, np.int64)
    query_ids = ids[is_query]
    queries = vectors[is_query]
    ids = ids[~is_query]
    candidates = vectors[~is_query]
    results = [np.empty((3, 0), np.int64)]
    k = min(k, len(ids))
    for rows in _row_slices(len(queries), len(ids)) if k else ():
        scores = _exact_scores(queries[rows], candidates, query_ids[rows, None] != ids)
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        better = scores > kth_score
        tied = (scores == kth_score) & (scores != _NO_SCORE)
        query_idx, candidate_idx = np.nonzero(
            better
            | tied & (tied.cumsum(axis=1) <= k - better.sum(axis=1, keepdims=True))
        )
        results.append(
            np.array(
                [
                    query_ids[rows][query_idx],
                    ids[candidate_idx],
                    scores[query_idx, candidate_idx],
                ]
            )
        )
    return np.hstack(results)


def _exact_scores(
    queries: np.ndarray, candidates: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using faster floating-point arithmetic when it loses no precision."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    float_scores = left @ right.T
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        < _EXACT_DOUBLE_LIMIT
    ):
        return np.where(valid_mask, float_scores.astype(np.int64), _NO_SCORE)
    if (np.abs(float_scores[valid_mask]) >= _LONG_RANGE * (1 - _TOLERANCE)).any():
        raise OverflowError(
            "An inner product does not fit in 64 bits; quantize with a smaller scale"
        )
    return np.where(valid_mask, queries @ candidates.T, _NO_SCORE)


def _iter_matrix_batches(
    batches: Batches, pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices small enough to compare with all pivots in memory, each with its vector matrix."""
    for batch in batches:
        for rows in _row_slices(len(batch), max(pivots.shape)):
            yield batch[rows], as_matrix(batch["vector"][rows], pivots.shape[1])


def _row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = math.ceil(_MAX_SCORES_PER_BATCH / n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))
