"""Tests for near-duplicate embedding detection and exact top-k search, checked against brute-force references."""

import math
import random

import duckdb
import numpy as np
import pytest

from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from tillwatch.llm import queries, sql
from tillwatch.llm.embedding_dedup import group_similar_embeddings
from tillwatch.llm.projection_forest import Forest
from tillwatch.llm.top_k import (
    JoinLimits,
    build_join_tiles,
    quantize,
    top_inner_products,
)
from tillwatch.sources.folder import table_path

EMBEDDING_DIM = 16
INVALID_VECTORS = [
    (9000, None),
    (9010, [1.0, None]),
    (9020, [1.0, math.nan]),
    (9030, [-math.inf, 1.0]),
]
EDGE_CASE_VECTORS = [
    *INVALID_VECTORS,
    (9040, []),
    (9050, [0.0, -0.0]),
    (9051, [0.0, 0.0]),
    *[(9060, [0.0, 2.0])] * 2,
    (None, [3.0]),
]


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "vec_id long, embedding array<float>", rows)
    )


def generate_clusters(seed, sizes, noise_std):
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((len(sizes), EMBEDDING_DIM)) / math.sqrt(
        EMBEDDING_DIM
    )
    vectors = np.repeat(centroids, sizes, axis=0) + rng.normal(
        0, noise_std, (sum(sizes), EMBEDDING_DIM)
    )
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.astype(np.float32).tolist(),
            strict=True,
        )
    )


def pad_vector(vector):
    is_valid = vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )
    return (
        np.pad(np.array(vector, np.float64), (0, EMBEDDING_DIM - len(vector)))
        if is_valid
        else np.full(EMBEDDING_DIM, np.nan)
    )


def reference_groups(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([pad_vector(vector) for _, vector in rows])
    norms = np.linalg.norm(vectors, axis=1)
    with np.errstate(invalid="ignore"):
        adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.9) & ~np.eye(
            len(rows), dtype=bool
        )
    components = reference_component_ids(ids, np.argwhere(adjacency))
    return [
        (n, degree, c, n == c)
        for n, degree, c in zip(
            ids, adjacency.sum(axis=1).tolist(), components, strict=True
        )
    ]


def reference_top_k(rows, k):
    candidates = [
        (n, np.floor(1024 * pad_vector(vector))) for n, vector in rows if n is not None
    ]
    candidates = [
        (n, [int(x) for x in vector])
        for n, vector in candidates
        if not np.isnan(vector).any()
    ]
    for query_id, query in {
        n: vector for n, vector in candidates if n % 10 == 0
    }.items():
        scores = sorted(
            (-math.sumprod(query, vector), n)
            for n, vector in candidates
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scores[:k], start=1)
        )


def search(spark, rows, k, limits=None):
    vectors = quantize(create_embeddings_df(spark, rows))
    return top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors, k, limits)


@pytest.mark.usefixtures("at_scale")
def test_edges_are_counted_once_across_trees_and_tiles(spark):
    threshold_pair = [
        (8000, [0.0] * 4 + [1.0]),
        (8001, [0.0] * 4 + [9.0, 3.0, 3.0, 1.0]),
    ]
    clustered = generate_clusters(20, [120, 30, *[3] * 20, *[1] * 60], 0.07)
    duplicates = [(7000 + n, clustered[0][1]) for n in range(100)]
    rows = [*EDGE_CASE_VECTORS, *threshold_pair, *clustered, *duplicates]
    assert_rows(
        group_similar_embeddings(
            create_embeddings_df(spark, rows), recall=1 - 1e-7, leaf_size=20
        ),
        reference_groups(rows),
    )


def test_only_equivalent_vectors_are_deduplicated(spark):
    swapped_and_negated = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]]
    equivalent_vectors = [[1.0, -0.0], [1.0], [1.0, 0.0, 0.0]]
    rows = list(
        enumerate(
            [*swapped_and_negated, *equivalent_vectors, [1.0, None], [None, 1.0]] * 2
        )
    )
    assert_rows(
        group_similar_embeddings(create_embeddings_df(spark, rows)),
        reference_groups(rows),
    )


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_forest_maintains_recall_at_threshold_across_dataset_sizes(n_vectors):
    forest = Forest.plan(n_vectors, 64, 512, 0.08, 0.9, 0.99)
    planes = np.linalg.qr(np.random.default_rng(21).standard_normal((200, 64, 2)))[0]
    assignments = [
        set(zip(*forest.route(planes @ weights), strict=True))
        for weights in ([1, 0], [0.9, math.sqrt(0.19)])
    ]
    assert len({row for row, _ in assignments[0] & assignments[1]}) >= 194
    assert len(assignments[0]) == pytest.approx(200 * forest.leaves_per_vector, rel=0.1)


def test_embedding_duplicates_match_brute_force_on_sample(spark, sample_dir):
    rows = (
        duckdb.read_parquet(table_path(sample_dir, "embeddings"))
        .select("vec_id, embedding")
        .fetchall()
    )
    vectors = np.array([vector for _, vector in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_degrees = ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    result_df = queries.embedding_duplicates(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows(
        result_df.select("vec_id", "n_links"),
        zip((n for n, _ in rows), expected_degrees, strict=True),
    )


@pytest.mark.usefixtures("at_scale")
def test_top_k_handles_ties_edge_cases_and_small_tiles(spark):
    rng = random.Random(22)
    clustered = generate_clusters(23, [40] * 8, 0.01)
    scaled = [
        (1000 + n, [x * 2 ** rng.randint(-3, 1) for x in vector])
        for n, vector in clustered[:80]
    ]
    duplicates = [(2000 + n, clustered[-1][1]) for n in range(200)]
    rows = [*EDGE_CASE_VECTORS, *clustered, *scaled, *duplicates]
    assert_rows(
        search(spark, rows, 5, JoinLimits(tile_queries=8, tile_candidates=60)),
        reference_top_k(rows, 5),
    )


def test_join_tiles_prune_candidates_per_query_group(spark):
    rows = generate_clusters(24, [150] * 6, 0.003)
    limits = JoinLimits(tile_queries=15)
    vectors = quantize(create_embeddings_df(spark, rows))
    tiles, _ = build_join_tiles(vectors.filter("vec_id % 10 = 0"), vectors, 3, limits)
    replicas = (
        tiles.filter("NOT is_query").select("group", "vec_id").distinct().collect()
    )
    assert len(replicas) < 0.5 * len({row.group for row in replicas}) * len(rows)
    assert_rows(search(spark, rows, 3, limits), reference_top_k(rows, 3))


def test_top_k_is_exact_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [
        (0, [2.0**20, 1 / 1024]),
        (1, [2.0**20, 0.0]),
        (2, [2.0**20, 1 / 1024]),
        (3, [-1.0]),
    ]
    assert_rows(
        search(spark, rows, 10),
        [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60), (0, 3, 3, -(2**40))],
    )


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS], ids=["no rows", "no usable vector"]
)
def test_empty_or_invalid_input_yields_no_matches(spark, rows):
    assert_rows(
        group_similar_embeddings(create_embeddings_df(spark, rows)),
        [(n, 0, n, True) for n, _ in rows],
    )
    assert search(spark, rows, 3).collect() == []


def test_nearest_embeddings_match_reference_sql_on_sample(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
        "embeddings"
    )
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result_df, connection.execute(sql.NEAREST_EMBEDDINGS).fetchall())
