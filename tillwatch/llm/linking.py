"""Group near-duplicates into connected components.

Near-duplicate graphs are dense and most edges are redundant. Each task therefore contracts its local components
to one edge per node; only components that span tasks need the distributed connected components algorithm.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, collect_set, explode

from tillwatch.llm.tasks import Batches, Columns, map_batches
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize

EDGES_PER_TASK = 1_000_000


def find_local_components(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def label_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component`` and ``component_id`` to ``nodes``, which has a unique long ``node`` and a ``first_id``.

    ``component`` is a representative node of the component and ``component_id`` is its smallest ``first_id``.
    Both inputs are read more than once and should be materialized. ``edges`` has columns ``node`` and ``other``;
    each task holds about ``links_per_task`` edges in memory at a time.
    """
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    to_stars = partial(_contract_to_stars, links_per_task=links_per_task)
    star_edges = map_batches(
        edges.select("node", "other").coalesce(n_partitions),
        to_stars,
        "node long, root long",
    )
    # A node has at most one root per task.
    roots = materialize(
        star_edges.groupBy("node").agg(collect_set("root").alias("roots")), "roots"
    )
    root_edges = roots.select(
        array_min("roots").alias("node"), explode("roots").alias("other")
    )
    root_components = connected_components(root_edges).withColumnRenamed("node", "root")

    linked_nodes = nodes.select("node", "first_id").join(
        roots.select("node", array_min("roots").alias("root")), "node"
    )
    component = coalesce("component", "root").alias("component")
    members = materialize(
        lookup(linked_nodes, root_components, ["root"], "left").select(
            "node", "first_id", component
        ),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = lookup(members, component_ids, ["component"]).drop("first_id")
    singleton_defaults = {
        "component": coalesce("component", "node"),
        "component_id": coalesce("component_id", "first_id"),
    }
    return nodes.join(labelled_nodes, "node", "left").withColumns(singleton_defaults)


def _contract_to_stars(batches: Batches, links_per_task: int) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_per_task:
            yield _find_batch_components(buffer)
            buffer = []
    if buffer:
        yield _find_batch_components(buffer)


def _find_batch_components(batches: list[pa.RecordBatch]) -> Columns:
    edges = pa.Table.from_batches(batches)
    return find_local_components(edges["node"].to_numpy(), edges["other"].to_numpy())
