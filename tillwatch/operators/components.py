"""Connected components of a graph given as an edge list.

Each iteration merges every node into its highest-degree neighbour, which contracts a star in one step.
Ties are broken pseudorandomly, so even a path shrinks by a constant fraction per iteration (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from tillwatch.operators.skew import lookup
from tillwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by ``edges`` (``node``, ``other``).

    Each component is labelled with one of its nodes. Nodes can be of any orderable type.
    """
    leader_history = []
    edges = _symmetrize_edges(edges)
    for iteration in count():
        edges = materialize(edges, "links")
        if edges.isEmpty():
            break
        leaders = materialize(_choose_leaders(edges, iteration), "leaders")
        leader_history.append(leaders)
        edges = _symmetrize_edges(
            _relabel(_relabel(edges, "node", leaders), "other", leaders)
        )

    components = edges.select("node", col("other").alias("component"))
    for leaders in reversed(leader_history):
        components = _relabel(leaders, "component", components)
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each remaining edge once in each direction."""
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    non_loop_edges = edges.filter(col("node") != col("other"))
    return non_loop_edges.select(
        inline(array(struct("node", "other"), reverse_edge))
    ).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the highest-degree node among itself and its neighbours, breaking ties by hash."""
    priority = struct(
        F.count("*").alias("links"),
        xxhash64(lit(iteration), "other").alias("lot"),
        "other",
    )
    priorities = edges.groupBy("other").agg(priority.alias("claim"))
    candidates = lookup(edges, priorities, ["other"]).unionByName(
        priorities.withColumn("node", col("other"))
    )
    return candidates.groupBy("node").agg(F.max("claim")["other"].alias("component"))


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    labelled = lookup(df, labels, [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
