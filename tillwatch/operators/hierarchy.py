"""Traverse parent-child hierarchies of any depth, including those with cycles.

Pointer jumping doubles the distance covered in each iteration, so a path of length n takes log n
joins and the full transitive closure is never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.money import coalesce_zero, total
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize


def roll_up(nodes: DataFrame) -> DataFrame:
    """Add ``root``, ``depth``, ``subtree_nodes`` and ``subtree_amount`` to a table of nodes.

    ``nodes`` has one row per ``node`` with its ``amount`` and its ``parent``, which is another node
    or null. A subtree consists of a node and all of its descendants. Root and depth are null for
    nodes whose ancestor path enters a cycle.
    """
    paths = _resolve_ancestors(nodes)
    cycle_totals = (
        paths.filter(col("ahead").isNotNull())
        .groupBy("loop")
        .agg(count("*").alias("loop_nodes"), total("amount").alias("loop_amount"))
    )

    def get_subtree_total(measure: str) -> Column:
        """Return the subtree total. Traversal overcounts cycle members, so they use their whole component's total."""
        value = when(col("reached"), col(f"loop_{measure}")).otherwise(
            col(f"{measure}_below")
        )
        return value.alias(f"subtree_{measure}")

    has_root = col("ahead").isNull()
    return lookup(paths, cycle_totals, ["loop"], "left").select(
        *nodes.columns,
        when(has_root, col("top")).alias("root"),
        when(has_root, col("steps")).cast("int").alias("depth"),
        get_subtree_total("nodes"),
        get_subtree_total("amount"),
    )


def _resolve_ancestors(nodes: DataFrame) -> DataFrame:
    """Double the jump distance until every path has reached a root or fully traversed its cycle.

    For each node, ``ahead`` is the ancestor one jump away, if any; ``top`` is the furthest ancestor
    visited, at distance ``steps``; ``least`` is the smallest node ID visited; and the ``*_below`` columns
    aggregate descendants less than one jump away. Once the count of ``reached`` nodes stops decreasing,
    only cycle members remain, and once their ``least`` converges, it becomes the cycle ID in ``loop``.
    """
    paths = materialize(
        nodes.withColumns(
            {
                "ahead": col("parent"),
                "top": coalesce("parent", "node"),
                "steps": col("parent").isNotNull().cast("long"),
                "least": col("node"),
                "nodes_below": lit(1).cast("long"),
                "amount_below": coalesce_zero("amount"),
            }
        ),
        "chains",
    )
    previous_reached_count = None
    while True:
        paths = materialize(_jump_pointers(paths, nodes.columns), "chains")
        reached_count, changed_count = (
            paths.filter("reached").agg(count("*"), count_if("found_less")).first()
        )
        if reached_count in (0, previous_reached_count) and not changed_count:
            return paths
        previous_reached_count = reached_count


def _jump_pointers(paths: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    ancestors = paths.select(
        col("node").alias("ahead"),
        struct("ahead", "top", "steps", "least").alias("onward"),
    )
    descendant_totals = paths.groupBy(col("ahead").alias("node")).agg(
        F.sum("nodes_below").alias("more_nodes"),
        total("amount_below").alias("more_amount"),
    )
    return lookup(
        paths.join(descendant_totals, "node", "left"), ancestors, ["ahead"], "left"
    ).select(
        *passthrough_cols,
        "onward.ahead",
        coalesce("onward.top", "top").alias("top"),
        (col("steps") + coalesce("onward.steps", lit(0))).alias("steps"),
        least("least", "onward.least").alias("least"),
        (col("nodes_below") + coalesce("more_nodes", lit(0))).alias("nodes_below"),
        coalesce_zero(col("amount_below") + coalesce_zero("more_amount")).alias(
            "amount_below"
        ),
        col("more_nodes").isNotNull().alias("reached"),
        (col("onward.least") < col("least")).alias("found_less"),
        col("onward.least").alias("loop"),
    )
