"""Tests for the reusable operators, checked against brute-force reference implementations."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    last,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.plan_text import get_query_plan
from tillwatch.operators.blocks import (
    BLOCK_KEY,
    explode_range_blocks,
    explode_point_blocks,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.hierarchy import roll_up
from tillwatch.operators.numbering import number_rows
from tillwatch.operators.skew import (
    find_hot_keys,
    lookup,
    max_salt_buckets,
    salted_join,
)
from tillwatch.operators.timeline import (
    scan_timeline,
    lead,
    max_before,
    last_non_null,
    min_before,
    row_number,
    lag,
)
from tillwatch.operators.versions import latest_rows, summarize_latest


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with key 0 in a third of the rows, null in a sixth, and low-frequency keys in the rest."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, 1 + col("id") % 997)
    return spark.range(num_rows, numPartitions=8).select(
        "id",
        key.alias("key"),
        nullif(pmod(xxhash64("id"), lit(50)), lit(0)).alias("time"),
        when(col("id") % 211 < 2, col("id")).alias("value"),
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def uncoalesced(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.mark.usefixtures("uncoalesced")
def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).select(
        "id", get(lit([1, 4, 4, 6]), col("id") % 4).alias("section")
    )
    numbered = number_rows(df, [desc("id")], "n")
    assert_rows(numbered.select("n", "id"), [(1000 - id_, id_) for id_ in range(1000)])
    assert (
        max_partition_fraction(numbered.withColumn("task", spark_partition_id())) < 0.3
    )

    section_row_number = F.row_number().over(
        Window.partitionBy("section").orderBy("id")
    )
    assert_rows(
        number_rows(df, ["id"], "n", section="section"),
        df.select(section_row_number, "*"),
    )
    assert number_rows(df.limit(0), ["id"], "n").isEmpty()


def test_point_shares_exactly_one_block_with_each_containing_range(spark):
    numbers = range(-9, 12)
    bounds = [(low, high) for low in numbers for high in numbers if low <= high]
    ranges = explode_range_blocks(
        create_dataframe(spark, "low long, high long", bounds), col("low"), col("high")
    )
    points = explode_point_blocks(
        create_dataframe(spark, "point long", [(n,) for n in numbers]),
        col("point"),
        lit(21),
    )
    assert_rows(
        ranges.join(points, BLOCK_KEY).select("low", "high", "point"),
        [(low, high, point) for low, high in bounds for point in range(low, high + 1)],
    )


def test_block_count_is_logarithmic_in_range_size(spark):
    wide_range = create_dataframe(
        spark, "low long, high long", [(-(10**18) + 1, 10**18)]
    )
    assert explode_range_blocks(wide_range, col("low"), col("high")).count() <= 2 * 61


@pytest.mark.usefixtures("at_scale")
def test_find_hot_keys_returns_only_keys_large_enough_to_fill_a_task(spark):
    hot_keys = find_hot_keys(create_skewed_df(spark, 30_000), ["key"])
    assert {row.key for row in hot_keys.collect()} == {0, None}
    assert hot_keys.count() <= max_salt_buckets(spark)
    assert (
        find_hot_keys(
            spark.range(30_000).select((col("id") % 1000).alias("key")), ["key"]
        )
        is None
    )


@pytest.mark.usefixtures("at_scale", "uncoalesced")
def test_scan_timeline_matches_window_functions_and_distributes_hot_key(spark):
    df = create_skewed_df(spark, 6000)
    scans = {
        "n": row_number(),
        "before": lag("value"),
        "after": lead("value"),
        "known": last_non_null("value"),
    }
    min_max_scans = {"least": min_before("value"), "greatest": max_before("value")}
    result = scan_timeline(df, ["key"], ["time", "id"], **scans, **min_max_scans)

    key_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = [
        function.over(key_window)
        for function in (F.row_number(), F.lag("value"), F.lead("value"))
    ]
    expected_cols += [
        function.over(preceding_window)
        for function in (last("value", True), F.min("value"), F.max("value"))
    ]
    assert_rows(result, df.select("*", *expected_cols))
    assert (
        max_partition_fraction(
            result.withColumn("task", spark_partition_id()).filter("key = 0 AND n > 0")
        )
        < 0.5
    )


@pytest.mark.usefixtures("at_scale", "uncoalesced")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    df = create_skewed_df(spark, 6000)
    labels = create_dataframe(
        spark, "key long, label string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    joined = salted_join(df, labels, ["key"], "id", how)
    assert_rows(
        joined.select("id", "label"), df.join(labels, "key", how).select("id", "label")
    )
    assert (
        max_partition_fraction(
            joined.withColumn("task", spark_partition_id()).filter("label = 'a'")
        )
        < 0.5
    )


@pytest.mark.usefixtures("at_scale")
def test_aqe_splits_skewed_partition_in_lookup_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = create_skewed_df(spark, 60_000)
    key_counts = df.groupBy("key").agg(count("*").alias("size"))
    totals = (
        lookup(df, key_counts, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") / col("size")))
    )
    assert len(totals.collect()) == 998
    assert "skew=true" in get_query_plan(totals)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("history", [0, 100], ids=["no hot key", "hot key"])
def test_latest_rows_keeps_ties_and_ignores_null_timestamps(spark, history):
    versions = [
        ("a", 1, 5),
        ("a", 2, 7),
        ("a", 2, 7),
        ("a", None, 9),
        ("b", None, 1),
        ("c", 1, 3),
        ("c", 2, None),
    ]
    df = create_dataframe(
        spark,
        "key string, at int, amount int",
        versions + [("a", -n, n) for n in range(history)],
    )
    assert ("WindowGroupLimit" in get_query_plan(latest_rows(df, ["key"], "at"))) == (
        history == 0
    )
    assert_rows(
        latest_rows(df, ["key"], "at"), [("a", 2, 7), ("a", 2, 7), ("c", 2, None)]
    )
    assert_rows(
        summarize_latest(df, ["key"], "at", amount=F.sum("amount")),
        [("a", 2, 14), ("c", 2, None)],
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1000 + n) for n in range(1, 200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = create_dataframe(
        spark, "node int, other int", [*chain, *star, *cycle, (3000, 3000)]
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert_rows(
        components.drop("component"),
        [(0, 150, 151), (1000, 1199, 200), (2000, 2002, 3)],
    )


def test_roll_up_handles_deep_hierarchies_and_cycles_with_descendants(spark):
    parents = {0: None} | {n: n - 1 for n in range(1, 40)}
    parents |= (
        {100 + n: 100 + (n + 1) % 12 for n in range(12)}
        | {200: 105}
        | {n: n - 1 for n in range(201, 221)}
    )
    parents |= {300: 301, 301: 300, 400: None}
    randrange = random.Random(2).randrange
    parents |= {
        n: None if n % 17 == 0 else 500 + (n - 500 + randrange(1, 80)) % 80
        for n in range(500, 580)
    }

    def get_ancestor_path(node):
        visited = []
        while node is not None and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    expected = []
    for node, parent in parents.items():
        last_ancestor = get_ancestor_path(node)[-1]
        root_and_depth = (
            (last_ancestor, len(get_ancestor_path(node)) - 1)
            if parents[last_ancestor] is None
            else (None, None)
        )
        subtree = [other for other in parents if node in get_ancestor_path(other)]
        expected.append(
            (
                node,
                parent,
                Decimal(node),
                *root_and_depth,
                len(subtree),
                Decimal(sum(subtree)),
            )
        )

    nodes = create_dataframe(
        spark,
        "node int, parent int, amount decimal(28,2)",
        [(n, p, n) for n, p in parents.items()],
    )
    assert_rows(roll_up(nodes), expected)
