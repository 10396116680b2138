"""Roll up sales and forecast metrics by parent restaurant and company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    get,
    grouping_id,
    inline,
    lit,
    max_by,
    nullif,
    struct,
)

from tillwatch.functions.money import coalesce_zero, total, weighted_percent_error
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import (
    SITE_DAY_KEY,
    with_day,
    daily_actuals,
    forecast_error,
)
from tillwatch.operators.hierarchy import roll_up
from tillwatch.operators.versions import summarize_latest


def compute_company_accuracy(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Roll up sales, forecast and error by restaurant, parent and company, with a grand total.

    Ownership changes over time, so each day is attributed to the owners on its latest forecast.
    """
    owners = max_by(struct("company", "parent_restaurant"), "id")
    forecasts = summarize_latest(
        with_day(predictions),
        SITE_DAY_KEY,
        forecast=total("total_gross"),
        owners=owners,
    )
    scored = (
        forecasts.filter(all_not_null("forecast"))
        .join(daily_actuals(sales), SITE_DAY_KEY)
        .select(
            "owners.*",
            "restaurant",
            "actual",
            "forecast",
            forecast_error().alias("error"),
        )
    )
    rollup_level = get(
        lit(["restaurant", "parent", "company", "total"]), bit_count(grouping_id())
    )
    totals = scored.rollup("company", "parent_restaurant", "restaurant").agg(
        rollup_level.alias("rollup_level"),
        count("*").alias("scored_days"),
        total("actual").alias("actual_sum"),
        total("forecast").alias("forecast_sum"),
        total(F.abs("error")).alias("abs_error"),
        weighted_percent_error("error", "actual").alias("wape_pct"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def build_parent_hierarchy(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each restaurant's hierarchy root, with the restaurant count and net sales of its subtree.

    The parent is taken from the restaurant's latest forecast. Parent chains with a cycle have no root.
    """
    latest_parent = max_by("parent_restaurant", struct("created_at", "id"))
    edges = (
        predictions.filter(all_not_null("restaurant"))
        .groupBy(col("restaurant").alias("node"))
        .agg(latest_parent.alias("parent"))
        .withColumn("parent", nullif("parent", "node"))
    )
    parent_node = struct(
        col("parent").alias("node"), lit(None).cast("string").alias("parent")
    )
    nodes = (
        edges.select(inline(array(struct("node", "parent"), parent_node)))
        .filter(all_not_null("node"))
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    sales_totals = sales.groupBy(col("restaurant").alias("node")).agg(
        total("total_net").alias("amount")
    )
    return roll_up(nodes.join(sales_totals, "node", "left")).select(
        col("node").alias("restaurant"),
        col("parent").alias("parent_restaurant"),
        col("root").alias("root_restaurant"),
        "depth",
        col("subtree_nodes").alias("subtree_sites"),
        coalesce_zero("subtree_amount").alias("subtree_net"),
    )
