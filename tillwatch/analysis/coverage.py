"""Detect gaps in monitoring coverage: missed forecast runs and unmatched restaurant names."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    lower,
    trim,
)

from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import union_by_name, union_families
from tillwatch.session import materialize
from tillwatch.sources.folder import Tables


def find_run_outages(tables: Tables, run_date: date) -> DataFrame:
    """Find date ranges with no forecast run per family and restaurant, from its first run through ``run_date``."""
    run_days = (
        union_families(tables)
        .select("family", "restaurant", col("created_at").cast("date").alias("run_day"))
        .filter(all_not_null("restaurant") & (col("run_day") <= run_date))
        .distinct()
    )
    next_run = lead("run_day").over(
        Window.partitionBy("restaurant", "family").orderBy("run_day")
    )
    gaps = run_days.select(
        "family",
        "restaurant",
        date_add("run_day", 1).alias("first_missed"),
        coalesce(date_sub(next_run, 1), lit(run_date)).alias("last_missed"),
    )
    return gaps.filter(col("first_missed") <= col("last_missed")).withColumns(
        {
            "missed_days": datediff("last_missed", "first_missed") + 1,
            "ongoing": col("last_missed") == run_date,
        }
    )


def compute_watch_list_coverage(
    watch_list: DataFrame,
    restaurants: DataFrame,
    sales: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Count the rows that match each watch list name exactly, and those that differ in case or surrounding spaces."""
    sources = {
        "times_listed": watch_list.select("restaurant", "ord"),
        "registered_ids": restaurants.select(
            col("restaurant_name").alias("restaurant")
        ),
        "sales_rows": sales.select("restaurant"),
        "forecast_rows": predictions.select("restaurant"),
    }
    tagged_rows = union_by_name(
        df.withColumn(name, lit(True)) for name, df in sources.items()
    )
    name_counts = materialize(
        tagged_rows.filter(all_not_null("restaurant"))
        .groupBy("restaurant")
        .agg(F.min("ord").alias("ord"), *(count(name).alias(name) for name in sources))
        .withColumn("folded", lower(trim("restaurant"))),
        "spellings",
    )
    count_columns = ["sales_rows", "forecast_rows"]
    normalized_counts = name_counts.groupBy("folded").agg(
        *(F.sum(name).alias(f"alike_{name}") for name in count_columns)
    )
    near_matches = [
        (col(f"alike_{name}") - col(name)).alias(f"near_{name}")
        for name in count_columns
    ]
    return lookup(
        name_counts.filter(all_not_null("ord")), normalized_counts, ["folded"]
    ).select("restaurant", "ord", *sources, *near_matches)
