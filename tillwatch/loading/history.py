"""Store the forecast version history and upsert incoming versions into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    every,
    lit,
    max_by,
    try_add,
    when,
)

from tillwatch.functions.dates import start_of_month
from tillwatch.loading.feed import is_ok, parse_lines
from tillwatch.operators.numbering import number_rows
from tillwatch.operators.sieve import Sieve
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import union_by_name
from tillwatch.operators.versions import VERSION_KEY
from tillwatch.session import materialize, writing_unsorted
from tillwatch.sources.stored import StoredTable


def open_history(
    spark: SparkSession, folder: str, predictions: DataFrame
) -> StoredTable:
    """Open the history table, partitioned by forecast month, initializing it from ``predictions`` if missing."""
    history = StoredTable(spark, folder, start_of_month("forecast_date"))
    if not history.exists():
        with writing_unsorted(spark):
            history.replace(predictions)
    return history


def delivered_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate valid feed lines by version key, taking the amount from the last line."""
    return (
        parse_lines(feed)
        .filter(is_ok())
        .groupBy(*VERSION_KEY)
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("total_gross", "line_no").alias("total_gross"),
        )
    )


def merge_feed(feed: DataFrame, history: StoredTable) -> DataFrame:
    """Upsert a feed into the history, and return each incoming version with its ``action``.

    Only months with an incoming version are scanned for matches, and only those that change are rewritten.
    Stored rows that cannot match the feed are not shuffled.
    """
    incoming = materialize(delivered_versions(feed), "delivered")
    actions = materialize(
        _classify_actions(incoming, history.read(history.parts_of(incoming))), "actions"
    )
    months = history.parts_of(actions.filter(col("action") != "unchanged"))
    if months:
        merged = union_by_name(
            [
                _apply_updates(history.read(months), actions),
                _build_inserts(history.read(), actions),
            ]
        )
        with writing_unsorted(history.spark):
            history.replace(merged, months)
    return actions


def _classify_actions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each incoming version as an insert if no stored row matches, otherwise as an update or unchanged."""
    candidates = Sieve.of_keys(incoming, VERSION_KEY).sift(stored).caught
    stored_amounts = candidates.select(*VERSION_KEY, col("total_gross").alias("held"))
    matches = lookup(stored_amounts, incoming, VERSION_KEY).withColumn(
        "agrees", equal_null("held", "total_gross")
    )
    action = (
        when(count("agrees") == 0, "insert")
        .when(every("agrees"), "unchanged")
        .otherwise("update")
    )
    return (
        union_by_name([incoming, matches])
        .groupBy(*incoming.columns)
        .agg(count("agrees").alias("matched_rows"), action.alias("action"))
    )


def _apply_updates(stored: DataFrame, actions: DataFrame) -> DataFrame:
    updates = actions.filter(col("action") == "update").select(
        *VERSION_KEY, "action", col("total_gross").alias("corrected")
    )
    amount = when(col("action").isNotNull(), col("corrected")).otherwise(
        col("total_gross")
    )
    candidates, unaffected = Sieve.of_keys(updates, VERSION_KEY).sift(stored)
    updated = lookup(candidates, updates, VERSION_KEY, "left").withColumn(
        "total_gross", amount
    )
    return unaffected.union(updated.select(*stored.columns))


def _build_inserts(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """Build the rows to insert, assigning sequential ids after the maximum stored id in feed order."""
    max_id = stored.agg(coalesce(F.max("id"), lit(0))).scalar()
    inserts = number_rows(
        actions.filter(col("action") == "insert"), ["line_no"], "arrival"
    )
    return inserts.select(
        try_add(max_id, col("arrival")).alias("id"), *VERSION_KEY, "total_gross"
    )
