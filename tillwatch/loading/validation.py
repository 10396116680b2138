"""Validate sales and forecast rows, quarantining invalid ones with a failure reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillwatch.functions.dates import start_of_month
from tillwatch.functions.money import total
from tillwatch.operators.opening_hours import registered_names
from tillwatch.operators.sieve import Sieve
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import writing_unsorted
from tillwatch.sources.folder import QUARANTINE, read_table
from tillwatch.sources.schemas import FACTS, FactTable, enforce_schema
from tillwatch.sources.stored import StoredTable, in_large_partition


def with_outcome(df: DataFrame, fact: FactTable, restaurants: DataFrame) -> DataFrame:
    """Add ``table_name`` and ``outcome``, which is the row's first failed validation check or ``ok``."""
    registered = registered_names(restaurants).withColumn("registered", lit(True))
    return _classify_rows(
        lookup(enforce_schema(df, fact.table), registered, ["restaurant"], "left"), fact
    )


def _classify_rows(df: DataFrame, fact: FactTable) -> DataFrame:
    """Add ``table_name`` and ``outcome``, given a ``registered`` column that is null for unknown restaurants."""
    outcome = (
        when(col("restaurant").isNull(), "null_restaurant")
        .when(col("registered").isNull(), "unknown_restaurant")
        .when(col(fact.day).isNull(), "null_day")
        .when(col(fact.amount).isNull(), "null_amount")
        .when(col("created_at").isNull(), "null_created_at")
        .otherwise("ok")
    )
    return df.withColumns({"table_name": lit(fact.table), "outcome": outcome}).drop(
        "registered"
    )


def validate(
    df: DataFrame, fact: FactTable, restaurants: DataFrame, folder: str
) -> None:
    """Write valid rows to monthly partitions and invalid rows to quarantine in a single commit.

    Only rows in small partitions or with a potentially unknown restaurant are shuffled, regardless of restaurant count.
    """
    partition = when(
        col("outcome") == "ok", start_of_month(fact.day).cast("string")
    ).otherwise(QUARANTINE)
    table = StoredTable(df.sparkSession, f"{folder}/{fact.table}", partition)
    df = enforce_schema(df, fact.table)
    unshuffled_dfs = []
    if (in_large_month := in_large_partition(df, start_of_month(fact.day))) is not None:
        unknown_keys = (
            df.select("restaurant")
            .distinct()
            .join(registered_names(restaurants), "restaurant", "left_anti")
        )
        df, registered_df = Sieve.of_keys(unknown_keys, ["restaurant"]).sift(
            df, also=~in_large_month
        )
        unshuffled_dfs = [
            _classify_rows(registered_df.withColumn("registered", lit(True)), fact)
        ]
    with writing_unsorted(df.sparkSession):
        table.replace(
            union_by_name(
                [*unshuffled_dfs, table.clustered(with_outcome(df, fact, restaurants))]
            )
        )


def read_accepted_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the rows that passed validation."""
    return read_table(spark, folder, table)


def quarantined_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the rows that failed validation, with their original values plus ``table_name`` and ``outcome``."""
    return StoredTable(spark, f"{folder}/{table}").read([QUARANTINE])


def outcome_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored row count and total amount per table and validation outcome."""
    outcomes = union_by_name(
        StoredTable(spark, f"{folder}/{fact.table}")
        .read()
        .select("table_name", "outcome", col(fact.amount).alias("amount"))
        for fact in FACTS
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count"), total("amount").alias("amount_sum")
    )
