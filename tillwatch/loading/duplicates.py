"""Deduplicate sales lines that were loaded more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from tillwatch.functions.money import total
from tillwatch.operators.sieve import Sieve
from tillwatch.operators.timeline import scan_timeline, row_number
from tillwatch.session import materialize, writing_unsorted
from tillwatch.sources.folder import SURPLUS
from tillwatch.sources.schemas import SALES_LINE_COLUMNS
from tillwatch.sources.stored import StoredTable

_CLEAN = "clean"


def flag_duplicates(sales: DataFrame) -> DataFrame:
    """Add ``is_surplus``, true for every copy of a sales line except the earliest loaded.

    Only lines whose hash occurs more than once are shuffled and compared in full. Duplicates with the same
    timestamp are interchangeable. Ordering them by source partition lets even a heavily skewed key
    be spread over many tasks. ``sales`` is scanned several times.
    """
    candidates, unique_rows = Sieve.of_repeats(sales, SALES_LINE_COLUMNS).sift(sales)
    sort_columns = {
        "undated": col("created_at").isNull(),
        "origin": spark_partition_id(),
    }
    materialized = materialize(candidates.withColumns(sort_columns), "copies")
    numbered = scan_timeline(
        materialized,
        SALES_LINE_COLUMNS,
        ["undated", "created_at", "origin"],
        copy_no=row_number(),
    )
    flagged = numbered.select(*sales.columns, (col("copy_no") > 1).alias("is_surplus"))
    return unique_rows.withColumn("is_surplus", lit(False)).union(flagged)


def write_clean_and_duplicates(sales: DataFrame, folder: str) -> DataFrame:
    """Write clean and duplicate rows to separate partitions in one commit, and return all rows with ``is_surplus``."""
    table = StoredTable(
        sales.sparkSession, folder, when(col("is_surplus"), SURPLUS).otherwise(_CLEAN)
    )
    with writing_unsorted(sales.sparkSession):
        table.replace(flag_duplicates(sales))
    return table.read()


def read_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated sales lines."""
    return StoredTable(spark, folder).read([_CLEAN]).drop("is_surplus")


def read_duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the duplicate rows that ``read_clean_sales`` excludes."""
    return StoredTable(spark, folder).read([SURPLUS]).drop("is_surplus")


def summarize_duplicates_by_day(flagged_sales: DataFrame) -> DataFrame:
    """Return loaded and duplicate line counts and net sales for each restaurant and day with duplicates."""
    return (
        flagged_sales.groupBy("restaurant", "gastronomic_day")
        .agg(
            count("*").alias("loaded_lines"),
            count_if("is_surplus").alias("surplus_lines"),
            total("total_net").alias("loaded_net"),
            total(when(col("is_surplus"), col("total_net"))).alias("surplus_net"),
        )
        .filter(col("surplus_lines") > 0)
    )
