"""Archive superseded forecast versions for past dates, removing them from the tables that reports read.

Active and archived rows are partitions of the same stored table, so they move in a single commit and an
interruption cannot lose or duplicate rows. ``read_table`` reads only the active partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, least, lit, when

from tillwatch.functions.dates import start_of_month, timestamp_ntz_literal
from tillwatch.functions.money import total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.stacking import union_by_name
from tillwatch.operators.versions import FORECAST_KEY, VERSION_KEY, with_latest_version
from tillwatch.session import writing_unsorted
from tillwatch.sources.folder import ARCHIVE, list_active_partitions
from tillwatch.sources.schemas import FAMILIES, ForecastFamily
from tillwatch.sources.stored import StoredTable


def archive(
    forecasts: DataFrame, family: ForecastFamily, run_date: date, folder: str
) -> None:
    """Archive superseded versions whose creation time and forecast date are both before the run date.

    If the stored table does not exist, it is initialized from ``forecasts`` and all past months are processed in
    one shuffle. For an existing table, only the months with rows to archive are rewritten.
    """
    table = _open_family_table(forecasts.sparkSession, folder, family)
    if is_new := not table.exists():
        with writing_unsorted(table.spark):
            table.replace(forecasts.withColumn("archived", lit(False)))

    key = [*FORECAST_KEY, family.slot] if family.slot else FORECAST_KEY
    is_past = all_not_null(*VERSION_KEY) & (col("forecast_date") < run_date)
    is_superseded = col("created_at") < least("newest", timestamp_ntz_literal(run_date))
    candidates = table.read(list_active_partitions(table)).filter(is_past)
    if not is_new:
        time_bounds = F.min("created_at").alias("created_at"), F.max(
            "created_at"
        ).alias("newest")
        candidates = (
            candidates.groupBy(*key, "archived").agg(*time_bounds).filter(is_superseded)
        )
    if months := table.parts_of(candidates):
        df = table.read(months)
        flagged = with_latest_version(df.filter(is_past), key).withColumn(
            "archived", is_superseded
        )
        with writing_unsorted(table.spark):
            table.replace(
                df.filter(~is_past).unionByName(flagged.drop("newest")), months
            )


def archived_rows(
    spark: SparkSession, folder: str, family: ForecastFamily
) -> DataFrame:
    """Read a forecast family's archived versions with their original columns and values."""
    table = _open_family_table(spark, folder, family)
    return table.read(
        [
            partition
            for partition in table.commit.folders
            if partition.startswith(ARCHIVE)
        ]
    ).drop("archived")


def archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return active and archived row counts and gross totals per family and restaurant."""
    df = union_by_name(
        _open_family_table(spark, folder, family)
        .read()
        .withColumn("family", lit(family.name))
        for family in FAMILIES
    )
    is_archived = col("archived")
    amount = col("total_gross")
    return df.groupBy("family", "restaurant").agg(
        count_if(~is_archived).alias("kept_rows"),
        count_if(is_archived).alias("archived_rows"),
        total(when(~is_archived, amount)).alias("kept_gross"),
        total(when(is_archived, amount)).alias("archived_gross"),
    )


def _open_family_table(
    spark: SparkSession, folder: str, family: ForecastFamily
) -> StoredTable:
    month = start_of_month("forecast_date").cast("string")
    partition = when(col("archived"), concat(lit(f"{ARCHIVE}-"), month)).otherwise(
        month
    )
    return StoredTable(spark, f"{folder}/{family.table}", partition)
