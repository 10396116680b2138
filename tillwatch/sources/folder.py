"""Read source tables from a directory, as either ``<table>.parquet`` or a ``StoredTable`` from an ingestion job."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.session import map_concurrently
from tillwatch.sources.files import FileSystem
from tillwatch.sources.schemas import enforce_schema
from tillwatch.sources.stored import UNKNOWN_PART, StoredTable
from tillwatch.timetable import DateRange

Tables = Mapping[str, DataFrame]

# Optional partition column for Parquet tables, holding the date of ``created_at``.
LOAD_DATE = "load_date"

# Name prefixes of the partitions where ingestion jobs put excluded rows. These rows are not part of the table.
QUARANTINE, SURPLUS, ARCHIVE = _SET_ASIDE = ("quarantine", "surplus", "archive")


class ReadFilter(NamedTuple):
    """Date ranges for partition pruning: business dates (``days``) or creation dates (``created``)."""

    days: DateRange | None = None
    created: DateRange | None = None


ALL_ROWS = ReadFilter()


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a Parquet table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in ``data_dir``, as either plain Parquet or a ``StoredTable``."""
    is_parquet = FileSystem(spark, data_dir).exists(table_path(data_dir, table))
    return is_parquet or StoredTable(spark, f"{data_dir}/{table}").exists()


def read_table(
    spark: SparkSession, data_dir: str, table: str, reach: ReadFilter = ALL_ROWS
) -> DataFrame:
    """Read a source table and validate it against its declared schema.

    The declared schema is not passed to the reader, because that would silently fill a missing
    column with nulls. ``reach`` prunes partitions where the table's layout allows it; it does not
    filter individual rows.
    """
    path = table_path(data_dir, table)
    if (
        not FileSystem(spark, path).exists(path)
        and (stored_table := StoredTable(spark, f"{data_dir}/{table}")).exists()
    ):
        return enforce_schema(
            stored_table.read(list_active_partitions(stored_table, reach.days)), table
        )
    df = spark.read.parquet(path)
    if reach.created and LOAD_DATE in df.columns and "created_at" in df.columns:
        df = df.filter(col(LOAD_DATE).between(*reach.created))
    return enforce_schema(df, table)


def list_active_partitions(
    stored_table: StoredTable, date_range: DateRange | None = None
) -> list[str]:
    """List partitions other than quarantine, surplus and archive, pruning monthly ones outside ``date_range``."""
    partitions = [
        partition
        for partition in stored_table.commit.folders
        if not partition.startswith(_SET_ASIDE)
    ]
    if date_range is None:
        return partitions
    months = {day.replace(day=1).isoformat() for day in date_range.days()}
    return [
        partition
        for partition in partitions
        if partition in months
        or not (partition.endswith("-01") or partition == UNKNOWN_PART)
    ]


def read_table_list(
    spark: SparkSession, data_dir: str, *tables: str, reach: ReadFilter = ALL_ROWS
) -> list[DataFrame]:
    """Read multiple source tables and return them in the requested order."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table, reach), tables
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    reach: ReadFilter = ALL_ROWS,
) -> Tables:
    """Read multiple source tables and return them keyed by name."""
    return dict(
        zip(tables, read_table_list(spark, data_dir, *tables, reach=reach), strict=True)
    )


def read_sales_and_forecasts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the sales lines and daily forecast versions, which most jobs compare."""
    return read_table_list(spark, data_dir, "sales_data", "predictions")
