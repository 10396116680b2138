"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillwatch.sources.folder import Tables
from tillwatch.sources.schemas import FAMILIES, ForecastFamily


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def values_to_df(spark: SparkSession, output_col: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with one row per value. Union it in before grouping to include empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(output_col)
    )


def union_families(
    tables: Tables, families: Sequence[ForecastFamily] = FAMILIES
) -> DataFrame:
    """Union the versions of the given forecast families, adding ``family`` and ``slot`` string columns."""
    return union_by_name(
        tables[family.table].select(
            lit(family.name).alias("family"),
            "restaurant",
            "forecast_date",
            (col(family.slot) if family.slot else lit(None))
            .cast("string")
            .alias("slot"),
            "total_gross",
            "created_at",
        )
        for family in families
    )
