"""Filter rows by the watch list, a manually maintained, ordered list of monitored restaurants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from tillwatch.operators.skew import lookup
from tillwatch.sources.folder import ALL_ROWS, ReadFilter, Tables, read_tables


def create_watch_list(
    spark: SparkSession, restaurant_names: Sequence[str]
) -> DataFrame:
    """Create a watch list from ordered restaurant names, for estates that define it in a configuration file."""
    exploded_names = posexplode(
        lit(list(restaurant_names)).cast("array<string>")
    ).alias("ord", "restaurant")
    return (
        spark.range(1, numPartitions=1)
        .select(exploded_names)
        .withColumn("ord", col("ord").cast("long"))
    )


def read_tables_with_watch_list(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    watched_names: Sequence[str] | None,
    read_filter: ReadFilter = ALL_ROWS,
) -> Tables:
    """Read source tables by name. If provided, ``watched_names`` overrides the watch list in ``data_dir``."""
    overrides = (
        {}
        if watched_names is None
        else {"watch_list": create_watch_list(spark, watched_names)}
    )
    loaded_tables = {
        **read_tables(
            spark,
            data_dir,
            [name for name in table_names if name not in overrides],
            read_filter,
        ),
        **overrides,
    }
    return {name: loaded_tables[name] for name in table_names}


def watched_restaurants(watch_list: DataFrame) -> DataFrame:
    """Deduplicate the watch list, keeping each restaurant's first position (``ord``)."""
    return watch_list.groupBy("restaurant").agg(F.min("ord").alias("ord"))


def filter_watched(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Keep the rows whose restaurant exactly matches a watch list entry."""
    return df.join(watch_list, "restaurant", "left_semi").select(*df.columns)


def with_watch_order(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Keep the rows of watched restaurants and add their watch list position (``ord``)."""
    return lookup(df, watched_restaurants(watch_list), ["restaurant"])
