"""Operators for versioned forecasts, which have many rows per restaurant and day, ordered by ``created_at``.

Ties on ``created_at`` are handled in two ways. The *latest* version includes all rows with the
maximum timestamp. The *first* and *last* versions are single rows, with ``id`` as the tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, struct

from tillwatch.functions.nulls import all_not_null, nulls_last
from tillwatch.operators.skew import repartition_unless_skewed, join_null_safe, lookup
from tillwatch.operators.timeline import Scan, scan_timeline

FORECAST_KEY = ["restaurant", "forecast_date"]
VERSION_KEY = [*FORECAST_KEY, "created_at"]
VERSION_ORDER = ["created_at", "id"]


def dated_versions(forecasts: DataFrame) -> DataFrame:
    """Return the rows with a non-null restaurant, forecast date and creation timestamp."""
    return forecasts.filter(all_not_null(*VERSION_KEY))


def scan_versions(forecasts: DataFrame, **scans: Scan) -> DataFrame:
    """Add one column per scan to ``dated_versions``, computed over the version history of each restaurant and day."""
    return scan_timeline(
        dated_versions(forecasts), FORECAST_KEY, VERSION_ORDER, **scans
    )


def latest_rows(
    df: DataFrame, keys: Sequence[str], version_col: str = "created_at"
) -> DataFrame:
    """Return all rows with the maximum ``version_col`` for their key, excluding null keys and versions.

    Eagerly runs a small Spark job to detect hot keys, which are too large for a single window partition.
    """
    df = df.filter(all_not_null(*keys, version_col))
    if (partitioned_df := repartition_unless_skewed(df, keys)) is not None:
        return _filter_latest_by_rank(partitioned_df, keys, version_col)
    latest_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return lookup(df, latest_versions, [*keys, version_col], "left_semi")


def with_latest_version(
    df: DataFrame, keys: Sequence[str], version_col: str = "created_at"
) -> DataFrame:
    """Add ``newest``, the maximum ``version_col`` for each row's key. Null keys are grouped like any other value.

    Eagerly runs a small Spark job to detect hot keys, which are too large for a single window partition.
    """
    if (partitioned_df := repartition_unless_skewed(df, keys)) is not None:
        return partitioned_df.withColumn(
            "newest", F.max(version_col).over(Window.partitionBy(*keys))
        )
    return join_null_safe(
        df, df.groupBy(*keys).agg(F.max(version_col).alias("newest")), keys, "left"
    )


def summarize_latest(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str = "created_at",
    **measures: Column,
) -> DataFrame:
    """Return each key's maximum ``version_col`` and the ``measures`` aggregated over that version's rows.

    The input is scanned once. Both steps use partial aggregation before the shuffle, so neither a long
    version history nor a large number of tied rows ends up in a single task.
    """
    per_version = (
        df.filter(all_not_null(version_col))
        .groupBy(*keys, version_col)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return per_version.groupBy(*keys).agg(
        F.max(version_col).alias(version_col),
        *(max_by(name, version_col).alias(name) for name in measures),
    )


def ranked_amount() -> Column:
    """Wrap ``total_gross`` in a struct that sorts in version order, with null timestamps last.

    Its minimum is the first version and its maximum the last; both can be re-aggregated.
    """
    return struct(*nulls_last("created_at"), "id", "total_gross")


def first_and_last(
    forecasts: DataFrame, keys: Sequence[str] = tuple(FORECAST_KEY)
) -> DataFrame:
    """Return each key's version count and the amounts of its first and last versions, even if null."""
    return (
        forecasts.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("version_count"),
            F.min(ranked_amount())["total_gross"].alias("first_total_gross"),
            F.max(ranked_amount())["total_gross"].alias("last_total_gross"),
        )
    )


def _filter_latest_by_rank(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep the latest rows per key. Partition ``df`` by ``keys`` first, or Spark pre-sorts each task's input, however large."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(version_col)))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
