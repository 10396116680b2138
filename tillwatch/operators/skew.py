"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import checkpoint, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

TASK_ROWS_SETTING = "spark.tillwatch.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

KEY_ROWS = "_key_rows"
KEY_PARTS = "_key_parts"

_SALT = "_salt"
_SAMPLED_ROWS_PER_HOT_KEY = 50

# Approximate number of rows from each side in one tile of a many-to-many join.
_TILE_SIDE = 200


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the upper bound on both the number of hot keys and the salt buckets per key."""
    return 4 * get_shuffle_partitions(spark)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their estimated row and bucket counts, or None if there are none.

    A key is hot if it has at least ``spark.tillwatch.hotKeyRows`` rows and fills a quarter of an average
    partition. At most ``max_salt_buckets`` keys can qualify, so the result is safe to broadcast. Counts are
    estimated from a sample, which affects partitioning but never a job's results.
    """
    return _estimate_hot_keys_and_size(df, keys)[0]


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Repartition by ``keys`` so later windows and aggregations need no shuffle. Return None if a key is hot.

    The partition count scales with the input, above the session setting if needed, to target about
    ``spark.tillwatch.taskRows`` rows per partition. Hot key detection eagerly runs a small Spark job.
    """
    spark = df.sparkSession
    hot_keys, total_rows = _estimate_hot_keys_and_size(df, keys)
    if hot_keys is not None:
        return None
    num_partitions = math.ceil(
        total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(spark)
        else df.repartition(*keys)
    )


def _estimate_hot_keys_and_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, float]:
    """Return the hot keys (see ``find_hot_keys``) and the estimated total row count."""
    spark = df.sparkSession
    min_hot_key_rows = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_key_rows)
    sample = df.select(*keys).sample(fraction, seed=0)
    key_counts = sample.groupBy(*keys).agg((count("*") / fraction).alias(KEY_ROWS))
    max_key_rows, total_rows = key_counts.agg(F.max(KEY_ROWS), F.sum(KEY_ROWS)).first()
    if max_key_rows is None:
        return None, 0
    rows_per_bucket = total_rows / max_salt_buckets(spark)
    hot_key_threshold = max(min_hot_key_rows, rows_per_bucket)
    if max_key_rows < hot_key_threshold:
        return None, total_rows
    hot_keys = key_counts.filter(col(KEY_ROWS) >= hot_key_threshold)
    return (
        checkpoint(
            hot_keys.withColumn(KEY_PARTS, ceil(col(KEY_ROWS) / rows_per_bucket))
        ),
        total_rows,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in keys]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle, which a table just grouped
    by the join keys does not. Null-safe keys hash differently, which forces that shuffle.
    """
    return join_null_safe(df, lookup_df.filter(all_not_null(*keys)), keys, how)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, because Spark's size estimates do not account for replicated rows."""
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup`` but salt hot keys, for rows whose downstream cost is not reflected in their byte size.

    Rows with a hot key are hashed into salt buckets by ``row_id``, and only that key's lookup rows
    are replicated to each bucket. Hot key detection eagerly runs a small Spark job.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)

    bucket_counts = broadcast(hot_keys.drop(KEY_ROWS))
    num_buckets = coalesce(KEY_PARTS, lit(1))
    salted_df = join_null_safe(df, bucket_counts, keys, "left").select(
        *df.columns, pmod(xxhash64(row_id), num_buckets).alias(_SALT)
    )
    replicated_df = lookup_df.join(bucket_counts, list(keys), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_buckets - 1)).alias(_SALT)
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames of distinct rows where the fan-out may be far larger than Spark can estimate.

    Both sides are salted, splitting each key's cross product into tiles spread across all partitions.
    Each row is replicated to every salt bucket of the other side; the copies are small relative to the output.
    """
    dfs_by_salt_col = {"_left_strip": left, "_right_strip": right}
    bucket_counts = (
        union_by_name(
            df.select(*keys, lit(True).alias(salt_col))
            for salt_col, df in dfs_by_salt_col.items()
        )
        .groupBy(*keys)
        .agg(
            *(
                ceil(count(salt_col) / _TILE_SIDE).alias(salt_col)
                for salt_col in dfs_by_salt_col
            )
        )
        .filter(least(*dfs_by_salt_col) > 0)
    )

    def salt_and_replicate(own_salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            lookup(dfs_by_salt_col[own_salt_col], never_broadcast(bucket_counts), keys)
            .withColumn(
                own_salt_col,
                pmod(xxhash64(*dfs_by_salt_col[own_salt_col].columns), own_salt_col),
            )
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(
                get_shuffle_partitions(left.sparkSession), *keys, *dfs_by_salt_col
            )
        )

    return (
        salt_and_replicate(*dfs_by_salt_col)
        .join(
            never_broadcast(salt_and_replicate(*reversed(dfs_by_salt_col))),
            [*keys, *dfs_by_salt_col],
        )
        .drop(*dfs_by_salt_col)
    )
