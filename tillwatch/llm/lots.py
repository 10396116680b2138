"""Deterministic hash-based sampling, so task retries and reruns select the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 1 << 52


def lot(*cols: Column | str) -> Column:
    """Hash the columns to a number in [0, 1), uniformly distributed over distinct values."""
    return pmod(xxhash64(*cols), lit(_NUM_HASH_BUCKETS)) / _NUM_HASH_BUCKETS


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` rows. Pre-filtering by hash keeps the final sort small."""
    candidates = df.filter(lot(key) * total_rows < 2 * sample_size + 100)
    return candidates.orderBy(lot(key), *df.columns).limit(sample_size)
