"""Predicates for alerting on forecast versions and excluding restaurants from monitoring."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ALERT_THRESHOLD_PCT = 50

# These restaurants are used for experiments, so their forecast runs do not need monitoring.
TRIAL_KITCHENS = ("Trial Kitchen A", "Trial Kitchen B")


def is_unusual(threshold: Column | float = ALERT_THRESHOLD_PCT) -> Column:
    """Return true where a version's absolute ``percentage_difference`` exceeds the threshold or is NaN.

    Using ``abs`` also prevents predicate pushdown. Parquet statistics exclude NaN, so a pushed-down
    filter would skip those rows.
    """
    return F.abs("percentage_difference") > threshold


def is_monitored(excluded: Collection[str] = TRIAL_KITCHENS) -> Column:
    """Return true where ``restaurant`` is non-null and not in ``excluded``."""
    return col("restaurant").isNotNull() & ~col("restaurant").isin(*excluded)
