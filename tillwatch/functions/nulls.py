"""Null-handling expressions for filtering and sorting."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(operator.and_, map(isnotnull, columns))


def nulls_last(column: str) -> list[Column]:
    """Return struct fields that sort by ``column`` in ascending order with nulls last."""
    return [isnull(column).alias(f"{column}_missing"), col(column)]
