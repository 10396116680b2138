"""Dyadic interval decomposition for rewriting range joins as equi-joins that Spark can partition.

Block ``b`` at level ``k`` covers the 2^k integers starting at ``b * 2^k``. A range decomposes into at
most two blocks per level, and an integer belongs to one block per level. An integer is in a range
if and only if they share a block, and they never share more than one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
)

BLOCK_KEY = ["_level", "_block"]

_LEVEL, _INDEX = BLOCK_KEY


def explode_range_blocks(df: DataFrame, low: Column, high: Column) -> DataFrame:
    """Explode each row into the blocks covering ``low`` to ``high`` inclusive. The range must not be empty."""
    start = -_block_index(-low)
    end = _block_index(high + 1)
    boundary_blocks = array(
        when(start.bitwiseAND(1) == 1, start), when(end.bitwiseAND(1) == 1, end - 1)
    )
    return (
        _explode_levels(df, high - low + 1)
        .filter(start < end)
        .withColumn(_INDEX, explode(boundary_blocks))
        .filter(col(_INDEX).isNotNull())
    )


def explode_point_blocks(df: DataFrame, point: Column, max_width: Column) -> DataFrame:
    """Explode each row into the blocks containing ``point``, at every level used by ranges up to ``max_width``."""
    return _explode_levels(df, max_width).withColumn(_INDEX, _block_index(point))


def _explode_levels(df: DataFrame, width: Column) -> DataFrame:
    return df.withColumn(_LEVEL, explode(sequence(lit(0), length(F.bin(width)) - 1)))


def _block_index(point: Column) -> Column:
    return call_function("shiftright", point.cast("long"), col(_LEVEL))
