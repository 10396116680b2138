"""Global sorting and consecutive row numbering without moving all rows to a single partition."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from tillwatch.functions.literals import numeric_array_literal
from tillwatch.session import checkpoint

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_INDEX_BITS = 33
_ID = "_sorted_id"


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort a result that is much smaller than its source tables.

    A sort evaluates its input twice, once for sampling. Shuffling first avoids scanning the sources twice.
    """
    return df.hint("rebalance").orderBy(*order_by)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    section: str | None = None,
) -> DataFrame:
    """Sort the rows and prepend a 1-based row number column.

    ``section`` names a column of small non-negative integers; numbering restarts for each value.
    The rows are sorted across partitions and checkpointed, since recomputing the sort may sample different
    partition boundaries. Only partition sizes are collected to the driver to compute the offsets.
    """
    section_cols = [section] if section else []
    sorted_df = checkpoint(
        sort_rows(df, [*section_cols, *order_by]).withColumn(
            _ID, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(_ID, _INDEX_BITS).cast("int")
    partition_sizes = (
        sorted_df.groupBy(partition_id.alias("partition"), *section_cols)
        .count()
        .collect()
    )

    local_index = col(_ID).bitwiseAND((1 << _INDEX_BITS) - 1)
    row_number = (
        get(_cumulative_offsets(partition_sizes, "partition"), partition_id)
        + local_index
        + 1
    )
    if section:
        row_number -= get(_cumulative_offsets(partition_sizes, section), col(section))
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def _cumulative_offsets(partition_sizes: Sequence[Row], field: str) -> Column:
    """Return an array, indexed by ``field`` value, of the number of rows with a smaller value."""
    counts = Counter()
    for row in partition_sizes:
        counts[row[field]] += row["count"]
    offsets = accumulate(
        (counts[value] for value in range(max(counts, default=0))), initial=0
    )
    return numeric_array_literal(offsets, "bigint")
