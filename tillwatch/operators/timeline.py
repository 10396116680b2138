"""Skew-tolerant window functions over the ordered rows of each key.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
consecutive slices that are processed independently, and a small table of slice summaries carries each
function's state across slice boundaries. Without hot keys, this falls back to a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    rand,
    size,
    sort_array,
    struct,
    when,
)

from tillwatch.operators.skew import (
    KEY_PARTS,
    KEY_ROWS,
    find_hot_keys,
    join_null_safe,
    max_salt_buckets,
)
from tillwatch.session import checkpoint

_SAMPLED_ROWS_PER_SLICE = 20
_CUTS = "_cuts"
_SLICE = "_slice"
_CARRY_IN = "_learnt"


class Scan(NamedTuple):
    """A window function decomposed so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute a row's local value from its own slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into the state that other slices need, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-in from the ordered slice summaries of its key."""
    combine: Callable[[Column, Column], Column]
    """Merge the local value with the carry-in, which is null if there is none."""


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return Scan(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: count("*"),
        across=lambda slice_size, window: F.sum(slice_size).over(
            _preceding_frame(window)
        ),
        combine=lambda local_number, offset: local_number + coalesce(offset, lit(0)),
    )


def lag(column: str) -> Scan:
    """Return a scan for the previous row's value, even if it is null."""
    return _adjacent_scan(column, F.lag, max_by)


def lead(column: str) -> Scan:
    """Return a scan for the next row's value, even if it is null."""
    return _adjacent_scan(column, F.lead, min_by)


def last_non_null(column: str) -> Scan:
    """Return a scan for the last non-null value in preceding rows. Combine with a union for an as-of join."""
    return Scan(
        within=lambda window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: max_by(
            column, when(col(column).isNotNull(), sort_key)
        ),
        across=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def min_before(column: str) -> Scan:
    """Return a scan for the minimum over all preceding rows."""
    return _extremum_scan(column, F.min, least)


def max_before(column: str) -> Scan:
    """Return a scan for the maximum over all preceding rows."""
    return _extremum_scan(column, F.max, greatest)


class Timelines:
    """A window partitioned by ``keys`` and sorted ascending by ``order_by``, with hot keys split into slices.

    Rows that tie on ``order_by`` stay in the same slice, so it should be unique within a key. Slice
    boundaries are sampled eagerly from ``rows`` and can be reused for any DataFrame derived from it.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys, self._order = keys, order_by
        hot_keys = find_hot_keys(rows, keys)
        self._cuts = (
            None
            if hot_keys is None
            else _find_slice_boundaries(rows, keys, struct(*order_by), hot_keys)
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan."""
        if self._cuts is None:
            key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return rows.withColumns(
                {
                    name: scan.combine(scan.within(key_window), lit(None))
                    for name, scan in scans.items()
                }
            )

        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        result_cols = [
            scan.combine(scan.within(slice_window), col(_CARRY_IN)[name]).alias(name)
            for name, scan in scans.items()
        ]
        carry_in_df = broadcast(self._learn_across_slices(rows, scans))
        joined = join_null_safe(
            self._with_slice(rows, "left"), carry_in_df, [*self._keys, _SLICE], "left"
        )
        return joined.select(*rows.columns, *result_cols)

    def _learn_across_slices(
        self, rows: DataFrame, scans: Mapping[str, Scan]
    ) -> DataFrame:
        """Return one row per hot key slice, with each scan's carry-in from the other slices."""
        summary_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_in = struct(
            *(
                scan.across(col(name), summary_window).alias(name)
                for name, scan in scans.items()
            )
        )
        return (
            self._with_slice(rows, "inner")
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    scan.summary(struct(*self._order)).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(*self._keys, _SLICE, carry_in.alias(_CARRY_IN))
        )

    def _with_slice(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's slice index by binary search over its key's boundaries. Keys without boundaries get 0."""
        sliced = join_null_safe(
            rows, broadcast(self._cuts), self._keys, how
        ).withColumn(_SLICE, lit(0))
        for bit in reversed(range(max_salt_buckets(rows.sparkSession).bit_length())):
            candidate_slice = col(_SLICE) + (1 << bit)
            boundary_reached = get(_CUTS, candidate_slice - 1) <= struct(*self._order)
            sliced = sliced.withColumn(
                _SLICE, when(boundary_reached, candidate_slice).otherwise(col(_SLICE))
            )
        return sliced.drop(_CUTS)


def scan_timeline(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed per key with rows sorted ascending by ``order_by``."""
    return Timelines(rows, keys, order_by).scan(rows, **scans)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _adjacent_scan(
    column: str, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> Scan:
    """Build a lag or lead scan. Values are wrapped in a struct to distinguish a null value from a missing row."""
    wrapped_value = struct(col(column).alias("value"))
    return Scan(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summary=lambda sort_key: boundary_fn(wrapped_value, sort_key),
        across=lambda value, window: offset_fn(value).over(window),
        combine=lambda local_value, carry_in: coalesce(local_value, carry_in)["value"],
    )


def _extremum_scan(
    column: str, agg_fn: Callable[..., Column], combine_fn: Callable[..., Column]
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(column).over(_preceding_frame(window)),
        summary=lambda _: agg_fn(column),
        across=lambda value, window: agg_fn(value).over(_preceding_frame(window)),
        combine=combine_fn,
    )


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, hot_keys: DataFrame
) -> DataFrame:
    """Return, for each hot key, the ordered sort key values at which a new slice starts.

    There is about one boundary per bucket regardless of input size, which bounds both this table and
    the slice summaries. The result is checkpointed because every consumer must see the same sample.
    """
    sample_size = _SAMPLED_ROWS_PER_SLICE * col(KEY_PARTS)
    stride = ceil(size("places") / col(KEY_PARTS))
    return checkpoint(
        join_null_safe(rows, broadcast(hot_keys), keys, "inner")
        .filter(rand(seed=0) < sample_size / col(KEY_ROWS))
        .groupBy(*keys, KEY_PARTS)
        .agg(sort_array(collect_list(sort_key)).alias("places"))
        .select(
            *keys,
            F.filter("places", lambda _, index: (index + 1) % stride == 0).alias(_CUTS)
        )
    )
