"""Find when forecast jumps revert, to distinguish transient glitches from lasting changes.

Joining each jump to all later versions would be quadratic for frequently revised forecasts.
Instead, jumps and versions are bucketed into blocks by amount (``operators.blocks``), and each jump
is matched to the next version in each of its few blocks. The earliest match is its reversal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.blocks import (
    BLOCK_KEY,
    explode_range_blocks,
    explode_point_blocks,
)
from tillwatch.operators.stacking import union_by_name
from tillwatch.operators.timeline import (
    Timelines,
    scan_timeline,
    max_before,
    last_non_null,
    min_before,
    row_number,
    lag,
)
from tillwatch.operators.versions import (
    FORECAST_KEY,
    VERSION_KEY,
    VERSION_ORDER,
    dated_versions,
)
from tillwatch.session import materialize

RETURN_TOLERANCE_PCT = 10


def find_jump_reversals(
    predictions: DataFrame,
    jump_pct: int = ALERT_THRESHOLD_PCT,
    tolerance_pct: int = RETURN_TOLERANCE_PCT,
) -> DataFrame:
    """Return each jump above ``jump_pct`` with the first later version that reverts to within ``tolerance_pct``.

    Both percentages are relative to the amount before the jump. Versions with a null amount are skipped.
    """
    versions = materialize(
        _find_jumps_and_candidates(predictions, jump_pct, tolerance_pct), "jumps"
    )
    jumps = versions.filter("is_jump")
    return jumps.join(
        _find_first_reversals(jumps, versions.filter("is_candidate")), "id", "left"
    ).select(
        "id",
        *FORECAST_KEY,
        "created_at",
        "before_gross",
        "total_gross",
        col("reversal.created_at").alias("reverted_at"),
        (col("reversal.version_no") - col("version_no")).alias(
            "versions_until_reverted"
        ),
    )


def _find_jumps_and_candidates(
    predictions: DataFrame, jump_pct: int, tolerance_pct: int
) -> DataFrame:
    """Return the jumps, with their target range in cents, and the versions that may reverse one of them."""
    amounts = (
        dated_versions(predictions)
        .filter(all_not_null("total_gross"))
        .select("id", *VERSION_KEY, "total_gross")
    )
    timelines = Timelines(amounts, FORECAST_KEY, VERSION_ORDER)

    prev_gross = col("before_gross")
    is_jump = (prev_gross != 0) & (
        F.abs(col("total_gross") - prev_gross) * 100 > F.abs(prev_gross) * jump_pct
    )
    tolerance = when(
        col("is_jump"), floor(F.abs(prev_gross) * tolerance_pct).cast("long")
    )
    versions = (
        timelines.scan(
            amounts, version_no=row_number(), before_gross=lag("total_gross")
        )
        .withColumns({"is_jump": is_jump, "cents": _to_cents(col("total_gross"))})
        .withColumns(
            {
                "low": _to_cents(prev_gross) - tolerance,
                "high": _to_cents(prev_gross) + tolerance,
            }
        )
        .withColumn("width", col("high") - col("low") + 1)
    )
    with_bounds = timelines.scan(
        versions,
        lowest=min_before("low"),
        highest=max_before("high"),
        widest=max_before("width"),
    )
    is_candidate = col("cents").between(col("lowest"), col("highest"))
    return with_bounds.withColumn("is_candidate", is_candidate).filter(
        col("is_jump") | col("is_candidate")
    )


def _find_first_reversals(jumps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first ``reversal`` (version number and timestamp) for each jump ``id`` that has one."""
    newest_first = (-col("version_no")).alias("newest_first")
    jump_blocks = explode_range_blocks(jumps, col("low"), col("high")).select(
        *FORECAST_KEY, *BLOCK_KEY, newest_first, lit(False).alias("is_offer"), "id"
    )
    candidate_blocks = explode_point_blocks(
        candidates, col("cents"), col("widest")
    ).select(
        *FORECAST_KEY,
        *BLOCK_KEY,
        newest_first,
        lit(True).alias("is_offer"),
        struct("version_no", "created_at").alias("version"),
    )
    matched = scan_timeline(
        union_by_name([jump_blocks, candidate_blocks]),
        [*BLOCK_KEY, *FORECAST_KEY],
        ["newest_first", "is_offer"],
        match=last_non_null("version"),
    )
    return (
        matched.filter(all_not_null("id", "match"))
        .groupBy("id")
        .agg(F.min("match").alias("reversal"))
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")
