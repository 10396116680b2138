"""Sums, ratios and percentages of monetary amounts. Amounts remain exact decimals until division."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, count, lit, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if ``denominator`` is zero."""
    return ratio(numerator, denominator) * 100


def abs_percent_error(actual: Column, forecast: Column) -> Column:
    """Return the absolute error as a percentage of the forecast."""
    return F.abs(percent(actual - forecast, forecast))


def mean_abs_percent_error(actual: Column, forecast: Column) -> Column:
    """Average ``abs_percent_error`` over a group's rows with a non-zero forecast (MAPE), rounding half to even.

    Whole basis points are summed exactly, and fractional parts to 20 decimal places. The last two places
    are rounded off so that repeating decimals, such as thirds, do not fall just short of an exact tie.
    """
    dividend = F.abs(actual - forecast) * 10_000
    divisor = F.abs(forecast).cast(AMOUNT_TYPE)
    remainder = (dividend % divisor).cast(AMOUNT_TYPE)
    whole_bps = F.sum(((dividend - remainder) / divisor).cast("decimal(38,0)"))
    fractional_bps = F.sum((remainder / divisor).cast("decimal(22,20)"))
    pair_count = count(remainder).cast("decimal(12,0)")
    residual_bps = (whole_bps % (pair_count * 2)).cast("decimal(13,0)")
    rounded_residual_mean = bround(
        F.round((residual_bps + fractional_bps) / pair_count, 18)
    )
    return (
        ((whole_bps - residual_bps) / pair_count + rounded_residual_mean) / 100
    ).cast("double")


def weighted_percent_error(error: Column | str, actual: Column | str) -> Column:
    """Compute a group's WAPE: total absolute error as a percentage of total absolute sales."""
    return percent(F.sum(F.abs(error)), F.sum(F.abs(actual)))


def rounded_percent(
    numerator: Column, denominator: Column, *, half_even: bool = False
) -> Column:
    """Return ``numerator / denominator`` as a percentage with two decimals, or null if ``denominator`` is zero.

    Ties round away from zero, or to even if ``half_even`` is set. Decimal division rounds its own result,
    which can create a false tie, so the quotient is multiplied back to correct for double rounding.
    """
    dividend = F.abs(numerator) * 10_000
    divisor = F.abs(denominator)
    rounded_bps = try_divide(dividend, divisor).cast("decimal(30,0)")
    twice_excess = (rounded_bps * divisor - dividend) * 2
    needs_decrement = twice_excess > divisor
    if half_even:
        needs_decrement |= (twice_excess == divisor) & (rounded_bps % 2 == 1)
    signed_scale = when(
        (numerator < 0) == (denominator < 0), Decimal("0.01")
    ).otherwise(Decimal("-0.01"))
    return ((rounded_bps - needs_decrement.cast("int")) * signed_scale).cast(TOTAL_TYPE)


def trend_label(change: Column) -> Column:
    """Map the sign of a change to the trend label used in reports."""
    return (
        when(change > 0, "Increasing")
        .when(change < 0, "Decreasing")
        .when(change == 0, "Stable")
        .otherwise("No Data")
    )
