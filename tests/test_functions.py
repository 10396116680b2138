"""Tests for column expressions: exact decimal rounding and timezone-naive date arithmetic."""

import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.building import stringify_rows, create_dataframe
from tillwatch.functions.dates import (
    first_visible_run_date,
    interval_to_seconds,
    start_of_month,
    start_of_hour,
)
from tillwatch.functions.money import percent, rounded_percent, trend_label
from tillwatch.timetable import DateRange, days_after, month_to_date, override_cutoff


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_percent_matches_exact_decimal_arithmetic(spark, rounding):
    randint = random.Random(1).randint
    ties = [
        (Decimal(cents) / 100, Decimal(whole))
        for cents in range(-9, 10)
        for whole in (8, -8, 200)
    ]
    near_tie = (Decimal("499999999999.99"), Decimal("9999999999999800.01"))
    extremes = [near_tie, (Decimal("9999999999999999.99"), Decimal("0.01"))]
    random_pairs = [
        (Decimal(randint(-(10**9), 10**9)) / 100, Decimal(randint(1, 10**7)) / 100)
        for _ in range(300)
    ]
    df = create_dataframe(
        spark, "part decimal(28,2), whole decimal(28,2)", ties + extremes + random_pairs
    )

    rounded_col = rounded_percent(
        col("part"), col("whole"), half_even=rounding == ROUND_HALF_EVEN
    )
    context = Context(prec=60, rounding=rounding)
    for part, whole, actual in df.withColumn("found", rounded_col).collect():
        assert actual == context.quantize(
            context.divide(part * 100, whole), Decimal("0.01")
        ), (part, whole)


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    df = create_dataframe(
        spark, "part decimal(18,2), whole decimal(18,2)", [(1, 0), (None, 1), (1, None)]
    )
    result_df = df.select(
        percent(df.part, df.whole), rounded_percent(df.part, df.whole)
    )
    assert result_df.collect() == [(None, None)] * 3


def test_rounded_percent_does_not_produce_negative_zero(spark):
    df = create_dataframe(
        spark, "part decimal(18,2), whole decimal(18,2)", [("-0.01", 100_000), (1, 8)]
    )
    assert df.select(rounded_percent(df.part, df.whole).cast("string")).collect() == [
        ("0.00",),
        ("12.50",),
    ]


def test_trend_labels(spark):
    df = create_dataframe(spark, "change double", [(0.01,), (-0.01,), (0.0,), (None,)])
    labels = [row[0] for row in df.select(trend_label(df.change)).collect()]
    assert labels == ["Increasing", "Decreasing", "Stable", "No Data"]


def test_first_visible_run_date_uses_inclusive_cutoff(spark):
    timestamps = [
        "2025-03-10 04:15:00",
        "2025-03-10 04:15:00.000001",
        "2020-01-01 12:00:00",
        None,
    ]
    df = create_dataframe(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    result_df = df.select(
        first_visible_run_date(df.at, lit(date(2025, 3, 1))).alias("run")
    )
    assert stringify_rows(result_df) == [
        ("2025-03-10",),
        ("2025-03-11",),
        ("2025-03-01",),
        ("2025-03-01",),
    ]


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    df = create_dataframe(
        spark,
        "at timestamp_ntz, earlier timestamp_ntz",
        [("2025-03-09 02:30:00.5", "2025-03-09 01:00")],
    )
    result_df = df.select(
        start_of_hour(df.at).alias("hour"),
        interval_to_seconds(df.at - df.earlier).alias("seconds"),
    )
    assert stringify_rows(result_df) == [("2025-03-09 02:00:00", "5400.500000")]


def test_start_of_month_handles_last_microsecond_of_month(spark):
    df = create_dataframe(
        spark, "at timestamp_ntz", [("2025-03-31 23:59:59.999999",), (None,)]
    )
    assert df.select(start_of_month("at")).collect() == [(date(2025, 3, 1),), (None,)]


def test_run_date_ranges_and_cutoff_handle_year_boundary():
    assert month_to_date(date(2025, 1, 1)) == DateRange(
        date(2024, 12, 1), date(2024, 12, 31)
    )
    assert month_to_date(date(2025, 1, 2)) == DateRange(
        date(2025, 1, 1), date(2025, 1, 1)
    )
    assert str(override_cutoff(date(2025, 1, 1))) == "2024-12-31 01:01:00"
    assert days_after(date(2024, 12, 31)).days() == [
        date(2025, 1, day) for day in range(1, 15)
    ]
