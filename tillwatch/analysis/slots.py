"""Evaluate forecasts that split a restaurant's day into slots: hours, product groups and order types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    hour,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    percent,
    ratio,
    total,
    weighted_percent_error,
)
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import (
    SITE_DAY_KEY,
    with_day,
    forecast_error,
    compare_sales_to_forecasts,
)
from tillwatch.operators.stacking import union_families
from tillwatch.operators.versions import FORECAST_KEY, dated_versions, summarize_latest
from tillwatch.sources.folder import Tables
from tillwatch.sources.schemas import CATEGORY_FAMILIES, DAILY


def compute_hourly_accuracy(
    sales: DataFrame, hourly_predictions: DataFrame
) -> DataFrame:
    """Compute the error of the latest hourly forecasts per restaurant and hour of day."""
    scored = _score_slots(
        sales.withColumn("clock_hour", hour("sold_at")),
        hourly_predictions.withColumnRenamed("forecast_hour", "clock_hour"),
        slot="clock_hour",
    )
    return scored.groupBy("restaurant", "clock_hour").agg(
        *_slot_aggregates(), weighted_percent_error("error", "actual").alias("wape_pct")
    )


def compute_category_accuracy(tables: Tables) -> DataFrame:
    """Compute the error and the shares of actual and forecast sales per family, restaurant and category."""
    categories = [
        struct(lit(family.name).alias("family"), col(family.slot).alias("category"))
        for family in CATEGORY_FAMILIES
    ]
    scored = _score_slots(
        tables["sales_data"].select("*", inline(array(*categories))),
        union_families(tables, CATEGORY_FAMILIES).withColumnRenamed("slot", "category"),
        slot="category",
        apart=["family"],
    )
    family_window = Window.partitionBy("family", "restaurant")
    shares = {
        f"{measure}_share": ratio(
            col(f"{measure}_sum"), F.sum(f"{measure}_sum").over(family_window)
        )
        for measure in ("actual", "forecast")
    }
    return (
        scored.groupBy("family", "restaurant", "category")
        .agg(*_slot_aggregates())
        .withColumns(shares)
    )


def reconcile_families(tables: Tables) -> DataFrame:
    """Compute the difference between the sum of each family's latest slot forecasts and the daily forecast."""
    latest_slots = summarize_latest(
        dated_versions(union_families(tables)),
        [*FORECAST_KEY, "family", "slot"],
        gross=total("total_gross"),
    )
    family_totals = latest_slots.groupBy("family", *FORECAST_KEY).agg(
        count("*").alias("slot_count"), total("gross").alias("family_gross")
    )
    is_daily = col("family") == DAILY.name
    daily_gross = F.max(when(is_daily, col("family_gross"))).over(
        Window.partitionBy(*FORECAST_KEY)
    )
    return (
        family_totals.withColumn("daily_gross", daily_gross)
        .filter(~is_daily)
        .withColumn("gap", (col("family_gross") - col("daily_gross")).cast(TOTAL_TYPE))
        .withColumn("gap_pct", percent(col("gap"), col("daily_gross")))
    )


def _score_slots(
    sales: DataFrame, forecasts: DataFrame, slot: str, apart: Sequence[str] = ()
) -> DataFrame:
    """Compare sales and forecasts per slot for restaurant-days that have both, filling missing amounts with zero.

    Slot forecasts are retained for only a few weeks, so sales are first filtered to the forecast dates.
    The date list is bounded by the calendar and safe to broadcast. Windows here and in the callers run
    on aggregated rows only, one per hour or per category on a restaurant's menu.
    """
    forecasts = with_day(forecasts).filter(all_not_null(slot))
    forecast_dates = broadcast(forecasts.select("day").distinct())
    filtered_sales = (
        with_day(sales)
        .filter(all_not_null(slot, "total_net"))
        .join(forecast_dates, "day", "left_semi")
    )
    day_window = Window.partitionBy(*apart, *SITE_DAY_KEY)
    has_both = bool_or("has_sales").over(day_window) & (
        count("forecast_at").over(day_window) > 0
    )
    return (
        compare_sales_to_forecasts(
            filtered_sales, forecasts, [*apart, *SITE_DAY_KEY, slot]
        )
        .withColumns(
            {
                "has_both": has_both,
                "actual": coalesce_zero("actual"),
                "forecast": coalesce_zero("forecast"),
            }
        )
        .filter("has_both")
        .withColumn("error", forecast_error())
    )


def _slot_aggregates() -> list[Column]:
    return [
        count("*").alias("cell_count"),
        total("actual").alias("actual_sum"),
        total("forecast").alias("forecast_sum"),
        total(F.abs("error")).alias("abs_error"),
    ]
