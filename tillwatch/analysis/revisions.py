"""Analyze forecast version history and the effect of revisions on accuracy."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    when,
)

from tillwatch.functions.alerts import is_unusual
from tillwatch.functions.dates import timestamp_ntz_literal
from tillwatch.functions.money import TOTAL_TYPE, percent, total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SITE_DAY_KEY, with_day, daily_actuals
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import values_to_df, union_by_name
from tillwatch.operators.timeline import lead, row_number, lag
from tillwatch.operators.versions import (
    FORECAST_KEY,
    scan_versions,
    dated_versions,
    first_and_last,
    latest_rows,
)

CANDIDATE_THRESHOLDS_PCT = (10, 20, 30, 50, 75, 100)

# Stored percentages have two decimal places, so allow for rounding error.
STORED_PCT_TOLERANCE = 0.006


def build_version_history(predictions: DataFrame) -> DataFrame:
    """Return every forecast version with its version number, previous amount and validity interval."""
    versions = scan_versions(
        predictions,
        version_no=row_number(),
        previous_total_gross=lag("total_gross"),
        valid_to=lead("created_at"),
    )
    return versions.select(
        "id",
        *FORECAST_KEY,
        "version_no",
        "total_gross",
        "previous_total_gross",
        (col("total_gross") - col("previous_total_gross"))
        .cast(TOTAL_TYPE)
        .alias("change_amount"),
        col("created_at").alias("valid_from"),
        "valid_to",
    )


def get_versions_as_of(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of the latest version per restaurant and day as of the given timestamp."""
    snapshot = latest_rows(
        predictions.filter(col("created_at") <= timestamp_ntz_literal(as_of)),
        FORECAST_KEY,
    )
    return snapshot.select(
        "id", *FORECAST_KEY, "total_gross", "created_at", "company", "parent_restaurant"
    )


def audit_stored_changes(predictions: DataFrame) -> DataFrame:
    """Find versions whose stored percentage change differs from the one recomputed from the previous version."""
    stored = col("stored_pct")
    recomputed = col("recomputed_pct")
    issue = (
        when(stored.isNull() & recomputed.isNotNull(), "missing")
        .when(stored.isNotNull() & recomputed.isNull(), "unexpected")
        .when(
            isnan(stored) | (F.abs(stored - recomputed) > STORED_PCT_TOLERANCE),
            "different",
        )
    )
    pct_changes = scan_versions(predictions, before=lag("total_gross")).select(
        "id",
        *FORECAST_KEY,
        "created_at",
        col("percentage_difference").alias("stored_pct"),
        percent(col("total_gross") - col("before"), col("before")).alias(
            "recomputed_pct"
        ),
    )
    return pct_changes.withColumn("issue", issue).filter(all_not_null("issue"))


def compute_revision_value(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute, per restaurant, how often and by how much the last version was more accurate than the first."""
    valid_versions = with_day(dated_versions(predictions)).filter(
        all_not_null("total_gross")
    )
    revised = first_and_last(valid_versions, SITE_DAY_KEY).filter(
        col("version_count") > 1
    )
    first_error = _abs_error("first_total_gross")
    last_error = _abs_error("last_total_gross")
    return (
        revised.join(daily_actuals(sales), SITE_DAY_KEY)
        .groupBy("restaurant")
        .agg(
            count("*").alias("compared_days"),
            count_if(last_error < first_error).alias("improved_days"),
            count_if(last_error > first_error).alias("worsened_days"),
            count_if(last_error == first_error).alias("unchanged_days"),
            total(first_error).alias("first_abs_error"),
            total(last_error).alias("last_abs_error"),
        )
    )


def backtest_thresholds(
    sales: DataFrame,
    predictions: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS_PCT,
) -> DataFrame:
    """Count the alerts each threshold would have raised, and how many flagged a revision that increased error."""
    alerts = scan_versions(predictions, before=lag("total_gross")).filter(
        is_unusual(min(thresholds))
    )
    site_day_counts = (
        lookup(with_day(alerts), daily_actuals(sales), SITE_DAY_KEY, "left")
        .withColumn("worsened", _abs_error("total_gross") > _abs_error("before"))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(is_unusual(col("threshold")))
        .groupBy("threshold", "restaurant", col("created_at").cast("date"))
        .agg(
            count("*").alias("alert_count"),
            lit(1).alias("alerted_site_days"),
            count("worsened").alias("judged_count"),
            count_if("worsened").alias("worsened_count"),
        )
    )
    count_cols = ["alert_count", "alerted_site_days", "judged_count", "worsened_count"]
    return (
        union_by_name(
            [site_day_counts, values_to_df(sales.sparkSession, "threshold", thresholds)]
        )
        .groupBy("threshold")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
    )


def _abs_error(forecast_col: str) -> Column:
    return F.abs(col("actual") - col(forecast_col))
