"""Group unusual-forecast alerts into incidents so that each root cause is investigated once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    struct,
    when,
)

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, is_unusual
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize

_ALERT_DAY_KEYS = ["restaurant", "alert_date"]
_COMPANY_DAY_KEYS = ["company", "alert_date"]


def group_incidents(
    predictions: DataFrame, threshold: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return one row per restaurant and alert date, with the incident it belongs to.

    Alerts share an incident if they occur on consecutive days for one restaurant, or on the same day
    within one company. An incident is identified by its start date and the first restaurant, in sort
    order, on that date.
    """
    alerts = materialize(
        predictions.filter(
            all_not_null("restaurant", "created_at") & is_unusual(threshold)
        )
        .groupBy(
            "restaurant", col("created_at").cast("date").alias("alert_date"), "company"
        )
        .agg(count("*").alias("alert_count")),
        "alerts",
    )
    alert_days = _with_streak_id(
        alerts.groupBy(*_ALERT_DAY_KEYS).agg(F.sum("alert_count").alias("alert_count"))
    )
    components = connected_components(
        _build_company_edges(alerts, alert_days)
    ).withColumnRenamed("node", "spell")
    labeled_days = materialize(
        lookup(alert_days, components, ["spell"], "left").withColumn(
            "component", coalesce("component", "spell")
        ),
        "incidents",
    )
    incidents = labeled_days.groupBy("component").agg(
        F.min("spell")["start"].alias("incident_start"),
        F.min("spell")["restaurant"].alias("incident_restaurant"),
        F.max("alert_date").alias("incident_end"),
        count_distinct("restaurant").alias("incident_sites"),
    )
    return lookup(labeled_days, incidents, ["component"]).drop("spell", "component")


def _with_streak_id(alert_days: DataFrame) -> DataFrame:
    """Add a streak ID (``spell``) shared by a restaurant's consecutive days, so they need no graph edges."""
    date_window = Window.partitionBy("restaurant").orderBy("alert_date")
    is_consecutive = datediff(
        "alert_date", lag("alert_date").over(date_window)
    ).eqNullSafe(1)
    with_starts = alert_days.withColumn(
        "start", when(~is_consecutive, col("alert_date"))
    )
    streak_id = struct(F.max("start").over(date_window).alias("start"), "restaurant")
    return with_starts.select(*alert_days.columns, streak_id.alias("spell"))


def _build_company_edges(alerts: DataFrame, alert_days: DataFrame) -> DataFrame:
    """Link streaks to one hub per company and day; a star graph yields the same components as all pairs."""
    nodes = lookup(
        alerts.filter(all_not_null("company")),
        alert_days.select(*_ALERT_DAY_KEYS, "spell"),
        _ALERT_DAY_KEYS,
    )
    hubs = nodes.groupBy(*_COMPANY_DAY_KEYS).agg(F.min("spell").alias("other"))
    return lookup(nodes, hubs, _COMPANY_DAY_KEYS).select(
        col("spell").alias("node"), "other"
    )
