"""Detect moderate but persistent forecast bias with a two-sided CUSUM test (Page, 1954)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.money import TOTAL_TYPE, rounded_percent

# Daily error allowance and cumulative alarm threshold, both in percent.
SLACK_PCT = 10
LIMIT_PCT = 100

_ALARMS_TYPE = f"array<struct<day: date, direction: string, cusum: {TOTAL_TYPE}>>"


def cusum_alarms(
    scored: DataFrame, slack: int = SLACK_PCT, limit: int = LIMIT_PCT
) -> DataFrame:
    """Return the days on which a restaurant's cumulative error beyond ``slack`` exceeds ``limit``.

    Both sums reset after an alarm. Each day therefore depends on earlier alarms, which a window
    function cannot express, so the series is collected into an array and folded with ``aggregate``.
    """

    def update_state(state: Column, point: Column) -> Column:
        upper_sum = greatest(state["up"] + point["error_pct"] - slack, lit(0))
        lower_sum = greatest(state["down"] - point["error_pct"] - slack, lit(0))
        max_sum = greatest(upper_sum, lower_sum)
        alarm = struct(
            point["day"].alias("day"),
            when(upper_sum > lower_sum, "too_low")
            .otherwise("too_high")
            .alias("direction"),
            max_sum.cast(TOTAL_TYPE).alias("cusum"),
        )
        reset_state = _build_state(lit(0), lit(0), array_append(state["alarms"], alarm))
        return when(max_sum > limit, reset_state).otherwise(
            _build_state(upper_sum, lower_sum, state["alarms"])
        )

    error_pct = rounded_percent(col("error"), col("forecast")).alias("error_pct")
    series = (
        scored.filter(col("forecast") > 0)
        .select("restaurant", struct("day", error_pct).alias("point"))
        .groupBy("restaurant")
        .agg(sort_array(collect_list("point")).alias("days"))
    )
    initial_state = _build_state(lit(0), lit(0), array().cast(_ALARMS_TYPE))
    final_states = series.select(
        "restaurant", aggregate("days", initial_state, update_state).alias("state")
    )
    return final_states.select(
        "restaurant", posexplode("state.alarms").alias("index", "alarm")
    ).select(
        "restaurant",
        col("alarm.day").alias("gastronomic_day"),
        (col("index") + 1).alias("alarm_no"),
        "alarm.direction",
        "alarm.cusum",
    )


def _build_state(upper_sum: Column, lower_sum: Column, alarms: Column) -> Column:
    return struct(
        upper_sum.cast(TOTAL_TYPE).alias("up"),
        lower_sum.cast(TOTAL_TYPE).alias("down"),
        alarms.alias("alarms"),
    )
