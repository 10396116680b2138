"""Detect pairs of opening-hour rules that give a restaurant different hours for the same day.

Two rules overlap if and only if one starts while the other is in effect. This range join uses blocks of
weeks (``operators.blocks``) and excludes matches with equal hours before forming rule pairs, so the
cost scales with the number of conflicts rather than quadratically with a restaurant's rule count.

Broadcast joins are avoided: Spark estimates size from the file, where a rule takes only a few bytes,
but each rule explodes into many rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    least,
    struct,
    unix_date,
)

from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.blocks import (
    BLOCK_KEY,
    explode_range_blocks,
    explode_point_blocks,
)
from tillwatch.operators.opening_hours import first_rule_day
from tillwatch.operators.skew import lookup, many_to_many_join, never_broadcast
from tillwatch.session import materialize
from tillwatch.timetable import WEEK_DAYS

_WEEKDAY_KEYS = ["restaurant_id", "day_of_week"]
_CELL_KEYS = [*_WEEKDAY_KEYS, *BLOCK_KEY]


def find_conflicting_rules(rules: DataFrame) -> DataFrame:
    """Return each conflicting pair once, with its first conflict day and conflict day count (null if open-ended)."""
    spans = materialize(_get_candidate_spans(rules), "rules")
    start_blocks = explode_point_blocks(spans, col("first_week"), col("weeks")).select(
        *_CELL_KEYS, "id", "first_day", "end_date", col("hours").alias("own_hours")
    )
    range_blocks = explode_range_blocks(
        spans, col("first_week"), col("last_week")
    ).select(
        *_CELL_KEYS, "hours", struct("id", "first_day", "end_date").alias("earlier")
    )
    hours_in_cell = never_broadcast(
        range_blocks.select(*_CELL_KEYS, "hours").distinct()
    )
    conflicting_starts = lookup(start_blocks, hours_in_cell, _CELL_KEYS).filter(
        col("hours") != col("own_hours")
    )
    other_id = col("earlier.id")
    is_canonical_pair = (col("earlier.first_day") < col("first_day")) | (
        other_id < col("id")
    )
    overlap_days = datediff(least("end_date", "earlier.end_date"), "first_day")
    pairs = many_to_many_join(
        conflicting_starts, range_blocks, [*_CELL_KEYS, "hours"]
    ).filter(is_canonical_pair)
    return pairs.select(
        least("id", other_id).alias("first_id"),
        greatest("id", other_id).alias("second_id"),
        *_WEEKDAY_KEYS,
        "first_day",
        (_days_to_weeks(overlap_days) + 1).alias("conflict_days"),
    )


def _get_candidate_spans(rules: DataFrame) -> DataFrame:
    """Return the rules, with their week ranges, for restaurant weekdays that have more than one set of hours.

    ``last_week`` is capped at the start of the weekday's last rule, since no overlap can start later.
    """
    spans = (
        rules.filter(
            all_not_null("restaurant_id", "start_date")
            & col("day_of_week").between(0, 6)
        )
        .withColumn("first_day", first_rule_day(col("start_date")))
        .filter(coalesce("end_date", "first_day") >= col("first_day"))
        .select(
            *_WEEKDAY_KEYS,
            "id",
            "first_day",
            "end_date",
            struct("start_hour", "end_hour").alias("hours"),
            _days_to_weeks(unix_date("first_day")).alias("first_week"),
        )
    )
    candidate_weekdays = (
        spans.groupBy(*_WEEKDAY_KEYS)
        .agg(
            F.max("first_week").alias("final_start"),
            (F.max("first_week") - F.min("first_week") + 1).alias("weeks"),
            (F.min("hours") != F.max("hours")).alias("hours_vary"),
        )
        .filter("hours_vary")
    )
    uncapped_last_week = col("first_week") + _days_to_weeks(
        datediff("end_date", "first_day")
    )
    return lookup(spans, never_broadcast(candidate_weekdays), _WEEKDAY_KEYS).select(
        *spans.columns,
        "weeks",
        least(uncapped_last_week, "final_start").alias("last_week"),
    )


def _days_to_weeks(days: Column) -> Column:
    return floor(days / WEEK_DAYS)
