"""Backfill the month-to-date error and forecast trend reports in a single pass over the tables.

Running a report once per date would rescan the tables for every date. Instead, each restaurant day is reduced
to *state intervals*: its known values and the first and last run date on which they are valid. A day affects
at most a month of runs, which bounds its number of intervals.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    pmod,
    sequence,
)

from tillwatch.functions.dates import first_visible_run_date, start_of_month
from tillwatch.functions.money import (
    TOTAL_TYPE,
    abs_percent_error,
    ratio,
    total,
    trend_label,
)
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SITE_DAY_KEY, with_day
from tillwatch.operators.skew import repartition_unless_skewed, lookup
from tillwatch.operators.stacking import union_by_name
from tillwatch.operators.versions import ranked_amount
from tillwatch.operators.watch import filter_watched, watched_restaurants
from tillwatch.reports.drift import drift_percent
from tillwatch.session import materialize, get_shuffle_partitions
from tillwatch.sources.stored import StoredTable
from tillwatch.timetable import HORIZON_DAYS, DateRange, days_after, month_to_date


def month_error_history(
    sales: DataFrame, predictions: DataFrame, watch_list: DataFrame, runs: DateRange
) -> DataFrame:
    """Compute the month-to-date error for each watched restaurant as of each run date.

    Sales/forecast pairs are pre-aggregated per interval before being exploded into run dates. Each restaurant
    month is exploded and re-aggregated within one partition, so the exploded rows are never shuffled.
    """
    in_range = col("day").between(*error_days(runs))
    first_run = greatest(date_add("day", 1), lit(runs.first))
    last_run = least(date_add(last_day("day"), 1), lit(runs.last))

    def filter_visible(df: DataFrame) -> DataFrame:
        return _with_first_run(with_day(df).filter(in_range), first_run).filter(
            col("from_run") <= last_run
        )

    # Spark pushes a small watch list down to the scans; a large one is joined only after aggregation.
    versions = filter_visible(predictions).filter(all_not_null("created_at"))
    latest = materialize(
        filter_watched(_latest_amounts(versions), watch_list), "latest-amounts"
    )
    updates = union_by_name(
        [
            filter_visible(sales).select(*SITE_DAY_KEY, "from_run", "total_net"),
            latest.drop("total_gross", "copies"),
        ]
    )
    states = _build_state_intervals(
        updates, last_run, total_net=F.sum, created_at=F.max
    ).filter(all_not_null("total_net"))
    states = filter_watched(states, watch_list)
    pairs = lookup(
        latest.filter(col("total_gross") != 0).drop("from_run"),
        states,
        [*SITE_DAY_KEY, "created_at"],
    )

    actual = col("total_net").cast(TOTAL_TYPE)
    copies = col("copies")
    interval_totals = pairs.groupBy(
        "restaurant", start_of_month("day").alias("month"), "from_run", "to_run"
    ).agg(
        F.sum(copies).alias("pairs"),
        total(actual * copies).alias("sold"),
        total(col("total_gross") * copies).alias("forecast"),
        F.sum(abs_percent_error(actual, col("total_gross")) * copies).alias("errors"),
    )
    # Set the partition count explicitly: AQE would coalesce by size, unaware that each row is about to be exploded.
    num_partitions = get_shuffle_partitions(sales.sparkSession)
    return (
        _explode_run_dates(
            interval_totals.repartition(num_partitions, "restaurant", "month")
        )
        .groupBy("run_date", "restaurant", "month")
        .agg(
            F.sum("pairs").alias("pair_count"),
            total("sold").alias("sales_sum"),
            total("forecast").alias("prediction_sum"),
            (F.sum("errors") / F.sum("pairs")).alias("avg_pct_difference"),
        )
        .drop("month")
    )


def error_days(runs: DateRange) -> DateRange:
    """Return the date range needed to compute the month-to-date error for all the runs."""
    return DateRange(month_to_date(runs.first).first, month_to_date(runs.last).last)


def trend_days(runs: DateRange) -> DateRange:
    """Return the date range needed to compute the forecast trend for all the runs."""
    return DateRange(days_after(runs.first).first, days_after(runs.last).last)


def trend_history(
    predictions: DataFrame, watch_list: DataFrame, runs: DateRange
) -> DataFrame:
    """Compute the two-week forecast trend for each watched restaurant as of each run date.

    Finding the first and last versions requires a sort, so versions are first split into partitions of bounded size.
    A restaurant's intervals, bounded in number by the calendar, are exploded and aggregated within one partition.
    """
    in_range = col("day").between(*trend_days(runs))
    first_run = greatest(date_sub("day", HORIZON_DAYS), lit(runs.first))
    last_run = least(date_sub("day", 1), lit(runs.last))

    versions = (
        with_day(predictions)
        .filter(in_range)
        .select(*SITE_DAY_KEY, "created_at", "id", "total_gross")
    )
    ranked = (
        repartition_unless_skewed(versions, SITE_DAY_KEY) or versions
    ).withColumns({"first": ranked_amount(), "last": ranked_amount()})
    changes = (
        _build_state_intervals(
            _with_first_run(ranked, first_run), last_run, first=F.min, last=F.max
        )
        .withColumn(
            "change", drift_percent(col("first.total_gross"), col("last.total_gross"))
        )
        .select("restaurant", "from_run", "to_run", "change")
    )
    watched_intervals = watched_restaurants(watch_list).withColumns(
        {"from_run": lit(runs.first), "to_run": lit(runs.last)}
    )
    return (
        _explode_run_dates(
            union_by_name([changes, watched_intervals]).repartition("restaurant")
        )
        .groupBy("run_date", "restaurant")
        .agg(
            count("change").cast("int").alias("days_compared"),
            ratio(F.sum("change"), count("change")).alias("mean_change"),
            trend_label(F.sum("change")).alias("trend"),
            F.max("ord").alias("ord"),
        )
        .filter(all_not_null("ord"))
        .drop("ord")
    )


def overwrite_runs(history: DataFrame, runs: DateRange, folder: str) -> DataFrame:
    """Overwrite only the given run date partitions of a history table and read them back.

    Each date is split into just enough files to keep all tasks busy.
    """
    spark = history.sparkSession
    dates = [day.isoformat() for day in runs.days()]
    num_partitions = get_shuffle_partitions(spark)
    file_bucket = pmod(
        F.hash("restaurant"), lit(math.ceil(num_partitions / len(dates)))
    )
    table = StoredTable(spark, folder, col("run_date"))
    table.replace(history.repartition(num_partitions, "run_date", file_bucket), dates)
    return table.read(dates)


def _with_first_run(df: DataFrame, earliest_run: Column) -> DataFrame:
    """Add ``from_run``, the first run date on or after ``earliest_run`` on which the row is visible."""
    return df.withColumn(
        "from_run", first_visible_run_date(col("created_at"), earliest_run)
    )


def _latest_amounts(versions: DataFrame) -> DataFrame:
    """Return the latest version per restaurant day and ``from_run``: one row per amount, counted in ``copies``."""
    amounts = versions.groupBy(
        *SITE_DAY_KEY, "from_run", "created_at", "total_gross"
    ).agg(count("*").alias("copies"))
    rank = F.rank().over(
        Window.partitionBy(*SITE_DAY_KEY, "from_run").orderBy(desc("created_at"))
    )
    return amounts.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def _build_state_intervals(
    df: DataFrame, last_run: Column, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Build one row per restaurant day and interval (``from_run`` to ``to_run``) between updates.

    ``aggregations`` maps each column to an aggregate function, such as a sum, applied cumulatively across runs.
    """
    cumulative_window = Window.partitionBy(*SITE_DAY_KEY).orderBy("from_run")
    return (
        df.groupBy(*SITE_DAY_KEY, "from_run")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .select(
            *SITE_DAY_KEY,
            "from_run",
            least(
                date_sub(lead("from_run").over(cumulative_window), 1), last_run
            ).alias("to_run"),
            *(
                agg_func(name).over(cumulative_window).alias(name)
                for name, agg_func in aggregations.items()
            ),
        )
        .filter(col("from_run") <= col("to_run"))
    )


def _explode_run_dates(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``run_date``, including both endpoints."""
    day_offset = explode(sequence(lit(0), datediff("to_run", "from_run")))
    return intervals.withColumn("later", day_offset).withColumn(
        "run_date", date_add("from_run", "later")
    )
