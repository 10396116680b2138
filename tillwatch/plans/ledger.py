"""A ledger of reported manual forecasts, used to deduplicate notifications.

Each run looks back to 01:01 on the previous day, so entries created between 01:01 and the daily run
time are picked up by two consecutive runs. The ledger stores the first and last run date for each
entry, which makes reruns idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, lit, min_by, struct

from tillwatch.functions.dates import (
    first_visible_run_date,
    start_of_month,
    next_date_at,
    timestamp_ntz_literal,
)
from tillwatch.operators.watch import filter_watched
from tillwatch.sources.stored import StoredTable
from tillwatch.timetable import (
    OVERRIDE_CUTOFF_TIME,
    DateRange,
    override_cutoff,
    run_timestamp,
)

_DETAIL_COLUMNS = ["restaurant", "forecast_date", "total_gross", "created_at"]


def reported_entries(
    user_predictions: DataFrame, watch_list: DataFrame, runs: DateRange
) -> DataFrame:
    """Return the entries reported by any of the runs, with the first and last run date that reports each."""
    created_at = col("created_at")
    in_range = (created_at > timestamp_ntz_literal(override_cutoff(runs.first))) & (
        created_at <= timestamp_ntz_literal(run_timestamp(runs.last))
    )
    entries = filter_watched(user_predictions.filter(in_range), watch_list).select(
        "id",
        *_DETAIL_COLUMNS,
        first_visible_run_date(created_at, lit(runs.first)).alias("announced_on"),
        least(next_date_at(created_at, OVERRIDE_CUTOFF_TIME), lit(runs.last)).alias(
            "last_seen_on"
        ),
    )
    return entries.filter(col("announced_on") <= col("last_seen_on"))


class Ledger:
    """A notification ledger stored in a folder and partitioned by entry creation month."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, start_of_month("created_at"))

    def last_run(self) -> date | None:
        """Return the latest recorded run date, or None if there is none."""
        progress = self._table.commit.progress
        return date.fromisoformat(progress) if progress else None

    def record(
        self, user_predictions: DataFrame, watch_list: DataFrame, runs: DateRange
    ) -> None:
        """Upsert the entries reported by the runs. Runs may be recorded individually, in batches or repeatedly."""
        high_watermark = max(runs.last, self.last_run() or runs.last)
        updates = reported_entries(user_predictions, watch_list, runs)
        self._table.merge(
            updates, _deduplicate_entries, progress=high_watermark.isoformat()
        )

    def entries(self) -> DataFrame:
        """Return all entries with their notification date and the number of runs that reported them."""
        times_seen = datediff("last_seen_on", "announced_on") + 1
        return (
            self._table.read().withColumn("times_seen", times_seen).drop("last_seen_on")
        )

    def news_of(self, run_date: date) -> DataFrame:
        """Return the entries first reported by a recorded run, which are the ones that need a notification."""
        return self.entries().filter(col("announced_on") == run_date)


def _deduplicate_entries(sightings: DataFrame) -> DataFrame:
    merged = sightings.groupBy("id").agg(
        min_by(struct(*_DETAIL_COLUMNS), "announced_on").alias("as_announced"),
        F.min("announced_on").alias("announced_on"),
        F.max("last_seen_on").alias("last_seen_on"),
    )
    return merged.select("id", "as_announced.*", "announced_on", "last_seen_on")
