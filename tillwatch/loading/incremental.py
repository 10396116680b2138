"""Summaries per restaurant and day, updated incrementally with each delivery.

New deliveries are split into batches in one pass. Each batch is aggregated by restaurant and day and written
to a staging table, in the same commit as the delivery metadata. The batches are then merged into the affected
monthly partitions, one commit each. Rows are ingested exactly once, and late-arriving rows are never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, percentile_approx, size

from tillwatch.functions.dates import start_of_month
from tillwatch.functions.money import total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SALES_DAY_KEY
from tillwatch.operators.versions import dated_versions, summarize_latest
from tillwatch.sources.deliveries import (
    IngestBatch,
    DeliveryMetadata,
    find_new_deliveries,
    get_named_delivery,
)
from tillwatch.sources.stored import StoredTable

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class IncrementalSummary:
    """An incremental aggregation per restaurant and ``day``, batched in order of the ``arrival`` column."""

    arrival: str
    day: str
    prepare: Callable[[DataFrame], DataFrame]
    """Converts each eligible source row to a single-row partial aggregate."""
    combine: Callable[[DataFrame, Sequence[str]], DataFrame]
    """Merges partial aggregates by the given key columns."""

    def open(self, spark: SparkSession, folder: str) -> StoredTable:
        """Open the summary table, partitioned by month. Each commit records the batch number it applied."""
        return StoredTable(spark, folder, start_of_month(self.day))

    def load(
        self,
        source: DataFrame,
        folder: str,
        batches: int = DEFAULT_BATCHES,
        delivery: str | None = None,
        by_file: bool = False,
    ) -> DataFrame:
        """Apply unprocessed deliveries in batches of similar size, and return the updated summary.

        ``sources.deliveries`` identifies deliveries by content, so one with exactly the same rows as an earlier
        one is a duplicate. If ``delivery`` is given, only that name identifies it. With ``by_file``, which is
        for an unfiltered table, each file is a delivery and already ingested files are not read again.
        """
        staging = StoredTable(source.sparkSession, f"{folder}/_inbox", col("batch_no"))
        known_deliveries, n_ingested_rows = _get_ingestion_state(staging)
        if delivery is None:
            incoming = find_new_deliveries(
                source, known_deliveries, n_ingested_rows, by_file
            )
        else:
            incoming = get_named_delivery(source, delivery, known_deliveries)
        if incoming.receipts or not staging.exists():
            self._take_in(incoming, staging, 1 if incoming.restates else batches)

        table = self.open(source.sparkSession, folder)
        for progress in (commit.progress for commit in staging.history()):
            for batch_no in range(
                max(progress["first_batch"], (table.commit.progress or 0) + 1),
                progress["end_batch"],
            ):
                batch = staging.read([str(batch_no)]).drop("batch_no")
                if progress["restates"] or not table.exists():
                    table.replace(batch, progress=batch_no)
                else:
                    table.merge(
                        batch,
                        lambda df: self.combine(df, ["restaurant", self.day]),
                        progress=batch_no,
                    )
        return table.read()

    def _take_in(
        self, incoming: IngestBatch, staging: StoredTable, batches: int
    ) -> None:
        first_batch = staging.commit.progress["end_batch"] if staging.exists() else 1
        batched = self.prepare(incoming.rows).withColumn(
            "batch_no", first_batch + self._batch_index(incoming.rows, batches)
        )
        progress = {
            "first_batch": first_batch,
            "end_batch": first_batch + batches,
            "restates": incoming.restates,
        }
        staging.append(
            self.combine(batched, ["batch_no", "restaurant", self.day]),
            progress | {"receipts": incoming.receipts},
        )

    def _batch_index(self, df: DataFrame, batches: int) -> Column:
        """Return a zero-based batch index from percentiles of the arrival column. Nulls go in the first batch."""
        percentiles = array(
            *(
                percentile_approx(self.arrival, i / batches, 100)
                for i in range(1, batches + 1)
            )
        )
        bounds = lit(df.agg(percentiles.cast("array<string>")).first()[0][:-1])
        data_type = df.schema[self.arrival].dataType.simpleString()
        return size(
            F.filter(
                bounds.cast(f"array<{data_type}>"),
                lambda bound: col(self.arrival) > bound,
            )
        )


def _get_ingestion_state(staging: StoredTable) -> tuple[list[DeliveryMetadata], int]:
    """Return the metadata of all ingested deliveries, and the row count of those not replaced by a restatement."""
    known_deliveries, n_ingested_rows = [], 0
    for progress in (commit.progress for commit in staging.history()):
        deliveries = [DeliveryMetadata(*metadata) for metadata in progress["receipts"]]
        known_deliveries += deliveries
        n_ingested_rows = (0 if progress["restates"] else n_ingested_rows) + sum(
            metadata.n_rows for metadata in deliveries
        )
    return known_deliveries, n_ingested_rows


def _prepare_versions(predictions: DataFrame) -> DataFrame:
    return dated_versions(predictions).withColumn("tied_rows", lit(1))


def _aggregate_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize_latest(
        versions, keys, total_gross=total("total_gross"), tied_rows=F.sum("tied_rows")
    )


def _prepare_sales_lines(sales: DataFrame) -> DataFrame:
    lines = sales.filter(all_not_null(*SALES_DAY_KEY))
    return lines.withColumns(
        {"line_count": lit(1), "last_loaded_at": col("created_at")}
    )


def _aggregate_sales_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        total("total_net").alias("total_net"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


CURRENT_FORECAST = IncrementalSummary(
    "id", "forecast_date", _prepare_versions, _aggregate_latest_versions
)
DAILY_SALES = IncrementalSummary(
    "created_at", "gastronomic_day", _prepare_sales_lines, _aggregate_sales_lines
)
