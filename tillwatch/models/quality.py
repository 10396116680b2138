"""Report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from tillwatch.sources.stored import StoredTable, overwrite_table

_log = logging.getLogger(__name__)


def report_quality(metrics: DataFrame, folder: str) -> None:
    """Write a single row of held-out metrics alongside the model and log it."""
    metrics_row = overwrite_table(metrics, f"{folder}/quality").first()
    _log.info("Held-out quality of the model in %s: %s", folder, metrics_row.asDict())


def read_quality(spark: SparkSession, folder: str) -> Row:
    """Read the latest metrics for the model in ``folder``."""
    return StoredTable(spark, f"{folder}/quality").read().first()
