"""Sync the opening hours baseline with the live rules and record a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillwatch.functions.nulls import all_not_null
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.stored import StoredTable

_VALUE_COLUMNS = [name for name in SCHEMAS["opening_hours"].names if name != "id"]


def diff_baseline(live: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the ``action`` per rule id needed to sync the baseline with the live rules.

    The baseline has no constraints. A duplicated id needs an update even if all its rows match the live rule.
    """
    existing = baseline.groupBy("id").agg(
        count("*").alias("copies"), F.min(struct(*_VALUE_COLUMNS)).alias("old")
    )
    action = (
        when(col("copies").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when((col("copies") > 1) | (col("old") != col("new")), "update")
    )
    return (
        live.select("id", struct(*_VALUE_COLUMNS).alias("new"))
        .join(existing, "id", "full")
        .select(
            "id",
            action.alias("action"),
            coalesce("copies", lit(0)).alias("baseline_rows"),
            "new.*",
        )
        .filter(all_not_null("action"))
    )


def apply_changes(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from ``diff_baseline`` to the baseline."""
    upserts = changes.filter(col("action") != "delete").select(*baseline.columns)
    return baseline.join(changes, "id", "left_anti").unionByName(upserts)


def refresh_baseline(
    live: DataFrame, initial_baseline: DataFrame, folder: str
) -> DataFrame:
    """Sync the stored baseline with the live rules and return this refresh's change log.

    If no baseline is stored, it is initialized from ``initial_baseline``. The log is written first and
    partitioned by the baseline version it changes, so retrying an interrupted refresh overwrites its own log.
    """
    baseline = StoredTable(live.sparkSession, f"{folder}/baseline")
    if not baseline.exists():
        baseline.replace(initial_baseline)
    version = str(baseline.commit.version)

    change_log = StoredTable(
        live.sparkSession, f"{folder}/change_log", col("baseline_version")
    )
    log_entries = diff_baseline(live, baseline.read()).withColumn(
        "baseline_version", lit(int(version))
    )
    change_log.replace(log_entries, [version])

    changes = change_log.read([version]).drop("baseline_version")
    baseline.replace(apply_changes(baseline.read(), changes))
    return changes
