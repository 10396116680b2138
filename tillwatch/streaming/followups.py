"""Warnings for manual forecast overrides that the model contradicts soon afterwards.

A stream-stream join without a watermark would keep every row in the state store and join all rows of a
skewed restaurant day in one task. Instead, rows are stored in a Parquet table, and each batch reads only
the partitions for its forecast dates. Versions are first compared with *groups* of overrides bucketed by
time and amount, then joined only to the overrides in groups they may contradict, so the cost scales with
the number of warnings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    explode,
    expr,
    floor,
    lit,
    log2,
    signum,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT
from tillwatch.functions.dates import start_of_month, start_of_hour
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.skew import lookup, many_to_many_join
from tillwatch.operators.stacking import union_by_name
from tillwatch.operators.versions import FORECAST_KEY, VERSION_KEY
from tillwatch.sources.stored import StoredTable
from tillwatch.streaming.monitor import (
    for_each_batch,
    is_batch_pending,
    open_result_table,
)

FOLLOW_UP_WINDOW = "24 hours"

# Join columns in addition to the forecast key. At most two distinct values per day, so safe to broadcast.
_VERSION_JOIN_KEY = ["written_on", "version_is_new"]
_OVERRIDE_GROUP_KEY = [*FORECAST_KEY, *_VERSION_JOIN_KEY, "entry_hour", "amount_band"]
_BUCKETS_PER_DOUBLING = 4


def monitor_overrides(
    user_predictions: DataFrame,
    predictions: DataFrame,
    folder: str,
    threshold: int = ALERT_THRESHOLD_PCT,
) -> DataStreamWriter:
    """Append a warning for each override and version pair that differs by more than ``threshold`` percent.

    Only versions created within 24 hours after the override are compared.
    """

    def append_warnings(batch_df: DataFrame, batch_id: int) -> None:
        state_table = StoredTable(
            batch_df.sparkSession, f"{folder}/seen", col("forecast_date")
        )
        if is_batch_pending(state_table, batch_id):
            state_table.append(
                state_table.clustered(
                    batch_df.withColumn("batch_no", lit(batch_id).cast("long"))
                ),
                batch_id,
            )

        result_table = open_result_table(
            batch_df.sparkSession, folder, start_of_month("forecast_date")
        )
        if is_batch_pending(result_table, batch_id):
            state_df = state_table.read(state_table.parts_of(batch_df)).withColumn(
                "is_new", col("batch_no") == batch_id
            )
            overrides = _expand_overrides_for_join(
                state_df.filter("by_hand"), threshold
            )
            candidates = _suspects(
                state_df.filter(~col("by_hand")), overrides
            ).persist()
            try:
                result_table.append(_build_warnings(overrides, candidates), batch_id)
            finally:
                candidates.unpersist()

    forecasts = union_by_name(
        df.select("id", *VERSION_KEY, "total_gross", lit(is_manual).alias("by_hand"))
        for df, is_manual in ((user_predictions, True), (predictions, False))
    )
    return for_each_batch(
        forecasts.filter(all_not_null(*VERSION_KEY, "total_gross")),
        folder,
        append_warnings,
    )


def _expand_overrides_for_join(overrides: DataFrame, threshold: int) -> DataFrame:
    """Explode each override into one row per version join key and add its time and amount bounds.

    An override matches versions created on the same or the next day. Overrides from earlier batches
    match only new versions, so no pair is emitted by two batches.
    """
    entered_at = col("created_at")
    amount = col("total_gross")
    entered_on = entered_at.cast("date")
    tolerance = F.abs(amount) * threshold / 100
    return (
        overrides.withColumn(
            "written_on", explode(array(entered_on, date_add(entered_on, 1)))
        )
        .withColumn("version_is_new", explode(lit([True, False])))
        .filter(col("is_new") | col("version_is_new"))
        .withColumns(
            {
                "entry_hour": start_of_hour(entered_at),
                "amount_band": floor(
                    signum(amount) * log2(F.abs(amount) + 1) * _BUCKETS_PER_DOUBLING
                ),
                "after": entered_at,
                "until": entered_at + expr(f"INTERVAL {FOLLOW_UP_WINDOW}"),
                "lowest": amount - tolerance,
                "highest": amount + tolerance,
            }
        )
    )


def _suspects(versions: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one candidate row per version and override group in which it may contradict an override."""
    group_bounds = overrides.groupBy(*_OVERRIDE_GROUP_KEY).agg(
        F.min("after").alias("after"),
        F.max("until").alias("until"),
        F.max("lowest").alias("lowest"),
        F.min("highest").alias("highest"),
    )
    matching_versions = versions.select(
        *FORECAST_KEY,
        col("created_at").cast("date").alias("written_on"),
        col("is_new").alias("version_is_new"),
        col("id").alias("prediction_id"),
        col("total_gross").alias("model_gross"),
        col("created_at").alias("model_created_at"),
    ).join(
        broadcast(overrides.select(*_VERSION_JOIN_KEY).distinct()), _VERSION_JOIN_KEY
    )
    candidates = lookup(
        matching_versions, group_bounds, [*FORECAST_KEY, *_VERSION_JOIN_KEY]
    ).filter(_violates_tolerance())
    return candidates.select(
        *_OVERRIDE_GROUP_KEY, "prediction_id", "model_gross", "model_created_at"
    )


def _build_warnings(overrides: DataFrame, candidates: DataFrame) -> DataFrame:
    pairs = many_to_many_join(overrides, candidates, _OVERRIDE_GROUP_KEY).filter(
        _violates_tolerance()
    )
    return pairs.select(
        col("id").alias("override_id"),
        "prediction_id",
        *FORECAST_KEY,
        col("total_gross").alias("user_gross"),
        "model_gross",
        col("created_at").alias("entered_at"),
        "model_created_at",
    ).hint("rebalance")


def _violates_tolerance() -> Column:
    """Check that a version is inside the time window of an override or group but outside its amount bounds."""
    model_created_at = col("model_created_at")
    in_window = (model_created_at > col("after")) & (model_created_at <= col("until"))
    return in_window & ~col("model_gross").between(col("lowest"), col("highest"))
