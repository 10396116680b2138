"""Parse and ingest text dumps of daily forecasts: four tab-separated fields per line, without quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    inline,
    split,
    struct,
    when,
)

from tillwatch.functions.money import AMOUNT_TYPE
from tillwatch.sources.folder import QUARANTINE
from tillwatch.sources.stored import StoredTable

LINE_KEY = ["line_no", "file_name"]
FIELDS = ["forecast_date", "restaurant", "total_gross", "created_at"]

_ACCEPTED = "accepted"

# Strict field formats. Spark's casts alone would also accept whitespace, exponents and time zones.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_AMOUNT = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_TIMESTAMP = _DATE + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` (the first validation error, or ``ok``) and typed fields, null if invalid.

    The results pass through a single-row generator to block predicate pushdown. Otherwise Spark would
    split the line again for every field that a downstream filter depends on.
    """
    raw_date, restaurant, raw_amount, raw_timestamp = (
        get("fields", index) for index in range(len(FIELDS))
    )
    typed_columns = {
        "forecast_date": _cast_if_matches(raw_date, _DATE, "date"),
        "restaurant": restaurant,
        "total_gross": _cast_if_matches(raw_amount, _AMOUNT, AMOUNT_TYPE),
        "created_at": _cast_if_matches(raw_timestamp, _TIMESTAMP, "timestamp_ntz"),
    }
    status = (
        when(~array_size("fields").eqNullSafe(len(FIELDS)), "bad_shape")
        .when(col("forecast_date").isNull(), "bad_date")
        .when(restaurant == "", "bad_restaurant")
        .when(col("total_gross").isNull() & (raw_amount != ""), "bad_amount")
        .when(col("created_at").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    validated = (
        feed.withColumn("fields", split("raw_line", "\t", len(FIELDS) + 1))
        .withColumns(typed_columns)
        .select(*feed.columns, inline(array(struct(status.alias("status"), *FIELDS))))
    )
    return validated.withColumns({field: when(is_ok(), col(field)) for field in FIELDS})


def is_ok() -> Column:
    """Return whether a parsed line passed validation."""
    return col("status") == "ok"


def ingest(feed: DataFrame, folder: str) -> DataFrame:
    """Append new lines to the accepted or quarantine partition, and return all stored lines.

    Lines are keyed by file name and ``line_no``. Lines from ``read_dumps`` are keyed by file name and
    ``file_line`` instead, and their ``line_no`` is offset by the maximum already stored.
    """
    table = StoredTable(
        feed.sparkSession, folder, when(is_ok(), _ACCEPTED).otherwise(QUARANTINE)
    )
    from_dumps = "file_line" in feed.columns
    lines = feed.select(
        *LINE_KEY,
        "raw_line",
        col("file_line" if from_dumps else "line_no").alias("file_line"),
    )
    if table.exists():
        lines = lines.join(
            table.read(), ["file_name", "file_line"], "left_anti"
        ).select(*lines.columns)
        if from_dumps:
            lines = lines.withColumn(
                "line_no",
                col("line_no") + (table.read().agg(F.max("line_no")).first()[0] or 0),
            )
    table.append(
        parse_lines(lines).withColumn("raw_line", when(~is_ok(), col("raw_line")))
    )
    return table.read().drop("raw_line", "file_line")


def read_accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid ingested lines with their typed fields."""
    return StoredTable(spark, folder).read([_ACCEPTED]).select(*LINE_KEY, *FIELDS)


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines with their raw text and validation error."""
    return (
        StoredTable(spark, folder)
        .read([QUARANTINE])
        .select(*LINE_KEY, "raw_line", "status")
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches the pattern, otherwise return null."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
