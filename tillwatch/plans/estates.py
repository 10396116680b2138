"""Build the daily reports for multiple estates in one run, each with its own settings.

A restaurant's report values do not depend on the estate. The reports are therefore computed once with the
most inclusive settings, joined to the estates, and then filtered and sorted per estate.

The settings table has one row per ``estate`` and ``restaurant``: ``ord`` is the restaurant's position on the estate's
watch list (null if unwatched), ``excluded`` omits it from the freshness matrix, and ``threshold`` is the estate's
alert threshold.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, is_unusual
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.numbering import number_rows
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.daily import date_folder
from tillwatch.reports import assembly
from tillwatch.reports.catalog import FRESHNESS, REPORTS, UNUSUAL, Report, Settings
from tillwatch.session import materialize
from tillwatch.sources.files import list_published_files, publishing
from tillwatch.sources.folder import Tables

_REPORT_SCHEMA = "estate string, section_no int, section string, row_no bigint, restaurant string, payload string"


def publish_estate_reports(
    tables: Tables, estates: DataFrame, run_date: date, folder: str
) -> DataFrame:
    """Publish all estates' reports for a date, overwriting existing ones, and return row and restaurant counts."""
    memberships = materialize(_estate_memberships(estates), "estates")
    min_threshold = memberships.agg(
        coalesce(F.min("threshold"), lit(ALERT_THRESHOLD_PCT))
    ).first()[0]
    combined_watch_list = {
        "watch_list": memberships.filter(all_not_null("ord")).select(
            "ord", "restaurant"
        )
    }
    sections = assembly.make_sections(
        {**tables, **combined_watch_list},
        run_date,
        Settings(min_threshold, excluded=()),
    )

    packed = assembly.pack(
        {
            report: _fan_out_to_estates(report, df, memberships)
            for report, df in sections.items()
        },
        "estate",
    )
    numbered = number_rows(packed, ["estate", "section_no", *assembly.PLACES], "serial")
    section_offsets = numbered.groupBy("estate", "section_no").agg(
        F.min("serial").alias("first_serial")
    )
    row_no = col("serial") - col("first_serial") + 1
    df = lookup(numbered, section_offsets, ["estate", "section_no"]).withColumn(
        "row_no", row_no
    )
    with publishing(
        memberships.sparkSession, date_folder(folder, run_date)
    ) as staging_dir:
        df.orderBy("serial").select(
            "estate", *assembly.report_columns(sections)
        ).write.parquet(staging_dir)

    expected = (
        memberships.select("estate")
        .distinct()
        .withColumn("section", explode(lit([r.name for r in REPORTS])))
    )
    return (
        union_by_name(
            [read_estate_reports(memberships.sparkSession, folder, run_date), expected]
        )
        .groupBy("estate", col("section").alias("report"))
        .agg(
            count("row_no").alias("row_count"),
            count_distinct("restaurant").alias("restaurant_count"),
        )
    )


def read_estate_reports(
    spark: SparkSession, folder: str, run_date: date, estate: str | None = None
) -> DataFrame:
    """Read a date's reports, optionally for a single estate. Files are sorted by estate to enable data skipping."""
    df = spark.read.schema(_REPORT_SCHEMA).parquet(
        *list_published_files(spark, date_folder(folder, run_date))
    )
    return df if estate is None else df.filter(col("estate") == estate)


def _estate_memberships(estates: DataFrame) -> DataFrame:
    """Deduplicate settings by estate and restaurant, keeping the lowest watch list position and threshold."""
    return (
        estates.filter(all_not_null("estate"))
        .groupBy("estate", "restaurant")
        .agg(
            F.min("ord").cast("long").alias("ord"),
            bool_or("excluded").eqNullSafe(True).alias("excluded"),
            coalesce(F.min("threshold"), lit(ALERT_THRESHOLD_PCT))
            .cast("double")
            .alias("threshold"),
        )
    )


def _fan_out_to_estates(
    report: Report, df: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Join report rows to their estates, applying each estate's filters and watch list positions."""
    joined = lookup(df, memberships, ["restaurant"])
    if report is FRESHNESS:
        return joined.filter(~col("excluded")).select("estate", *df.columns)
    if report is UNUSUAL:
        joined = joined.filter(is_unusual(col("threshold")))
    watched = joined.filter(all_not_null("ord")).withColumn(
        "place", col("place").withField("ord", col("ord"))
    )
    return watched.select("estate", *df.columns)
