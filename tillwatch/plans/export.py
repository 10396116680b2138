"""Export the seven reports for a run date as CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from tillwatch.operators.diff import same_rows
from tillwatch.operators.stacking import values_to_df, union_by_name
from tillwatch.plans.daily import date_folder
from tillwatch.reports.assembly import Sections
from tillwatch.reports.catalog import REPORTS, Report
from tillwatch.session import checkpoint, map_concurrently
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.files import publishing
from tillwatch.sources.folder import Tables


class ExportError(RuntimeError):
    """Raised when an exported report fails CSV round-trip validation."""


def export_reports(
    spark: SparkSession, sections: Sections, run_date: date, folder: str
) -> Tables:
    """Write each report to ``run_date=<date>/<report>`` and return the reports read back from those files.

    The export is published, overwriting any previous one for that date, only after all seven reports
    have been read back and verified to match the original rows exactly.
    """
    target_dir = date_folder(folder, run_date)
    with publishing(spark, target_dir) as staging_dir:

        def export_report(report: Report) -> StructType:
            df = report.for_readers(sections[report])
            df = df if report.numbered else checkpoint(df)
            write_csv(df, f"{staging_dir}/{report.name}")
            if not same_rows(
                df, read_csv(spark, f"{staging_dir}/{report.name}", df.schema)
            ):
                raise ExportError(f"{report.name} changed on its way through CSV")
            return df.schema

        schemas = map_concurrently(spark, export_report, REPORTS)
    return {
        report.name: read_csv(spark, f"{target_dir}/{report.name}", schema)
        for report, schema in zip(REPORTS, schemas, strict=True)
    }


def export_sizes(spark: SparkSession, exported: Tables) -> DataFrame:
    """Count the rows and distinct restaurants in each exported report. Empty reports get zero counts."""
    tagged_dfs = [
        df.select(lit(name).alias("report"), "restaurant", lit(True).alias("is_row"))
        for name, df in exported.items()
    ]
    return (
        union_by_name([values_to_df(spark, "report", exported), *tagged_dfs])
        .groupBy("report")
        .agg(
            count("is_row").alias("row_count"),
            count_distinct("restaurant").alias("restaurant_count"),
        )
    )
