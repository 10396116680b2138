"""The nightly pipeline: merge the forecast feed, clean and load the tables, and build the reports.

Each run date has its own folder, and every stage ends with a single commit there. A restarted run
skips the stages that have already committed. The report is published last.

    nights/run_date=<date>/feed      the ingested feed, with invalid lines quarantined
    nights/run_date=<date>/history   the daily forecasts with the feed merged in
    nights/run_date=<date>/sales     the sales lines, with duplicates stored separately
    nights/run_date=<date>/tables    the source tables: valid rows partitioned by month, invalid rows quarantined
    reports/run_date=<date>          the daily report
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwatch.loading import duplicates, feed, history, validation
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.daily import date_folder, publish_report
from tillwatch.reports.assembly import Sections, make_sections, summarize_by_restaurant
from tillwatch.reports.catalog import REPORT_TABLES, Settings
from tillwatch.session import map_concurrently, materialize
from tillwatch.sources.files import is_published
from tillwatch.sources.folder import Tables, read_tables
from tillwatch.sources.schemas import FACT_TABLES, FACTS
from tillwatch.sources.stored import StoredTable

NIGHTLY_TABLES = (*REPORT_TABLES, "prediction_feed")

_FACT_BY_TABLE = {fact.table: fact for fact in FACTS}


def run_nightly_pipeline(
    spark: SparkSession, tables: Tables, run_date: date, settings: Settings, folder: str
) -> DataFrame:
    """Run or resume the pipeline, and return load counts and a report summary per watched restaurant."""
    run_dir = date_folder(f"{folder}/nights", run_date)
    map_concurrently(
        spark, lambda table: _load(spark, tables, table, run_dir), NIGHTLY_TABLES
    )

    loaded_tables = read_tables(spark, f"{run_dir}/tables", REPORT_TABLES)
    sections = _materialize_sections(
        spark, make_sections(loaded_tables, run_date, settings)
    )
    if not is_published(spark, date_folder(f"{folder}/reports", run_date)):
        publish_report(spark, sections, run_date, settings, f"{folder}/reports")

    quarantined = (
        validation.quarantined_rows(spark, f"{run_dir}/tables", table)
        for table in FACT_TABLES
    )
    dfs_by_metric = {
        "sales_rows": loaded_tables["sales_data"],
        "forecast_rows": loaded_tables["predictions"],
        "surplus_rows": duplicates.read_duplicate_sales(spark, f"{run_dir}/sales"),
        "quarantined_rows": union_by_name(
            df.select("restaurant") for df in quarantined
        ),
    }
    tagged = union_by_name(
        df.select("restaurant", lit(True).alias(name))
        for name, df in dfs_by_metric.items()
    )
    counts = tagged.groupBy("restaurant").agg(
        *(count(name).alias(name) for name in dfs_by_metric)
    )
    summary = summarize_by_restaurant(sections, run_date).drop("ord")
    return counts.join(summary, "restaurant", "right").fillna(0, list(dfs_by_metric))


def _materialize_sections(spark: SparkSession, sections: Sections) -> Sections:
    """Materialize the reports so they are computed only once for both publishing and the summary."""
    materialized_dfs = map_concurrently(
        spark, lambda report: materialize(sections[report], report.name), sections
    )
    return dict(zip(sections, materialized_dfs, strict=True))


def _load(spark: SparkSession, tables: Tables, table: str, run_dir: str) -> None:
    """Run the load stages for one table, unless its final stage has already committed."""
    target = StoredTable(
        spark,
        (
            f"{run_dir}/feed"
            if table == "prediction_feed"
            else f"{run_dir}/tables/{table}"
        ),
    )
    if target.exists():
        return
    if table == "prediction_feed":
        feed.ingest(tables[table], target.folder)
    elif table in _FACT_BY_TABLE:
        df = _prepare_table(spark, tables, table, run_dir)
        validation.validate(
            df, _FACT_BY_TABLE[table], tables["restaurants"], f"{run_dir}/tables"
        )
    else:
        target.replace(tables[table])


def _prepare_table(
    spark: SparkSession, tables: Tables, table: str, run_dir: str
) -> DataFrame:
    """Prepare a table for validation: idempotently merge the feed into forecasts, or deduplicate sales."""
    if table == "predictions":
        history_table = history.open_history(spark, f"{run_dir}/history", tables[table])
        history.merge_feed(tables["prediction_feed"], history_table)
        return history_table.read()
    if table == "sales_data":
        if not StoredTable(spark, f"{run_dir}/sales").exists():
            duplicates.write_clean_and_duplicates(tables[table], f"{run_dir}/sales")
        return duplicates.read_clean_sales(spark, f"{run_dir}/sales")
    return tables[table]
