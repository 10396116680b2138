"""Tests that jobs on large tables keep shuffle volume low and task sizes bounded. All test data is synthetic."""

from contextlib import ExitStack
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from tests.comparing import assert_matches_sql, assert_rows
from tests.plan_text import (
    inspecting_actions,
    get_query_plan,
    count_shuffled_rows,
    collect_shuffle_metrics,
)
from tests.stopping import stopped_at_commit
from tillwatch.analysis.queries import accuracy_by_lead_time
from tillwatch.analysis.sql import ACCURACY_BY_LEAD_TIME
from tillwatch.loading import archive, duplicates, history, validation
from tillwatch.plans import catch_up
from tillwatch.plans.queries import forecast_trend_backfill, nightly_load_and_report
from tillwatch.plans.sql import FORECAST_TREND_BACKFILL, NIGHTLY_LOAD_AND_REPORT
from tillwatch.reports.catalog import REPORT_TABLES, REPORTS, Settings
from tillwatch.reports.queries import latest_forecast_versions
from tillwatch.reports.sql import LATEST_FORECAST_VERSIONS
from tillwatch.session import MOST_OPEN_FILES, writing_unsorted
from tillwatch.sources import stored
from tillwatch.sources.folder import read_table, read_tables, table_path
from tillwatch.sources.schemas import DAILY, FACTS
from tillwatch.streaming.queries import stream_hourly_sales
from tillwatch.streaming.sql import STREAM_HOURLY_SALES

ROWS = 24_000


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write data for 40 restaurants: one day of distinct sales lines and 24 forecast versions for each of 25 days."""
    data_dir = str(tmp_path_factory.mktemp("busy"))
    ids = spark.range(ROWS, numPartitions=1)
    ids.selectExpr(
        "id",
        "DATE '2025-03-10' AS gastronomic_day",
        "concat('Pier ', id % 40) AS restaurant",
        "cast(id % 97 AS decimal(18, 2)) AS total_net",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-03-10 10:00:00') AS sold_at",
        "'Food' AS supergroup",
        "'Mains' AS product_group",
        "string(NULL) AS order_type",
        "TIMESTAMP_NTZ '2025-03-11 01:00:00' AS created_at",
    ).write.parquet(table_path(data_dir, "sales_data"))
    ids.selectExpr(
        "id",
        "date_add(DATE '2025-01-01', int(id div 40 % 25)) AS forecast_date",
        "concat('Pier ', id % 40) AS restaurant",
        "cast(100 + id % 97 AS decimal(18, 2)) AS total_gross",
        "cast(date_sub(forecast_date, int(id div 1000)) AS timestamp_ntz) AS created_at",
        "'North' AS company",
        "string(NULL) AS parent_restaurant",
        "double(NULL) AS percentage_difference",
    ).write.parquet(table_path(data_dir, "predictions"))
    watch_list = spark.range(40).selectExpr(
        "id AS ord", "concat('Pier ', id) AS restaurant"
    )
    watch_list.write.parquet(table_path(data_dir, "watch_list"))
    return data_dir


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_deduplication_shuffles_only_duplicate_sales(spark, busy_dir, folder):
    sales = read_table(spark, busy_dir, "sales_data")
    duplicate_sales = sales.filter("id < 5")
    shuffles = collect_shuffle_metrics(
        lambda: duplicates.write_clean_and_duplicates(
            sales.union(duplicate_sales), folder
        )
    )
    assert count_shuffled_rows(shuffles, "total_net") < ROWS / 100
    assert_rows(duplicates.read_duplicate_sales(spark, folder), duplicate_sales)
    assert duplicates.read_clean_sales(spark, folder).count() == ROWS


def test_validating_large_month_shuffles_only_unknown_restaurant_rows(
    spark, busy_dir, table, folder
):
    sales = read_table(spark, busy_dir, "sales_data")
    restaurants = table(
        "restaurants", "restaurant_name", *((f"Pier {number}",) for number in range(39))
    )
    shuffles = collect_shuffle_metrics(
        lambda: validation.validate(sales, FACTS[0], restaurants, folder)
    )
    assert max(shuffle.rows for shuffle in shuffles) == ROWS / 40
    quarantine_counts = (
        validation.quarantined_rows(spark, folder, "sales_data")
        .groupBy("restaurant", "outcome")
        .count()
    )
    assert_rows(quarantine_counts, [("Pier 39", "unknown_restaurant", ROWS // 40)])
    assert (
        validation.read_accepted_rows(spark, folder, "sales_data").count()
        == ROWS - ROWS / 40
    )


def test_history_merge_shuffles_only_incoming_versions(spark, busy_dir, table, folder):
    versions = history.open_history(
        spark, folder, read_table(spark, busy_dir, "predictions")
    )
    feed = table(
        "prediction_feed",
        "line_no raw_line",
        (1, "2025-01-01\tPier 3\t7\t2025-01-01 00:00:00"),
    )
    assert (
        count_shuffled_rows(
            collect_shuffle_metrics(lambda: history.merge_feed(feed, versions)),
            "restaurant",
        )
        < ROWS / 100
    )
    assert_rows(
        versions.read().filter("total_gross = 7").select("id", "company"),
        [(3, "North")],
    )
    assert versions.read().count() == ROWS


def test_nightly_load_matches_sql_when_month_partitions_are_written_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stored, "LARGE_PART_ROWS", 20)
    assert_matches_sql(
        nightly_load_and_report(spark, awkward_dir),
        NIGHTLY_LOAD_AND_REPORT,
        awkward_dir,
    )


def test_write_keeps_concurrent_writer_setting_when_another_unsorted_write_ends(
    spark, folder
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_values = []
    original_value = spark.conf.get(conf_key)
    other_job = ExitStack()

    def end_other_job(_):
        other_job.close()
        observed_values.append(spark.conf.get(conf_key))

    with other_job, inspecting_actions(end_other_job):
        other_job.enter_context(writing_unsorted(spark))
        stored.StoredTable(spark, folder, col("id") % 2).replace(spark.range(10))
    assert observed_values == [str(MOST_OPEN_FILES)]
    assert spark.conf.get(conf_key) == original_value


def test_large_batch_shuffles_only_duplicate_sales(spark, busy_dir, tmp_path):
    sales = read_table(spark, busy_dir, "sales_data")
    stream_dir = str(tmp_path)
    results = []
    for batch in (
        sales.filter(f"id < {ROWS / 2}"),
        sales.filter(f"id >= {ROWS / 2} OR id < 5"),
    ):
        batch.union(sales.filter("id = 7")).coalesce(1).write.parquet(
            table_path(stream_dir, "sales_data"), "append"
        )
    shuffles = collect_shuffle_metrics(
        lambda: results.append(stream_hourly_sales(spark, stream_dir))
    )
    assert count_shuffled_rows(shuffles, "sold_at") < ROWS / 100
    assert_matches_sql(results[0], STREAM_HOURLY_SALES, stream_dir)


def test_batch_with_many_large_partitions_shuffles_only_hourly_totals_once(
    spark, busy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "LARGE_PART_ROWS", 100)
    sales = read_table(spark, busy_dir, "sales_data")
    stream_dir = str(tmp_path)
    results = []
    shifted_sold_at = expr(f"timestampadd(DAY, id % {MOST_OPEN_FILES + 6}, sold_at)")
    sales.withColumn("sold_at", shifted_sold_at).write.parquet(
        table_path(stream_dir, "sales_data")
    )
    shuffles = collect_shuffle_metrics(
        lambda: results.append(stream_hourly_sales(spark, stream_dir))
    )
    assert count_shuffled_rows(shuffles, "sold_at") == 0
    assert count_shuffled_rows(shuffles, "hour_start") == results[0].count()
    assert_matches_sql(results[0], STREAM_HOURLY_SALES, stream_dir)


def test_hourly_totals_match_sql_with_many_large_partitions_and_low_open_file_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stored, "LARGE_PART_ROWS", 1)
    monkeypatch.setattr(stored, "MOST_OPEN_FILES", 3)
    assert_matches_sql(
        stream_hourly_sales(spark, awkward_dir), STREAM_HOURLY_SALES, awkward_dir
    )


def test_hourly_totals_match_sql_with_large_partitions_after_restart(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr(stored, "LARGE_PART_ROWS", 3)
    with stopped_at_commit(4):
        stream_hourly_sales(spark, awkward_dir, folder)
    assert_matches_sql(
        stream_hourly_sales(spark, awkward_dir, folder),
        STREAM_HOURLY_SALES,
        awkward_dir,
    )


def test_archive_shuffles_each_version_once_and_skips_rewrite_on_rerun(
    spark, busy_dir, folder
):
    versions = read_table(spark, busy_dir, "predictions")

    def run_archive():
        archive.archive(versions, DAILY, date(2025, 3, 20), folder)

    assert (
        count_shuffled_rows(collect_shuffle_metrics(run_archive), "restaurant")
        < 1.01 * ROWS
    )
    retained_versions = read_table(spark, folder, "predictions")
    assert_rows(retained_versions, versions.filter("id < 1000"))
    run_archive()
    assert (
        read_table(spark, folder, "predictions").inputFiles()
        == retained_versions.inputFiles()
    )
    assert archive.archived_rows(spark, folder, DAILY).count() == ROWS - 1000


def test_trend_backfill_scales_sort_tasks_with_version_count(
    spark, busy_dir, configure
):
    configure({"spark.tillwatch.taskRows": ROWS // 30})
    results = []
    shuffles = collect_shuffle_metrics(
        lambda: results.append(forecast_trend_backfill(spark, busy_dir))
    )
    (version_shuffle,) = (
        shuffle
        for shuffle in shuffles
        if "day" in shuffle.columns and shuffle.rows > ROWS / 2
    )
    assert version_shuffle.tasks > 15
    assert_matches_sql(results[0], FORECAST_TREND_BACKFILL, busy_dir)


def test_lead_time_accuracy_does_not_shuffle_per_lead_rows(spark, busy_dir):
    shuffles = collect_shuffle_metrics(
        lambda: accuracy_by_lead_time(spark, busy_dir).collect()
    )
    assert count_shuffled_rows(shuffles, "lead_days") == 0
    assert max(len(shuffle.columns) for shuffle in shuffles) <= 4
    assert_matches_sql(
        accuracy_by_lead_time(spark, busy_dir), ACCURACY_BY_LEAD_TIME, busy_dir
    )


def test_catch_up_retains_only_history_in_each_restaurants_lookback_windows(
    spark, awkward_dir, busy_dir, table
):
    sales = [
        (f"Pier {site}", f"2025-01-{day:02d}", day, None)
        for site in (1, 2)
        for day in range(1, 11)
    ]
    # Pier 1 has recent sales. A late-arriving row shifts Pier 2's lookback window between the two runs.
    sales += [
        ("Pier 1", "2025-03-10", 5, None),
        ("Pier 2", "2025-01-22", 5, "2025-03-19 12:00"),
    ]
    tables = {
        **read_tables(spark, awkward_dir, REPORT_TABLES),
        **read_tables(spark, busy_dir, ["predictions", "watch_list"]),
        "sales_data": table(
            "sales_data", "restaurant gastronomic_day total_net created_at", *sales
        ),
    }
    compacted = catch_up._compact_tables(spark, tables, date(2025, 3, 19))
    assert (compacted["sales_data"].count(), compacted["predictions"].count()) == (
        1 + 7 + 1,
        2 * 7 + 40,
    )
    for day in (date(2025, 3, 19), date(2025, 3, 20)):
        for report in (report for report in REPORTS if "predictions" in report.tables):
            assert_rows(
                *(
                    report.rows(catch_up.tables_as_of(inputs, day), day, Settings())
                    for inputs in (compacted, tables)
                )
            )


def test_latest_versions_are_sorted_only_in_tasks_of_bounded_size(
    spark, busy_dir, configure
):
    configure({"spark.tillwatch.taskRows": ROWS // 30})
    latest = latest_forecast_versions(spark, busy_dir)
    assert "Sort" not in get_query_plan(latest).partition("Exchange")[2]
    (version_shuffle,) = collect_shuffle_metrics(lambda: latest.collect())
    assert version_shuffle.tasks > 15
    assert_matches_sql(latest, LATEST_FORECAST_VERSIONS, busy_dir)
