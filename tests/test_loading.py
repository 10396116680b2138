"""Tests for the data that loading jobs persist, including idempotent reruns and crash recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.awkward import write_parquet_table
from tests.building import stringify_rows
from tests.comparing import assert_matches_sql, assert_rows
from tests.plan_text import count_table_scans
from tests.stopping import stopped_at_commit
from tillwatch.loading import (
    archive,
    duplicates,
    feed,
    history,
    incremental,
    queries,
    sql,
    validation,
)
from tillwatch.sources.deliveries import OverlappingDeliveryError
from tillwatch.sources.folder import read_table_list, read_table, table_path
from tillwatch.sources.schemas import DAILY, FACTS
from tillwatch.sources.stored import StoredTable
from tillwatch.sources.text_dumps import read_dumps

SALES = FACTS[0]
SALES_COLUMNS = "restaurant gastronomic_day total_net created_at"
NIGHT_TIMESTAMP = "2025-03-20 01:00:00"


@pytest.fixture
def sales(spark, awkward_dir):
    return read_table(spark, awkward_dir, "sales_data")


def test_validation_splits_input_into_accepted_and_quarantined_rows(
    spark, awkward_dir, sales, folder
):
    validation.validate(
        sales, SALES, read_table(spark, awkward_dir, "restaurants"), folder
    )
    accepted_df = validation.read_accepted_rows(spark, folder, "sales_data")
    quarantined_df = validation.quarantined_rows(spark, folder, "sales_data")
    assert_rows(accepted_df.union(quarantined_df.drop("table_name", "outcome")), sales)
    assert accepted_df.filter("restaurant = 'Pier ' OR total_net IS NULL").isEmpty()
    assert quarantined_df.filter("outcome = 'ok'").isEmpty()


@pytest.mark.usefixtures("at_scale")
def test_deduplication_keeps_earliest_record_for_skewed_key(
    spark, table, sales, folder
):
    timestamps = [None, "2025-03-02 00:00", "2025-03-01 00:00"] * 300
    skewed_df = sales.union(
        table("sales_data", "id created_at", *((-1, ts) for ts in timestamps))
    )
    duplicates.write_clean_and_duplicates(skewed_df, folder)

    clean_df = duplicates.read_clean_sales(spark, folder)
    assert_rows(
        clean_df.union(duplicates.read_duplicate_sales(spark, folder)), skewed_df
    )
    assert_rows(
        clean_df, skewed_df.groupBy(skewed_df.columns[:-1]).agg(F.min("created_at"))
    )
    assert duplicates.summarize_duplicates_by_day(
        duplicates.flag_duplicates(clean_df)
    ).isEmpty()


def test_feed_lines_are_ingested_exactly_once_despite_crash_and_overlapping_deliveries(
    spark, awkward_dir, folder
):
    feed_df = read_table(spark, awkward_dir, "prediction_feed")
    feed.ingest(feed_df.filter("line_no < 120"), folder)
    with stopped_at_commit(1):
        feed.ingest(feed_df, folder)
    assert_matches_sql(
        feed.ingest(feed_df, folder), sql.FORECAST_FEED_INGEST, awkward_dir
    )

    rejected_df = feed_df.join(
        feed.read_accepted_lines(spark, folder), "line_no", "left_anti"
    )
    assert_rows(feed.read_quarantined_lines(spark, folder).drop("status"), rejected_df)


def test_merge_feed_upserts_atomically_and_idempotently(spark, table, folder):
    predictions_df = table(
        "predictions",
        "restaurant forecast_date total_gross created_at company",
        ("Pier", "2025-03-21", 1, NIGHT_TIMESTAMP, "North"),
        ("Pier", "2025-03-21", 2, NIGHT_TIMESTAMP, "South"),
        ("Pier", "2025-03-22", 3, NIGHT_TIMESTAMP, None),
        ("Pier", "2025-02-01", None, NIGHT_TIMESTAMP, None),
        (None, None, 5, None, None),
    )
    feed_records = [
        ("03-21", "9"),
        ("03-21", "2"),
        ("03-22", ""),
        ("02-01", ""),
        ("04-01", "7.5"),
    ]
    feed_df = table(
        "prediction_feed",
        "line_no raw_line",
        *enumerate(
            f"2025-{day}\tPier\t{amount}\t{NIGHT_TIMESTAMP}"
            for day, amount in feed_records
        ),
    )

    def open_table():
        return history.open_history(spark, folder, predictions_df)

    february_files = open_table().read(["2025-02-01"]).inputFiles()
    with stopped_at_commit(1):
        history.merge_feed(feed_df, open_table())
    assert_rows(open_table().read(), predictions_df)

    actions_df = history.merge_feed(feed_df, open_table()).select(
        "line_no", "matched_rows", "action"
    )
    assert_rows(
        actions_df,
        [(1, 2, "update"), (2, 1, "update"), (3, 1, "unchanged"), (4, 0, "insert")],
    )
    assert stringify_rows(
        open_table().read().orderBy("id"), "id", "total_gross", "company"
    ) == [
        (1, "2.00", "North"),
        (2, "2.00", "South"),
        (3, None, None),
        (4, None, None),
        (5, "5.00", None),
        (6, "7.50", None),
    ]
    assert open_table().read(["2025-02-01"]).inputFiles() == february_files != []

    merge_commit = open_table().commit
    assert set(stringify_rows(history.merge_feed(feed_df, open_table()), "action")) == {
        ("unchanged",)
    }
    assert open_table().commit == merge_commit


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.current_forecast_upsert, sql.CURRENT_FORECAST_UPSERT),
        (queries.daily_sales_incremental, sql.DAILY_SALES_INCREMENTAL),
    ],
    ids=["forecasts", "sales"],
)
@pytest.mark.parametrize(
    ("stop", "applied"), [(1, 2), (4, 5)], ids=["before the cut", "between batches"]
)
def test_interrupted_load_resumes_without_reapplying_batches(
    spark, awkward_dir, folder, query, statement, stop, applied
):
    with stopped_at_commit(stop):
        query(spark, awkward_dir, folder, batches=5)
    assert_matches_sql(
        query(spark, awkward_dir, folder, batches=2), statement, awkward_dir
    )
    query(spark, awkward_dir, folder)
    assert [commit.progress for commit in StoredTable(spark, folder).history()] == list(
        range(1, applied + 1)
    )


@pytest.mark.parametrize(
    ("query", "statement", "name"),
    [
        (queries.current_forecast_upsert, sql.CURRENT_FORECAST_UPSERT, "predictions"),
        (queries.daily_sales_incremental, sql.DAILY_SALES_INCREMENTAL, "sales_data"),
    ],
    ids=["forecasts", "sales"],
)
def test_arbitrarily_split_deliveries_match_full_load(
    spark, awkward_dir, tmp_path, folder, query, statement, name
):
    # Split rows round-robin into three deliveries, so each has ties with the others plus late and null timestamps.
    rows = pq.read_table(table_path(awkward_dir, name)).to_pylist()
    for offset in (2, 0, 2, 1):
        write_parquet_table(str(tmp_path), name, rows[offset::3])
        summary_df = query(spark, str(tmp_path), folder, batches=1)
    assert_matches_sql(summary_df, statement, awkward_dir)


def test_load_accepts_deliveries_filtered_from_same_file(awkward_dir, sales, folder):
    for parity in (1, 0, 1):
        totals_df = incremental.DAILY_SALES.load(
            sales.filter(pmod("id", lit(2)) == parity), folder, batches=1
        )
    assert_matches_sql(totals_df, sql.DAILY_SALES_INCREMENTAL, awkward_dir)


def test_load_handles_new_files_appended_rows_and_new_snapshots(
    spark, table, tmp_path, folder
):
    source_dir = tmp_path / "sales"
    source_dir.mkdir()

    def load(amounts_by_file, **options):
        for name, amounts in amounts_by_file.items():
            sales_df = table(
                "sales_data",
                f"id {SALES_COLUMNS}",
                *((n, "Pier", "2025-03-19", n, NIGHT_TIMESTAMP) for n in amounts),
            )
            pq.write_table(sales_df.toArrow(), source_dir / f"{name}.parquet")
        totals_df = incremental.DAILY_SALES.load(
            spark.read.parquet(str(source_dir)), folder, 1, by_file=True, **options
        )
        return totals_df.first().total_net

    assert load({"a": [1]}) == 1
    assert load({"b": [10, 10]}) == 21
    assert load({"b": [10, 10, 100]}) == 121
    assert load({"a": [1000, 10], "b": [100, 1, 10]}) == 1121
    with pytest.raises(OverlappingDeliveryError):
        load({"a": [], "b": [100, 1, 10, 5]})
    assert load({}, delivery="resent") == load({}, delivery="resent") == 1237


def test_partially_overlapping_delivery_does_not_overwrite_loaded_rows(table, folder):
    def load(amounts, **options):
        sales_df = table(
            "sales_data",
            f"id {SALES_COLUMNS}",
            *((n, "Pier", "2025-03-19", n, NIGHT_TIMESTAMP) for n in amounts),
        )
        return (
            incremental.DAILY_SALES.load(sales_df, folder, 1, **options)
            .first()
            .total_net
        )

    assert load([1, 1, 1]) == 3
    with pytest.raises(OverlappingDeliveryError):
        load([1, 10])
    assert load([1, 10], delivery="second") == 14


def test_source_scan_count_is_independent_of_batch_count(spark, awkward_dir):
    two_batch_scans, six_batch_scans = (
        count_table_scans(
            lambda n=n: queries.daily_sales_incremental(spark, awkward_dir, batches=n)
        )
        for n in (2, 6)
    )
    assert two_batch_scans == six_batch_scans and 0 < six_batch_scans["sales_data"] <= 3


def test_out_of_order_dump_file_appends_only_new_lines(spark, tmp_path, folder):
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    for name in ("b.tsv", "a.tsv", "a.tsv"):
        (dumps_dir / name).write_text(
            f"2025-03-21\tPier\t1\t{NIGHT_TIMESTAMP}\n" * 2 + "cut off\n"
        )
        lines = (
            feed.ingest(read_dumps(spark, str(dumps_dir)), folder)
            .orderBy("line_no")
            .collect()
        )
    assert [line.file_name for line in lines] == ["b.tsv"] * 3 + ["a.tsv"] * 3
    assert len({line.line_no for line in lines}) == 6


def test_interrupted_incremental_archive_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, folder
):
    queries.forecast_history_archive(spark, awkward_dir, folder, date(2025, 3, 5))
    with stopped_at_commit(2):
        queries.forecast_history_archive(spark, awkward_dir, folder)
    totals_df = queries.forecast_history_archive(spark, awkward_dir, folder)
    assert_matches_sql(totals_df, sql.FORECAST_HISTORY_ARCHIVE, awkward_dir)
    retained_df = read_table(spark, folder, "predictions")
    archived_df = archive.archived_rows(spark, folder, DAILY)
    assert not archived_df.isEmpty()
    assert_rows(
        retained_df.union(archived_df), read_table(spark, awkward_dir, "predictions")
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_ids_beyond_double_precision_are_applied_exactly_once(table, folder, batches):
    versions = [
        (2**60 + n, "Pier", "2025-03-21", 1, NIGHT_TIMESTAMP) for n in range(1, 7)
    ]
    for delivery_rows in (versions[:3], versions):
        predictions_df = table(
            "predictions",
            "id restaurant forecast_date total_gross created_at",
            *delivery_rows,
        )
        current_df = incremental.CURRENT_FORECAST.load(predictions_df, folder, batches)
    assert stringify_rows(current_df, "total_gross", "tied_rows") == [("6.00", 6)]


def test_late_arriving_data_rewrites_only_its_month_partition(spark, table, folder):
    initial_df = table(
        "sales_data",
        SALES_COLUMNS,
        ("Pier", "2025-01-05", 1, None),
        ("Pier", "2025-03-19", 2, None),
    )
    late_df = table(
        "sales_data", SALES_COLUMNS, ("Pier", "2025-01-05", 4, NIGHT_TIMESTAMP)
    )
    incremental.DAILY_SALES.load(initial_df, folder)
    march_files = StoredTable(spark, folder).read(["2025-03-01"]).inputFiles()

    for delivery_df in (initial_df, late_df, late_df):
        totals_df = incremental.DAILY_SALES.load(delivery_df, folder)
    assert sorted(stringify_rows(totals_df)) == [
        ("Pier", "2025-01-05", 2, "5.00", NIGHT_TIMESTAMP),
        ("Pier", "2025-03-19", 1, "2.00", None),
    ]
    assert (
        StoredTable(spark, folder).read(["2025-03-01"]).inputFiles()
        == march_files
        != []
    )


def test_baseline_refresh_recovers_from_crash_and_matches_live_rules(
    spark, awkward_dir, folder
):
    live_df, baseline_df = read_table_list(
        spark, awkward_dir, "opening_hours", "opening_hours_baseline"
    )
    with stopped_at_commit(3):
        queries.hours_baseline_refresh(spark, awkward_dir, folder)
    assert_rows(StoredTable(spark, f"{folder}/baseline").read(), baseline_df)

    changes_df = queries.hours_baseline_refresh(spark, awkward_dir, folder)
    assert_rows(StoredTable(spark, f"{folder}/baseline").read(), live_df)
    assert queries.hours_baseline_refresh(spark, awkward_dir, folder).isEmpty()
    assert_rows(
        StoredTable(spark, f"{folder}/change_log").read().drop("baseline_version"),
        changes_df,
    )
