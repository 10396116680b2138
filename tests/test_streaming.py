"""The monitors give the same table whatever the order of arrival, the batches and the restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import stringify_rows
from tests.comparing import assert_matches_sql
from tests.plan_text import inspecting_actions
from tests.stopping import stopped_at_commit
from tillwatch.sources.folder import table_path
from tillwatch.sources.schemas import FACT_TABLES
from tillwatch.sources.stored import StoredTable
from tillwatch.streaming import queries, sql
from tillwatch.streaming.monitor import is_batch_pending, open_result_table
from tillwatch.streaming.tables import BACKLOG_BATCHES

MONITORS = [
    (queries.stream_unusual_forecast_alerts, sql.STREAM_UNUSUAL_FORECAST_ALERTS),
    (queries.stream_forecast_drift, sql.STREAM_FORECAST_DRIFT),
    (queries.stream_family_freshness, sql.STREAM_FAMILY_FRESHNESS),
    (queries.stream_sales_vs_forecast, sql.STREAM_SALES_VS_FORECAST),
    (queries.stream_hourly_sales, sql.STREAM_HOURLY_SALES),
    (queries.stream_forecast_runs, sql.STREAM_FORECAST_RUNS),
    (queries.stream_override_followups, sql.STREAM_OVERRIDE_FOLLOWUPS),
]


def append_source_batch(source_dir, live_dir, half):
    """Add a random half of every fact table to a folder of growing tables."""
    for name in FACT_TABLES:
        rows = pq.read_table(table_path(source_dir, name))
        shuffled = random.Random(3).sample(range(len(rows)), len(rows))
        Path(table_path(live_dir, name)).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(shuffled[half::2]), f"{table_path(live_dir, name)}/{half}.parquet"
        )
    pq.write_table(
        pq.read_table(table_path(source_dir, "watch_list")),
        table_path(live_dir, "watch_list"),
    )


@pytest.mark.parametrize(
    ("monitor", "statement"),
    MONITORS,
    ids=[monitor.__name__ for monitor, _ in MONITORS],
)
def test_shuffled_deliveries_with_a_stop_before_and_after_a_commit(
    spark, awkward_dir, tmp_path, folder, monkeypatch, monitor, statement
):
    live_dir = str(tmp_path / "live")
    replace = StoredTable.replace

    def commit_then_stop(*args, **kwargs):
        replace(*args, **kwargs)
        raise InterruptedError

    append_source_batch(awkward_dir, live_dir, 0)
    monitor(spark, live_dir, folder)
    append_source_batch(awkward_dir, live_dir, 1)
    with stopped_at_commit(1):
        monitor(spark, live_dir, folder)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoredTable, "replace", commit_then_stop)
        monitor(spark, live_dir, folder)
    assert_matches_sql(monitor(spark, live_dir, folder), statement, awkward_dir)


def test_a_single_file_is_taken_in_over_several_batches_and_only_once(
    spark, awkward_dir, folder
):
    for _ in range(2):
        queries.stream_forecast_drift(spark, awkward_dir, folder)
    assert [
        commit.progress for commit in open_result_table(spark, folder).history()
    ] == list(range(BACKLOG_BATCHES))


def test_the_rows_that_a_single_file_has_gained_are_taken_in(
    spark, awkward_dir, tmp_path, folder
):
    versions = pq.read_table(table_path(awkward_dir, "predictions"))
    for length in (len(versions) // 2, len(versions)):
        pq.write_table(versions[:length], table_path(str(tmp_path), "predictions"))
        drift = queries.stream_forecast_drift(spark, str(tmp_path), folder)
    assert_matches_sql(drift, sql.STREAM_FORECAST_DRIFT, awkward_dir)


@pytest.mark.parametrize(
    "monitor",
    [
        queries.stream_hourly_sales,
        queries.stream_forecast_runs,
        queries.stream_override_followups,
    ],
)
def test_a_batch_neither_reads_nor_rewrites_the_files_of_other_days(
    spark, table, tmp_path, folder, monitor
):
    def deliver_days(*days):
        rows = [
            ("Pier", f"2025-03-{day:02d}", day, f"2025-03-{day:02d} 12:00")
            for day in days
        ]
        sale = "gastronomic_day total_net sold_at"
        version = "forecast_date total_gross created_at"
        for name, columns in {
            "sales_data": sale,
            "predictions": version,
            "user_predictions": version,
        }.items():
            delivery = table(name, f"restaurant {columns}", *rows).coalesce(1)
            delivery.write.parquet(table_path(str(tmp_path), name), mode="append")
        monitor(spark, str(tmp_path), folder)
        tables = (
            StoredTable(spark, str(commits.parent))
            for commits in Path(folder).glob("*/_commits")
        )
        return {path for stored in tables for path in stored.read().inputFiles()}

    history = deliver_days(*range(1, 19))
    opened = set()
    deliver_days(19)
    with inspecting_actions(lambda rows: opened.update(rows.inputFiles())):
        assert history < deliver_days(19)
    assert opened and not opened & history


@pytest.fixture
def runs_after(spark, table, tmp_path, folder):
    """Deliver versions written at the given times, and return the end and the size of each run."""

    def deliver_and_read(*times):
        versions = table(
            "predictions", "restaurant created_at", *(("Pier", time) for time in times)
        )
        versions.coalesce(1).write.parquet(
            table_path(str(tmp_path), "predictions"), mode="append"
        )
        runs = queries.stream_forecast_runs(spark, str(tmp_path), folder)
        return stringify_rows(runs.orderBy("started_at"), "ended_at", "row_count")

    return deliver_and_read


def test_late_rows_join_and_lengthen_a_run_that_began_the_month_before(runs_after):
    assert (
        len(
            runs_after(
                "2025-02-28 23:56", "2025-03-01 00:06", "2025-03-01 00:11:00.000001"
            )
        )
        == 3
    )
    assert runs_after("2025-03-01 00:01") == [
        ("2025-03-01 00:06:00", 3),
        ("2025-03-01 00:11:00.000001", 1),
    ]
    assert runs_after("2025-03-01 00:08") == [("2025-03-01 00:11:00.000001", 5)]


def test_a_gap_around_the_start_of_1970_ends_a_run_like_any_other(runs_after):
    assert len(runs_after("1969-12-31 23:56", "1970-01-01 00:04")) == 2


def test_a_table_is_not_fed_from_a_checkpoint_that_started_over(spark, folder):
    stored = open_result_table(spark, folder)
    stored.replace(spark.range(1), progress=7)
    assert not is_batch_pending(stored, 7) and is_batch_pending(stored, 8)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_batch_pending(stored, 0)
