"""Tests for publishing, rerunning and resuming the daily check."""

import itertools
import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward import write_parquet_table
from tests.building import stringify_rows
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import stopped_at_commit
from tillwatch.plans import queries, sql
from tillwatch.plans.ledger import Ledger
from tillwatch.reports.catalog import MONTH_ERROR, Settings
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.stored import StoredTable
from tillwatch.timetable import DateRange

YESTERDAY = date(2025, 3, 19)
TODAY = date(2025, 3, 20)


@pytest.fixture
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_parquet_table(data_dir, name, [])
    return data_dir


def cast_like(value, reference):
    """Convert a JSON value to the type of ``reference``."""
    if value is None or reference is None:
        return value
    return (
        type(reference).fromisoformat(value)
        if isinstance(reference, date | datetime)
        else type(reference)(value)
    )


def test_backfill_supports_overlapping_date_ranges(spark, awkward_dir, folder):
    queries.month_error_backfill(
        spark, awkward_dir, folder, date(2025, 2, 27), date(2025, 3, 3)
    )
    queries.month_error_backfill(
        spark, awkward_dir, folder, date(2025, 3, 2), date(2025, 3, 6)
    )
    expected_sql = f"FROM ({sql.MONTH_ERROR_BACKFILL}) WHERE run_date BETWEEN '2025-02-27' AND '2025-03-06'"
    assert_matches_sql(StoredTable(spark, folder).read(), expected_sql, awkward_dir)


def test_entry_in_overlapping_windows_is_announced_once_across_reruns(
    spark, table, folder
):
    watch_list = table("watch_list", "ord restaurant", (1, "Pier"))
    timestamps = [
        "2025-03-19 01:01",
        "2025-03-19 04:15",
        "2025-03-19 04:15:01",
        "2025-03-20 04:15:01",
    ]
    entries = table(
        "user_predictions",
        "restaurant created_at",
        *(("Pier", timestamp) for timestamp in timestamps),
    )
    for run_date in (YESTERDAY, TODAY, TODAY, YESTERDAY):
        Ledger(spark, folder).record(entries, watch_list, DateRange(run_date, run_date))

    ledger = Ledger(spark, folder)
    recorded_entries = ledger.entries().select("id", "announced_on", "times_seen")
    assert_rows(recorded_entries, [(1, YESTERDAY, 1), (2, YESTERDAY, 2), (3, TODAY, 1)])
    assert stringify_rows(ledger.news_of(TODAY), "id") == [(3,)]
    assert ledger.last_run() == TODAY


def test_ledger_resumes_after_interruption(spark, awkward_dir, folder):
    with stopped_at_commit(2):
        queries.override_notification_ledger(spark, awkward_dir, folder)
    ledger = queries.override_notification_ledger(spark, awkward_dir, folder)
    assert_matches_sql(ledger, sql.OVERRIDE_NOTIFICATION_LEDGER, awkward_dir)
