"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tillwatch.cli import build_parser, main


def test_saves_report_for_given_run_date(spark, awkward_dir, folder):
    main(
        [
            "month_to_date_error",
            "--data-dir",
            awkward_dir,
            "--run-date",
            "2025-03-01",
            "--save",
            folder,
        ]
    )
    periods_df = spark.read.parquet(folder).select("from_day", "to_day").distinct()
    assert periods_df.collect() == [(date(2025, 2, 1), date(2025, 2, 28))]


@pytest.mark.usefixtures("spark")
def test_prints_result_without_save_option(awkward_dir, capsys):
    main(
        [
            "forecast_as_known_at",
            "--data-dir",
            awkward_dir,
            "--moment",
            "2025-03-01 04:15",
            "--show",
            "2",
        ]
    )
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_help_lists_commands():
    assert "database_snapshot" in build_parser().format_help()
