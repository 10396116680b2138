"""Definitions of the seven daily reports: their input tables, row numbering and order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, TRIAL_KITCHENS
from tillwatch.operators.numbering import number_rows, sort_rows
from tillwatch.reports.drift import drift_report
from tillwatch.reports.freshness import freshness_matrix
from tillwatch.reports.hours import new_rules
from tillwatch.reports.month_error import mean_error
from tillwatch.reports.overrides import recent_overrides
from tillwatch.reports.trailing import compare_windows, trailing_sales
from tillwatch.reports.unusual import unusual_forecasts
from tillwatch.sources.folder import ALL_ROWS, ReadFilter, Tables
from tillwatch.sources.schemas import FAMILY_TABLES
from tillwatch.timetable import (
    DateRange,
    day_before,
    days_after,
    month_to_date,
    override_cutoff,
)

# Messages shown in place of an empty report.
_NO_OVERRIDES_MESSAGE = "There are no additional user predictions"
_NO_HOURS_CHANGES_MESSAGE = "There are currently no changes in opening hours"
_NO_UNUSUAL_FORECASTS_MESSAGE = "There are currently no unusual predictions that deviate more than {threshold:g}% since the last prediction"


@dataclass(frozen=True)
class Settings:
    """Per-estate settings: the alert threshold (percent change) and restaurants excluded from the freshness matrix."""

    threshold: float = ALERT_THRESHOLD_PCT
    excluded: Sequence[str] = TRIAL_KITCHENS


@dataclass(frozen=True)
class Report:
    """A daily report definition.

    ``rows`` builds the unordered rows with the ``place`` sort key, and ``reach`` returns the input read filter.
    """

    name: str
    tables: tuple[str, ...]
    rows: Callable[[Tables, date, Settings], DataFrame]
    reach: Callable[[date], ReadFilter] = lambda run_date: ALL_ROWS
    numbered: bool = False
    empty_note: str | None = None

    def for_readers(self, df: DataFrame) -> DataFrame:
        """Sort by ``place`` and drop it, prepending the row number ``sn`` if the report is numbered."""
        ordered = (
            number_rows(df, ["place"], "sn")
            if self.numbered
            else sort_rows(df, ["place"])
        )
        return ordered.drop("place")


OVERRIDES = Report(
    name="recent_user_overrides",
    tables=("user_predictions", "watch_list"),
    rows=lambda tables, run_date, _: recent_overrides(
        tables["user_predictions"], tables["watch_list"], override_cutoff(run_date)
    ),
    reach=lambda run_date: ReadFilter(
        created=DateRange(day_before(run_date), date.max)
    ),
    numbered=True,
    empty_note=_NO_OVERRIDES_MESSAGE,
)
HOURS = Report(
    name="opening_hours_changes",
    tables=("opening_hours", "opening_hours_baseline", "restaurants", "watch_list"),
    rows=lambda tables, *_: new_rules(
        tables["opening_hours"],
        tables["opening_hours_baseline"],
        tables["restaurants"],
        tables["watch_list"],
    ),
    empty_note=_NO_HOURS_CHANGES_MESSAGE,
)
FRESHNESS = Report(
    name="forecast_freshness_matrix",
    tables=FAMILY_TABLES,
    rows=lambda tables, _, settings: freshness_matrix(tables, settings.excluded),
    numbered=True,
)
MONTH_ERROR = Report(
    name="month_to_date_error",
    tables=("sales_data", "predictions", "watch_list"),
    rows=lambda tables, run_date, _: mean_error(
        tables["sales_data"],
        tables["predictions"],
        tables["watch_list"],
        month_to_date(run_date),
    ),
    reach=lambda run_date: ReadFilter(days=month_to_date(run_date)),
)
UNUSUAL = Report(
    name="unusual_forecast_alerts",
    tables=("predictions", "watch_list"),
    rows=lambda tables, run_date, settings: unusual_forecasts(
        tables["predictions"], tables["watch_list"], run_date, settings.threshold
    ),
    reach=lambda run_date: ReadFilter(created=DateRange(run_date, run_date)),
    empty_note=_NO_UNUSUAL_FORECASTS_MESSAGE,
)
TRAILING = Report(
    name="trailing_sales_vs_forecast",
    tables=("sales_data", "predictions", "watch_list"),
    rows=lambda tables, *_: compare_windows(
        trailing_sales(tables["sales_data"], tables["watch_list"]),
        tables["predictions"],
    ),
    numbered=True,
)
DRIFT = Report(
    name="forecast_drift_report",
    tables=("predictions", "watch_list"),
    rows=lambda tables, run_date, _: drift_report(
        tables["predictions"], tables["watch_list"], days_after(run_date)
    ),
    reach=lambda run_date: ReadFilter(days=days_after(run_date)),
    numbered=True,
)

REPORTS = (OVERRIDES, HOURS, FRESHNESS, MONTH_ERROR, UNUSUAL, TRAILING, DRIFT)
REPORT_TABLES = tuple(
    dict.fromkeys(table for report in REPORTS for table in report.tables)
)
