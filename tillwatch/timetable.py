"""Schedule of the daily check and the date ranges each run covers."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

# Local times of the daily run and of the previous day's cutoff for manual overrides.
RUN_TIME = time(4, 15)
OVERRIDE_CUTOFF_TIME = time(1, 1)

HORIZON_DAYS = 14
WEEK_DAYS = 7

# Default dates for the built-in queries. They are fixed rather than read from the system
# clock so that results are reproducible; scheduled runs pass their own.
DEFAULT_RUN_DATE = date(2025, 3, 20)
DEFAULT_FIRST_DAY = date(2024, 12, 1)
DEFAULT_FIRST_RUN = date(2024, 12, 2)
DEFAULT_FIRST_MISSED_RUN = date(2025, 3, 14)
DEFAULT_TRAINING_END = date(2025, 2, 28)
DEFAULT_CHALLENGER_TRAINING_END = date(2025, 3, 5)
DEFAULT_AS_OF_TIMESTAMP = datetime(2025, 3, 1, 4, 15)


class DateRange(NamedTuple):
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def days(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


def day_before(day: date) -> date:
    """Return the calendar day before ``day``."""
    return day - timedelta(days=1)


def run_timestamp(run_date: date) -> datetime:
    """Return the timestamp at which the run on ``run_date`` reads the tables."""
    return datetime.combine(run_date, RUN_TIME)


def override_cutoff(run_date: date) -> datetime:
    """Return the cutoff after which manual overrides count as new for the run on ``run_date``."""
    return datetime.combine(day_before(run_date), OVERRIDE_CUTOFF_TIME)


def month_to_date(run_date: date) -> DateRange:
    """Return the month-to-date range ending the day before ``run_date``.

    A run on the first of a month covers the entire previous month.
    """
    yesterday = day_before(run_date)
    return DateRange(yesterday.replace(day=1), yesterday)


def days_after(day: date, num_days: int = HORIZON_DAYS) -> DateRange:
    """Return the range of ``num_days`` days starting the day after ``day``."""
    return DateRange(day + timedelta(days=1), day + timedelta(days=num_days))
