"""The default reporting period for the built-in queries."""

from datetime import date, timedelta

MONTH_START = date(2026, 3, 1)
MONTH_END = date(2026, 3, 31)

# The first day of the change log.
LOG_START = date(2026, 3, 3)

# The latest daily run, and the first run of the week ending on that date.
RUN_DATE = date(2026, 3, 29)
WEEK_START = date(2026, 3, 23)

# The source tables were last extracted at the start of this day, at this log sequence number (LSN).
EXTRACT_DATE = date(2026, 3, 22)
EXTRACT_LSN = 10_000_000_000_000


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date` inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
