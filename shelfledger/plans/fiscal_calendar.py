"""Calendar constants and helpers, including the default report date."""

from datetime import date, timedelta

REPORT_DAY = date(2020, 12, 31)
# The date a store system sends after its clock has been reset.
RESET_DAY = date(2000, 1, 1)


def last_quarter_end(day: date) -> date:
    """Return the end date of the quarter preceding the one that contains `day`."""
    return date(day.year, day.month - (day.month - 1) % 3, 1) - timedelta(1)
