"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_first_pass_token, strip_whitespace

# Four-digit year, one- or two-digit month and day, nothing else.
YEAR_MONTH_DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
YEAR_MONTH_DAY_FORMAT = "yyyy-M-d"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_purchase_date(c: str | Column) -> Column:
    """Raw day text to a DATE in the year-month-day format, NULL on failure.

    '2023-2-5' and '2023-02-05' both parse; impossible days ('2023-02-31'),
    month-only, compact, day-first text and text with a time of day give
    NULL. The format is explicit, so no time zone or guessing is involved.
    """
    return date_from_stripped(strip_whitespace(null_if_first_pass_token(c)))


def date_from_stripped(t: Column) -> Column:
    """Already stripped text parsed as a year-month-day date, else NULL."""
    return F.when(t.rlike(YEAR_MONTH_DAY_PATTERN), F.try_to_date(t, YEAR_MONTH_DAY_FORMAT))


def year_month_key(d: str | Column) -> Column:
    """'yyyy-MM' month key; sorting it as text sorts months chronologically."""
    return F.date_format(_col(d), "yyyy-MM")


def first_day_of_next_month(d: str | Column) -> Column:
    return F.add_months(F.trunc(_col(d), "MM"), 1)


def last_day_of_previous_month(d: str | Column) -> Column:
    return F.last_day(F.add_months(_col(d), -1))
