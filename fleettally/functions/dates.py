"""Parsing and formatting of report dates: ``MMDDYYYY`` in arguments and ``M/D/YYYY`` in output."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both patterns capture month, day and year, in that order.
_DATE_ARGUMENT_PATTERN = "([0-9]{2})([0-9]{2})([0-9]{4})"
_REPORT_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def report_end(date_argument: str) -> datetime:
    """Return UTC midnight at the start of an ``MMDDYYYY`` date. Raise ``ValueError`` if invalid."""
    match = re.fullmatch(_DATE_ARGUMENT_PATTERN, date_argument or "")
    if match is None:
        raise ValueError(
            f"the date must be eight digits, MMDDYYYY, not {date_argument!r}"
        )
    month, day, year = map(int, match.groups())
    try:
        return datetime(year, month, day, tzinfo=UTC)
    except ValueError as error:
        raise ValueError(
            f"{date_argument!r} is not a real MMDDYYYY date: {error}"
        ) from None


def looks_like_date_argument(text: Column) -> Column:
    """Check whether ``text`` is exactly eight ASCII digits."""
    return text.rlike(rf"\A{_DATE_ARGUMENT_PATTERN}\z")


def parse_date_argument(text: Column) -> Column:
    """Strictly parse ``MMDDYYYY``, returning null for malformed text or an invalid date."""
    return _parse_date(text, _DATE_ARGUMENT_PATTERN)


def parse_report_date(text: Column) -> Column:
    """Strictly parse ``M/D/YYYY``, returning null for malformed text or an invalid date."""
    return _parse_date(text, _REPORT_DATE_PATTERN)


def format_report_date(date: Column | str) -> Column:
    """Format a date as ``M/D/YYYY``, without zero-padding the month or day."""
    slash = F.lit("/")
    return F.concat(
        F.month(date), slash, F.dayofmonth(date), slash, F.lpad(F.year(date), 4, "0")
    )


def _parse_date(text: Column, pattern: str) -> Column:
    anchored = rf"\A{pattern}\z"
    iso_text = F.regexp_replace(text, anchored, "$3-$1-$2")
    return F.when(
        text.rlike(anchored) & ~text.endswith("0000"), iso_text.try_cast("date")
    )
