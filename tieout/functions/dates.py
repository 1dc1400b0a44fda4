"""Mixed-format date parsing and calendar month helpers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, month, try_to_date, when, year

from tieout.functions.text import strip


class DateFormat(NamedTuple):
    """A Spark datetime pattern and a regex that strings must match before they are parsed.

    The regex is stricter than Spark's parser and avoids parse attempts that would always fail.
    """

    pattern: str
    shape: str = ".+"


_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "[0-9]{1,2}"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

ISO = DateFormat("yyyy-M-d[ H:m:s]", f"{_YEAR}-{_MONTH}-{_DAY}(?: {_TIME})?")
DAY_FIRST = DateFormat("d/M/yyyy", f"{_DAY}/{_MONTH}/{_YEAR}")
MONTH_FIRST = DateFormat("M/d/yyyy", f"{_MONTH}/{_DAY}/{_YEAR}")
NAMED_MONTH = DateFormat("d MMM yyyy", f"{_DAY} [A-Za-z]{{3}} {_YEAR}")
DATE_FORMATS = (ISO, DAY_FIRST, MONTH_FIRST, NAMED_MONTH)


def parse_date(text: Column, formats: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """Parse a string using the first format that yields a valid date, or return null if none does.

    By default ``03/04/2026`` is 3 April, while ``03/25/2026`` falls back to 25 March.
    """
    trimmed = strip(text)
    return coalesce(
        *(
            when(
                trimmed.rlike(rf"^(?:{fmt.shape})\z"), try_to_date(trimmed, fmt.pattern)
            )
            for fmt in formats
        )
    )


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def month_index(date: Column) -> Column:
    """Return a sequential month index for computing differences in months."""
    return year(date) * 12 + month(date)


def month_start(label: Column) -> Column:
    """Return the first day of the month for an exact ``yyyy-MM`` label, or null for any other string."""
    return when(label.rlike(rf"^{_YEAR}-[0-9]{{2}}\z"), label.try_cast("date"))
