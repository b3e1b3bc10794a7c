"""Date parsing and rendering as built-in column expressions.

Spark's ``yy`` pattern reads ``95`` as 2095 and ``MM/dd/yy`` rejects unpadded
parts, so month/day/year text is split with a regular expression and the
century is chosen explicitly: two-digit years 00-68 are 20xx and 69-99 are
19xx (the POSIX ``%y`` window).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with optional padding and outer white space
_MDY = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})\s*$"
_MDY_SHORT = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$"
# two-digit years below this pivot belong to the 2000s
CENTURY_PIVOT = 69


def parse_mdy(text: Column | str, four_digit_years: bool = True, strict: bool = False) -> Column:
    """Parse ``M/D/YY`` (and ``M/D/YYYY`` when allowed) text to a date.

    Invalid text, including impossible dates such as Feb 30, gives NULL; with
    ``strict`` it raises instead.
    """
    text = F.col(text) if isinstance(text, str) else text
    pattern = _MDY if four_digit_years else _MDY_SHORT
    month = F.regexp_extract(text, pattern, 1)
    day = F.regexp_extract(text, pattern, 2)
    year_text = F.regexp_extract(text, pattern, 3)
    year = year_text.cast("int")
    full_year = (
        F.when(F.length(year_text) == 4, year)
        .when(year < CENTURY_PIVOT, year + 2000)
        .otherwise(year + 1900)
    )
    iso = F.format_string("%04d-%02d-%02d", full_year, month.cast("int"), day.cast("int"))
    parsed = F.when(F.length(year_text) > 0, F.try_to_date(iso, "yyyy-MM-dd"))
    if strict:
        parsed = F.when(
            text.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable date: "), text)),
        ).otherwise(parsed)
    return parsed


def compose_date(month: Column | str, day_cell: Column | str) -> Column:
    """Date from a ``YYYY-MM`` month label and a day-number cell.

    Every space is removed from ``month + '-' + cell`` before it is read as
    year-month-day with an unpadded day; invalid text gives NULL.
    """
    month = F.col(month) if isinstance(month, str) else month
    day_cell = F.col(day_cell) if isinstance(day_cell, str) else day_cell
    text = F.regexp_replace(F.concat(month, F.lit("-"), day_cell), " ", "")
    return F.try_to_date(text, "yyyy-MM-d")


def format_timestamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text; fractions of a second are dropped, not rounded."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def format_day(day: Column | str) -> Column:
    """Zero-padded ``MM/dd/yyyy`` text of a date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, "MM/dd/yyyy")


def month_spine(start: Column | str, end: Column | str, max_months: int | None = None) -> Column:
    """Array of the month starts in [start, end] as ``YYYY-MM`` text, at most ``max_months``.

    A month is listed when its first day lies in the range, so a mid-month
    start skips that month; an empty range gives an empty array.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    first = F.trunc(start, "MM")
    first = F.when(first < start, F.add_months(first, 1)).otherwise(first)
    months = F.when(first <= end, F.sequence(first, end, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))
    labels = F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))
    return F.slice(labels, 1, max_months) if max_months is not None else labels
