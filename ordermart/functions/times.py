"""Timestamp parsing and calendar expressions.

All timestamps are timezone-naive. No expression uses the session time zone, so a purchase never
shifts to another hour, day or month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    floor,
    hour,
    isnotnull,
    isnull,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    raise_error,
    regexp_replace,
    substring,
    timestamp_add,
    trunc,
    weekday,
    when,
    year,
)

from ordermart.functions import ColumnOrName, as_column

MONDAY, SUNDAY = 1, 7

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d:\d\d)\z"
_TRAILING_TEXT_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) .*"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, returning null if invalid.

    A cast alone would accept ``2023-06`` and trailing text, so the format is validated first.
    """
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a timestamp string to a date. Invalid input returns null, or fails the job if ``strict``."""
    day = parse_time(text).cast("date")
    if not strict:
        return day
    parse_error = raise_error(concat(lit("Not a valid time: "), text))
    return when(isnotnull(text), coalesce(day, parse_error))


def is_bad_time(text: ColumnOrName) -> Column:
    """Check whether ``text`` is non-null but not a valid timestamp."""
    return isnotnull(text) & isnull(parse_time(text))


def repair_time(text: ColumnOrName) -> Column:
    """Parse like ``parse_time``, but also accept ``dd/MM/yyyy HH:mm:ss`` and strip trailing text."""
    year_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1$4")
    return coalesce(
        parse_time(text),
        parse_time(regexp_replace(year_first, _TRAILING_TEXT_PATTERN, "$1")),
    )


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a ``date_key`` back to a date."""
    key = as_column(key)
    return make_date(floor(key / 10000), floor(key / 100) % 100, key % 100)


def date_parts(day: ColumnOrName) -> list[Column]:
    """Extract the ``year``, ``quarter``, ``month`` and ``day_of_month`` columns from a date."""
    return [
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day_of_month"),
    ]


def day_of_week(day: ColumnOrName, first_day: int = SUNDAY) -> Column:
    """Return the weekday from 1 to 7, for a week starting on the ISO weekday ``first_day``."""
    if not MONDAY <= first_day <= SUNDAY:
        raise ValueError(
            f"first_day must be from 1 (Monday) to 7 (Sunday), not {first_day}"
        )
    return pmod(weekday(day) + (1 - first_day), lit(7)) + 1


def year_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(day).cast("string"), 1, 7)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, so consecutive months differ by 1."""
    return year(day) * 12 + month(day) - 1


def month_from_number(number: ColumnOrName) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    number = as_column(number)
    return make_date(floor(number / 12), number % 12 + 1, lit(1))


def day_start(day: date | Column) -> Column:
    """Return the start-of-day timestamp for a date or timestamp."""
    return lit(day).cast("date").cast("timestamp_ntz")


def add_days(moment: ColumnOrName, days: Column | int) -> Column:
    """Add whole days to a timestamp, preserving the time of day."""
    return timestamp_add("DAY", lit(days), moment)


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours that fall in a DST gap."""
    return timestamp_add("HOUR", hour(moment), day_start(as_column(moment)))


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the whole seconds from ``earlier`` to ``later``, ignoring DST transitions."""
    return (as_column(later) - as_column(earlier)).cast("long")
