"""Format date strings for the CRM and truncate timestamps to UTC calendar periods.

All expressions are independent of the session time zone. A value is converted only if it fully
matches a supported format and is a valid date; others are passed through for the CRM to validate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitloom.functions.numbers import floor_div
from permitloom.functions.text import clean

# Sheet timestamps are in local time at this offset, and the CRM requires an explicit offset.
SHEET_UTC_OFFSET = "+05:30"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_TWO_DIGIT_PATTERN = "([0-9]{2})"
_ONE_OR_TWO_DIGIT_PATTERN = "([0-9]{1,2})"


def creation_time(cell: Column) -> Column:
    """Convert ``yyyy-M-d H:m:s`` or ``yyyy-M-d`` to ISO 8601.

    Other text is returned unchanged, and null becomes ``''``.
    """
    date_pattern = (
        f"{_YEAR_PATTERN}-{_ONE_OR_TWO_DIGIT_PATTERN}-{_ONE_OR_TWO_DIGIT_PATTERN}"
    )
    iso_timestamp = F.replace(
        cell.try_cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T")
    )
    converted = F.when(
        cell.rlike(
            rf"\A{date_pattern} {_ONE_OR_TWO_DIGIT_PATTERN}:{_ONE_OR_TWO_DIGIT_PATTERN}:{_ONE_OR_TWO_DIGIT_PATTERN}\z"
        ),
        F.concat(iso_timestamp, F.lit(SHEET_UTC_OFFSET)),
    ).when(cell.rlike(rf"\A{date_pattern}\z"), cell.try_cast("date").cast("string"))
    return F.coalesce(converted, cell, F.lit(""))


def permit_date(cell: Column) -> Column:
    """Convert ``dd-MM-yyyy`` to ISO 8601, falling back to the cleaned value."""
    return _parse_day_first_date(
        cell, rf"\A{_TWO_DIGIT_PATTERN}-{_TWO_DIGIT_PATTERN}-{_YEAR_PATTERN}\z"
    )


def application_date(cell: Column) -> Column:
    """Convert ``d/M/yyyy`` to ISO 8601, falling back to the cleaned value."""
    return _parse_day_first_date(
        cell,
        rf"\A{_ONE_OR_TWO_DIGIT_PATTERN}/{_ONE_OR_TWO_DIGIT_PATTERN}/{_YEAR_PATTERN}\z",
    )


def _parse_day_first_date(cell: Column, pattern: str) -> Column:
    year_first = F.when(
        cell.rlike(pattern), F.regexp_replace(cell, pattern, "$3-$2-$1")
    )
    return F.coalesce(year_first.try_cast("date").cast("string"), clean(cell))


def utc_midnight(day: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a ``yyyy-MM-dd`` date."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    hours = floor_div(F.unix_seconds(instant), SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(instant), SECONDS_PER_DAY).cast("int")
    )


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def utc_month(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM`` in UTC."""
    return format_month(utc_day(instant))
