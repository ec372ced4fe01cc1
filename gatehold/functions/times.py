"""Date and wall-clock time expressions.

``date_trunc``, ``to_timestamp`` and ``timestampdiff`` use the session time zone and shift times
that fall in a daylight saving gap. These helpers are timezone-naive: every day has 24 hours.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    lpad,
    regexp_replace,
    split,
    substring,
    substring_index,
    timestamp_add,
    unix_date,
    when,
)

UNDATED = "undated"

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_US_DATE = rf"\A([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})\z"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TWELVE_HOUR = r"\A(?:0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def us_date(text: Column) -> Column:
    """Parse a month/day/year date with optional zero padding; null if invalid."""
    reordered = regexp_replace(text, _US_DATE, "$3-$1-$2")
    return when(text.rlike(_US_DATE), reordered.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date and ``HH:mm:ss`` time separated by ``T`` or a space; null if invalid."""
    pattern = rf"\A{_ISO_DATE}[T ]{_CLOCK}:[0-5][0-9]\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def validate_clock_time(text: Column) -> Column:
    """Return the input if it is a valid ``HH:mm`` time (00:00 to 23:59), else null."""
    return when(text.rlike(rf"\A{_CLOCK}\z"), text)


def parse_twelve_hour_minutes(text: Column) -> Column:
    """Convert a time like ``7:05 PM`` or ``07:05 pm`` to minutes since midnight, else null."""
    hour = substring_index(text, ":", 1).try_cast("int") % 12
    minute = substring(text, -5, 2).try_cast("int")
    is_pm = substring(text, -2, 1).isin("P", "p").cast("int")
    return when(text.rlike(_TWELVE_HOUR), (hour + is_pm * 12) * 60 + minute)


def format_clock(minutes: Column) -> Column:
    """Format minutes since midnight as ``HH:mm``."""
    hour, minute = (
        lpad(part.cast("string"), 2, "0")
        for part in (floor(minutes / 60), minutes % 60)
    )
    return concat(hour, lit(":"), minute)


def combine_date_time(date: Column, time_of_day: Column) -> Column:
    """Combine a date and an ``HH:mm`` time into a timestamp."""
    minute = substring(time_of_day, 4, 2).try_cast("int")
    return timestamp_add("MINUTE", minute, combine_date_hour(date, time_of_day))


def combine_date_hour(date: Column, time_of_day: Column) -> Column:
    """Combine a date and an ``HH:mm`` time, truncating to the hour (07:59 becomes 07:00)."""
    hour = substring(time_of_day, 1, 2).try_cast("int")
    return timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of wall-clock hours since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def hour_start(epoch_hours: Column) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", epoch_hours, lit("1970-01-01").cast("timestamp_ntz"))


def day_label(time_col: Column) -> Column:
    """Format a date or timestamp as a date string, or ``undated`` if it is null."""
    return coalesce(time_col.cast("date").cast("string"), lit(UNDATED))


def is_on_days(time_col: Column, data_type: str, days: Collection[str]) -> Column:
    """Return whether a column of type ``data_type`` falls on one of the given days.

    ``days`` holds ``day_label`` values; ``undated`` is ignored. The range filter is logically
    redundant, but it enables predicate pushdown using Parquet statistics.
    """
    days_csv = ",".join(sorted(set(days) - {UNDATED}))
    if not days_csv:
        return lit(False)
    dates = split(lit(days_csv), ",").cast("array<date>")
    start = array_min(dates).cast(data_type)
    end = date_add(array_max(dates), 1).cast(data_type)
    return (
        (time_col >= start)
        & (time_col < end)
        & array_contains(dates, time_col.cast("date"))
    )
