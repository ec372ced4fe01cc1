"""Delay labels (clipped, binary and log-transformed), weather flags and calendar features."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofyear, expm1, lit, log1p, weekday, when

# Delays strictly above this threshold are long; delays strictly below it are short.
LONG_DELAY_MINUTES = 60
# Wind speeds strictly above this threshold (mph) count as strong.
STRONG_WIND_THRESHOLD = 17
# Start and end of daytime, both exclusive.
DAYTIME = ("06:00:00", "18:00:00")
# Inclusive day-of-year ranges for spring, summer and autumn. Not adjusted for leap years.
SEASON_DAYS = ((80, 171), (172, 263), (264, 354))


def clipped(delay: Column) -> Column:
    """Clip negative delays (early departures) to 0, preserving nulls."""
    return when(delay < 0, 0).otherwise(delay)


def is_long(delay: Column, threshold: int = LONG_DELAY_MINUTES) -> Column:
    """Return the classification label: whether the delay exceeds ``threshold``."""
    return delay > threshold


def log_delay(delay: Column) -> Column:
    """Return the regression label, log-transformed so that rare long delays do not dominate."""
    return log1p(delay)


def minutes_from_log(log_value: Column) -> Column:
    """Invert ``log_delay``. The result is not clipped and may be slightly negative."""
    return expm1(log_value)


def strong_wind_flag(
    windspeed: Column, threshold: int = STRONG_WIND_THRESHOLD
) -> Column:
    """Return 1 if the wind speed exceeds ``threshold``, else 0 (including for null)."""
    return when(windspeed > threshold, 1).otherwise(0)


def freezing_rain_flag(preciptype: Column) -> Column:
    """1 if freezing rain is the only precipitation, else 0."""
    return preciptype.eqNullSafe("freezingrain").cast("int")


def is_daytime(time_of_day: Column) -> Column:
    """Return whether an ``HH:mm:ss`` time falls within ``DAYTIME``; false for null."""
    start, end = DAYTIME
    return coalesce((time_of_day > start) & (time_of_day < end), lit(False))


def is_weekend(date: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def season(date: Column) -> Column:
    """Encode a date's season as 0 (spring), 1 (summer), 2 (autumn) or 3 (winter)."""
    day = dayofyear(date)
    seasons = [
        when(day.between(*bounds), index) for index, bounds in enumerate(SEASON_DAYS)
    ]
    return coalesce(*seasons, when(date.isNotNull(), len(SEASON_DAYS)))
