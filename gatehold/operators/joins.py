"""Join flights to weather on airport and scheduled hour.

The weather table grows with the number of airports, so neither side is forced to broadcast. Spark
picks the join strategy from measured sizes, and splits skewed flight partitions when it shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from gatehold.functions.delays import clipped
from gatehold.operators.shaping import as_lookup, measured_lookup

# An hour with more weather rows than this is a skewed key and is spread across multiple tasks.
CROWDED_HOUR_ROWS = 10_000
_HOUR = ["origin", "datetime"]


def labelled(departures: DataFrame) -> DataFrame:
    """Return the departures with a non-null delay."""
    return departures.filter(col("delay").isNotNull())


def filter_dated(df: DataFrame) -> DataFrame:
    return df.filter(col("date").isNotNull())


def with_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each flight to all weather rows for its airport and hour.

    Spark cannot split skewed partitions on the right side of a left join. Flights in a skewed hour
    always have a match, so they use an inner join, which keeps that hour's rows distributed.
    """
    skewed_hours = (
        count_rows_per_hour(weather).filter(col("matches") > CROWDED_HOUR_ROWS).dropna()
    )
    if skewed_hours.isEmpty():
        return join_on_hour(flights, weather)
    lookup = measured_lookup(skewed_hours)
    skewed_flights = measured_lookup(join_on_hour(flights, lookup, "left_semi"))
    # For the left join, replace each skewed hour with a marker row that flags flights to exclude.
    marked_weather = weather.join(lookup, _HOUR, "left_anti").unionByName(
        skewed_hours, allowMissingColumns=True
    )
    non_skewed = (
        join_on_hour(flights, as_lookup(marked_weather))
        .filter(isnull("matches"))
        .drop("matches")
    )
    return join_on_hour(skewed_flights, weather, "inner").unionByName(non_skewed)


def join_on_hour(
    flights: DataFrame, hourly_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join flights to rows keyed by ``origin`` and ``datetime``, without skew handling."""
    hourly_df = hourly_df.withColumnRenamed("origin", "_origin")
    return flights.join(hourly_df, _hour_join_condition(), how).drop("_origin")


def count_rows_per_hour(weather: DataFrame) -> DataFrame:
    """Count the weather rows per airport and hour as ``matches``."""
    return weather.groupBy(_HOUR).agg(count("*").alias("matches"))


def find_duplicate_hours(weather: DataFrame) -> DataFrame:
    """Return a lookup of the hours for which ``count_rows_per_hour`` is greater than one."""
    return measured_lookup(count_rows_per_hour(weather).filter(col("matches") > 1))


def weighted_history(departures: DataFrame, weather: DataFrame) -> DataFrame:
    """Labelled, dated departures with a clipped delay and a ``weight``.

    The weight is the number of rows that ``with_weather`` makes of the flight. Statistics that
    need no reading can so agree with the training rows without multiplying any, and only the
    few repeated hours take part in the join.
    """
    flights = join_on_hour(
        filter_dated(labelled(departures)), find_duplicate_hours(weather)
    )
    return flights.withColumns(
        {"delay": clipped(col("delay")), "weight": coalesce("matches", lit(1))}
    ).drop("datetime", "matches")


def match_actuals(
    planned: DataFrame, actuals: DataFrame, time_col: str, how: str
) -> DataFrame:
    """Semi or anti join on airport and ``time_col``, a date or an hour. Null keys never match."""
    join_keys = ["origin", time_col]
    return planned.join(
        as_lookup(actuals.select(*join_keys).distinct()), join_keys, how
    )


def _hour_join_condition() -> Column:
    return (col("origin") == col("_origin")) & (
        col("datetime_round") == col("datetime")
    )
