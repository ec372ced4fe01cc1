"""Profile the flight history in a single pass to collect the statistics needed for training."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    create_map,
    explode,
    grouping,
    lit,
    when,
)

from gatehold.functions.delays import LONG_DELAY_MINUTES, is_long
from gatehold.operators.joins import labelled, with_weather
from gatehold.runtime import checkpointed

FLIGHT_TEXT_COLUMNS = ("carrier_code", "destination_airport")
WEATHER_TEXT_COLUMNS = ("preciptype", "conditions")
NO_PRECIPITATION = "no rain"


class DayStats(NamedTuple):
    """Daily statistics for labelled flights: first and last hour (as strings) and class counts."""

    date: dt.date
    first_hour: str | None
    last_hour: str | None
    long_rows: int
    other_rows: int


class FlightProfile:
    """Categorical values and daily statistics for labelled flights joined with weather.

    Flights are pre-aggregated by carrier, by destination and by hour before the join, so nothing
    larger than the weather table is shuffled.
    """

    def __init__(
        self,
        departures: DataFrame,
        weather: DataFrame,
        long_delay: int = LONG_DELAY_MINUTES,
    ):
        hour_keys = ["origin", "datetime_round", "date"]
        is_long_delay = is_long(F.col("delay"), long_delay)
        groups = labelled(departures).groupingSets(
            [hour_keys, *([name] for name in FLIGHT_TEXT_COLUMNS)],
            *hour_keys,
            *FLIGHT_TEXT_COLUMNS,
        )
        counts = groups.agg(
            (grouping("date") == 0).alias("is_hour"),
            count_if(is_long_delay).alias("long_rows"),
            count_if(~is_long_delay).alias("other_rows"),
        )
        joined_df = with_weather(
            counts, weather.select("origin", "datetime", *WEATHER_TEXT_COLUMNS)
        )
        default_precip = when(F.col("is_hour"), NO_PRECIPITATION)
        exprs = {
            name: F.col(name) for name in (*FLIGHT_TEXT_COLUMNS, *WEATHER_TEXT_COLUMNS)
        }
        exprs |= {
            "preciptype": coalesce("preciptype", default_precip),
            "date": F.col("date").cast("string"),
        }
        feature_map = create_map(
            *(col for name in exprs for col in (lit(name), exprs[name]))
        )
        self._totals = checkpointed(
            joined_df.select("*", explode(feature_map).alias("feature", "value"))
            .filter(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(
                F.min("date").alias("date"),
                F.min("datetime_round").cast("string").alias("first_hour"),
                F.max("datetime_round").cast("string").alias("last_hour"),
                *(F.sum(name).alias(name) for name in ("long_rows", "other_rows")),
            )
        )

    def values(self) -> DataFrame:
        """Return the distinct (``feature``, ``value``) pairs of the four categorical features."""
        return self._totals.filter("feature != 'date'").select("feature", "value")

    def days(self) -> list[DayStats]:
        """Collect the daily statistics in date order. One row per day keeps the result small."""
        days = self._totals.filter("feature = 'date'").select(*DayStats._fields)
        return sorted(DayStats(*day) for day in days.collect())
