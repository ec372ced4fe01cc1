"""Time-based train/validation split of the flight history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from gatehold.operators.census import DayStats
from gatehold.operators.joins import filter_dated, labelled


class Holdout:
    """Split labelled, dated ``flights`` at the latest ``day`` (None if there are no such flights).

    That day and its range of scheduled hours are collected once and used as literal filters, so
    validation queries avoid scanning the remaining flights and weather. To skip that lookup, pass
    ``days`` in ascending date order, each with its ``first_hour`` and ``last_hour``.
    """

    def __init__(
        self,
        departures: DataFrame,
        weather: DataFrame,
        days: Sequence[DayStats | Row] | None = None,
    ):
        self.flights = filter_dated(labelled(departures))
        self.weather = weather
        if days is None:
            hour_ranges = self.flights.groupBy("date").agg(
                F.min("datetime_round").cast("string").alias("first_hour"),
                F.max("datetime_round").cast("string").alias("last_hour"),
            )
            days = hour_ranges.orderBy(desc("date")).take(1)
        self.day = days[-1].date if days else None
        self._span = (days[-1].first_hour, days[-1].last_hour) if days else (None, None)

    @property
    def train(self) -> tuple[DataFrame, DataFrame]:
        """The flights before the validation day, and all weather rows."""
        return self.flights.filter(col("date") < lit(self.day)), self.weather

    @property
    def validation(self) -> tuple[DataFrame, DataFrame]:
        """The flights on the validation day, and the weather in their range of scheduled hours."""
        first_hour, last_hour = (lit(hour).cast("timestamp_ntz") for hour in self._span)
        in_range = col("datetime").between(first_hour, last_hour)
        return self.flights.filter(col("date") == lit(self.day)), self.weather.filter(
            in_range
        )
