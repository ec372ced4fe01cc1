"""Undersampling to balance the minority long-delay class against the majority class."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id

from gatehold.operators.census import DayStats
from gatehold.operators.ranking import with_row_index
from gatehold.runtime import checkpointed

# Sort order of flights within a day, nulls last.
_ORDER_IN_DAY = (
    "scheduled_datetime",
    "origin",
    "carrier_code",
    "flight",
    "destination_airport",
    "delay",
)


class Sample(NamedTuple):
    """The sampled ``rows`` and the size of the ``population`` they were drawn from."""

    rows: DataFrame
    population: int


def undersample(flights: DataFrame, daily_stats: Sequence[DayStats]) -> Sample:
    """Keep all k ``is_long`` rows and the k earliest negatives, or all negatives if fewer than k.

    The counts in ``daily_stats`` identify the cutoff day, which contains the k-th negative. Earlier
    days are kept in full by a filter, so only that day is sorted and ``flights`` is read once.
    """
    is_long, date = col("is_long"), col("date")
    quota = sum(day.long_rows for day in daily_stats)
    population = quota + sum(day.other_rows for day in daily_stats)
    for day, *_, negative_count in daily_stats:
        if negative_count > quota:
            # A unique tiebreaker lets range partitioning split any number of identical rows.
            candidates = flights.filter(is_long | (date <= day))
            candidates = checkpointed(
                candidates.withColumn("_serial", monotonically_increasing_id())
            )
            always_keep = is_long | (date < day)
            sampled = candidates.filter(always_keep).union(
                _take_earliest(candidates.filter(~always_keep), quota)
            )
            return Sample(sampled.drop("_serial"), population)
        quota -= negative_count
    return Sample(flights, population)


def _take_earliest(day_flights: DataFrame, limit: int) -> DataFrame:
    ranked = with_row_index(
        day_flights, [asc_nulls_last(c) for c in (*_ORDER_IN_DAY, "_serial")]
    )
    return ranked.filter(col("position") < limit).drop("position")
