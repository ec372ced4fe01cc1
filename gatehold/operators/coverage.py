"""Gap detection for the flight and weather time series.

Rows are aggregated per airport and period before any window function runs, so a window partition
has at most one row per calendar day or hour, regardless of the airport's traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from gatehold.functions.times import epoch_hour, hour_start

# Gaps are filled in chunks of this many periods, so an outlier date cannot create a huge array.
_PERIODS_PER_CHUNK = 10_000


def flights_per_day(departures: DataFrame) -> DataFrame:
    """Return gap-filled daily flight counts and min/max delay per airport."""
    daily_stats = _aggregate_with_gap_fill(
        departures,
        unix_date("date"),
        flights=count("*"),
        labelled=count("delay"),
        min_delay=F.min("delay"),
        max_delay=F.max("delay"),
    )
    date = date_from_unix_date("period").alias("date")
    return daily_stats.select("origin", date, "measures.*").fillna(
        0, ["flights", "labelled"]
    )


def observations_per_hour(weather: DataFrame) -> DataFrame:
    """Return gap-filled hourly observation counts and min/max temperature per airport."""
    hourly_stats = _aggregate_with_gap_fill(
        weather,
        epoch_hour(col("datetime")),
        observations=count("*"),
        min_temp=F.min("temp"),
        max_temp=F.max("temp"),
    )
    start = hour_start(col("period")).alias("hour_start")
    return hourly_stats.select("origin", start, "measures.*").fillna(
        0, ["observations"]
    )


def fetches_per_day(attempts: DataFrame) -> DataFrame:
    """Return gap-filled daily request counts and fetch status per feed.

    ``attempts`` has one row per fetch attempt, with its ``request`` and a ``usable`` flag.
    """
    keys = ("input", "origin", "feed")
    requests = attempts.groupBy(*keys, "date", "request").agg(
        count("*").alias("attempts"), bool_or("usable").alias("usable")
    )
    daily_stats = _aggregate_with_gap_fill(
        requests,
        unix_date("date"),
        keys,
        requests=count("*"),
        attempts=F.sum("attempts"),
        failed_requests=count_if(~col("usable")),
    )
    failed = col("failed_requests")
    status = (
        when(col("requests") == 0, "missing")
        .when(failed == col("requests"), "failed")
        .when(failed > 0, "partial")
        .otherwise("complete")
    )
    date = date_from_unix_date("period").alias("date")
    return (
        daily_stats.select(*keys, date, "measures.*")
        .fillna(0)
        .withColumn("status", status)
    )


def missing_hours(departures: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each gap between observed weather hours and the number of flights it affects.

    Observed hours and flight counts are unioned into one timeline per airport to avoid a range
    join: all rows that follow the same observed hour belong to one gap, which ends at the next
    observed hour.
    """
    scheduled = col("datetime_round")
    observed = weather.select(
        "origin", epoch_hour(col("datetime")).alias("hour"), lit(True).alias("observed")
    )
    flight_counts = departures.groupBy("origin", scheduled).count()
    flight_counts = flight_counts.select(
        "origin", epoch_hour(scheduled).alias("hour"), scheduled, "count"
    )
    timeline = (
        observed.unionByName(flight_counts, allowMissingColumns=True)
        .filter(col("hour").isNotNull())
        .groupBy("origin", "hour")
        .agg(
            F.max(when(col("observed"), col("hour"))).alias("observed"),
            F.sum("count").alias("in_hour"),
            F.sum(when(scheduled == hour_start(col("hour")), col("count"))).alias(
                "on_the_hour"
            ),
        )
    )
    window = Window.partitionBy("origin").orderBy("hour")
    # A gap ends at the start of its last hour, so later timestamps in that hour are excluded.
    is_last_hour = lead("observed").over(window) == col("hour") + 1
    flights = when(is_last_hour, col("on_the_hour")).otherwise(col("in_hour"))
    prev_observed = F.max("observed").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.select(
            "origin",
            "observed",
            prev_observed.alias("before"),
            flights.alias("flights"),
        )
        .groupBy("origin", "before")
        .agg(
            F.max("observed").alias("after"),
            F.sum(when(col("observed").isNull(), col("flights"))).alias("flights"),
        )
        .select(
            "origin",
            hour_start(col("before") + 1).alias("first_hour"),
            hour_start(col("after") - 1).alias("last_hour"),
            (col("after") - col("before") - 1).alias("missing_hours"),
            coalesce("flights", lit(0)).alias("flights"),
        )
        .filter(col("missing_hours") > 0)
    )


def _aggregate_with_gap_fill(
    df: DataFrame, period: Column, keys: Sequence[str] = ("origin",), **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per key and period index, filling interior gaps with nulls."""
    measures_struct = struct(
        *(measure.alias(name) for name, measure in measures.items())
    )
    aggregated = (
        df.groupBy(*keys, period.alias("filled"))
        .agg(measures_struct.alias("measures"))
        .filter(col("filled").isNotNull())
    )
    next_period = lead("filled").over(Window.partitionBy(*keys).orderBy("filled"))
    chunk_end = least(col("piece") + (_PERIODS_PER_CHUNK - 1), "until")
    # Chunks are tiny until exploded; an explicit partition count stops AQE from coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        aggregated.withColumn("until", coalesce(next_period - 1, "filled"))
        .withColumn(
            "piece", explode(sequence("filled", "until", lit(_PERIODS_PER_CHUNK)))
        )
        .repartition(num_partitions, *keys, "piece")
        .withColumn("period", explode(sequence("piece", chunk_end)))
        .withColumn("measures", when(col("period") == col("filled"), col("measures")))
    )
