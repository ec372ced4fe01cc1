"""Exploratory analysis of delay distributions, used to choose labels, thresholds and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from gatehold.functions.delays import LONG_DELAY_MINUTES, clipped, is_long, log_delay
from gatehold.operators import distributions
from gatehold.operators.census import FlightProfile
from gatehold.operators.features import build_raw_features
from gatehold.operators.holdout import Holdout
from gatehold.operators.joins import labelled, weighted_history, with_weather
from gatehold.operators.sampling import undersample
from gatehold.operators.shaping import aggregate_by_airport_and_overall
from gatehold.plans.steps import read_history
from gatehold.schemas import FLIGHT
from gatehold.sources.inputs import Tables, read_table

_EXPLAINING_FEATURES = (
    "carrier_code",
    "preciptype",
    "conditions",
    "winspeed_greater_17",
    "is_freezing_rain",
    "is_first_day_half",
    "weekday",
    "season",
)


def class_balance(
    spark: SparkSession, tables: Tables, *, bound: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Count the long delays in the training split and their share, per airport and overall."""
    long_weight = when(is_long(col("delay"), bound), col("weight"))
    counts = aggregate_by_airport_and_overall(
        weighted_history(*_load_holdout(spark, tables).train),
        flights=F.sum("weight"),
        long_flights=F.sum(long_weight),
    ).fillna(0)
    return counts.withColumn("long_share", try_divide("long_flights", "flights"))


def undersample_majority(
    spark: SparkSession, tables: Tables, *, bound: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Balance the training split: keep all long delays and as many of the earliest short ones."""
    history = read_history(spark, tables)
    delay = clipped(col("delay"))
    days = FlightProfile(*history, bound).days()
    flights = with_weather(*Holdout(*history, days).train).select(
        *FLIGHT.names,
        delay.alias("delay"),
        is_long(col("delay"), bound).alias("is_long"),
    )
    return undersample(flights, days[:-1]).rows


def validation_delay_quantile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the exact 0.95 quantile of the validation day's delays, per airport and overall."""
    # The aggregation buffer holds one count per distinct delay, not one entry per flight.
    return aggregate_by_airport_and_overall(
        weighted_history(*_load_holdout(spark, tables).validation),
        flights=coalesce(F.sum("weight"), lit(0)),
        delay_p95=percentile("delay", 0.95, col("weight")),
    )


def approx_delay_quantiles(
    spark: SparkSession, tables: Tables, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 of all delays, within a relative rank error of 1 / ``accuracy``."""
    estimates = aggregate_by_airport_and_overall(
        labelled(read_table(spark, tables, "departures")),
        flights=count("delay"),
        at=percentile_approx(clipped(col("delay")), [0.5, 0.95, 0.99], accuracy),
    )
    quantile_exprs = ("at[0] AS delay_p50", "at[1] AS delay_p95", "at[2] AS delay_p99")
    return estimates.selectExpr("scope", "origin", "flights", *quantile_exprs)


def log_delay_histogram(
    spark: SparkSession, tables: Tables, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of the regression label (log delay) over the training split."""
    train_df = weighted_history(*_load_holdout(spark, tables).train)
    counts = train_df.groupBy("delay").agg(F.sum("weight").alias("weight"))
    return distributions.histogram(
        counts.withColumn("value", log_delay(col("delay"))), bins
    )


def delay_by_feature(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize delays by carrier, weather, time of day, weekday and season."""
    departures, weather = read_history(spark, tables)
    flights = build_raw_features(labelled(departures), weather)
    return distributions.delay_by_value(flights, _EXPLAINING_FEATURES)


def _load_holdout(spark: SparkSession, tables: Tables) -> Holdout:
    return Holdout(*read_history(spark, tables))
