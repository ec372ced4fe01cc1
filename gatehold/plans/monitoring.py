"""Monitoring checks for unattended runs: failed fetches, suspect labels and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from gatehold.functions.delays import is_long
from gatehold.operators import coverage, distributions, metrics, pages, weather_files
from gatehold.operators.codebook import TEXT_FEATURES
from gatehold.operators.features import FEATURES, build_raw_features
from gatehold.operators.joins import filter_dated, labelled
from gatehold.operators.rejects import REJECT_REASON
from gatehold.plans.steps import read_history, read_schedule_and_forecast, read_raw
from gatehold.sources.inputs import Tables, read_table

_MINUTES_PER_DAY = 1440


def fetch_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report fetch status per feed, airport and day, to identify what needs refetching.

    A listing page request succeeds if any attempt contains a flight link. A weather request
    succeeds if any attempt contains a valid hourly record.
    """
    listing_attempts_df = pages.with_hrefs(
        read_raw(spark, tables, "listing_pages")
    ).selectExpr(
        "'boards' AS input",
        "origin",
        "feed",
        "fetch_date AS date",
        "url AS request",
        "size(hrefs) > 0 AS usable",
    )
    weather_attempts_df = (
        weather_files.payload_weather(read_raw(spark, tables, "weather_payloads"))
        .groupBy("landing_id", "origin", "feed", col("request_date").alias("date"))
        .agg(bool_or(isnull(REJECT_REASON)).alias("usable"))
        .withColumn("input", lit("weather"))
    )
    return coverage.fetches_per_day(
        listing_attempts_df.unionByName(weather_attempts_df, allowMissingColumns=True)
    )


def missed_midnight_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count flights per airport that appear over 12 hours early due to a missed date rollover.

    This happens when a flight departs after midnight and its page omits the new date. Training
    then treats the flight as on time. ``hidden_long`` counts those that were actually long delays.
    """
    delay = col("delay")
    corrected_delay = when(delay < -_MINUTES_PER_DAY // 2, delay + _MINUTES_PER_DAY)
    return (
        labelled(read_table(spark, tables, "departures"))
        .groupBy("origin")
        .agg(
            count("*").alias("flights"),
            count(corrected_delay).alias("suspect"),
            count_if(is_long(corrected_delay)).alias("hidden_long"),
            avg(corrected_delay).alias("mean_real_delay"),
        )
    )


def feature_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure numeric feature drift from training to scoring data, before labels are available."""
    departures_df, weather_df = read_history(spark, tables)
    return distributions.standardized_mean_shifts(
        build_raw_features(filter_dated(labelled(departures_df)), weather_df),
        build_raw_features(*read_schedule_and_forecast(spark, tables)),
        [name for name in FEATURES if name not in TEXT_FEATURES],
    )


def probability_calibration(
    spark: SparkSession, tables: Tables, *, bands: int = 10
) -> DataFrame:
    """Compare each classifier's predicted probabilities with the observed long-delay rate.

    Class weighting and undersampling both inflate probabilities; the calibration curve shows by
    how much.
    """
    return metrics.calibration_curve(read_table(spark, tables, "scored_flights"), bands)


def preview_rows(spark: SparkSession, tables: Tables, *, rows: int = 10) -> DataFrame:
    """Return the latest departures, for spot-checking a load."""
    departures_df = read_table(spark, tables, "departures")
    latest_first = [desc("date"), desc("scheduled_datetime")]
    return departures_df.orderBy(
        *latest_first, *map(asc_nulls_last, departures_df.columns)
    ).limit(rows)
