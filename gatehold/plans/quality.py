"""Data quality reports for the stored tables: coverage, gaps and inconsistencies."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from gatehold.operators import audits, coverage
from gatehold.operators.distributions import estimate_distinct_count
from gatehold.operators.features import MODEL_READINGS
from gatehold.operators.forecast_error import pairwise_errors
from gatehold.operators.shaping import distinct_days
from gatehold.schemas import NUMERIC_READINGS, TODAY, TOMORROW, YESTERDAY
from gatehold.sources.inputs import Tables, read_table, read_tables


def relative_day_slice(
    spark: SparkSession, tables: Tables, *, as_of: dt.date = dt.date(2025, 1, 17)
) -> DataFrame:
    """Return actuals for the day before ``as_of`` and schedules for ``as_of`` and the day after."""
    departures_df, schedule_df = read_tables(
        spark, tables, "departures", "departures_to_test"
    )
    date = col("date")
    one_day = dt.timedelta(days=1)
    relative_day = (
        when(date < as_of, YESTERDAY).when(date == as_of, TODAY).otherwise(TOMORROW)
    )
    combined_df = departures_df.filter(date == as_of - one_day).unionByName(
        schedule_df.filter(date.between(as_of, as_of + one_day))
    )
    return combined_df.select(relative_day.alias("relative_day"), "*")


def departure_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count flights per airport and day, including empty days, to find gaps in the history."""
    return coverage.flights_per_day(read_table(spark, tables, "departures"))


def weather_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count observations per airport and hour, to find missing or duplicate hours."""
    return coverage.observations_per_hour(read_table(spark, tables, "weather"))


def weather_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """List ranges of missing weather hours with affected flight counts, to plan a refetch."""
    return coverage.missing_hours(*read_tables(spark, tables, "departures", "weather"))


def load_freshness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report load coverage and the freshness of the four stored tables per airport."""
    table_names = ("departures", "weather", "departures_to_test", "weather_predict")
    return audits.table_coverage(*read_tables(spark, tables, *table_names))


def weather_join_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count training flights that match zero or multiple weather rows, per airport and day."""
    return audits.weather_match_counts(
        *read_tables(spark, tables, "departures", "weather")
    )


def schedule_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile scheduled days that are due to be purged against their actuals.

    A single spurious departure purges the whole day's schedule, which appears here as a low
    ``matched_share``.
    """
    schedule_df = read_table(spark, tables, "departures_to_test")
    departures_df = read_table(
        spark, tables, "departures", days=distinct_days(schedule_df, "date")
    )
    return audits.reconcile_schedule_with_actuals(schedule_df, departures_df)


def forecast_accuracy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure forecast error per airport for each numeric weather reading used by the model."""
    forecast_df = read_table(spark, tables, "weather_predict")
    weather_df = read_table(
        spark, tables, "weather", days=distinct_days(forecast_df, "datetime")
    )
    reading_cols = [name for name in MODEL_READINGS if name in NUMERIC_READINGS]
    return pairwise_errors(forecast_df, weather_df, reading_cols)


def approx_distinct_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each airport's distinct carriers, destinations, flight codes and hours."""
    return (
        read_table(spark, tables, "departures")
        .groupBy("origin")
        .agg(
            count("*").alias("flights"),
            estimate_distinct_count("carrier_code").alias("carriers"),
            estimate_distinct_count("destination_airport").alias("destinations"),
            estimate_distinct_count("carrier_code", "flight").alias("flight_codes"),
            estimate_distinct_count("datetime_round").alias("scheduled_hours"),
        )
    )
