"""Training, forecast and backtest jobs for the mean baseline, which every model must outperform."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatehold.models import baseline
from gatehold.operators.joins import weighted_history
from gatehold.plans import daily_sums
from gatehold.plans.steps import read_history, read_schedule_and_forecast
from gatehold.schemas import DOUBLE, FLIGHT, schema
from gatehold.sources.exports import export
from gatehold.sources.inputs import Tables, read_table, stored_table
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse

MEAN_PREDICTIONS = Layout(
    "mean_predictions", schema(FLIGHT, prediction=DOUBLE), format="csv", header=False
)


def mean_baseline_forecast(
    spark: SparkSession, tables: Tables, warehouse: str | None = None
) -> DataFrame:
    """Fit the mean delay, update it with the last day, and predict it for each scheduled flight."""
    store = Warehouse(spark, warehouse)
    batches = baseline.daily_batches(weighted_history(*read_history(spark, tables)))
    _, model = baseline.train_then_add_last_day(baseline.in_order(batches))
    store.save_model("mean", model)
    forecast = model.forecast(*read_schedule_and_forecast(spark, tables)).select(
        *MEAN_PREDICTIONS.schema.names
    )
    export(forecast, store.root, MEAN_PREDICTIONS)
    return forecast


def mean_retrain(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    since: dt.date | None = None,
) -> DataFrame:
    """Update the baseline's stored daily sums and return its cumulative state after each day.

    Warehouse inputs are read incrementally: only days changed since the last run, regardless of
    age. Other inputs have no change tracking, so the stored sums are overwritten for every input
    date, or every one from ``since`` onward. Reprocessing a day therefore never double-counts it.
    """
    state_table = Warehouse(spark, warehouse).table(daily_sums.MEAN_BATCHES)
    source_tables = [
        stored_table(spark, tables, name) for name in ("departures", "weather")
    ]
    if all(source_tables):
        return baseline.running_state(
            daily_sums.follow_history(state_table, *source_tables)
        )
    departures, weather = read_history(spark, tables)
    if since and state_table.exists():
        departures = departures.filter(col("date") >= since)
        first_hour = departures.agg(F.min("datetime_round")).scalar()
        weather = weather.filter(col("datetime") >= first_hour)
    new_batches = baseline.daily_batches(weighted_history(departures, weather))
    unchanged_batches = state_table.read().join(
        departures.select("date").distinct(), "date", "left_anti"
    )
    return baseline.running_state(
        state_table.overwrite(unchanged_batches.unionByName(new_batches))
    )


def retrain_airport_means(
    spark: SparkSession, tables: Tables, warehouse: str | None = None
) -> DataFrame:
    """Sync each airport's stored daily sums with the departures and return its running means.

    For departures stored in a warehouse, only changed days are read, whichever load wrote them.
    """
    state_table = Warehouse(spark, warehouse).table(daily_sums.AIRPORT_BATCHES)
    if departures := stored_table(spark, tables, "departures"):
        sums = daily_sums.follow_departures(state_table, departures)
    else:
        sums = state_table.overwrite(
            daily_sums.airport_batches(read_table(spark, tables, "departures"))
        )
    return baseline.running_state(sums, "origin")


def baseline_backtest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backtest each airport's baseline with daily retraining and compute each day's error."""
    return baseline.backtest(weighted_history(*read_history(spark, tables)))
