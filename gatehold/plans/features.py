"""Feature engineering jobs that turn stored flights into model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from gatehold.models.training_set import TrainingSet
from gatehold.operators import codebook
from gatehold.operators.census import FlightProfile
from gatehold.operators.features import build_raw_features, build_schedule_matrix
from gatehold.operators.joins import labelled, with_weather
from gatehold.plans.steps import read_history, read_schedule_and_forecast
from gatehold.schemas import FLIGHT
from gatehold.sources.inputs import Tables, input_versions
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse

CATEGORY_CODES = Layout("category_codes", codebook.CODEBOOK_SCHEMA)


def join_hourly_weather(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each labelled departure to the weather observed in its scheduled hour."""
    departures, weather = read_history(spark, tables)
    return with_weather(labelled(departures), weather)


def join_schedule_forecast(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each scheduled flight to the forecast for its scheduled hour."""
    return with_weather(*read_schedule_and_forecast(spark, tables))


def training_features(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the training features in readable form, before categorical encoding."""
    departures, weather = read_history(spark, tables)
    return build_raw_features(labelled(departures), weather).drop("datetime_round")


def category_codes(
    spark: SparkSession, tables: Tables, warehouse: str | None = None
) -> DataFrame:
    """Assign a numeric code to each categorical value in the history, and save the codebook."""
    versions = input_versions(spark, tables, "departures", "weather")
    encoder = codebook.CodeBook.fit(_training_categories(spark, tables))
    return (
        Warehouse(spark, warehouse)
        .table(CATEGORY_CODES)
        .overwrite(encoder.codes, notes=versions)
    )


def training_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the 22 numeric features and both labels, with the latest day held out."""
    return TrainingSet(*read_history(spark, tables)).matrix


def scoring_matrix(
    spark: SparkSession, tables: Tables, warehouse: str | None = None
) -> DataFrame:
    """Build the 22 features from the schedule and forecast, using the codebook fitted on history.

    No history is read if ``category_codes`` has saved the codebook since the history last changed.
    """
    codes_table = Warehouse(spark, warehouse).table(CATEGORY_CODES)
    if codes_table.notes and codes_table.notes == input_versions(
        spark, tables, "departures", "weather"
    ):
        encoder = codebook.CodeBook.of(codes_table.read())
    else:
        encoder = codebook.CodeBook.fit(_training_categories(spark, tables))
    return build_schedule_matrix(
        *read_schedule_and_forecast(spark, tables), encoder
    ).select(*FLIGHT.names, "features")


def unseen_categories(spark: SparkSession, tables: Tables) -> DataFrame:
    """List categorical values in the schedule and forecast that are not in the training data."""
    scoring_features = build_raw_features(*read_schedule_and_forecast(spark, tables))
    return (
        codebook.unpivot_text_features(
            scoring_features, codebook.TEXT_FEATURES, keep=["origin"]
        )
        .groupBy("feature", "value")
        .agg(count("*").alias("flights"), count_distinct("origin").alias("airports"))
        .join(_training_categories(spark, tables), ["feature", "value"], "left_anti")
    )


def _training_categories(spark: SparkSession, tables: Tables) -> DataFrame:
    return FlightProfile(*read_history(spark, tables)).values()
