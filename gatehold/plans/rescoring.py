"""Scoring a schedule with a previously fitted model."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatehold.models.training_set import TrainingSet
from gatehold.models.trees import Boosting, TreeModel
from gatehold.operators.revisions import upsert_weather_hours
from gatehold.operators.weather_files import payload_weather
from gatehold.plans.steps import (
    read_history,
    read_schedule_and_forecast,
    read_raw,
    screened,
)
from gatehold.runtime import checkpointed, create_local_df
from gatehold.schemas import DOUBLE, DOUBLES, FLIGHT, TEXT, TODAY, TOMORROW, schema
from gatehold.sources.exports import export
from gatehold.sources.inputs import Tables
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse

_SCORES = schema(FLIGHT, features=DOUBLES, prediction=DOUBLE)


def rescore_on_new_forecast(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Score the schedule with the stored forecast, then again with new weather payloads upserted.

    Both runs load the warehouse's boosted model, which is fitted first only if none is saved.
    """
    job = "rescore_on_new_forecast"
    store = Warehouse(spark, warehouse)
    if (model_path := boosted_model_path(store, tables, "boosted", settings)) is None:
        return create_local_df(spark, schema(schema(forecast=TEXT), _SCORES))
    schedule_df, stored_forecast_df = read_schedule_and_forecast(spark, tables)

    def score_with_forecast(name: str, forecast: DataFrame) -> DataFrame:
        scores_df = score_schedule(
            model_path, schedule_df, forecast, f"{store.root}/rescored/{name}"
        )
        return scores_df.select(lit(name).alias("forecast"), "*")

    payloads_df = read_raw(spark, tables, "weather_payloads").filter(
        col("feed").isin(TODAY, TOMORROW)
    )
    with screened(
        payload_weather(payloads_df), store.quarantine(job), keep_earlier=True
    ) as updates_df:
        return score_with_forecast("stored", stored_forecast_df).union(
            score_with_forecast(
                "fresh", upsert_weather_hours(stored_forecast_df, updates_df)
            )
        )


def score_schedule(
    model: str, schedule_df: DataFrame, forecast: DataFrame, output: str
) -> DataFrame:
    """Score with the model saved at ``model`` and write CSV predictions to the ``output`` folder.

    Does not read historical data or fit a model.
    """
    tree_model = TreeModel.load(schedule_df.sparkSession, model)
    scores_df = checkpointed(
        tree_model.forecast(schedule_df, forecast).select(*_SCORES.names)
    )
    root, _, name = output.rstrip("/").rpartition("/")
    export(
        scores_df,
        root or ".",
        Layout(name, schema(FLIGHT, prediction=DOUBLE), format="csv"),
    )
    return scores_df


def boosted_model_path(
    store: Warehouse, tables: Tables, name: str, settings: Boosting
) -> str | None:
    """Return the path of the named model, fitting and saving it first if needed.

    Returns None if there is no saved model and no training data.
    """
    if store.saved_model(name) is None:
        training_set = TrainingSet(*read_history(store.spark, tables))
        if (
            fitted_model := TreeModel.fit(
                training_set.train, training_set.codebook, settings
            )
        ) is None:
            return None
        store.save_model(name, fitted_model, **asdict(settings))
    return store.saved_model(name)["path"]
