"""Streaming inference for scheduled flights."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.models.trees import Boosting, TreeModel
from gatehold.plans.rescoring import boosted_model_path
from gatehold.plans.steps import with_source
from gatehold.runtime import create_local_df
from gatehold.schemas import DOUBLE, FLIGHT, TEXT, schema
from gatehold.sources.inputs import Tables, read_table, stream_table
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse
from gatehold.streaming.runner import run_available_now

_PREDICTIONS = schema(FLIGHT, prediction=DOUBLE)
STREAMED_PREDICTIONS = Layout("streamed_predictions", schema(_PREDICTIONS, source=TEXT))


def stream_score_schedule(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    settings: Boosting = Boosting(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming scheduled flights with a saved boosted model and the stored forecast.

    The first run fits the model and saves it with its category encodings; later runs only load it.
    """
    job = "stream_score_schedule"
    store = Warehouse(spark, warehouse)
    if (model_path := boosted_model_path(store, tables, job, settings)) is None:
        return create_local_df(spark, _PREDICTIONS)
    model = TreeModel.load(spark, model_path)
    predictions = store.table(STREAMED_PREDICTIONS).create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = f"batch-{batch_id}"
        scored_df = model.forecast(
            batch_df, read_table(spark, tables, "weather_predict")
        )
        existing_parts = predictions.parts(sources=[source])
        predictions.write(with_source(scored_df, source), replacing=existing_parts)

    schedule = stream_table(spark, tables, "departures_to_test", files_per_batch)
    run_available_now(schedule.writeStream.foreachBatch(process_batch), store, job)
    return predictions.read().drop("source")
