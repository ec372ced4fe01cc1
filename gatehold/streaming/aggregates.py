"""Streaming aggregations that keep running sums and counts in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gatehold.functions.delays import clipped
from gatehold.operators import metrics
from gatehold.operators.joins import filter_dated, labelled
from gatehold.runtime import cached
from gatehold.schemas import DATE, DOUBLE, LONG, TEXT, schema
from gatehold.sources.inputs import Tables, stream_table
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse
from gatehold.streaming.runner import run_available_now, session_with_state_partitions

AIRPORT_MEANS = Layout(
    "airport_means",
    schema(
        origin=TEXT,
        total_sum=LONG,
        total_rows=LONG,
        mean_delay=DOUBLE,
        latest_date=DATE,
    ),
)
DAILY_ERRORS = Layout(
    "daily_errors", schema(model=TEXT, date=DATE, flights=LONG, mae=DOUBLE, rmse=DOUBLE)
)

# Rows are pre-aggregated before the shuffle, so state is a few values per airport or per model and
# day. On a large cluster, one state store per shuffle partition would only add commit overhead.
_STATE_PARTITIONS = 8


def stream_mean_state(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int = _STATE_PARTITIONS,
) -> DataFrame:
    """Incrementally update each airport's baseline mean delay as departures arrive."""
    session = session_with_state_partitions(spark, state_partitions)
    means_df = (
        labelled(stream_table(session, tables, "departures", files_per_batch))
        .groupBy("origin")
        .agg(
            F.sum(clipped(col("delay"))).alias("total_sum"),
            count("*").alias("total_rows"),
            F.max("date").alias("latest_date"),
        )
        .withColumn("mean_delay", col("total_sum") / col("total_rows"))
    )
    store = Warehouse(spark, warehouse)
    return _upsert_aggregate(
        means_df, ["origin"], store, AIRPORT_MEANS, "stream_mean_state"
    )


def stream_model_errors(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int = _STATE_PARTITIONS,
) -> DataFrame:
    """Incrementally update error metrics per model and flight date as scored flights arrive."""
    session = session_with_state_partitions(spark, state_partitions)
    scores_df = filter_dated(
        stream_table(session, tables, "scored_flights", files_per_batch)
    )
    keys = ["model", "date"]
    store = Warehouse(spark, warehouse)
    metrics_df = metrics.compute_error_metrics(scores_df, *keys)
    return _upsert_aggregate(
        metrics_df, keys, store, DAILY_ERRORS, "stream_model_errors"
    )


def _upsert_aggregate(
    aggregate_df: DataFrame, keys: list[str], store: Warehouse, layout: Layout, job: str
) -> DataFrame:
    """Sync a table with a streaming aggregate by upserting each micro-batch on ``keys``."""
    table = store.table(layout).create()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            table.overwrite(
                table.read().join(updates_df, keys, "left_anti").unionByName(updates_df)
            )

    writer = aggregate_df.select(*layout.schema.names).writeStream.outputMode("update")
    run_available_now(writer.foreachBatch(upsert_batch), store, job)
    return table.read()
