"""Streaming jobs that update warehouse tables as staged files and weather payloads arrive.

A redelivered file must retract rows that are already stored, which no built-in streaming operator
supports, so each micro-batch overwrites the few partitions it affects. ``source`` is derived from
the file name, so the previous delivery's rows can be located without a scan. Batch writes are
idempotent, so Spark's replay after a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatehold import schemas
from gatehold.models.baseline import running_state
from gatehold.operators.flight_files import judge_staged_files
from gatehold.operators.joins import labelled, match_actuals, with_weather
from gatehold.operators.rejects import filter_accepted, nullify_unless_rejected
from gatehold.operators.revisions import DELIVERY_KEY, upsert_latest
from gatehold.operators.shaping import as_lookup
from gatehold.operators.weather_files import payload_weather
from gatehold.plans.daily_sums import AIRPORT_BATCHES, follow_departures
from gatehold.plans.steps import (
    read_without_lineage,
    with_source,
    purge,
    replace_rejects,
)
from gatehold.plans.upkeep import merge_actuals
from gatehold.runtime import cached, spread
from gatehold.schemas import LONG, TEXT, TOMORROW, YESTERDAY, schema
from gatehold.sources import layouts
from gatehold.sources.inputs import Tables, stream_table
from gatehold.sources.table import Layout, Table
from gatehold.sources.warehouse import Warehouse
from gatehold.streaming.runner import run_available_now

FLIGHTS_WITH_WEATHER = Layout(
    "flights_with_weather", schema(schemas.DEPARTURES, schemas.OBSERVATION), "date"
)


@dataclass(frozen=True)
class _FeedSpec:
    """The landing table, parser and target tables for flight or weather deliveries."""

    landed: str
    id_column: str
    judge: Callable[[DataFrame], DataFrame]
    actuals: Layout
    planned: Layout

    @property
    def moment(self) -> str:
        return self.actuals.day_column

    @property
    def receipts(self) -> Layout:
        """Layout of the delivery coverage log, the only record of purged and replaced rows."""
        time_field = {self.moment: self.actuals.schema[self.moment].dataType}
        columns = schema(
            feed=TEXT, origin=TEXT, source=TEXT, delivery=TEXT, landing_id=LONG
        )
        return Layout(
            f"receipts/{self.landed}", schema(columns, **time_field), self.moment
        )


_FLIGHTS = _FeedSpec(
    "staged_flights",
    "file_id",
    judge_staged_files,
    layouts.DEPARTURES,
    layouts.SCHEDULE,
)
_WEATHER = _FeedSpec(
    "weather_payloads", "payload_id", payload_weather, layouts.WEATHER, layouts.FORECAST
)


def stream_actual_flights(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert staged actuals into departures; a redelivered file replaces the previous version."""
    store = Warehouse(spark, warehouse)
    actuals_df = _load_actuals(
        _FLIGHTS, store, tables, "stream_actual_flights", files_per_batch
    )
    return actuals_df.selectExpr(
        "landing_id AS file_id", "line_no", *schemas.DEPARTURES.names
    )


def stream_observed_weather(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert observations into the weather table; a retry replaces the previous payload."""
    store = Warehouse(spark, warehouse)
    actuals_df = _load_actuals(
        _WEATHER, store, tables, "stream_observed_weather", files_per_batch
    )
    return actuals_df.selectExpr(
        "landing_id AS payload_id", "line_no", *schemas.WEATHER.names
    )


def stream_roll_schedule(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert staged schedules and remove days that already have actuals."""
    store = Warehouse(spark, warehouse)
    return _roll_forward(
        _FLIGHTS, store, tables, "stream_roll_schedule", files_per_batch
    )


def stream_roll_forecast(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new forecasts and remove hours that already have observations."""
    store = Warehouse(spark, warehouse)
    return _roll_forward(
        _WEATHER, store, tables, "stream_roll_forecast", files_per_batch
    )


def stream_flights_with_weather(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally join labelled flights to weather, regardless of arrival order.

    Both inputs are stored as tables, and the join is recomputed for days on which either changed.
    """
    job = "stream_flights_with_weather"
    store = Warehouse(spark, warehouse)
    target = store.table(FLIGHTS_WITH_WEATHER).create()
    inputs = {
        kind: store.table(
            replace(kind.actuals, name=f"join_inputs/{kind.actuals.name}")
        )
        for kind in (_FLIGHTS, _WEATHER)
    }

    def process_batch(batch: DataFrame, number: int) -> None:
        days = set()
        for kind, table in inputs.items():
            input_df = batch.filter(col(kind.id_column).isNotNull())
            with _validated_batch(
                kind, input_df, number, store, f"{job}/{kind.landed}"
            ) as valid_df:
                _upsert(table, valid_df)
            days |= table.days_changed_since(target.notes.get(kind.landed, 0))
        flights, weather = (
            read_without_lineage(table, table.parts(days=days))
            for table in inputs.values()
        )
        target.write(
            with_weather(labelled(flights), weather),
            replacing=target.parts(days=days),
            notes={kind.landed: table.version for kind, table in inputs.items()},
        )

    files, payloads = (
        stream_table(spark, tables, kind.landed, files_per_batch) for kind in inputs
    )
    stream = files.unionByName(payloads, allowMissingColumns=True).filter(
        col("feed") == YESTERDAY
    )
    run_available_now(stream.writeStream.foreachBatch(process_batch), store, job)
    return target.read()


def retrain_on_loads(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge staged actuals as they arrive and incrementally update each airport's mean delay.

    Daily sums are recomputed for the days a load changed, so superseded delays no longer count.
    """
    job = "retrain_on_loads"
    store = Warehouse(spark, warehouse)
    departures = store.seeded(layouts.DEPARTURES, tables)
    state = store.table(AIRPORT_BATCHES)
    follow_departures(state, departures)

    def process_batch(batch: DataFrame, number: int) -> None:
        with _validated_batch(_FLIGHTS, batch, number, store, job) as valid_df:
            merge_actuals(departures, valid_df)
        follow_departures(state, departures)

    stream = stream_table(spark, tables, _FLIGHTS.landed, files_per_batch)
    run_available_now(
        stream.filter(col("feed") == YESTERDAY).writeStream.foreachBatch(process_batch),
        store,
        job,
    )
    return running_state(state.read(), "origin")


def _load_actuals(
    kind: _FeedSpec,
    store: Warehouse,
    tables: Tables,
    job: str,
    files_per_batch: int | None,
) -> DataFrame:
    table = store.table(kind.actuals).create()

    def process_batch(batch: DataFrame, number: int) -> None:
        with _validated_batch(kind, batch, number, store, job) as valid_df:
            _upsert(table, valid_df)

    stream = stream_table(store.spark, tables, kind.landed, files_per_batch)
    run_available_now(
        stream.filter(col("feed") == YESTERDAY).writeStream.foreachBatch(process_batch),
        store,
        job,
    )
    return table.read()


def _roll_forward(
    kind: _FeedSpec,
    store: Warehouse,
    tables: Tables,
    job: str,
    files_per_batch: int | None,
) -> DataFrame:
    planned = store.seeded(kind.planned, tables)
    receipts = store.table(kind.receipts)
    purge(planned, store, kind.actuals, tables)
    feed = col("feed")
    join_keys = ["origin", kind.moment]

    def process_batch(batch: DataFrame, number: int) -> None:
        with _validated_batch(kind, batch, number, store, job) as valid_df:
            receipt_parts = receipts.write(
                valid_df.select(*receipts.layout.schema.names).distinct()
            )
            days = {part.day for part in receipt_parts}
            sources = {part.source for part in receipt_parts}
            affected_parts = {
                *planned.parts(days=days),
                *planned.parts(sources=sources),
            }
            attempts = receipts.read(receipts.parts(sources=sources)).filter(
                feed == TOMORROW
            )
            latest_df = _keep_latest_attempts(
                planned.read(affected_parts),
                valid_df.filter(feed == TOMORROW),
                attempts,
            )
            reported_df = receipts.read(receipts.parts(days=days)).filter(
                feed == YESTERDAY
            )
            existing_df = store.known_rows(kind.actuals, tables, days)
            actuals_df = reported_df.select(*join_keys).union(
                existing_df.select(*join_keys)
            )
            planned.write(
                match_actuals(latest_df, actuals_df, kind.moment, "left_anti"),
                replacing=affected_parts,
            )

    stream = stream_table(store.spark, tables, kind.landed, files_per_batch)
    filtered_stream = stream.filter(feed.isin(YESTERDAY, TOMORROW))
    run_available_now(
        filtered_stream.writeStream.foreachBatch(process_batch), store, job
    )
    return read_without_lineage(planned)


@contextmanager
def _validated_batch(
    kind: _FeedSpec, batch: DataFrame, number: int, store: Warehouse, job: str
) -> Iterator[DataFrame]:
    """Quarantine a batch's rejected rows under its batch ID and yield the valid rows."""
    source = f"batch-{number}"
    with cached(
        nullify_unless_rejected(kind.judge(spread(batch, kind.id_column)), "line")
    ) as parsed_df:
        replace_rejects(with_source(parsed_df, source), store.quarantine(job), [source])
        yield filter_accepted(parsed_df)


def _upsert(table: Table, incoming_df: DataFrame) -> None:
    # Safe to collect: there is about one source per calendar day.
    sources = {
        source for (source,) in incoming_df.select("source").distinct().collect()
    }
    if sources:
        affected_parts = table.parts(sources=sources)
        table.write(
            upsert_latest(table.read(affected_parts), incoming_df),
            replacing=affected_parts,
        )


def _keep_latest_attempts(
    existing_df: DataFrame, incoming_df: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Merge existing and incoming rows, dropping deliveries superseded in ``attempts``."""
    incoming_ids = as_lookup(incoming_df.select("landing_id").distinct())
    merged_df = existing_df.join(incoming_ids, "landing_id", "left_anti").unionByName(
        incoming_df.select(*existing_df.columns)
    )
    latest_ids = attempts.groupBy(*DELIVERY_KEY).agg(
        F.max("landing_id").alias("newest")
    )
    return (
        merged_df.join(as_lookup(latest_ids), list(DELIVERY_KEY), "left")
        .filter(col("newest").isNull() | (col("landing_id") >= col("newest")))
        .drop("newest")
    )
