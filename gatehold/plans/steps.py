"""Pipeline steps shared by multiple jobs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatehold.operators.joins import match_actuals
from gatehold.operators.metrics import unpivot_metrics
from gatehold.operators.rejects import (
    filter_accepted,
    nullify_unless_rejected,
    filter_rejected,
)
from gatehold.operators.shaping import distinct_days
from gatehold.runtime import cached, spread
from gatehold.schemas import INPUT_TABLES
from gatehold.sources.inputs import Tables, read_table, read_tables
from gatehold.sources.layouts import LINEAGE, METRIC_HISTORY
from gatehold.sources.table import Layout, Part, Table
from gatehold.sources.warehouse import Warehouse


def read_history(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    """Read the historical departures and observed weather tables."""
    return read_tables(spark, tables, "departures", "weather")


def read_schedule_and_forecast(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    """Read the flight schedule and weather forecast tables."""
    return read_tables(spark, tables, "departures_to_test", "weather_predict")


def read_raw(spark: SparkSession, tables: Tables, table_name: str) -> DataFrame:
    """Read a raw text table, repartitioning by file and line if needed to parse on all cores."""
    columns = INPUT_TABLES[table_name].names
    partition_keys = [columns[0], "line_no"] if "line_no" in columns else columns[:1]
    return spread(read_table(spark, tables, table_name), *partition_keys)


def replace_rejects(
    judged: DataFrame, quarantine: Table, sources: Collection[str] | None = None
) -> None:
    """Quarantine rejected rows, overwriting earlier rejects from the same sources."""
    quarantine.write(
        filter_rejected(judged), replacing=quarantine.parts(sources=sources)
    )


def append_new_rejects(judged: DataFrame, quarantine: Table) -> None:
    """Append rejected rows that are not already quarantined, keeping all existing rows."""
    rejected_df = quarantine.layout.conform(filter_rejected(judged))
    quarantine.write(
        rejected_df.exceptAll(quarantine.read()) if quarantine.parts() else rejected_df
    )


@contextmanager
def screened(
    judged: DataFrame,
    quarantine: Table,
    sources: Collection[str] | None = None,
    *,
    keep_earlier: bool = False,
) -> Iterator[DataFrame]:
    """Quarantine rejected rows and yield accepted rows, caching the input to parse it only once."""
    with cached(nullify_unless_rejected(judged, "line")) as cached_df:
        if keep_earlier:
            append_new_rejects(cached_df, quarantine)
        else:
            replace_rejects(cached_df, quarantine, sources)
        yield filter_accepted(cached_df)


def with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", lit(source))


def read_without_lineage(
    table: Table, partitions: Collection[Part] | None = None
) -> DataFrame:
    """Read a flight or weather table, or selected partitions, without the lineage columns."""
    return table.read(partitions).drop(*LINEAGE.names)


def purge(
    planned_table: Table, store: Warehouse, actuals_layout: Layout, tables: Tables
) -> None:
    """Delete schedule or forecast rows that have actuals for the same airport and date or time.

    Scans actuals only for the days in ``planned_table`` and rewrites only days with deleted rows.
    """
    time_col = planned_table.layout.day_column
    actuals_df = store.known_rows(actuals_layout, tables, planned_table.days()).select(
        "origin", time_col
    )
    planned_keys_df = planned_table.read().select("origin", time_col).distinct()
    affected_days = distinct_days(
        match_actuals(planned_keys_df, actuals_df, time_col, "left_semi"), time_col
    )
    if affected_days:
        partitions = planned_table.parts(days=affected_days)
        planned_table.write(
            match_actuals(
                planned_table.read(partitions), actuals_df, time_col, "left_anti"
            ),
            replacing=partitions,
        )


def log_metrics(store: Warehouse, run_metrics_df: DataFrame) -> DataFrame:
    """Upsert error metrics by model and run date, and return the full metric history."""
    history_table = store.table(METRIC_HISTORY)
    other_runs_df = history_table.read().join(
        run_metrics_df, ["model", "run_date"], "left_anti"
    )
    return history_table.overwrite(
        other_runs_df.unionByName(unpivot_metrics(run_metrics_df))
    )


def collect_metrics(metrics_df: DataFrame, prefix: str = "") -> dict:
    """Collect a single-row aggregate into a dict for reporting."""
    return {prefix + name: value for name, value in metrics_df.first().asDict().items()}
