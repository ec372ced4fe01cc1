"""One-off jobs for the historical files: cleaning, initial loads, backfills and audits."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import StructType

from gatehold import schemas
from gatehold.functions.times import combine_date_time
from gatehold.operators import audits, distributions, weather_files
from gatehold.operators.flight_files import (
    HISTORY_START,
    to_departures,
    validate_exports,
    validate_initial_loads,
    judge_staged_files,
)
from gatehold.operators.lines import filter_data_lines, with_parsed_record
from gatehold.operators.rejects import (
    REJECT_REASON,
    filter_accepted,
    deduplicate_accepted,
)
from gatehold.plans.steps import read_without_lineage, with_source, read_raw, screened
from gatehold.schemas import (
    DATE,
    INT,
    LONG,
    READINGS,
    TEXT,
    TIMESTAMP,
    YESTERDAY,
    schema,
)
from gatehold.sources import layouts
from gatehold.sources.exports import export
from gatehold.sources.inputs import Tables, read_table
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import SEEDED, Warehouse

DEPARTURE_HISTORY = Layout(
    "departure_history",
    schema(
        origin=TEXT,
        carrier_code=TEXT,
        flight=INT,
        destination_airport=TEXT,
        scheduled_time=TEXT,
        delay=INT,
        date=DATE,
        datetime=TIMESTAMP,
    ),
    format="csv",
)
WEATHER_HISTORY = Layout(
    "weather_history",
    schema(origin=TEXT, datetime=TIMESTAMP, **dict.fromkeys(READINGS, TEXT)),
    sort_by=("origin", "datetime"),
    format="csv",
)
UNIFIED_DEPARTURES = Layout(
    "unified_departures", schema(schemas.DEPARTURES, copies=LONG)
)

_PREVIEW_ROWS = 10


def clean_departure_history(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    cutoff: dt.date = HISTORY_START,
) -> DataFrame:
    """Merge overlapping departure exports into one CSV history that starts at the cutoff.

    Records are deduplicated on all 17 fields before unused fields are dropped, so two records that
    differ only in tail number are both retained.
    """
    store = Warehouse(spark, warehouse)
    deduped_df = _distinct_exports(spark, tables, cutoff)
    with _validate_and_report_counts(store, "clean_departure_history", deduped_df) as (
        valid_df,
        _,
    ):
        timestamped_df = valid_df.withColumn(
            "datetime", combine_date_time(col("date"), col("scheduled_time"))
        )
        return export(timestamped_df, store.root, DEPARTURE_HISTORY)


def backfill_departures(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    cutoff: dt.date = HISTORY_START,
) -> DataFrame:
    """Overwrite the departures table with the cleaned exports."""
    store = Warehouse(spark, warehouse)
    table = store.table(layouts.DEPARTURES)
    deduped_df = _distinct_exports(spark, tables, cutoff)
    with _validate_and_report_counts(store, "backfill_departures", deduped_df) as (
        valid_df,
        row_count,
    ):
        table.overwrite(to_departures(valid_df), expected_rows=row_count, notes=SEEDED)
    return read_without_lineage(table)


def clean_weather_history(
    spark: SparkSession, tables: Tables, warehouse: str | None = None
) -> DataFrame:
    """Merge overlapping weather exports into one CSV history, sorted by airport and time."""
    store = Warehouse(spark, warehouse)
    deduped_df = deduplicate_accepted(
        weather_files.with_datetime(_weather_lines(spark, tables))
    )
    with _validate_and_report_counts(store, "clean_weather_history", deduped_df) as (
        valid_df,
        _,
    ):
        return export(
            weather_files.with_raw_columns(valid_df), store.root, WEATHER_HISTORY
        )


def backfill_weather(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    signed: bool = True,
) -> DataFrame:
    """Overwrite the weather table with the cleaned and typed exports."""
    store = Warehouse(spark, warehouse)
    table = store.table(layouts.WEATHER)
    timestamped_df = weather_files.with_datetime(_weather_lines(spark, tables))
    deduped_df = deduplicate_accepted(
        weather_files.with_typed_readings(timestamped_df, signed=signed)
    ).drop("values")
    with _validate_and_report_counts(store, "backfill_weather", deduped_df) as (
        valid_df,
        row_count,
    ):
        table.overwrite(valid_df, expected_rows=row_count, notes=SEEDED)
    return read_without_lineage(table)


def load_departures_if_empty(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    table_name: str = layouts.DEPARTURES.name,
    columns: StructType = schemas.DEPARTURES,
    header: bool = True,
    runs: int = 2,
) -> DataFrame:
    """Create a departures table and populate it from the initial load files if it is empty.

    The write is atomic, so an interrupted load leaves the table empty for the next attempt.
    The load runs ``runs`` times so that the report shows it is idempotent.
    """
    job = "load_departures_if_empty"
    store = Warehouse(spark, warehouse)
    layout = replace(
        layouts.DEPARTURES, name=table_name, schema=schema(columns, layouts.LINEAGE)
    )

    def load_if_empty() -> int:
        table = store.table(layout).create()
        if table.days():
            return 0
        validated_df = validate_initial_loads(
            read_raw(spark, tables, "initial_departures"), header=header
        )
        with screened(
            with_source(validated_df, "first-load"), store.quarantine(job)
        ) as valid_df:
            table.write(valid_df, expected_rows=(row_count := valid_df.count()))
        return row_count

    loaded_counts = [load_if_empty() for _ in range(runs)]
    stored_df = store.table(layout).read().select(*columns.names)
    preview = [row.asDict() for row in stored_df.take(_PREVIEW_ROWS)]
    store.report(job, loaded=loaded_counts, preview=preview)
    return stored_df


def unified_departure_history(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    cutoff: dt.date = HISTORY_START,
) -> DataFrame:
    """Union exports, initial loads, stored rows and daily actuals, and count each distinct row."""
    store = Warehouse(spark, warehouse)
    actuals_df = read_raw(spark, tables, "staged_flights").filter(
        col("feed") == YESTERDAY
    )
    initial_loads_df = validate_initial_loads(
        read_raw(spark, tables, "initial_departures")
    )
    source_dfs = [
        to_departures(_distinct_exports(spark, tables, cutoff)),
        with_source(initial_loads_df, "first-load"),
        with_source(judge_staged_files(actuals_df), "staged"),
    ]
    departure_cols = schemas.DEPARTURES.names
    common_cols = [
        *departure_cols,
        "source",
        "landing_id",
        "line_no",
        "line",
        REJECT_REASON,
    ]
    validated_df = reduce(
        DataFrame.union, (df.select(*common_cols) for df in source_dfs)
    )
    with screened(
        validated_df, store.quarantine("unified_departure_history")
    ) as valid_df:
        combined_df = valid_df.select(*departure_cols).unionByName(
            read_table(spark, tables, "departures")
        )
        deduped_df = combined_df.groupBy(*departure_cols).agg(
            count("*").alias("copies")
        )
        return store.table(UNIFIED_DEPARTURES).overwrite(deduped_df)


def export_row_count_audit(
    spark: SparkSession, tables: Tables, *, cutoff: dt.date = HISTORY_START
) -> DataFrame:
    """Count malformed, duplicate, pre-cutoff, invalid and retained export lines per airport."""
    validated_df = validate_exports(
        read_raw(spark, tables, "departure_exports"), cutoff
    )
    return audits.export_line_counts(
        read_table(spark, tables, "departure_exports"), validated_df
    )


def export_column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile the completeness and inferred type of each raw departure and weather column."""
    lines_df = filter_data_lines(read_raw(spark, tables, "departure_exports"))
    parsed_df = with_parsed_record(lines_df, schemas.EXPORT_FIELDS).filter(
        isnotnull("record")
    )
    flight_profile_df = audits.column_profile(
        parsed_df.selectExpr("origin", "array(record.*) AS values"),
        len(schemas.EXPORT_FIELDS),
    )
    weather_profile_df = audits.column_profile(
        filter_accepted(_weather_lines(spark, tables)), len(schemas.RAW_WEATHER_COLUMNS)
    )
    combined_df = with_source(flight_profile_df, "departures").union(
        with_source(weather_profile_df, "weather")
    )
    return combined_df.select("source", *flight_profile_df.columns)


def long_delay_causes(
    spark: SparkSession, tables: Tables, *, cutoff: dt.date = HISTORY_START
) -> DataFrame:
    """Break down each airport's delay minutes by reported cause, for long and short delays."""
    validated_df = validate_exports(
        read_raw(spark, tables, "departure_exports"), cutoff
    )
    delayed_df = filter_accepted(validated_df).filter("NOT too_old AND delay > 0")
    return distributions.minutes_by_cause(
        delayed_df.select("origin", "record", "delay").distinct()
    )


def _distinct_exports(
    spark: SparkSession, tables: Tables, cutoff: dt.date
) -> DataFrame:
    """Validate and deduplicate exports, filtering out pre-cutoff records before the shuffle."""
    validated_df = validate_exports(
        read_raw(spark, tables, "departure_exports"), cutoff
    )
    return with_source(
        deduplicate_accepted(validated_df.filter("NOT too_old")).drop("record"),
        "exports",
    )


def _weather_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    validated_df = weather_files.validate_weather_exports(
        read_raw(spark, tables, "weather_exports")
    )
    return with_source(validated_df, "exports")


@contextmanager
def _validate_and_report_counts(
    store: Warehouse, job: str, merged: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Quarantine rejects and report row counts before and after deduplication.

    ``merged`` is the output of ``deduplicate_accepted``. Yields the valid rows and their count.
    """
    with screened(merged, store.quarantine(job)) as valid_df:
        total_count, distinct_count = valid_df.agg(F.sum("copies"), count("*")).first()
        store.report(
            job, with_duplicates=total_count or 0, without_duplicates=distinct_count
        )
        yield valid_df, distinct_count
