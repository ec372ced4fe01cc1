"""Jobs for each stage of extracting data from raw HTML pages and weather API responses."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.operators import audits, pages, weather_files
from gatehold.operators.rejects import REJECT_REASON, filter_accepted
from gatehold.plans.steps import with_source, read_raw, screened
from gatehold.schemas import OBSERVATION
from gatehold.sources.inputs import Tables
from gatehold.sources.table import Layout
from gatehold.sources.warehouse import Warehouse


def extract_flight_links(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the flight links from every raw departure board, including refetched boards."""
    return pages.board_links(read_raw(spark, tables, "listing_pages"))


def extract_page_fields(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the five unparsed text fields from every raw detail page."""
    fields = pages.page_fields(read_raw(spark, tables, "flight_pages"))
    return fields.select("page_id", *pages.FIELD_CLASSES)


def parse_flight_pages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse every raw detail page into a flight, or a reject reason naming the invalid field."""
    flights = pages.parse_pages(read_raw(spark, tables, "flight_pages"))
    return flights.select("page_id", *pages.FLIGHT_VALUES, REJECT_REASON)


def flights_from_pages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve every link on the latest boards to its parsed flight or a reject reason."""
    boards = read_raw(spark, tables, "listing_pages")
    return pages.linked_flights(boards, read_raw(spark, tables, "flight_pages"))


def weather_from_payloads(
    spark: SparkSession, tables: Tables, warehouse: str | None = None
) -> DataFrame:
    """Explode every raw weather response into hourly rows of unvalidated strings."""
    validated_df = weather_files.extract_raw_payload_readings(
        read_raw(spark, tables, "weather_payloads")
    )
    return _store_and_quarantine_hours(
        validated_df, Warehouse(spark, warehouse), "weather_from_payloads"
    )


def conform_weather(
    spark: SparkSession,
    tables: Tables,
    warehouse: str | None = None,
    *,
    signed: bool = True
) -> DataFrame:
    """Cast each response's hourly readings: empty values become null, non-numeric ones zero.

    If ``signed`` is false, negative readings are stored as zero, matching tables loaded unsigned.
    """
    payloads = read_raw(spark, tables, "weather_payloads")
    validated_df = weather_files.payload_weather(payloads, signed=signed)
    return _store_and_quarantine_hours(
        validated_df, Warehouse(spark, warehouse), "conform_weather"
    )


def weather_coercion_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count missing, non-numeric, unparseable and negative raw values per airport and reading."""
    lines = weather_files.validate_payloads(read_raw(spark, tables, "weather_payloads"))
    return audits.coercion_counts(filter_accepted(lines))


def _store_and_quarantine_hours(
    validated_df: DataFrame, store: Warehouse, job: str
) -> DataFrame:
    """Write accepted rows to a table named after the job, and quarantine rejected rows."""
    columns = ("line_no", "origin", "feed", "request_date", *OBSERVATION.names)
    with screened(
        with_source(validated_df, "answers"), store.quarantine(job)
    ) as accepted_df:
        hourly_df = accepted_df.selectExpr("landing_id AS payload_id", *columns)
        return store.table(Layout(job, hourly_df.schema)).overwrite(hourly_df)
