"""Parse hourly weather from exports and weather API responses, each using its own header.

Intermediate steps hold the readings in a single array column, ``values``, in the order of
``RAW_WEATHER_COLUMNS``. This keeps the query plan small; named columns are extracted at the end.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    split,
    transform,
    when,
)

from gatehold.functions.delimited import split_csv_fields, field_value
from gatehold.functions.numbers import reading_or_zero
from gatehold.functions.times import day_label, parse_iso_timestamp
from gatehold.operators.lines import explode_body_lines, filter_data_lines
from gatehold.operators.rejects import REJECT_REASON, judge
from gatehold.operators.shaping import with_pushdown_barrier
from gatehold.schemas import (
    NUMERIC_READINGS,
    RAW_WEATHER_COLUMNS,
    READINGS,
    TEXT_READINGS,
)


def validate_weather_exports(exports: DataFrame) -> DataFrame:
    """Validate each data line of the weather exports and align it with its file's header."""
    lines = exports.withColumnRenamed("file_id", "landing_id")
    headers = lines.filter(col("line_no") == 0).selectExpr(
        "landing_id", "line AS header"
    )
    data_lines = filter_data_lines(
        lines.join(_parse_header(headers), "landing_id", "left")
    )
    return _align_to_header(judge(data_lines, no_header=col("width").isNull()))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Explode weather API responses into validated, header-aligned lines with lineage columns.

    An invalid response produces a single rejected row, for its first line.
    """
    first_line = regexp_extract("body", r"\A((?:[^\r\n]++|\r(?!\n))*+)", 1)
    responses = payloads.select(
        col("payload_id").alias("landing_id"),
        "origin",
        "feed",
        "request_date",
        day_label(col("request_date")).alias("delivery"),
        response_source().alias("source"),
        "body",
        first_line.alias("header"),
    )
    validated_df = judge(
        _parse_header(responses),
        no_datetime_column=col("positions")[RAW_WEATHER_COLUMNS.index("datetime")] < 0,
        no_hours=~col("body").rlike(r"\n(?!\r?\n|\z)"),
    )
    is_header = col("line_no") == 0
    lines = explode_body_lines(validated_df).filter(
        when(col(REJECT_REASON).isNull(), ~is_header & (col("line") != "")).otherwise(
            is_header
        )
    )
    return _align_to_header(lines)


def response_source() -> Column:
    """Build the source label shared by all responses with the same ``request_date``."""
    return concat(lit("answers-"), day_label(col("request_date")))


def with_raw_columns(
    aligned_df: DataFrame, column_names: Iterable[str] = READINGS
) -> DataFrame:
    """Add the named raw columns as unvalidated strings."""
    return aligned_df.selectExpr(
        "*", *(f"{_raw_column_expr(name)} AS {name}" for name in column_names)
    )


def with_datetime(aligned_df: DataFrame) -> DataFrame:
    """Parse ``datetime`` as a timestamp, and reject rows where it is missing or invalid."""
    parsed_df = with_pushdown_barrier(
        aligned_df, datetime=parse_iso_timestamp(expr(_raw_column_expr("datetime")))
    )
    return judge(parsed_df, datetime=col("datetime").isNull())


def with_typed_readings(aligned_df: DataFrame, *, signed: bool = True) -> DataFrame:
    """Cast the readings to their schema types, and reject rows with an unparseable number."""
    raw_readings = raw_numeric_readings()
    parsed_df = with_pushdown_barrier(
        aligned_df,
        numbers=transform(
            raw_readings, lambda raw: reading_or_zero(raw, signed=signed)
        ),
    )
    cast_failed = array_size(array_compact("numbers")) < array_size(
        array_compact(raw_readings)
    )
    numeric_exprs = (
        f"numbers[{index}] AS {name}" for index, name in enumerate(NUMERIC_READINGS)
    )
    typed_df = (
        judge(parsed_df, reading=cast_failed)
        .selectExpr("*", *numeric_exprs)
        .drop("numbers")
    )
    return with_raw_columns(typed_df, TEXT_READINGS)


def extract_raw_payload_readings(payloads: DataFrame) -> DataFrame:
    """Return response lines with reject reasons, leaving ``datetime`` and readings as raw text."""
    return with_raw_columns(validate_payloads(payloads), ("datetime", *READINGS)).drop(
        "values"
    )


def payload_weather(payloads: DataFrame, *, signed: bool = True) -> DataFrame:
    """Return response lines with reject reasons, cast to the weather schema."""
    timestamped_df = with_datetime(validate_payloads(payloads))
    return with_typed_readings(timestamped_df, signed=signed).drop("values")


def raw_numeric_readings() -> Column:
    """Return an aligned line's ``NUMERIC_READINGS`` as an array of raw strings."""
    return expr(f"array({', '.join(map(_raw_column_expr, NUMERIC_READINGS))})")


def _raw_column_expr(name: str) -> str:
    return f"`values`[{RAW_WEATHER_COLUMNS.index(name)}]"


def _parse_header(files: DataFrame) -> DataFrame:
    """Validate ``header`` and replace it with its ``width`` and the raw columns' ``positions``."""
    header_names = col("names")
    known_names = split(lit(",".join(RAW_WEATHER_COLUMNS)), ",")
    validated_df = judge(
        with_pushdown_barrier(files, names=split_csv_fields(col("header"))),
        no_header=coalesce("header", lit("")) == "",
        malformed_header=header_names.isNull(),
        repeated_column=array_size(array_distinct(header_names))
        < array_size(header_names),
    )
    positions = transform(
        known_names, lambda name: array_position(header_names, name).cast("int") - 1
    )
    return validated_df.withColumns(
        {"width": array_size(header_names), "positions": positions}
    ).drop("header", "names")


def _align_to_header(lines: DataFrame) -> DataFrame:
    """Reorder each line's fields into ``values``, rejecting lines that do not match the header."""
    parsed_df = with_pushdown_barrier(lines, fields=split_csv_fields(col("line")))
    validated_df = judge(
        parsed_df, malformed=~array_size("fields").eqNullSafe(col("width"))
    )
    values = transform(
        "positions", lambda position: field_value(get("fields", position))
    )
    return with_pushdown_barrier(validated_df, values=values).drop(
        "fields", "positions", "width"
    )
