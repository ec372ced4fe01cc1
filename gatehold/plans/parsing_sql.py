"""DuckDB expressions for parsing text formats, shared by the ``_sql`` modules."""

from collections.abc import Callable, Iterable

from gatehold import schemas
from gatehold.schemas import NUMERIC_READINGS, READINGS

FLIGHT_COLUMNS = ", ".join(schemas.FLIGHT.names)
DEPARTURE_COLUMNS = ", ".join(schemas.DEPARTURES.names)
READING_COLUMNS = ", ".join(f'"{name}"' for name in READINGS)
WEATHER_COLUMNS = f"origin, datetime, {READING_COLUMNS}"

_FIELD = '"(?:[^"]|"")*"|[^",]*'


def select_each(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a select list that applies ``build_expr`` to each column and preserves its name."""
    return ", ".join(f'{build_expr(name)} AS "{name}"' for name in columns)


def csv_fields(line_expr: str) -> str:
    """Split a CSV line into unquoted fields (null if empty), or return null if it is malformed."""
    return f"""
        CASE WHEN regexp_full_match({line_expr}, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all({line_expr} || ',', '({_FIELD}),', 1)
        ] END"""


def iso_date(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def iso_timestamp(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({expr}, '.{{10}}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN ({iso_date(f"{expr}[1:10]")}) + TRY_CAST({expr}[12:] AS TIME) END"""


def is_valid_time(expr: str) -> str:
    return rf"coalesce(regexp_full_match({expr}, '([01]\d|2[0-3]):[0-5]\d'), false)"


def integer(expr: str, suffix_pattern: str = "") -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^(-?\d+){suffix_pattern}$', 1) AS INT)"


def integer_or_point_zero(expr: str) -> str:
    return integer(expr, r"(\.0)?")


def digits(expr: str) -> str:
    return rf"TRY_CAST(regexp_replace({expr}, '\D', '', 'g') AS INT)"


def departure_times(date_expr: str, time_expr: str) -> str:
    """Build the select list for the three date and time columns of the departures schema."""
    return f"""
        {time_expr} || ':00' AS scheduled_datetime, {date_expr} AS date,
        {date_expr} + to_hours(TRY_CAST({time_expr}[1:2] AS INT)) AS datetime_round"""


def looks_numeric(expr: str) -> str:
    return rf"(regexp_full_match({expr}, '-?[\d.]+') AND regexp_matches({expr}, '\d'))"


def typed_weather(query: str, passthrough_cols: str) -> str:
    """Build a query that casts numeric readings to decimals and drops rows where a cast fails."""

    def cast_reading(name: str) -> str:
        raw_col = f'raw."{name}"'
        if name not in NUMERIC_READINGS:
            return raw_col
        return f"TRY_CAST(if(NOT {looks_numeric(raw_col)}, '0', {raw_col}) AS DECIMAL(5, 1))"

    cast_checks = (
        f'(raw."{name}" IS NULL OR {cast_reading(name)} IS NOT NULL)'
        for name in NUMERIC_READINGS
    )
    return f"""
        SELECT {passthrough_cols}, {select_each(READINGS, cast_reading)} FROM ({query}) raw WHERE {" AND ".join(cast_checks)}"""


def by_header(name: str) -> str:
    """Look up a value in ``fields`` by the position of ``name`` in the ``names`` header list."""
    return f"fields[list_position(names, '{name}')]"


HEADER_IS_VALID = "len(list_distinct([coalesce(n, '') FOR n IN names])) = len(names)"


def body_lines(table: str) -> str:
    return rf"""
        SELECT * EXCLUDE (body, lines), unnest(lines) AS line,
            CAST(generate_subscripts(lines, 1) - 1 AS INT) AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM {table})"""
