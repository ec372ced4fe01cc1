"""DuckDB SQL equivalents of the ``history`` plans."""

from gatehold.plans import parsing_sql as text
from gatehold.plans.parsing_sql import DEPARTURE_COLUMNS, READING_COLUMNS
from gatehold.plans.upkeep_sql import APPEND_STAGED_FLIGHTS
from gatehold.schemas import RAW_WEATHER_COLUMNS


def _data_lines(table: str) -> str:
    return f"""
        SELECT *, {text.csv_fields("line")} AS fields FROM {table} WHERE line_no <> 0 AND line <> ''
    """


_EXPORT_RECORDS = rf"""
WITH records AS (
    SELECT origin, fields, count(*) AS copies FROM ({_data_lines("departure_exports")})
    WHERE len(fields) = 17 GROUP BY ALL
), typed AS (
    SELECT *, {text.integer("fields[3]")} AS flight, {text.integer("fields[10]")} AS delay,
        CASE WHEN regexp_full_match(fields[2], '\d\d?/\d\d?/\d{{4}}') AND fields[2] NOT LIKE '%0000'
        THEN CAST(try_strptime(fields[2], '%m/%d/%Y') AS DATE) END AS date
    FROM records
)
SELECT *, CASE
    WHEN date < DATE '2021-11-01' THEN 'before_cutoff'
    WHEN date IS NOT NULL AND {text.is_valid_time("fields[6]")}
        AND (fields[3] IS NULL) = (flight IS NULL) AND (fields[10] IS NULL) = (delay IS NULL)
    THEN 'kept' ELSE 'invalid' END AS outcome
FROM typed
"""

_WEATHER_RECORDS = f"""
WITH headers AS (
    SELECT file_id, {text.csv_fields("line")} AS names
    FROM weather_exports WHERE line_no = 0 AND line <> ''
)
SELECT DISTINCT origin, {text.select_each(RAW_WEATHER_COLUMNS, text.by_header)}
FROM ({_data_lines("weather_exports")}) JOIN headers USING (file_id)
WHERE {text.HEADER_IS_VALID} AND len(fields) = len(names)
"""

CLEAN_DEPARTURE_HISTORY = f"""
SELECT origin, fields[1] AS carrier_code, flight, fields[5] AS destination_airport,
    fields[6] AS scheduled_time, delay, date, date + CAST(fields[6] || ':00' AS TIME) AS datetime
FROM ({_EXPORT_RECORDS}) WHERE outcome = 'kept'
"""

LONG_DELAY_CAUSES = f"""
WITH late AS (
    SELECT origin, if(delay > 60, 'long', 'short') AS band, delay, [
        coalesce(if(regexp_full_match(field, '[0-9]+'), TRY_CAST(field AS INT), 0), 0)
        FOR field IN fields[13:17]
    ] AS reported
    FROM ({_EXPORT_RECORDS}) WHERE outcome = 'kept' AND delay > 0
), causes AS (
    SELECT origin, band, unnest(reported || [greatest(delay - list_sum(reported), 0)]) AS part,
        unnest(['carrier', 'weather', 'air_system', 'security', 'late_aircraft', 'unexplained'])
            AS cause
    FROM late
)
SELECT origin, band, cause, count(*) FILTER (part > 0) AS flights,
    CAST(sum(part) AS BIGINT) AS minutes,
    sum(part) / sum(sum(part)) OVER (PARTITION BY origin, band) AS share
FROM causes GROUP BY origin, band, cause
"""

BACKFILL_DEPARTURES = f"""
SELECT origin, carrier_code, flight, destination_airport,
    {text.departure_times("date", "scheduled_time")}, delay
FROM ({CLEAN_DEPARTURE_HISTORY})
"""

CLEAN_WEATHER_HISTORY = f"""
SELECT * FROM (
    SELECT origin, {text.iso_timestamp("datetime")} AS datetime, {READING_COLUMNS}
    FROM ({_WEATHER_RECORDS})
) WHERE datetime IS NOT NULL
"""

BACKFILL_WEATHER = text.typed_weather(CLEAN_WEATHER_HISTORY, "origin, datetime")

LOAD_DEPARTURES_IF_EMPTY = f"""
WITH typed AS (
    SELECT origin, fields[1] AS carrier_code, {text.integer_or_point_zero("fields[2]")} AS flight,
        fields[3] AS destination_airport,
        {text.departure_times(text.iso_date("fields[6]"), "fields[4]")},
        {text.integer_or_point_zero("fields[5]")} AS delay, fields
    FROM ({_data_lines("initial_departures")})
    WHERE len(fields) = 6 AND {text.is_valid_time("fields[4]")}
)
SELECT * EXCLUDE (fields) FROM typed
WHERE date IS NOT NULL
    AND (fields[2] IS NULL) = (flight IS NULL) AND (fields[5] IS NULL) = (delay IS NULL)
"""

UNIFIED_DEPARTURE_HISTORY = f"""
SELECT {DEPARTURE_COLUMNS}, count(*) AS copies FROM (
    SELECT * FROM ({BACKFILL_DEPARTURES})
    UNION ALL SELECT * FROM ({LOAD_DEPARTURES_IF_EMPTY})
    UNION ALL SELECT * FROM departures
    UNION ALL SELECT {DEPARTURE_COLUMNS} FROM ({APPEND_STAGED_FLIGHTS}) WHERE feed = 'yesterday'
) GROUP BY ALL
"""

EXPORT_ROW_COUNT_AUDIT = f"""
WITH lines AS (
    SELECT origin, count(*) FILTER (line_no <> 0 AND line <> '') AS offered
    FROM departure_exports GROUP BY origin
)
SELECT origin, offered, CAST(offered - coalesce(sum(copies), 0) AS BIGINT) AS malformed,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates,
    count(*) FILTER (outcome = 'before_cutoff') AS before_cutoff,
    count(*) FILTER (outcome = 'invalid') AS invalid, count(*) FILTER (outcome = 'kept') AS kept
FROM lines LEFT JOIN ({_EXPORT_RECORDS}) USING (origin) GROUP BY origin, offered
"""

EXPORT_COLUMN_PROFILE = rf"""
WITH records AS (
    SELECT 'departures' AS source, fields FROM ({_EXPORT_RECORDS})
    UNION ALL
    SELECT 'weather', [name, datetime, {READING_COLUMNS}, stations] FROM ({_WEATHER_RECORDS})
), positions AS (
    SELECT 'departures' AS source, unnest(generate_series(1, 17)) AS place
    UNION ALL SELECT 'weather', unnest(generate_series(1, 24))
)
SELECT source, CAST(place AS INT) AS position, count(fields) AS records,
    count(fields[place]) AS non_null,
    count(*) FILTER (regexp_full_match(fields[place], '-?\d+(\.\d+)?')) AS numeric_values,
    CASE WHEN non_null = 0 THEN 'empty' WHEN numeric_values < non_null THEN 'text'
        WHEN bool_or(fields[place] LIKE '%.%') THEN 'decimal' ELSE 'integer' END AS kind
FROM positions LEFT JOIN records USING (source) GROUP BY source, place
"""
