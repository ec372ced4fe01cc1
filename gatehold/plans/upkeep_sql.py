"""DuckDB SQL equivalents of the ``upkeep`` jobs."""

from gatehold.plans import parsing_sql as text
from gatehold.plans.parsing_sql import (
    DEPARTURE_COLUMNS,
    READING_COLUMNS,
    WEATHER_COLUMNS,
)
from gatehold.schemas import READINGS

APPEND_STAGED_FLIGHTS = f"""
WITH lines AS (
    SELECT *, {text.csv_fields("line")} AS fields FROM ({text.body_lines("staged_flights")})
    WHERE line_no > 0 AND feed IN ('yesterday', 'tomorrow')
), typed AS (
    SELECT file_id, line_no, feed, origin, fields[4] AS carrier_code,
        {text.digits("fields[3]")} AS flight, fields[7] AS destination_airport,
        {text.departure_times(text.iso_date("fields[2]"), "fields[5]")},
        if(feed = 'yesterday', {text.integer_or_point_zero("fields[6]")}, NULL) AS delay, fields
    FROM lines WHERE len(fields) = 7 AND {text.is_valid_time("fields[5]")}
)
SELECT * EXCLUDE (fields) FROM typed
WHERE date IS NOT NULL AND flight IS NOT NULL
    AND (feed = 'tomorrow' OR fields[6] IS NULL OR delay IS NOT NULL)
"""

MERGE_LATE_DEPARTURES = f"""
WITH pooled AS (
    SELECT * FROM departures
    UNION ALL BY NAME
    SELECT * FROM ({APPEND_STAGED_FLIGHTS}) WHERE feed = 'yesterday'
)
SELECT {DEPARTURE_COLUMNS} FROM pooled
QUALIFY rank() OVER (
    PARTITION BY origin, date, carrier_code, flight, scheduled_datetime
    ORDER BY file_id DESC NULLS LAST, line_no DESC
) = 1
"""

_NON_NULL_COUNT = " + ".join(f'CAST("{name}" IS NOT NULL AS INT)' for name in READINGS)
_READINGS_DESC = ", ".join(f'"{name}" DESC NULLS LAST' for name in READINGS)

REPAIR_WEATHER_HOURS = f"""
WITH versions AS (
    SELECT origin, datetime, {READING_COLUMNS}, count(*) AS n
    FROM weather WHERE datetime IS NOT NULL GROUP BY ALL
)
SELECT {WEATHER_COLUMNS}, CAST(sum(n) OVER hour AS BIGINT) AS copies, count(*) OVER hour AS versions
FROM versions
WINDOW hour AS (PARTITION BY origin, datetime)
QUALIFY row_number() OVER (hour ORDER BY {_NON_NULL_COUNT} DESC, n DESC, {_READINGS_DESC}) = 1
"""

DATABASE_ROUND_TRIP = "SELECT * FROM departures WHERE delay IS NOT NULL"
