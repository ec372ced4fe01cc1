"""DuckDB SQL equivalents of the ``loads`` plans."""

from gatehold.plans import parsing_sql as text
from gatehold.plans.extraction_sql import (
    CONFORM_WEATHER,
    FLIGHTS_FROM_PAGES,
    WEATHER_FROM_PAYLOADS,
)
from gatehold.plans.parsing_sql import READING_COLUMNS, WEATHER_COLUMNS


def exclude_actuals(planned_query: str, actuals_query: str, time_col: str) -> str:
    """Build a query that anti joins planned rows to actuals on origin and ``time_col``."""
    return f"SELECT * FROM ({planned_query}) ANTI JOIN ({actuals_query}) USING (origin, {time_col})"


def latest_payloads(columns: str, feed: str, query: str = CONFORM_WEATHER) -> str:
    return f"""
        SELECT {columns} FROM ({query}) WHERE feed = '{feed}'
        QUALIFY payload_id = max(payload_id) OVER (PARTITION BY origin, request_date)"""


def _page_flights(feed: str) -> str:
    return f"""
        SELECT origin, date, nullif(flight_text, '') AS flight_text,
            nullif(carrier_code, '') AS carrier_code, scheduled_time, delay, destination_airport
        FROM ({FLIGHTS_FROM_PAGES}) WHERE feed = '{feed}' AND reject_reason IS NULL"""


def _page_departures(feed: str, delay_expr: str) -> str:
    return f"""
        SELECT origin, carrier_code, {text.digits("flight_text")} AS flight, destination_airport,
            {text.departure_times("date", "scheduled_time")}, CAST({delay_expr} AS INT) AS delay
        FROM ({_page_flights(feed)}) WHERE flight IS NOT NULL"""


STAGE_TODAY_FLIGHTS = _page_flights("today")

STAGE_TODAY_WEATHER = latest_payloads(
    f"origin, request_date, datetime, {READING_COLUMNS}", "today", WEATHER_FROM_PAYLOADS
)

LOAD_ACTUAL_FLIGHTS = _page_departures("yesterday", "delay")

LOAD_OBSERVED_WEATHER = latest_payloads(WEATHER_COLUMNS, "yesterday")

ROLL_SCHEDULE = exclude_actuals(
    f"FROM departures_to_test UNION ALL ({_page_departures('tomorrow', 'NULL')})",
    "FROM departures",
    "date",
)

ROLL_FORECAST = exclude_actuals(
    f"FROM weather_predict UNION ALL ({latest_payloads(WEATHER_COLUMNS, 'tomorrow')})",
    "FROM weather",
    "datetime",
)

PURGE_SCHEDULE = exclude_actuals("FROM departures_to_test", "FROM departures", "date")

PURGE_FORECAST = exclude_actuals("FROM weather_predict", "FROM weather", "datetime")
