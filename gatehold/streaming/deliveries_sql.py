"""DuckDB reference SQL for the final output of the ``deliveries`` jobs."""

from gatehold.plans.baselines_sql import airport_means
from gatehold.plans.extraction_sql import CONFORM_WEATHER
from gatehold.plans.features_sql import join_weather
from gatehold.plans.loads_sql import (
    LOAD_OBSERVED_WEATHER,
    latest_payloads,
    exclude_actuals,
)
from gatehold.plans.parsing_sql import DEPARTURE_COLUMNS, WEATHER_COLUMNS
from gatehold.plans.upkeep_sql import APPEND_STAGED_FLIGHTS, MERGE_LATE_DEPARTURES


def _latest_files(columns: str, feed: str) -> str:
    return f"""
        SELECT {columns} FROM ({APPEND_STAGED_FLIGHTS})
        JOIN (SELECT file_id, file_name FROM staged_flights) USING (file_id) WHERE feed = '{feed}'
        QUALIFY file_id = max(file_id) OVER (PARTITION BY origin, file_name)"""


def _reported_keys(time_column: str, actuals_table: str, incoming_sql: str) -> str:
    return f"""
        SELECT origin, {time_column} FROM {actuals_table}
        UNION SELECT origin, {time_column} FROM ({incoming_sql}) WHERE feed = 'yesterday'"""


STREAM_ACTUAL_FLIGHTS = _latest_files(
    f"file_id, line_no, {DEPARTURE_COLUMNS}", "yesterday"
)

STREAM_OBSERVED_WEATHER = latest_payloads(
    f"payload_id, line_no, {WEATHER_COLUMNS}", "yesterday"
)

STREAM_ROLL_SCHEDULE = exclude_actuals(
    f"FROM departures_to_test UNION ALL ({_latest_files(DEPARTURE_COLUMNS, 'tomorrow')})",
    _reported_keys("date", "departures", APPEND_STAGED_FLIGHTS),
    "date",
)

STREAM_ROLL_FORECAST = exclude_actuals(
    f"FROM weather_predict UNION ALL ({latest_payloads(WEATHER_COLUMNS, 'tomorrow')})",
    _reported_keys("datetime", "weather", CONFORM_WEATHER),
    "datetime",
)

STREAM_FLIGHTS_WITH_WEATHER = join_weather(
    f"SELECT {DEPARTURE_COLUMNS} FROM ({STREAM_ACTUAL_FLIGHTS}) WHERE delay IS NOT NULL",
    LOAD_OBSERVED_WEATHER,
)

RETRAIN_ON_LOADS = airport_means(MERGE_LATE_DEPARTURES)
