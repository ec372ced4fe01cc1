"""DuckDB SQL equivalents of the ``nightly`` plans, using the mean model."""

from gatehold.plans import loads_sql
from gatehold.plans.features_sql import join_weather
from gatehold.plans.loads_sql import exclude_actuals
from gatehold.plans.parsing_sql import FLIGHT_COLUMNS
from gatehold.plans.publishing_sql import PUBLISH_PREDICTIONS
from gatehold.plans.upkeep_sql import MERGE_LATE_DEPARTURES


def _refresh(
    departures_query: str, weather_query: str, schedule_query: str, forecast_query: str
) -> str:
    upcoming_query = join_weather(
        exclude_actuals(schedule_query, "FROM flown", "date"),
        exclude_actuals(forecast_query, "FROM observed", "datetime"),
    )
    return f"""
        WITH flown AS ({departures_query}), observed AS ({weather_query}), history AS (
            SELECT date, greatest(delay, 0) AS minutes, date = max(date) OVER () AS held_out
            FROM ({join_weather("FROM flown", "FROM observed")})
            WHERE delay IS NOT NULL AND date IS NOT NULL
        ), tested AS (
            SELECT *, minutes - avg(minutes) FILTER (NOT held_out) OVER () AS miss FROM history
        ), run AS (
            SELECT CAST(round(avg(minutes)) AS INT) AS delay, avg(minutes) AS prediction,
                'mean' AS model, max(date) + 1 AS run_date,
                avg(abs(miss)) FILTER (held_out) AS validation_mae,
                sqrt(avg(miss ** 2) FILTER (held_out)) AS validation_rmse
            FROM tested HAVING count(*) > 0
        )
        SELECT {FLIGHT_COLUMNS}, datetime_round, result.*
        FROM (SELECT *, (SELECT run FROM run) AS result FROM ({upcoming_query}))
        WHERE result IS NOT NULL"""


DAILY_REFRESH = _refresh(
    "FROM departures", "FROM weather", "FROM departures_to_test", "FROM weather_predict"
)

DAILY_CYCLE = _refresh(
    f"FROM departures UNION ALL ({loads_sql.LOAD_ACTUAL_FLIGHTS})",
    f"FROM weather UNION ALL ({loads_sql.LOAD_OBSERVED_WEATHER})",
    loads_sql.ROLL_SCHEDULE,
    loads_sql.ROLL_FORECAST,
)

NIGHTLY_DASHBOARD = f"""
WITH pooled AS (
    SELECT *, false AS is_tonight FROM ({PUBLISH_PREDICTIONS})
    UNION ALL BY NAME
    SELECT *, true AS is_tonight FROM ({DAILY_REFRESH}) WHERE date IS NOT NULL
), published AS (
    SELECT *, strftime(datetime_round, '%H') AS hour FROM pooled
    QUALIFY rank() OVER (PARTITION BY origin, date ORDER BY run_date DESC, is_tonight DESC) = 1
)
SELECT origin, date, if(grouping(hour) = 1, 'all', coalesce(hour, 'unknown')) AS hour_slot,
    model, run_date, count(*) AS flights, avg(prediction) AS mean_prediction,
    max(prediction) AS max_prediction, count(*) FILTER (prediction > 60) AS long_flights,
    max(validation_mae) AS validation_mae
FROM published GROUP BY origin, date, model, run_date, ROLLUP (hour)
"""

_FLIGHT_KEY = "row(carrier_code, flight, scheduled_datetime)"

EVALUATE_PUBLISHED_PREDICTIONS = f"""
WITH pooled AS (
    SELECT origin, date, {_FLIGHT_KEY} AS id, model, run_date, prediction FROM ({DAILY_REFRESH})
    UNION ALL BY NAME
    SELECT origin, date, {_FLIGHT_KEY} AS id, delay, true AS is_actual FROM ({MERGE_LATE_DEPARTURES})
), flights AS (
    SELECT origin, date, max(model) AS said_by, max(run_date) AS said_on, avg(prediction) AS said,
        count(is_actual) > 0 AS is_known, max(delay) AS actual,
        said - if(actual < 0, 0, actual) AS miss
    FROM pooled WHERE date IS NOT NULL GROUP BY origin, date, id
)
SELECT max(said_by) AS model, max(said_on) AS run_date, origin, date, count(said) AS predicted,
    count(miss) AS evaluated, count(said) FILTER (is_known AND actual IS NULL) AS not_departed,
    count(said) FILTER (NOT is_known) AS pending, count(*) - count(said) AS unpredicted,
    avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM flights GROUP BY origin, date HAVING count(said) > 0
"""
