"""DuckDB SQL equivalents of the ``features`` plans."""

from gatehold.plans.parsing_sql import FLIGHT_COLUMNS

_TEXT_FEATURES = ("carrier_code", "destination_airport", "preciptype", "conditions")


def join_weather(flights_query: str, weather_query: str) -> str:
    """Build a query that left joins flights to weather on origin and hour."""
    return f"""
        SELECT f.*, w.* EXCLUDE (origin) FROM ({flights_query}) f
        LEFT JOIN ({weather_query}) w ON f.origin = w.origin AND f.datetime_round = w.datetime"""


def _readable(query: str) -> str:
    return f"""
        SELECT {FLIGHT_COLUMNS}, greatest(delay, 0) AS delay, "temp", humidity, precip,
            coalesce(preciptype, 'no rain') AS preciptype, snowdepth,
            coalesce(windgust, 0.0) AS windgust, windspeed, winddir, sealevelpressure, cloudcover,
            visibility, coalesce(solarradiation, 0.0) AS solarradiation, conditions,
            if(windspeed > 17, 1, 0) AS winspeed_greater_17,
            if(preciptype = 'freezingrain', 1, 0) AS is_freezing_rain,
            (scheduled_datetime > '06:00:00' AND scheduled_datetime < '18:00:00') IS TRUE
                AS is_first_day_half,
            CAST(isodow(date) - 1 AS INT) AS weekday, isodow(date) >= 6 AS is_weekend,
            CASE WHEN dayofyear(date) < 80 OR dayofyear(date) > 354 THEN 3
                WHEN dayofyear(date) >= 264 THEN 2 WHEN dayofyear(date) >= 172 THEN 1
                WHEN dayofyear(date) >= 80 THEN 0 END AS season
        FROM ({query})"""


def _unpivot_text_features(query: str) -> str:
    columns = ", ".join(_TEXT_FEATURES)
    return f"FROM (SELECT origin, {columns} FROM ({query})) UNPIVOT (value FOR feature IN ({columns}))"


def _code(feature: str) -> str:
    lookup = f"FROM codes WHERE feature = '{feature}'"
    return f"coalesce((SELECT code {lookup} AND value = {feature}), (SELECT count(*) {lookup}))"


_FEATURE_ARRAY = f"""[coalesce(CAST(x AS DOUBLE), 0) FOR x IN [
    {_code("carrier_code")}, flight, {_code("destination_airport")}, "temp", humidity, precip,
    {_code("preciptype")}, snowdepth, windgust, windspeed, winddir, sealevelpressure, cloudcover,
    visibility, solarradiation, {_code("conditions")}, winspeed_greater_17, is_freezing_rain,
    CAST(is_first_day_half AS INT), weekday, CAST(is_weekend AS INT), season
]]"""

JOIN_HOURLY_WEATHER = join_weather(
    "FROM departures WHERE delay IS NOT NULL", "FROM weather"
)

JOIN_SCHEDULE_FORECAST = join_weather("FROM departures_to_test", "FROM weather_predict")

TRAINING_FEATURES = _readable(JOIN_HOURLY_WEATHER)

SCORING_FEATURES = _readable(JOIN_SCHEDULE_FORECAST)

DATED_HISTORY = f"""
SELECT *, date = max(date) OVER () AS held_out FROM ({TRAINING_FEATURES}) WHERE date IS NOT NULL
"""

CATEGORY_CODES = f"""
SELECT feature, value, CAST(rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS INT) AS code
FROM ({_unpivot_text_features(TRAINING_FEATURES)}) GROUP BY feature, value
"""

TRAINING_MATRIX = f"""
WITH codes AS ({CATEGORY_CODES})
SELECT if(held_out, 'validation', 'train') AS role, {FLIGHT_COLUMNS}, delay,
    ln(delay + 1e0) AS log_label, delay > 60 AS is_long, {_FEATURE_ARRAY} AS features
FROM ({DATED_HISTORY})
"""

SCORING_MATRIX = f"""
WITH codes AS ({CATEGORY_CODES})
SELECT {FLIGHT_COLUMNS}, {_FEATURE_ARRAY} AS features FROM ({SCORING_FEATURES})
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, value, count(*) AS flights, count(DISTINCT origin) AS airports
FROM ({_unpivot_text_features(SCORING_FEATURES)})
ANTI JOIN ({CATEGORY_CODES}) USING (feature, value) GROUP BY feature, value
"""
