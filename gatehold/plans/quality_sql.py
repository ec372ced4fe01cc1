"""DuckDB SQL equivalents of the ``quality`` plans, excluding approximate counts."""

RELATIVE_DAY_SLICE = """
SELECT 'yesterday' AS relative_day, * FROM departures WHERE date = '2025-01-16'
UNION ALL SELECT 'today', * FROM departures_to_test WHERE date = '2025-01-17'
UNION ALL SELECT 'tomorrow', * FROM departures_to_test WHERE date = '2025-01-18'
"""

DEPARTURE_COVERAGE = """
WITH calendar AS (
    SELECT origin, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) date
    FROM departures GROUP BY origin
)
SELECT origin, date, count(departures.date) AS flights, count(delay) AS labelled,
    min(delay) AS min_delay, max(delay) AS max_delay
FROM calendar LEFT JOIN departures USING (origin, date) GROUP BY origin, date
"""

WEATHER_COVERAGE = """
WITH hours AS (SELECT *, date_trunc('hour', datetime) AS hour_start FROM weather), calendar AS (
    SELECT origin,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY origin
)
SELECT origin, hour_start, count(datetime) AS observations,
    min("temp") AS min_temp, max("temp") AS max_temp
FROM calendar LEFT JOIN hours USING (origin, hour_start) GROUP BY origin, hour_start
"""

WEATHER_GAPS = f"""
WITH absent AS (
    SELECT origin, hour_start,
        hour_start - to_hours(row_number() OVER (PARTITION BY origin ORDER BY hour_start)) AS run
    FROM ({WEATHER_COVERAGE}) WHERE observations = 0
), gaps AS (
    SELECT origin, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
        count(*) AS missing_hours
    FROM absent GROUP BY origin, run
)
SELECT *, (
    SELECT count(*) FROM departures d
    WHERE d.origin = gaps.origin AND d.datetime_round BETWEEN first_hour AND last_hour
) AS flights FROM gaps
"""

LOAD_FRESHNESS = """
WITH flown AS (
    SELECT origin, count(DISTINCT date) AS days, max(date) AS latest_actual,
        max(date) FILTER (delay IS NOT NULL) AS latest_labelled
    FROM departures GROUP BY origin
), observed AS (
    SELECT origin, count(DISTINCT datetime) AS hours, max(datetime) AS latest_observed
    FROM weather GROUP BY origin
), scheduled AS (
    SELECT origin, max(date) AS latest_scheduled FROM departures_to_test GROUP BY origin
), forecast AS (
    SELECT origin, max(datetime) AS latest_forecast FROM weather_predict GROUP BY origin
)
SELECT origin, coalesce(days, 0) AS actual_days, coalesce(hours, 0) AS observed_hours,
    latest_actual, latest_labelled, latest_scheduled, latest_observed, latest_forecast
FROM flown FULL JOIN observed USING (origin) FULL JOIN scheduled USING (origin)
FULL JOIN forecast USING (origin)
"""

WEATHER_JOIN_AUDIT = """
WITH flights AS (
    SELECT origin, date, (
        SELECT count(*) FROM weather w WHERE w.origin = d.origin AND w.datetime = d.datetime_round
    ) AS matches
    FROM departures d WHERE delay IS NOT NULL AND date IS NOT NULL
)
SELECT origin, date, count(*) AS flights, count(*) FILTER (matches = 0) AS without_weather,
    count(*) FILTER (matches > 1) AS multiplied,
    CAST(sum(greatest(matches, 1)) AS BIGINT) AS joined_rows
FROM flights GROUP BY origin, date
"""

SCHEDULE_RECONCILIATION = """
WITH planned AS (
    SELECT DISTINCT origin, date, carrier_code, flight, scheduled_datetime FROM departures_to_test
    SEMI JOIN departures USING (origin, date)
), flown AS (
    SELECT DISTINCT origin, date, carrier_code, flight, scheduled_datetime FROM departures
    SEMI JOIN departures_to_test USING (origin, date)
), sides AS (
    SELECT *, 'both' AS side FROM (FROM planned INTERSECT FROM flown)
    UNION ALL SELECT *, 'planned' FROM (FROM planned EXCEPT FROM flown)
    UNION ALL SELECT *, 'flown' FROM (FROM flown EXCEPT FROM planned)
)
SELECT origin, date, count(*) FILTER (side = 'both') AS matched,
    count(*) FILTER (side = 'planned') AS schedule_only,
    count(*) FILTER (side = 'flown') AS actual_only,
    matched / (matched + schedule_only) AS matched_share
FROM sides GROUP BY origin, date
"""


def _model_readings(table: str) -> str:
    return f"""
        FROM {table} UNPIVOT (value FOR reading IN (
            "temp", humidity, precip, snowdepth, windgust, windspeed, winddir, sealevelpressure,
            cloudcover, visibility, solarradiation
        ))"""


FORECAST_ACCURACY = f"""
WITH errors AS (
    SELECT origin, reading, abs(f.value - o.value) AS apart,
        CAST(if(reading = 'winddir', least(apart % 360, 360 - apart % 360), apart) AS DOUBLE) miss
    FROM ({_model_readings("weather_predict")}) f
    JOIN ({_model_readings("weather")}) o USING (origin, datetime, reading)
)
SELECT origin, reading, count(*) AS pairs, avg(miss) AS mae, max(miss) AS max_error
FROM errors GROUP BY origin, reading
"""
