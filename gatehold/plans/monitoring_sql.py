"""DuckDB SQL equivalents of the ``monitoring`` plans."""

from gatehold.plans.extraction_sql import CONFORM_WEATHER, EXTRACT_FLIGHT_LINKS
from gatehold.plans.features_sql import SCORING_FEATURES, TRAINING_FEATURES

FETCH_COVERAGE = f"""
WITH requests AS (
    SELECT 'boards' AS input, origin, feed, fetch_date AS date, count(*) AS tries,
        bool_or(page_id IN (SELECT page_id FROM ({EXTRACT_FLIGHT_LINKS}))) AS worked
    FROM listing_pages GROUP BY origin, feed, fetch_date, url
    UNION ALL
    SELECT 'weather', origin, feed, request_date, count(*),
        bool_or(payload_id IN (SELECT payload_id FROM ({CONFORM_WEATHER})))
    FROM weather_payloads GROUP BY origin, feed, request_date
), calendar AS (
    SELECT input, origin, feed,
        CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM requests GROUP BY input, origin, feed
)
SELECT input, origin, feed, date, count(tries) AS requests,
    CAST(coalesce(sum(tries), 0) AS BIGINT) AS attempts,
    count(*) FILTER (NOT worked) AS failed_requests,
    CASE WHEN count(tries) = 0 THEN 'missing' WHEN bool_and(worked) THEN 'complete'
        WHEN bool_or(worked) THEN 'partial' ELSE 'failed' END AS status
FROM calendar LEFT JOIN requests USING (input, origin, feed, date)
GROUP BY input, origin, feed, date
"""

MISSED_MIDNIGHT_AUDIT = """
SELECT origin, count(*) AS flights, count(*) FILTER (delay < -720) AS suspect,
    count(*) FILTER (delay BETWEEN -1379 AND -721) AS hidden_long,
    avg(delay) FILTER (delay < -720) + 1440 AS mean_real_delay
FROM departures WHERE delay IS NOT NULL GROUP BY origin
"""


def _moments(query: str) -> str:
    return f"""
        WITH numbers AS (
            SELECT coalesce(CAST(COLUMNS(* EXCLUDE (
                origin, carrier_code, destination_airport, scheduled_datetime, date, delay,
                preciptype, conditions
            )) AS DOUBLE), 0) FROM ({query})
        ), moments AS (SELECT [avg(COLUMNS(*)), stddev_pop(COLUMNS(*))] FROM numbers)
        UNPIVOT moments ON COLUMNS(*) INTO NAME feature VALUE pair"""


FEATURE_DRIFT = f"""
SELECT feature, t.pair[1] AS train_mean, t.pair[2] AS train_std, s.pair[1] AS scoring_mean,
    (scoring_mean - train_mean) / nullif(train_std, 0) AS shift
FROM ({_moments(f"FROM ({TRAINING_FEATURES}) WHERE date IS NOT NULL")}) t
JOIN ({_moments(SCORING_FEATURES)}) s USING (feature)
"""

PROBABILITY_CALIBRATION = """
SELECT model, CAST(least(floor(probability * 10), 9) + 1 AS INT) AS band, count(*) AS flights,
    avg(probability) AS mean_probability, count(*) FILTER (delay > 60) / count(*) AS long_share
FROM scored_flights WHERE delay IS NOT NULL AND probability BETWEEN 0 AND 1 GROUP BY ALL
"""

PREVIEW_ROWS = """
SELECT * FROM departures ORDER BY date DESC, scheduled_datetime DESC, COLUMNS(*) LIMIT 10
"""
