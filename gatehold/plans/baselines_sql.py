"""DuckDB reference queries for ``baselines``."""

from gatehold.plans.features_sql import DATED_HISTORY, JOIN_SCHEDULE_FORECAST
from gatehold.plans.parsing_sql import FLIGHT_COLUMNS

MEAN_BASELINE_FORECAST = f"""
SELECT {FLIGHT_COLUMNS}, (SELECT avg(delay) FROM ({DATED_HISTORY})) AS prediction
FROM ({JOIN_SCHEDULE_FORECAST})
"""

MEAN_RETRAIN = f"""
SELECT date, CAST(sum(delay) AS BIGINT) AS batch_sum, count(*) AS batch_rows,
    CAST(sum(sum(delay)) OVER so_far AS BIGINT) AS total_sum,
    CAST(sum(count(*)) OVER so_far AS BIGINT) AS total_rows, total_sum / total_rows AS mean_delay
FROM ({DATED_HISTORY}) GROUP BY date WINDOW so_far AS (ORDER BY date)
"""


def airport_means(departures_sql: str) -> str:
    return f"""
        SELECT origin, date, CAST(sum(greatest(delay, 0)) AS BIGINT) AS batch_sum,
            count(*) AS batch_rows, CAST(sum(batch_sum) OVER so_far AS BIGINT) AS total_sum,
            CAST(sum(count(*)) OVER so_far AS BIGINT) AS total_rows,
            total_sum / total_rows AS mean_delay
        FROM ({departures_sql}) WHERE date IS NOT NULL AND delay IS NOT NULL
        GROUP BY origin, date WINDOW so_far AS (PARTITION BY origin ORDER BY date)"""


RETRAIN_AIRPORT_MEANS = airport_means("FROM departures")

BASELINE_BACKTEST = f"""
WITH predicted AS (
    SELECT origin, date, delay, count(*) OVER earlier AS train_rows,
        avg(delay) OVER earlier AS prediction
    FROM ({DATED_HISTORY})
    WINDOW earlier AS (
        PARTITION BY origin ORDER BY date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT origin, date, train_rows, any_value(prediction) AS prediction, count(*) AS flights,
    avg(abs(delay - prediction)) AS mae, sqrt(avg((delay - prediction) ** 2)) AS rmse
FROM predicted WHERE train_rows > 0 GROUP BY origin, date, train_rows
"""
